"""Model evaluation on held-out data."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callmart.churn.cases import CASE_KEY, LABEL
from callmart.churn.preparation import FeaturePreprocessor
from callmart.functions import money
from callmart.operators.frames import small_frame
from callmart.operators.ordering import with_ntile


def compute_confusion_matrix(predictions: DataFrame, targets: DataFrame) -> DataFrame:
    """Count cases by actual and predicted class. All four cells are returned, including those with a zero count.

    Predictions are joined to labels on phone and month, because ``case_id`` is not unique.
    """
    joined = predictions.select(*CASE_KEY, "prediction").join(targets, CASE_KEY)
    cells = [
        F.struct(
            F.lit(actual).alias("actual_target_value"),
            F.lit(predicted).alias("predicted_target_value"),
            F.count_if(
                (F.col(LABEL) == actual) & (F.col("prediction") == predicted)
            ).alias("value"),
            F.count_if(F.col(LABEL) == actual).alias("actual_total"),
        )
        for actual in (0, 1)
        for predicted in (0, 1)
    ]
    return joined.agg(F.array(*cells).alias("cells")).select(F.inline("cells"))


def compare_model_metrics(matrices: DataFrame, *model_key: str) -> DataFrame:
    """Compute accuracy, precision and recall per model, plus the baseline accuracy of always predicting no churn."""

    def count_cases(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("value")))

    churned = F.col("actual_target_value") == 1
    flagged = F.col("predicted_target_value") == 1
    total_cases = F.sum("value")
    return matrices.groupBy(*model_key).agg(
        total_cases.alias("test_cases"),
        count_cases(churned).alias("test_churners"),
        money.ratio(count_cases(~churned), total_cases, money.SHARE_TYPE).alias(
            "baseline_accuracy"
        ),
        money.ratio(
            count_cases(churned == flagged), total_cases, money.SHARE_TYPE
        ).alias("accuracy"),
        money.ratio(
            count_cases(churned & flagged), count_cases(flagged), money.SHARE_TYPE
        ).alias("churn_precision"),
        money.ratio(
            count_cases(churned & flagged), count_cases(churned), money.SHARE_TYPE
        ).alias("churn_recall"),
    )


def area_under_roc(scored: DataFrame) -> float:
    """Compute the exact ROC AUC, without binning. The input must contain both classes."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="churn_probability", labelCol=LABEL, numBins=0
    )
    return evaluator.evaluate(scored)


def compute_lift_deciles(scored: DataFrame) -> DataFrame:
    """Compute the churner count and lift over the overall churn rate for each decile, highest risk first."""
    risk_order = [F.desc("churn_probability"), *CASE_KEY]
    deciles = (
        with_ntile(
            scored.select(*CASE_KEY, "churn_probability", LABEL),
            "decile",
            risk_order,
            tiles=10,
        )
        .groupBy("decile")
        .agg(F.count("*").alias("case_count"), F.sum(LABEL).alias("churners"))
    )
    global_window = Window.partitionBy()
    overall_rate = F.sum("churners").over(global_window) / F.sum("case_count").over(
        global_window
    )
    lift = F.try_divide(F.col("churners") / F.col("case_count"), overall_rate)
    return deciles.withColumn("lift", lift).orderBy("decile")


def compute_risk_bands(scored: DataFrame, bands: int = 100) -> DataFrame:
    """Bin cases into equal-width risk bands, highest first, for model evaluation and threshold selection.

    Compare ``predicted_rate`` with ``churn_rate`` to check calibration. Precision and recall use ``risk_from``
    as an inclusive classification threshold. Empty bands are omitted.
    """
    band = F.least(F.floor(F.col("churn_probability") * bands), F.lit(bands - 1))
    counts = scored.groupBy((band / bands).alias("risk_from")).agg(
        F.count("*").alias("case_count"),
        F.sum(LABEL).alias("churners"),
        F.avg("churn_probability").alias("predicted_rate"),
        F.avg(LABEL).alias("churn_rate"),
    )
    cumulative_window = Window.orderBy(F.desc("risk_from"))
    true_positives = F.sum("churners").over(cumulative_window)
    return counts.select(
        "*",
        (true_positives / F.sum("case_count").over(cumulative_window)).alias(
            "churn_precision"
        ),
        F.try_divide(
            true_positives, F.sum("churners").over(Window.partitionBy())
        ).alias("churn_recall"),
    ).orderBy(F.desc("risk_from"))


def compute_feature_drift(
    preprocessor: FeaturePreprocessor, training: DataFrame, current: DataFrame
) -> DataFrame:
    """Measure each predictor's drift between the training and current data, largest drift first.

    The metric is the population stability index (PSI) over the preprocessor's bins. As a rule of thumb, retrain
    the model when PSI exceeds 0.25. PSI is null if either input is empty.
    """
    levels = F.map_from_arrays(
        F.lit(list(preprocessor.levels)), F.array(*preprocessor.levels.values())
    )
    cases = training.withColumn("is_current", F.lit(False)).unionByName(
        current.withColumn("is_current", F.lit(True))
    )
    bins = (
        preprocessor.with_codes(cases)
        .select("is_current", F.explode(levels).alias("attribute_name", "level"))
        .groupBy("attribute_name", "level")
        .agg(
            F.count_if(~F.col("is_current")).alias("before"),
            F.count_if("is_current").alias("now"),
        )
    )

    def share(column: str) -> Column:
        # Use a pseudocount of 0.5 for empty bins to keep the logarithm finite.
        return F.try_divide(
            F.greatest(column, F.lit(0.5)),
            F.sum(column).over(Window.partitionBy("attribute_name")),
        )

    psi_terms = bins.withColumn(
        "move", (share("now") - share("before")) * F.log(share("now") / share("before"))
    )
    psi = psi_terms.groupBy("attribute_name").agg(
        F.sum("move").alias("stability_index")
    )
    names = small_frame(
        training.sparkSession,
        [(name,) for name in preprocessor.predictors],
        "attribute_name string",
    )
    return names.join(psi, "attribute_name", "left").orderBy(
        F.desc("stability_index"), "attribute_name"
    )
