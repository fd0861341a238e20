"""Train, evaluate, compare and tune classifiers on the case table."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callmart.churn import sampling
from callmart.churn.cases import CASE_KEY, CASE_PREDICTORS, LABEL
from callmart.churn.catalog import read_model, write_model
from callmart.churn.evaluation import compare_model_metrics, compute_confusion_matrix
from callmart.churn.models import (
    ALGORITHMS,
    DECISION_TREE,
    RANDOM_FOREST,
    SCORE_COLUMNS,
    ChurnModel,
    TrainingSettings,
)
from callmart.churn.preparation import FeaturePreprocessor
from callmart.churn.tuning import (
    select_best_settings,
    cross_validate,
    build_trial_table,
)
from callmart.operators.frames import materialize, union_all
from callmart.session import map_concurrently
from callmart.sources.store import Output, Store

FULL = "full"
UNDERSAMPLED = "undersampled"
TRAINING_SETS = (FULL, UNDERSAMPLED)

TUNED_ALGORITHMS = (DECISION_TREE, RANDOM_FOREST)
TUNED_DEPTHS = (3, 5, 8)


def model_name(algorithm: str, training_set: str) -> str:
    """Return the stored model name, which also prefixes its ``_predictions`` and ``_matrix`` tables."""
    return f"{algorithm}_{training_set}"


def train_and_test(
    cases: DataFrame, store: Store, algorithms: Sequence[str], training_set: str = FULL
) -> DataFrame:
    """Publish a model and test predictions per algorithm, and return the predictions with a ``model`` column."""
    split_df = materialize(sampling.with_split(cases), "cases")
    train_df = _training_cases(split_df, training_set)
    test_df = sampling.select_test_set(split_df)
    store.publish(
        *write_tested_models(store, train_df, test_df, algorithms, training_set)
    )
    return union_all(
        store.read(f"{model_name(algorithm, training_set)}_predictions").select(
            F.lit(algorithm).alias("model"), "*"
        )
        for algorithm in algorithms
    )


def study_models(cases: DataFrame, store: Store) -> None:
    """Publish the dataset splits, plus a model, predictions and confusion matrix per algorithm and training set."""
    cases_output = store.write("churn_cases", sampling.with_split(cases))
    split_df = store.scan(cases_output)
    test_df = sampling.select_test_set(split_df)
    labels_output, test_output, *train_outputs = store.write_all(
        test_targets=sampling.select_labels(test_df),
        test_cases=test_df,
        training_cases=_training_cases(split_df, FULL),
        undersampled_cases=_training_cases(split_df, UNDERSAMPLED),
    )
    train_dfs = dict(zip(TRAINING_SETS, map(store.scan, train_outputs), strict=True))

    def train_and_score(name: str) -> list[Output]:
        return write_tested_models(
            store, train_dfs[name], store.scan(test_output), ALGORITHMS, name
        )

    outputs_per_set = map_concurrently(store.spark, train_and_score, TRAINING_SETS)
    artifacts = {
        output.name: output for outputs in outputs_per_set for output in outputs
    }
    matrices = {
        f"{name}_matrix": compute_confusion_matrix(
            store.scan(artifacts[f"{name}_predictions"]), store.scan(labels_output)
        )
        for name in (model_name(*pair) for pair in product(ALGORITHMS, TRAINING_SETS))
    }
    store.publish(
        cases_output,
        labels_output,
        test_output,
        *train_outputs,
        *artifacts.values(),
        *store.write_all(**matrices),
    )


def study_matrices(store: Store) -> DataFrame:
    """Return the confusion matrices of a published study, by ``model`` and ``training_set``."""
    return union_all(
        store.read(f"{model_name(algorithm, training_set)}_matrix").select(
            F.lit(algorithm).alias("model"),
            F.lit(training_set).alias("training_set"),
            "*",
        )
        for algorithm, training_set in product(ALGORITHMS, TRAINING_SETS)
    )


def study_summary(store: Store) -> DataFrame:
    """Return the training set size, accuracy, precision and recall of each model in a published study."""
    full_count, undersampled_count = (
        store.read(name).count() for name in ("training_cases", "undersampled_cases")
    )
    train_count = (
        F.when(F.col("training_set") == FULL, full_count)
        .otherwise(undersampled_count)
        .cast("long")
    )
    matrices = study_matrices(store).withColumn("training_cases", train_count)
    return compare_model_metrics(
        matrices, "model", "training_set", "training_cases"
    ).orderBy("training_set", "model")


def tune_models(
    cases: DataFrame, store: Store, depths: Sequence[int] = TUNED_DEPTHS
) -> DataFrame:
    """Cross-validate tree and forest depths, then refit the best of each on the full training set and publish them.

    Returns one row per algorithm, depth and fold. The test set is not used.
    """
    spark = store.spark
    train_df = materialize(sampling.training_set(sampling.with_split(cases)), "cases")
    trials = cross_validate(
        train_df,
        [TrainingSettings(*params) for params in product(TUNED_ALGORITHMS, depths)],
    )
    best_settings = [
        select_best_settings(trials, algorithm) for algorithm in TUNED_ALGORITHMS
    ]
    preprocessor = FeaturePreprocessor.learn(train_df, CASE_PREDICTORS)

    def retrain(settings: TrainingSettings) -> Output:
        return write_model(
            store,
            f"{settings.algorithm}_tuned",
            ChurnModel.train(train_df, settings, preprocessor),
        )

    trials_output = store.write(
        "tuning_trials", build_trial_table(spark, trials, best_settings)
    )
    store.publish(trials_output, *map_concurrently(spark, retrain, best_settings))
    return store.scan(trials_output)


def write_tested_models(
    store: Store,
    train_df: DataFrame,
    test_df: DataFrame,
    algorithms: Sequence[str],
    training_set: str,
) -> list[Output]:
    """Write each trained model and its test predictions, scoring with the reloaded model to match later inference."""
    preprocessor = FeaturePreprocessor.learn(train_df, CASE_PREDICTORS)

    def write_model_and_predictions(algorithm: str) -> list[Output]:
        name = model_name(algorithm, training_set)
        model = write_model(
            store,
            name,
            ChurnModel.train(train_df, TrainingSettings(algorithm), preprocessor),
        )
        scored = read_model(store, model).score(test_df)
        return [
            model,
            store.write(
                f"{name}_predictions",
                scored.select(*CASE_KEY, "case_id", LABEL, *SCORE_COLUMNS),
            ),
        ]

    return [
        output
        for outputs in map_concurrently(
            store.spark, write_model_and_predictions, algorithms
        )
        for output in outputs
    ]


def _training_cases(split_df: DataFrame, training_set: str) -> DataFrame:
    train_df = sampling.training_set(split_df)
    return {FULL: train_df, UNDERSAMPLED: sampling.undersample(train_df)}[training_set]
