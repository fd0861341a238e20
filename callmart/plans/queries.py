"""Entry points that run each job on an input folder, write to shared scratch space and return the results."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from callmart.churn import explain, sampling
from callmart.churn.cases import (
    CASE_PREDICTORS,
    POINT_IN_TIME_PREDICTORS,
    aggregate_calendar_usage,
    build_case_table,
    point_in_time_cases,
)
from callmart.churn.evaluation import (
    compute_feature_drift,
    compute_lift_deciles,
    compute_risk_bands,
)
from callmart.churn.models import (
    ALGORITHMS,
    DECISION_TREE,
    NAIVE_BAYES,
    RANDOM_FOREST,
    ChurnModel,
    TrainingSettings,
)
from callmart.churn.preparation import FeaturePreprocessor
from callmart.operators.frames import materialize
from callmart.periods import DEFAULT_AS_OF, DEFAULT_WINDOW
from callmart.plans import churn_risk, maintenance, model_study, report_pack, retention
from callmart.plans.contract_cleanup import CHECKED_CONTRACTS, clean_contracts
from callmart.plans.leakage_study import study_leakage
from callmart.plans.refresh import refresh_warehouse
from callmart.session import scratch_folder
from callmart.sources.store import Store
from callmart.warehouse.pricing import FACT_COLUMNS, FACT_TABLE
from callmart.warehouse.star import Star


def contract_cleanup(spark: SparkSession, input_folder: str) -> DataFrame:
    """Save the current contracts with repaired end dates and return them with each end date's validation status."""
    return clean_contracts(
        spark, input_folder, scratch_folder(spark, "contracts")
    ).read(CHECKED_CONTRACTS)


def warehouse_refresh_cycle(spark: SparkSession, input_folder: str) -> DataFrame:
    """Build a warehouse, stream in call files, apply late calls and publish; return monthly totals per stage."""
    warehouse_folder = scratch_folder(spark, "warehouse")
    reports_folder = scratch_folder(spark, "pack")
    return refresh_warehouse(
        spark, input_folder, warehouse_folder, reports_folder, DEFAULT_AS_OF
    )


def contract_update_merge(spark: SparkSession, input_folder: str) -> DataFrame:
    """Load the current contracts, merge in the upserts and deletes, and return the resulting table."""
    star = Star(spark, input_folder)
    store = Store.scratch(spark, "contracts")
    maintenance.load_contracts(store, star.contracts)
    maintenance.apply_contract_updates(store, star.sources.read("contract_updates"))
    return store.read(maintenance.CONTRACTS_TABLE)


def churn_risk_end_to_end(spark: SparkSession, input_folder: str) -> DataFrame:
    """Train and save a model from the raw tables; return the churn probability per customer and month."""
    store = churn_risk.score_churn_risk(
        spark, input_folder, scratch_folder(spark, "churn-risk"), DEFAULT_AS_OF
    )
    return store.read(churn_risk.SCORES_TABLE)


def churn_model_study(spark: SparkSession, input_folder: str) -> DataFrame:
    """Train three algorithms on the full and undersampled training sets; compare them on the same test set."""
    return model_study.study_summary(_run_model_study(spark, input_folder))


def churn_leakage_study(spark: SparkSession, input_folder: str) -> DataFrame:
    """Evaluate three algorithms with no leakage fixes, each fix alone and all fixes; return the fifteen results."""
    star = Star(spark, input_folder)
    return study_leakage(
        star.fact, star.customers, DEFAULT_WINDOW, Store.scratch(spark, "leakage")
    )


def churn_confusion_matrices(spark: SparkSession, input_folder: str) -> DataFrame:
    """Train the six models in the study and return their confusion matrices."""
    return model_study.study_matrices(_run_model_study(spark, input_folder))


def churn_decision_tree(spark: SparkSession, input_folder: str) -> DataFrame:
    """Train and save a decision tree; return its test set predictions."""
    return _test_predictions(spark, input_folder, DECISION_TREE)


def churn_naive_bayes(spark: SparkSession, input_folder: str) -> DataFrame:
    """Train and save a naive Bayes classifier; return its test set predictions."""
    return _test_predictions(spark, input_folder, NAIVE_BAYES)


def churn_random_forest(spark: SparkSession, input_folder: str) -> DataFrame:
    """Train and save a random forest; return its test set predictions."""
    return _test_predictions(spark, input_folder, RANDOM_FOREST)


def churn_undersampled_models(spark: SparkSession, input_folder: str) -> DataFrame:
    """Train all three algorithms on the undersampled set and save the models; return their test set predictions."""
    store = Store.scratch(spark, "models")
    return model_study.train_and_test(
        _cases(spark, input_folder), store, ALGORITHMS, model_study.UNDERSAMPLED
    )


def churn_model_tuning(spark: SparkSession, input_folder: str) -> DataFrame:
    """Tune tree and forest depths by cross-validation and save the best models; return all trials."""
    return model_study.tune_models(
        _cases(spark, input_folder), Store.scratch(spark, "tuning")
    )


def churn_feature_importance(spark: SparkSession, input_folder: str) -> DataFrame:
    """Train a random forest and return its feature importances."""
    model, _ = _train_model(spark, input_folder, RANDOM_FOREST)
    return explain.compute_feature_importance(spark, model)


def churn_lift_deciles(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return the lift table: churners captured per test set decile, ranked by random forest score."""
    model, split_df = _train_model(spark, input_folder, RANDOM_FOREST)
    return compute_lift_deciles(model.score(sampling.select_test_set(split_df)))


def churn_tree_rules(spark: SparkSession, input_folder: str) -> DataFrame:
    """Extract readable rules from a decision tree, each with its case count and churn rate."""
    return explain.extract_tree_rules(*_train_model(spark, input_folder, DECISION_TREE))


def churn_retention_list(spark: SparkSession, input_folder: str) -> DataFrame:
    """Save a model trained on earlier months and rank the final month's customers by churn risk."""
    cases = _point_in_time_cases(spark, input_folder)
    store = Store.scratch(spark, "retention")
    retention.publish_retention_model(cases, store, DEFAULT_WINDOW.last_month)
    return retention.publish_retention_list(cases, store, DEFAULT_WINDOW.last_month)


def churn_risk_reasons(spark: SparkSession, input_folder: str) -> DataFrame:
    """Save the retention model; return the feature contributions for each customer on the retention list."""
    cases = _point_in_time_cases(spark, input_folder)
    store = Store.scratch(spark, "retention")
    retention.publish_retention_model(cases, store, DEFAULT_WINDOW.last_month)
    return retention.publish_risk_reasons(cases, store, DEFAULT_WINDOW.last_month)


def churn_monthly_backtest(spark: SparkSession, input_folder: str) -> DataFrame:
    """Score each month's customers with a model trained only on earlier months; return scores and actual labels."""
    return retention.backtest(_point_in_time_cases(spark, input_folder), DEFAULT_WINDOW)


def churn_risk_bands(spark: SparkSession, input_folder: str) -> DataFrame:
    """Compare predicted and actual churn per backtest risk band, including the churn captured at each threshold."""
    return compute_risk_bands(churn_monthly_backtest(spark, input_folder))


def case_feature_drift(spark: SparkSession, input_folder: str) -> DataFrame:
    """Measure each feature's drift between the retention model's training months and the final month."""
    cases = _point_in_time_cases(spark, input_folder)
    month = DEFAULT_WINDOW.last_month
    train_df = retention.cases_before(cases, month)
    preprocessor = FeaturePreprocessor.learn(train_df, POINT_IN_TIME_PREDICTORS)
    return compute_feature_drift(
        preprocessor, train_df, retention.cases_of(cases, month)
    )


def _cases(spark: SparkSession, input_folder: str) -> DataFrame:
    star = Star(spark, input_folder)
    return build_case_table(star.fact, star.customers, DEFAULT_WINDOW)


def _point_in_time_cases(spark: SparkSession, input_folder: str) -> DataFrame:
    star = Star(spark, input_folder)
    return materialize(
        point_in_time_cases(
            aggregate_calendar_usage(star.fact), star.customers, DEFAULT_WINDOW
        ),
        "cases",
    )


def _run_model_study(spark: SparkSession, input_folder: str) -> Store:
    store = Store.scratch(spark, "study")
    model_study.study_models(_cases(spark, input_folder), store)
    return store


def _test_predictions(
    spark: SparkSession, input_folder: str, algorithm: str
) -> DataFrame:
    store = Store.scratch(spark, "model")
    return model_study.train_and_test(
        _cases(spark, input_folder), store, [algorithm]
    ).drop("model")


def _train_model(
    spark: SparkSession, input_folder: str, algorithm: str
) -> tuple[ChurnModel, DataFrame]:
    split_df = materialize(sampling.with_split(_cases(spark, input_folder)), "cases")
    train_df = sampling.training_set(split_df)
    return (
        ChurnModel.train(
            train_df,
            TrainingSettings(algorithm),
            FeaturePreprocessor.learn(train_df, CASE_PREDICTORS),
        ),
        split_df,
    )
