"""End-to-end pipeline from raw calls and contracts to a stored churn probability per customer and month."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from callmart.churn import sampling
from callmart.churn.cases import CASE_KEY, CASE_PREDICTORS, LABEL, build_case_table
from callmart.churn.catalog import read_model, write_model
from callmart.churn.models import RANDOM_FOREST, ChurnModel, TrainingSettings
from callmart.churn.preparation import FeaturePreprocessor
from callmart.periods import DEFAULT_WINDOW, ObservationWindow
from callmart.plans.runs import Run
from callmart.plans.warehouse_build import FACT_SOURCES, write_fact
from callmart.sources.store import Output, Store
from callmart.warehouse.star import Star
from callmart.warehouse.stored import publish_build

SCORES_TABLE = "churn_scores"


def score_churn_risk(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    as_of: date,
    window: ObservationWindow = DEFAULT_WINDOW,
    algorithm: str = RANDOM_FOREST,
    max_steps: int | None = None,
) -> Store:
    """Train a churn model on the training split and score every case.

    Publishes the fact table, customers, cases, model and scores. An interrupted job resumes after its last
    completed step.
    """
    star = Star(spark, input_folder, as_of)
    store = Store(spark, output_folder)
    settings = TrainingSettings(algorithm)
    fingerprint = star.sources.fingerprint([*FACT_SOURCES, "phone_codes"])
    run = Run(
        store,
        {
            "job": "churn",
            "inputs": fingerprint,
            "as_of": as_of,
            "window": window,
            "model": settings,
        },
        max_steps,
    )

    customers = run.table("customers", lambda: star.customers)
    fact = write_fact(run, star, store.scan(customers))
    cases = run.table(
        "churn_cases",
        lambda: build_case_table(store.scan(fact), store.scan(customers), window),
    )
    split_cases = sampling.with_split(store.scan(cases))

    def train_model() -> Output:
        training_set = sampling.training_set(split_cases)
        fitted_model = ChurnModel.train(
            training_set,
            settings,
            FeaturePreprocessor.learn(training_set, CASE_PREDICTORS),
        )
        return write_model(store, "churn_model", fitted_model)

    model = run.step("churn_model", train_model)

    def score_cases() -> DataFrame:
        return (
            read_model(store, model)
            .score(split_cases)
            .select(*CASE_KEY, "case_id", "split", LABEL, "churn_probability")
        )

    publish_build(
        store, fact, customers, cases, model, run.table(SCORES_TABLE, score_cases)
    )
    return store
