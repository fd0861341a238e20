"""Out-of-time churn prediction: train on earlier months of the point-in-time cases and score a later month."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callmart.churn.cases import LABEL, POINT_IN_TIME_PREDICTORS
from callmart.churn.catalog import read_model, write_model
from callmart.churn.explain import risk_reasons
from callmart.churn.models import RANDOM_FOREST, ChurnModel, TrainingSettings
from callmart.churn.preparation import FeaturePreprocessor
from callmart.operators.frames import union_all
from callmart.operators.ordering import with_rank
from callmart.periods import ObservationWindow
from callmart.session import map_concurrently
from callmart.sources.store import Store

RETENTION_MODEL = "retention_model"
RETENTION_SETTINGS = TrainingSettings(RANDOM_FOREST)


def cases_before(cases: DataFrame, month: date) -> DataFrame:
    """Return the cases before ``month``, whose labels are known by the start of that month."""
    return cases.filter(F.col("month_start") < month)


def cases_of(cases: DataFrame, month: date) -> DataFrame:
    """Return the cases for ``month``."""
    return cases.filter(F.col("month_start") == month)


def train_before(
    cases: DataFrame, month: date, settings: TrainingSettings = RETENTION_SETTINGS
) -> ChurnModel:
    """Fit the preprocessor and model using only the cases before ``month``."""
    train_df = cases_before(cases, month)
    return ChurnModel.train(
        train_df,
        settings,
        FeaturePreprocessor.learn(train_df, POINT_IN_TIME_PREDICTORS),
    )


def publish_retention_model(cases: DataFrame, store: Store, month: date) -> None:
    """Train and publish the model used to score ``month``."""
    store.publish(write_model(store, RETENTION_MODEL, train_before(cases, month)))


def publish_retention_list(cases: DataFrame, store: Store, month: date) -> DataFrame:
    """Score the month's customers with the published model, and publish them ranked by churn probability."""
    scored = read_model(store, store[RETENTION_MODEL]).score(cases_of(cases, month))
    churn_scores = scored.select("phone_number", "churn_probability")
    ranked = with_rank(
        churn_scores, "risk_rank", "churn_probability", key="phone_number"
    )
    return store.save("retention_list", ranked.orderBy("risk_rank", "phone_number"))


def publish_risk_reasons(cases: DataFrame, store: Store, month: date) -> DataFrame:
    """Publish the feature contributions to each customer's score for ``month``, using the published model."""
    return store.save(
        "risk_reasons",
        risk_reasons(read_model(store, store[RETENTION_MODEL]), cases_of(cases, month)),
    )


def backtest(cases: DataFrame, window: ObservationWindow) -> DataFrame:
    """Run a walk-forward backtest: score each month after the first with a model trained only on earlier months."""
    if len(window.months) < 2:
        raise ValueError(
            "A backtest needs a month to learn from and a later one to score."
        )

    def train_and_score(month: date) -> DataFrame:
        return train_before(cases, month).score(cases_of(cases, month))

    scored = union_all(
        map_concurrently(cases.sparkSession, train_and_score, window.months[1:])
    )
    return scored.select("month_start", "phone_number", LABEL, "churn_probability")
