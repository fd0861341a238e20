"""Queries that build case tables, splits, features and segments from an input folder.

All output is written to shared scratch storage. Model training jobs are in :mod:`callmart.plans`.
"""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from callmart.churn import cases, sampling, segments
from callmart.churn.cases import CASE_KEY, CASE_PREDICTORS, LABEL
from callmart.churn.preparation import FeaturePreprocessor, profile_attributes
from callmart.operators.frames import materialize
from callmart.periods import DEFAULT_AS_OF, DEFAULT_WINDOW, ObservationWindow
from callmart.sources.store import Store
from callmart.warehouse.star import Star

logger = logging.getLogger(__name__)

_SPLIT_COLUMNS = [*CASE_KEY, "case_id", "bucket", "split", LABEL]


def churn_call_facts(spark: SparkSession, input_folder: str) -> DataFrame:
    """Write priced call records enriched with the caller's contract dates and monthly churn label."""
    star = Star(spark, input_folder)
    facts_df = cases.churn_call_facts(
        star.traffic, star.profiles, star.call_rates, DEFAULT_WINDOW
    )
    return Store.scratch(spark, "churn-facts").save(
        "churn_call_facts", facts_df, partition_by="month_num"
    )


def monthly_usage_flags(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return roaming, international and customer service call flags per phone number and month."""
    return cases.aggregate_monthly_usage_flags(Star(spark, input_folder).traffic)


def churn_case_table(
    spark: SparkSession,
    input_folder: str,
    as_of: date = DEFAULT_AS_OF,
    window: ObservationWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Write the case table and register the ``churn_cases`` and ``repeated_case_ids`` views."""
    star = Star(spark, input_folder, as_of)
    store = Store.scratch(spark, "cases")
    cases_df = store.save(
        "churn_cases", cases.build_case_table(star.fact, star.customers, window)
    )
    if not store.save("repeated_case_ids", cases.repeated_case_ids(cases_df)).isEmpty():
        logger.warning(
            "Some case ids belong to several cases; see the view repeated_case_ids."
        )
    store.register_views()
    return cases_df


def churn_cases_point_in_time(
    spark: SparkSession, input_folder: str, window: ObservationWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Write one case per active customer and month, using point-in-time features to avoid leaking future data."""
    star = Star(spark, input_folder)
    cases_df = cases.point_in_time_cases(
        cases.aggregate_calendar_usage(star.fact), star.customers, window
    )
    return Store.scratch(spark, "cases").save(
        "point_in_time_cases", cases_df, partition_by="month_start"
    )


def case_hash_split(spark: SparkSession, input_folder: str) -> DataFrame:
    """Write a roughly 80/20 train/test split and the test labels, and return the union of both sets."""
    split_df = materialize(_split_labels(spark, input_folder), "split")
    store = Store.scratch(spark, "split")
    test_df = sampling.select_test_set(split_df)
    store.save_all(
        training_cases=sampling.training_set(split_df),
        test_cases=test_df,
        test_targets=sampling.select_labels(test_df),
    )
    return store.read("training_cases").union(store.read("test_cases"))


def customer_grouped_split(spark: SparkSession, input_folder: str) -> DataFrame:
    """Split cases by customer so that no customer appears in both the training and test sets."""
    return _split_labels(spark, input_folder, key="phone_number")


def training_undersample(spark: SparkSession, input_folder: str) -> DataFrame:
    """Write an undersampled training set with all churners and about a quarter of the non-churners."""
    sampled_df = sampling.undersample(
        sampling.training_set(_split_labels(spark, input_folder))
    ).drop("split")
    return Store.scratch(spark, "undersample").save("undersampled_cases", sampled_df)


def case_attribute_profile(spark: SparkSession, input_folder: str) -> DataFrame:
    """Return the role, type, null count and distinct count of each training set column."""
    train_df = sampling.training_set(_split_cases(spark, input_folder)).drop(
        "bucket", "split"
    )
    return profile_attributes(train_df, CASE_PREDICTORS)


def case_feature_preparation(spark: SparkSession, input_folder: str) -> DataFrame:
    """Fit the preprocessor on the training set, save it, and return the preprocessed features of all cases."""
    split_df = materialize(_split_cases(spark, input_folder), "cases")
    store = Store.scratch(spark, "preparation")
    preprocessor = FeaturePreprocessor.learn(
        sampling.training_set(split_df), CASE_PREDICTORS
    )
    store.publish(store.write_with("preparation", partial(preprocessor.save, spark)))
    features_df = FeaturePreprocessor.load(
        spark, store.folder(store["preparation"])
    ).prepared_values(split_df, [*CASE_KEY, "split"])
    return features_df.select(*CASE_KEY, "attribute_name", "split", "prepared_value")


def customer_usage_segments(spark: SparkSession, input_folder: str) -> DataFrame:
    """Cluster customers into five segments by call type usage shares and save the centroids."""
    star = Star(spark, input_folder)
    shares_df = materialize(
        segments.compute_usage_shares(star.records, star.contracts), "customer-mixes"
    )
    fitted_segments = segments.fit_segments(shares_df)
    Store.scratch(spark, "segments").save(
        "segment_centres", segments.segment_centres(spark, fitted_segments)
    )
    return segments.assign_segments(shares_df, fitted_segments)


def _split_labels(
    spark: SparkSession, input_folder: str, key: str = "case_id"
) -> DataFrame:
    star = Star(spark, input_folder)
    return sampling.with_split(
        cases.build_case_labels(star.traffic, star.profiles), key
    ).select(*_SPLIT_COLUMNS)


def _split_cases(spark: SparkSession, input_folder: str) -> DataFrame:
    star = Star(spark, input_folder)
    return sampling.with_split(
        cases.build_case_table(star.fact, star.customers, DEFAULT_WINDOW)
    )
