"""Tests that leakage study variants share a train/test split and run sequentially if too large to cache together."""

import threading
from unittest.mock import patch

import pytest

from callmart.churn import sampling
from callmart.churn.cases import build_case_table
from callmart.periods import DEFAULT_WINDOW
from callmart.plans import leakage_study
from callmart.warehouse.star import Star
from tests.support import InjectedFailure, assert_same_rows, get_physical_plan


def test_large_variants_run_sequentially_on_materialized_split(
    spark, awkward_folder, store
):
    star = Star(spark, awkward_folder)
    training_sets = {}
    threads = set()

    def fail_before_training(store, train_df, test_df, algorithms, variant):
        training_sets[variant] = train_df
        threads.add(threading.current_thread())
        raise InjectedFailure

    with patch.multiple(
        leakage_study, write_tested_models=fail_before_training, CACHED_CASES_PER_CORE=0
    ):
        with pytest.raises(InjectedFailure):
            leakage_study.study_leakage(
                star.fact, star.customers, DEFAULT_WINDOW, store
            )
    assert len(threads) == 1 and "md5" not in get_physical_plan(training_sets["none"])
    split_df = sampling.with_split(
        build_case_table(star.fact, star.customers, DEFAULT_WINDOW)
    )
    assert_same_rows(training_sets["none"], sampling.training_set(split_df))
