"""Tests for jobs that publish to a store: outputs, failure recovery, reruns and incremental input."""

from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from callmart.periods import DEFAULT_AS_OF
from callmart.plans import maintenance
from callmart.plans.churn_risk import score_churn_risk
from callmart.plans.contract_cleanup import clean_contracts
from callmart.plans.refresh import refresh_warehouse
from callmart.plans.report_pack import publish_reports
from callmart.plans.sql import UPDATED_CONTRACTS
from callmart.sources.store import Store
from callmart.warehouse import sql
from callmart.warehouse.pricing import FACT_COLUMNS, FACT_TABLE
from callmart.warehouse.star import Star
from tests import awkward
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    crash_in,
    collect_rows,
)

EXTRA_CALL = (
    "extra",
    awkward.REUSED_PHONE,
    awkward.at("2020-01-02 10:00:00"),
    60,
    "FALSE",
    "FALSE",
)


def read_fact_table(spark, folder):
    return Store(spark, folder).read(FACT_TABLE).select(*FACT_COLUMNS)


def spy_on_store_writes():
    return patch.object(Store, "write", autospec=True, side_effect=Store.write)


def test_churn_risk_resumes_after_last_completed_step(spark, awkward_folder, store):
    with crash_in("write_with"):
        score_churn_risk(spark, awkward_folder, store.root, DEFAULT_AS_OF)
    with spy_on_store_writes() as write_spy:
        result_store = score_churn_risk(
            spark, awkward_folder, store.root, DEFAULT_AS_OF
        )
    assert [call.args[1] for call in write_spy.call_args_list] == ["churn_scores"]
    assert set(result_store.outputs) == {
        FACT_TABLE,
        "customers",
        "churn_cases",
        "churn_model",
        "churn_scores",
    }
    valid_scores_df = result_store.read("churn_scores").filter(
        F.col("churn_probability").between(0, 1)
    )
    assert valid_scores_df.count() == result_store.read("churn_cases").count()


def test_contract_updates_are_atomic_order_independent_and_idempotent(
    spark, awkward_folder, store
):
    star = Star(spark, awkward_folder)
    maintenance.load_contracts(store, star.contracts)

    def apply_updates(condition: str) -> Store:
        reopened_store = Store(spark, store.root)
        maintenance.apply_contract_updates(
            reopened_store, star.sources.read("contract_updates").filter(condition)
        )
        return reopened_store

    with crash_in("publish"):
        apply_updates("true")
    assert_same_rows(
        apply_updates("false").read(maintenance.CONTRACTS_TABLE).drop("last_update_id"),
        star.contracts,
    )

    apply_updates("is_deleted")
    updated_store = apply_updates("NOT is_deleted")
    assert apply_updates("true").version == updated_store.version
    assert_matches_sql(
        updated_store.read(maintenance.CONTRACTS_TABLE),
        UPDATED_CONTRACTS,
        awkward_folder,
    )


def test_star_schema_uses_cleaned_contracts(spark, awkward_folder, store):
    exclusions = [
        (awkward.REUSED_PHONE, awkward.on("1980-10-31")),
        (awkward.NO_PLAN_PHONE, None),
        (awkward.CHURNED_PHONE, None),
    ]
    cleaned_store = clean_contracts(spark, awkward_folder, store.root, exclusions)
    assert_same_rows(
        cleaned_store.read("unreadable_end_dates").select("phone_number"),
        [(awkward.NO_AREA_PHONE,), ("0",)],
    )
    customers_df = Star(
        spark, awkward_folder, cleaned_folder=cleaned_store.root
    ).customers
    end_dates = dict(
        collect_rows(
            customers_df.select("phone_number", F.col("end_date").cast("string"))
        )
    )
    assert (
        end_dates[awkward.REUSED_PHONE],
        end_dates[awkward.CHURNED_PHONE],
        end_dates[""],
    ) == ("2021-01-04", "2021-03-01", "2021-03-01")
    assert awkward.NO_PLAN_PHONE not in end_dates
