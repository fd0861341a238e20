"""Data quality checks for the sources and the star schema. Checks report violations and never drop rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callmart.operators.frames import materialize, union_all
from callmart.operators.joins import broadcast_if_small, split_by_keys
from callmart.operators.keys import find_key_violations, count_keys, find_orphan_keys
from callmart.session import map_concurrently
from callmart.warehouse.dimensions import CONTRACT_COLUMNS
from callmart.warehouse.records import FEED_COUNTS

PRIMARY_KEYS = {
    "calls": ["connection_id"],
    "voicemails": ["connection_id"],
    "customer_service": ["connection_id"],
    "customers": ["phone_number"],
    "contract_plans": ["contract_id"],
    "rate_types": ["rate_type_id"],
    "call_rates": ["plan_id", "call_type_id"],
}


def primary_key_violations(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Find duplicate or incomplete primary keys in each raw table. ``read_table`` loads a table by name."""
    tables = {table: read_table(table) for table in PRIMARY_KEYS}

    def check_table(table: str) -> DataFrame:
        return find_key_violations(tables[table], PRIMARY_KEYS[table]).select(
            F.lit(table).alias("table_name"), "*"
        )

    return union_all(
        map_concurrently(tables["calls"].sparkSession, check_table, tables)
    )


def foreign_key_violations(
    fact: DataFrame, customers: DataFrame, read_table: Callable[[str], DataFrame]
) -> DataFrame:
    """Find orphan foreign keys in ``fact`` and ``customers``. ``read_table`` loads a lookup table by name.

    The fact table is aggregated once by phone, and once by plan and call type for the three checks on those keys.
    """

    def read_keys(table: str, *key_cols: str) -> DataFrame:
        return broadcast_if_small(read_table(table)).select(*key_cols)

    fact_keys = materialize(count_keys(fact, ["plan_id", "call_type"]), "fact-keys")
    callers = count_keys(fact, ["phone_number"])
    violations = {
        "fact_customer": find_orphan_keys(
            callers, ["phone_number"], customers.select("phone_number")
        ),
        "fact_plan": find_orphan_keys(
            fact_keys, ["plan_id"], read_keys("contract_plans", "contract_id")
        ),
        "fact_call_type": find_orphan_keys(
            fact_keys, ["call_type"], read_keys("rate_types", "rate_type_id")
        ),
        "fact_tariff": find_orphan_keys(
            fact_keys,
            ["plan_id", "call_type"],
            read_keys("call_rates", "plan_id", "call_type_id"),
        ),
        "customer_grade": find_orphan_keys(
            count_keys(customers, ["nrs"]), ["nrs"], read_keys("nrs_descriptor", "nrs")
        ),
    }
    return union_all(
        _with_check_name(check_name, orphans)
        for check_name, orphans in violations.items()
    )


def find_orphan_call_times(records: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Find call times missing from the date dimension, using the output schema of :func:`foreign_key_violations`.

    Each minute's seconds are compared as a bitmask. Only rows in minutes with missing seconds are joined.
    """
    call_time = F.col("call_time")
    second = F.second(call_time)
    minute = (call_time - F.make_dt_interval(secs=F.lit(1)) * second).alias("minute")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), second)
    inputs = (
        records.select("call_time"),
        date_dim.select("date_long").toDF("call_time"),
    )
    fact_times, dim_times = (df.dropna().select("call_time", minute) for df in inputs)
    fact_masks = fact_times.groupBy("minute").agg(F.bit_or(bit).alias("used"))
    joined = fact_masks.join(
        dim_times.groupBy("minute").agg(F.bit_or(bit).alias("listed")), "minute", "left"
    )
    is_covered = F.col("used").bitwiseAND(F.col("listed")).eqNullSafe(F.col("used"))
    uncovered_minutes = materialize(
        joined.filter(~is_covered).select("minute"), "uncovered-minutes"
    )
    fact_times, dim_times = (
        split_by_keys(df, uncovered_minutes, ["minute"])[0]
        for df in (fact_times, dim_times)
    )
    return _with_check_name(
        "fact_date",
        find_orphan_keys(
            count_keys(fact_times, ["call_time"]),
            ["call_time"],
            dim_times.select("call_time"),
        ),
    )


def merge_reconciliation(traffic: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row reconciling source row counts with merged records and duplicates within and across feeds.

    Source counts come from ``traffic``, whose feed counts may be pre-aggregated. Merged and duplicate counts come
    from ``records``, so the totals match only if the merge lost no rows.
    """
    count_cols = list(FEED_COUNTS.values())
    raw_rows = sum(F.col(name) for name in count_cols)
    n_feeds = sum((F.col(name) > 0).cast("long") for name in count_cols)
    before = traffic.select(*count_cols, raw_rows.alias("source_rows"))
    after = records.select(
        F.lit(1).alias("merged_rows"),
        (raw_rows - n_feeds).alias("repeats_within"),
        (n_feeds - 1).alias("repeats_across"),
    )
    combined = before.unionByName(after, allowMissingColumns=True)
    return combined.agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in combined.columns)
    )


def contract_date_anomalies(customers: DataFrame) -> DataFrame:
    """Find customers whose end date is unparseable or results in a negative tenure."""
    is_unparseable = F.col("end_date").isNull() & (F.col("contract_end_date") != "")
    issue = F.when(is_unparseable, "unreadable_end_date").when(
        F.col("years_under_contract") < 0, "negative_tenure"
    )
    flagged = customers.select(
        *CONTRACT_COLUMNS, "years_under_contract", issue.alias("issue")
    )
    return flagged.filter(F.col("issue").isNotNull())


def _with_check_name(check_name: str, violations: DataFrame) -> DataFrame:
    return violations.select(F.lit(check_name).alias("check_name"), "*")
