"""Tests that skew-safe operators match their native Spark equivalents and keep partitions balanced."""

from datetime import date

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callmart.operators import joins
from callmart.operators.frames import small_frame
from callmart.operators.keys import find_key_violations
from callmart.operators.ordering import with_lead, with_rank, with_ntile
from callmart.operators.skew import hot_key_filter
from callmart.operators.versions import upsert
from tests.support import (
    assert_same_rows,
    counted_records,
    get_physical_plan,
    collect_rows,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return skewed rows: a third have key 0, a sixth have a null key, and a sixth are duplicates of one row."""
    row_id, bucket = F.col("id"), F.col("id") % 6
    key = (
        F.when(bucket < 2, 0)
        .when(bucket == 2, None)
        .when(bucket == 3, 1)
        .otherwise(row_id % 997)
    )
    return spark.range(24_000).select(
        key.cast("int").alias("key"), F.when(bucket != 3, row_id).alias("value")
    )


@pytest.fixture
def table(spark) -> DataFrame:
    return spark.range(0, 900, 2).select(
        F.col("id").alias("key"), (F.col("id") * 10).alias("extra")
    )


def largest_partition_share(df: DataFrame) -> float:
    sizes = [
        size for _, size in collect_rows(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


def test_hot_key_filter_matches_only_hot_keys(spark, skewed):
    assert_same_rows(
        skewed.filter(hot_key_filter(skewed, ["key"])).select("key").distinct(),
        [(0,), (1,), (None,)],
    )
    assert hot_key_filter(spark.range(50_000), ["id"]) is None
    assert hot_key_filter(spark.range(0), ["id"]) is None


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_native_join(skewed, table, how):
    assert_same_rows(
        joins.lookup(skewed, table, ["key"], how), skewed.join(table, "key", how)
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_sparse_lookup_matches_native_join(skewed, table, how):
    assert_same_rows(
        joins.sparse_lookup(skewed, table, ["key"], how), skewed.join(table, "key", how)
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    df = spark.range(100_000)
    keys_df = spark.range(0, 100_000, 50)
    candidate_df, rejected_df = joins.split_by_bloom_filter(df, keys_df, ["id"])
    assert (
        candidate_df.count() == 100_000 - rejected_df.count() < 3_000
        and rejected_df.filter("id % 50 = 0").isEmpty()
    )
    monkeypatch.setattr(joins, "FILTER_MAX_WORDS", 10)
    assert_same_rows(joins.sparse_lookup(df, keys_df, ["id"], "left_semi"), keys_df)


def test_lookup_keeps_partitions_balanced(skewed, table):
    assert largest_partition_share(skewed.join(table, "key", "left")) > 0.33
    assert largest_partition_share(joins.lookup(skewed, table, ["key"])) < 0.1


def test_lookup_aggregates_and_joins_in_one_shuffle(skewed, table):
    def count_duplicates(df: DataFrame) -> DataFrame:
        return df.groupBy("key", "value").count()

    df = skewed.withColumn("key", F.col("key").cast("long"))
    joined_df = joins.lookup(df, table, ["key"], merge=count_duplicates)
    hot_key_shuffles = 1
    other_key_shuffles = 1
    lookup_shuffles = 1
    assert (
        get_physical_plan(joined_df).count("Exchange hashpartitioning")
        == hot_key_shuffles + other_key_shuffles + lookup_shuffles
    )
    assert_same_rows(joined_df, count_duplicates(df).join(table, "key", "left"))


def test_lookup_uses_sort_merge_join_for_large_table(spark, skewed):
    large_df = spark.range(10**12).toDF("key")
    assert "SortMergeJoin" in get_physical_plan(joins.lookup(skewed, large_df, ["key"]))


def test_broadcasts_only_small_lookup_tables(spark, skewed, table):
    assert "Broadcast" in get_physical_plan(
        skewed.join(joins.broadcast_if_small(table), "key")
    )
    assert "Broadcast" not in get_physical_plan(
        skewed.join(joins.broadcast_if_small(spark.range(10**9).toDF("key")), "key")
    )


def test_as_of_lookup_matches_range_join(spark, skewed):
    start_date = F.lit(date(2021, 1, 1))
    event_date = F.date_add(start_date, (F.col("value") % 50).cast("int"))
    versions_df = spark.range(300).select(
        (F.col("id") % 30).cast("int").alias("key"),
        F.date_add(start_date, (F.col("id") / 7 + 3).cast("int")).alias("since"),
        F.nullif(F.col("id") % 4, F.lit(0)).alias("plan"),
    )
    periods_df = versions_df.withColumn(
        "until", F.lead("since").over(Window.partitionBy("key").orderBy("since"))
    )
    join_condition = (
        (F.col("key") == F.col("of"))
        & (F.col("since") <= event_date)
        & F.coalesce(event_date < F.col("until"), F.lit(True))
    )
    expected_df = skewed.join(
        periods_df.withColumnRenamed("key", "of"), join_condition, "left"
    ).drop("of", "until")

    joined_df = joins.as_of_lookup(skewed, versions_df, "key", event_date, "since")
    assert_same_rows(joined_df, expected_df)
    assert largest_partition_share(joined_df) < 0.1


def test_lookup_uses_longest_prefix_even_when_value_is_null(spark):
    prefix_rows = [(5, "five"), (52, "fifty-two"), (529, None), (5555, "too long")]
    prefixes_df = small_frame(spark, prefix_rows, "code int, area string")
    expected = {
        "5": "five",
        "51": "five",
        "521": "fifty-two",
        "5290": None,
        "5555": "five",
        "05": None,
        "": None,
    }
    df = small_frame(spark, [(text,) for text in expected], "text string")
    assert_same_rows(
        joins.longest_prefix_lookup(df, F.col("text"), prefixes_df, "code", 3),
        expected.items(),
    )


@pytest.mark.parametrize("within", [[], ["group"]])
@pytest.mark.parametrize(
    "score", ["if(id % 3 = 0, id % 41, 20)", "7", "id", "if(id % 2 = 0, null, id % 5)"]
)
def test_with_rank_matches_window_rank(spark, within, score):
    df = spark.range(1_500).selectExpr(
        "id", "if(id % 10 < 8, 0, id % 10) AS group", f"{score} AS score"
    )
    expected_df = df.withColumn(
        "place", F.rank().over(Window.partitionBy(*within).orderBy(F.desc("score")))
    )
    assert_same_rows(
        with_rank(df, "place", "score", key="id", within=within), expected_df
    )


@pytest.mark.parametrize("size", [0, 3, 10, 19, 1_004])
def test_with_ntile_matches_window_ntile(spark, size):
    df = spark.range(size).selectExpr("id", "id % 3 AS score")
    order_by = [F.desc("score"), "id"]
    expected_df = df.withColumn("tile", F.ntile(10).over(Window.orderBy(*order_by)))
    assert_same_rows(with_ntile(df, "tile", order_by, tiles=10), expected_df)


def test_with_lead_matches_window_lead(spark):
    df = spark.range(1_500).selectExpr(
        "id", "if(id % 2 = 0, 7, nullif(id % 40, 1)) AS key", "nullif(id % 9, 0) AS v"
    )
    expected_df = df.withColumn(
        "next", F.lead("v").over(Window.partitionBy("key").orderBy("v", "id"))
    )
    assert_same_rows(
        with_lead(df, "next", "v", key="key", order=["v", "id"]), expected_df
    )


def test_key_violations_distinguish_duplicates_from_conflicts(spark):
    rows = [
        (1, 1, "a"),
        (1, 2, None),
        (1, 2, None),
        (2, 4, "a"),
        (2, 4, "b"),
        (2, 4, "b"),
        (3, None, "a"),
    ]
    violations_df = find_key_violations(
        small_frame(spark, rows, "plan int, kind int, note string"), ["plan", "kind"]
    )
    assert_same_rows(violations_df, [("1|2", 2, 1), ("2|4", 3, 2), (None, 1, 1)])


def test_key_violations_avoid_second_full_shuffle(spark, tmp_path):
    df = spark.range(20_002).selectExpr(
        "id % 20000 AS key", "md5(string(id % 20001)) AS note"
    )
    with counted_records(spark, tmp_path) as record_counts:
        assert_same_rows(find_key_violations(df, ["key"]), [("0", 2, 2), ("1", 2, 2)])
    assert record_counts["shuffled"] < 22_000


def test_upsert_matches_null_keys(spark):
    target_df = small_frame(
        spark, [(1, "old"), (2, "old"), (None, "old")], "key int, note string"
    )
    updates_df = small_frame(
        spark, [(2, None), (3, "new"), (None, "new")], "key int, note string"
    )
    assert_same_rows(
        upsert(target_df, updates_df, ["key"]),
        [(1, "old"), (2, None), (3, "new"), (None, "new")],
    )
