"""Helpers for reading corpus tables and handling null or duplicate document ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, input_folder: str, table: str) -> DataFrame:
    """Read ``<table>.parquet``, where ``table`` is ``documents``, ``labels``, ``benchmark`` or ``pages``."""
    return spark.read.parquet(f"{input_folder.rstrip('/')}/{table}.parquet")


def get_consistent_labels(labels: DataFrame, label: str) -> DataFrame:
    """Return ``doc_id`` and a boolean ``label`` for each id whose 0/1 labels all agree. Nulls are ignored."""
    non_null_labels = labels.select(
        "doc_id", F.col(label).cast("boolean").alias("given")
    ).dropna()
    label_bounds = non_null_labels.groupBy("doc_id").agg(
        F.min("given").alias("label"), F.max("given").alias("highest")
    )
    return label_bounds.filter(F.col("label") == F.col("highest")).select(
        "doc_id", "label"
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the lexicographically greatest text for each ``doc_id``. Rows with a null id are all kept.

    The ids are checked first, so the texts are shuffled only if there are duplicates.
    """
    has_id = F.col("doc_id").isNotNull()
    if (
        docs.filter(has_id)
        .groupBy("doc_id")
        .count()
        .filter(F.col("count") > 1)
        .isEmpty()
    ):
        return docs
    max_text_row = F.max_by(F.struct("*"), F.struct("text")).alias("row")
    return (
        docs.filter(has_id)
        .groupBy("doc_id")
        .agg(max_text_row)
        .select("row.*")
        .union(docs.filter(~has_id))
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name based on ``name`` that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
