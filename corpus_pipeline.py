"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and ``benchmark`` tables.
All stages except the last preserve the input columns, including extra ones, and return empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callmart.llm.decontamination import with_benchmark_passages
from callmart.llm.jaccard_join import drop_near_duplicates
from callmart.llm.piece_codec import with_round_trip
from callmart.llm.piece_model import PieceModel
from callmart.llm.quality_rules import learn_quality_rules, with_quality
from callmart.llm.secret_scan import redact_secrets
from callmart.llm.tables import read_table, unique_column_name
from callmart.operators.frames import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, empty or fail the fixed or learned quality rules. Duplicates get the same result."""
    rules = learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    quality_col = unique_column_name(docs, "quality")
    return (
        with_quality(docs, rules, name=quality_col)
        .filter(F.col(quality_col)["kept"])
        .drop(quality_col)
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each near-duplicate cluster to one row with the smallest ID. Rows with a null ID are all kept."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    passages_col = unique_column_name(docs, "passages")
    annotated_docs = with_benchmark_passages(
        docs, read_table(spark, sf_dir, "benchmark"), name=passages_col
    )
    return annotated_docs.filter(F.size(passages_col) == 0).drop(passages_col)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and set ``n_chars`` to the redacted text length. All rows are kept and nulls are preserved."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``ids``, ``n_tokens`` and ``is_lossless`` (whether the IDs decode to the original text).

    All rows are kept. Null and empty texts produce no token IDs. Existing columns with these names are overwritten.
    """
    round_trip_col = unique_column_name(docs, "coded")
    ids = F.col(round_trip_col)["ids"]
    is_lossless = F.col(round_trip_col)["decoded"] == F.coalesce("text", F.lit(""))
    output_columns = {
        "ids": ids,
        "n_tokens": F.size(ids).cast("long"),
        "is_lossless": is_lossless,
    }
    return (
        with_round_trip(docs, PieceModel.load(), name=round_trip_col)
        .withColumns(output_columns)
        .drop("text", round_trip_col)
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", drop_contaminated),
    ("secret_scan", hide_secrets),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
