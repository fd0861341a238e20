"""Queries that run each corpus operator with default parameters on the full tables of an input folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callmart.llm.decontamination import with_benchmark_passages
from callmart.llm.html_extraction import extract_articles, infer_wrappers
from callmart.llm.jaccard_join import cluster_near_duplicates
from callmart.llm.piece_codec import with_round_trip
from callmart.llm.piece_model import PieceModel
from callmart.llm.quality_rules import learn_quality_rules, with_quality
from callmart.llm.secret_scan import PATTERN_KINDS, with_secret_spans
from callmart.llm.substring_dedup import remove_repeated_passages
from callmart.llm.tables import read_table
from callmart.llm.token_counts import with_token_counts

CONTEXT_TOKENS = 4096
HOLD_OUT_FOLDS = 5


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context window."""
    return with_token_counts(
        read_table(spark, sf_dir, "documents"), PieceModel.load()
    ).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain benchmark passages and list the matching passages."""
    docs = read_table(spark, sf_dir, "documents")
    benchmark = read_table(spark, sf_dir, "benchmark")
    return with_benchmark_passages(docs, benchmark).select(
        "doc_id",
        (F.size("passages") > 0).alias("contaminated"),
        F.size("passages").cast("long").alias("n_passages"),
        "passages",
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of the regex-matched spans, and all spans as a string."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return with_secret_spans(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        F.size(filter_by_kind("random")).cast("long").alias("n_random"),
    )


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and of the text decoded from them."""
    return with_round_trip(
        read_table(spark, sf_dir, "documents"), PieceModel.load()
    ).select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return cluster_near_duplicates(read_table(spark, sf_dir, "documents"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics and its classification by rules trained on the quality labels."""
    docs = read_table(spark, sf_dir, "documents")
    classified_docs = with_quality(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )
    fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule",
    )
    return classified_docs.select("doc_id", *(f"quality.{field}" for field in fields))


def passage_deduplication(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages duplicated from earlier documents, and flag documents that share a passage as source or copy."""
    return remove_repeated_passages(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "shares_passage",
        F.size("passages").cast("long").alias("n_passages"),
        F.aggregate(
            "passages.n_words", F.lit(0).cast("long"), lambda acc, n: acc + n
        ).alias("removed_words"),
        "passages",
        "text",
    )


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the main text of each web page and its length."""
    pages = read_table(spark, sf_dir, "pages")
    return extract_articles(pages, infer_wrappers(pages)).withColumn(
        "n_chars", F.length("text").cast("long")
    )
