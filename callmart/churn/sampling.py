"""Hash-based train/test splits, which keep each case's assignment stable when other cases change."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callmart.churn.cases import CASE_KEY, LABEL
from callmart.functions.hashing import hash_bucket

# Inclusive upper bounds on the hash bucket (0-99) for the test set and for non-churners dropped by undersampling.
MAX_TEST_BUCKET = 20
MAX_DROPPED_BUCKET = 80


def with_split(
    cases_df: DataFrame,
    key: str = "case_id",
    max_test_bucket: int = MAX_TEST_BUCKET,
    seed: int = 0,
) -> DataFrame:
    """Add ``bucket`` and ``split`` (test or train). Use ``phone_number`` as the key to keep each customer in one set."""
    split_col = F.when(F.col("bucket") <= max_test_bucket, "test").otherwise("train")
    return cases_df.withColumn("bucket", hash_bucket(F.col(key), seed=seed)).withColumn(
        "split", split_col
    )


def training_set(split_df: DataFrame) -> DataFrame:
    """Return the cases in the training split."""
    return split_df.filter(F.col("split") == "train")


def select_test_set(split_df: DataFrame) -> DataFrame:
    """Return the cases in the test split."""
    return split_df.filter(F.col("split") == "test")


def undersample(
    train_df: DataFrame, max_dropped_bucket: int = MAX_DROPPED_BUCKET, seed: int = 0
) -> DataFrame:
    """Reduce class imbalance by keeping all churners and only the non-churners above ``max_dropped_bucket``.

    By default, reusing the split's seed keeps 19 of the 79 training buckets. Any other seed keeps 19 of 100.
    """
    return train_df.filter(
        (F.col(LABEL) == 1)
        | (hash_bucket(F.col("case_id"), seed=seed) > max_dropped_bucket)
    )


def select_labels(cases_df: DataFrame) -> DataFrame:
    """Return the ground-truth label of each case for evaluating model predictions."""
    return cases_df.select(*CASE_KEY, "case_id", LABEL)
