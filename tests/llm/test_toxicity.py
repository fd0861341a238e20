"""Synthetic toxicity training data and a test for the n-gram Bloom filter."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from callmart.llm import queries
from callmart.llm.grams import NgramBloomFilter
from callmart.operators.frames import small_frame
from tests.llm.support import documents, generate_words

# "soggy turnip" is the synthetic insult. Its unigrams are equally frequent in both classes, so bigrams are required.
VOCABULARY = sorted({*generate_words(30, 0)})


def made_up_text(n: int) -> str:
    words = random.Random(n).choices(VOCABULARY, k=40)
    return " ".join(
        [*words[:20], "Soggy, turnip!" if n % 4 == 0 else "turnip soggy", *words[20:]]
    )


@pytest.fixture(scope="module")
def training(spark):
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)] + [
        (None, 1),
        (1, None),
    ]
    return documents(spark, map(made_up_text, range(400))), small_frame(
        spark, labels, "doc_id long, toxic int"
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    inserted_hashes, absent_hashes = np.random.default_rng(0).integers(
        0, 1 << 64, (2, 5_000), np.uint64
    )
    bloom_filter = NgramBloomFilter(
        spark.createDataFrame(pa.table({"gram": inserted_hashes.view(np.int64)}))
    )
    assert (
        bloom_filter.may_hold(inserted_hashes).all()
        and bloom_filter.may_hold(absent_hashes).mean() < 0.02
    )
