"""Encode unigrams and bigrams as 64-bit keys and sum their weights per text, for weight tables of any size."""

from __future__ import annotations

from dataclasses import dataclass
from string import punctuation, whitespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callmart.llm.batches import make_chunked_udf, map_chunks, text_or_empty
from callmart.llm.hashing import KeyIndex
from callmart.llm.ragged import owners, run_offsets
from callmart.llm.tables import unique_column_name
from callmart.llm.texts import TokenizedTexts
from callmart.operators.frames import materialize
from callmart.operators.joins import sparse_lookup

# An n-gram key holds the context hash in its high 32 bits and the last word's hash in its low 32. Zero is a wildcard.
WORD_BITS = 32
WORD_MASK = (1 << WORD_BITS) - 1
ALL_WORDS = 0
# Maximum number of weights sent to every task (about 16 MB with their index). Does not affect results.
MAX_IN_MEMORY_WEIGHTS = 500_000

# Weights are quantized to integer multiples of this value so that sums are order-independent.
_WEIGHT_UNIT = 2.0**-24
_FILTER_GRAMS_PER_CELL = 2
_FILTER_MAX_CELLS = 1 << 22


def extract_word_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return per-word keys and per-text word counts, ignoring case and punctuation. First words have no context."""
    words = TokenizedTexts.of(
        texts, fold_case=True, separators=whitespace + punctuation
    )
    hashes = np.maximum(words.hashes() & WORD_MASK, 1)
    contexts = np.append(np.uint64(0), hashes)
    contexts[words.text_offsets] = 0
    return contexts[:-1] << WORD_BITS | hashes, np.diff(words.text_offsets)


class NgramBloomFilter:
    """A Bloom filter on a ``gram`` column for use in tasks. At the 32 MB cap, only the false positive rate grows."""

    def __init__(self, table: DataFrame) -> None:
        n_cells = min(table.count() // _FILTER_GRAMS_PER_CELL, _FILTER_MAX_CELLS) | 1
        cell = (F.shiftrightunsigned("gram", 1) % n_cells).alias("cell")
        bits = F.expr(
            f"shiftleft(1L, int(gram & 63)) | shiftleft(1L, int(gram >> {WORD_BITS} & 63))"
        )
        cell_masks = table.groupBy(cell).agg(F.bit_or(bits).alias("bits")).toArrow()
        self._cells = np.zeros(n_cells, np.uint64)
        self._cells[cell_masks["cell"].to_numpy()] = (
            cell_masks["bits"].to_numpy().view(np.uint64)
        )

    def may_hold(self, grams: np.ndarray) -> np.ndarray:
        """Test each n-gram for membership. False positives are possible, but false negatives are not."""
        cells = self._cells[(grams >> 1) % len(self._cells)]
        return (cells >> (grams & 63) & cells >> (grams >> WORD_BITS & 63) & 1).astype(
            bool
        )


@dataclass(frozen=True)
class NgramWeights:
    """Word, context and bigram weights. The most frequent are ``resident`` in task memory; the ``rest`` are joined."""

    resident: KeyIndex
    resident_units: np.ndarray
    rest: DataFrame | None
    per_word: float

    @staticmethod
    def of(
        table: DataFrame, per_word: float, max_in_memory: int = MAX_IN_MEMORY_WEIGHTS
    ) -> NgramWeights:
        """Build from one row of ``weight`` and ``uses`` per ``gram``, plus a constant weight added for every word."""
        quantized = table.select(
            "gram",
            "uses",
            F.rint(F.col("weight") / _WEIGHT_UNIT).cast("long").alias("units"),
        )
        weights = materialize(quantized.filter(F.col("units") != 0), "gram-weights")
        most_frequent = (
            weights.orderBy(F.desc("uses"), F.desc("gram"))
            .limit(max_in_memory + 1)
            .toArrow()
        )
        in_memory = most_frequent[:max_in_memory]
        overflow = None
        if len(most_frequent) > max_in_memory:
            uses, gram = (most_frequent[name][-1].as_py() for name in ("uses", "gram"))
            overflow = weights.filter(
                (F.col("uses") < uses)
                | ((F.col("uses") == uses) & (F.col("gram") <= gram))
            )
        index = KeyIndex(in_memory["gram"].to_numpy().view(np.uint64))
        return NgramWeights(
            index, np.append(in_memory["units"].to_numpy(), 0), overflow, per_word
        )

    def with_sum(self, docs: DataFrame, text_col: str, out_col: str) -> DataFrame:
        """Add ``out_col``, a struct of each full text's word count (``n_words``) and total n-gram ``weight``."""
        index, units = self.resident, self.resident_units

        def sum_in_memory(texts: pa.Array) -> pa.Array:
            grams, text_ids, n_words = _extract_all_ngrams(texts)
            sums = np.bincount(
                text_ids, units.take(index.find(grams)), len(texts)
            ).astype(np.int64)
            return pa.StructArray.from_arrays([n_words, sums], ["n_words", "units"])

        def add_total_weight(df: DataFrame, extra_units: Column) -> DataFrame:
            partial_sum = make_chunked_udf(
                sum_in_memory, "struct<n_words: long, units: long>"
            )(text_or_empty(text_col))
            n_words = F.col(out_col)["n_words"]
            weight = (
                F.col(out_col)["units"] + extra_units
            ) * _WEIGHT_UNIT + n_words * self.per_word
            totals = F.struct(n_words.alias("n_words"), weight.alias("weight"))
            return df.withColumn(out_col, partial_sum).withColumn(out_col, totals)

        if self.rest is None:
            return add_total_weight(docs, F.lit(0))
        key_col = unique_column_name(docs, f"{out_col}_digest")
        sum_col = unique_column_name(docs, f"{out_col}_further")
        keyed = docs.withColumn(key_col, F.unhex(F.md5(text_or_empty(text_col))))
        texts = keyed.select(
            F.col(key_col).alias("digest"), text_or_empty(text_col).alias("text")
        )
        joined = sparse_lookup(
            keyed,
            _sum_weights_by_join(texts, self.rest, index).toDF(key_col, sum_col),
            [key_col],
        )
        return add_total_weight(joined, F.coalesce(sum_col, F.lit(0))).drop(
            key_col, sum_col
        )


def _extract_all_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all word, context and bigram keys, the text index of each key, and the word count of each text."""
    grams, n_words = extract_word_bigrams(texts)
    text_ids = owners(n_words)
    has_context = grams > WORD_MASK
    bigrams = grams[has_context]
    keys = np.concatenate(
        [grams & WORD_MASK, bigrams >> WORD_BITS << WORD_BITS, bigrams]
    )
    return keys, np.append(text_ids, np.tile(text_ids[has_context], 2)), n_words


def _sum_weights_by_join(
    texts: DataFrame, weights: DataFrame, in_memory_index: KeyIndex
) -> DataFrame:
    """Sum weight units per distinct text with a match. In-memory n-grams are skipped to avoid shuffling hot keys."""
    bloom_filter = NgramBloomFilter(weights)

    def count_candidates(docs: pa.RecordBatch) -> pa.RecordBatch:
        grams, text_ids, _ = _extract_all_ngrams(docs["text"])
        indices = np.flatnonzero(bloom_filter.may_hold(grams))
        indices = indices[
            in_memory_index.find(grams[indices]) == in_memory_index.missing
        ]
        indices = indices[np.lexsort((grams[indices], text_ids[indices]))]
        runs = run_offsets(text_ids[indices], grams[indices])
        first_indices = indices[runs[:-1]]
        digests = docs["digest"].take(text_ids[first_indices])
        return pa.record_batch(
            {
                "digest": digests,
                "gram": grams[first_indices].view(np.int64),
                "times": np.diff(runs),
            }
        )

    counts = map_chunks(
        texts, "text", count_candidates, "digest binary, gram long, times long"
    ).distinct()
    sums = (
        counts.join(weights, "gram")
        .groupBy("digest")
        .agg(F.sum(F.col("times") * F.col("units")).alias("units"))
    )
    return materialize(sums, "rare-gram-sums")
