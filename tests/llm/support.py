"""Synthetic text generators and edge-case data for the corpus operator tests."""

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callmart.operators.frames import small_frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "one",
    "  Two   words ",
    "<s> and </s> and <unk> are only text, like ▁ and <0x41>",
    "naïve Straße İstanbul 東京 🙂 \U0010ffff \x00 \ufeff\u00a0\u2028 end",
    "same line\nsame line\r\nsame line\n \n \nsame line",
]
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "n_tokens ids decoded quality secrets passages score label digest further count copies home visited node host "
    "wrapper coded passages_digest passages_further score_digest score_further _row _key_hash with.dot"
).split()

_SYLLABLES = "ba be bi do du fa ge ho ki la me ni no pa qui ra re si ta to un ve wi xo yu za".split()


def generate_words(n_words: int, seed: int) -> list[str]:
    """Generate random synthetic words. Different seeds produce non-overlapping word sequences."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def edited(
    items: Sequence, n_edits: int, seed: int, vocabulary: Sequence | None = None
) -> list:
    """Return a copy of ``items`` with ``n_edits`` random substitutions, deletions or insertions."""
    rng, result = random.Random(seed), list(items)
    for token in rng.choices(
        vocabulary or generate_words(50, -seed - 1_000_000), k=n_edits
    ):
        index = rng.randrange(len(result))
        result[index : index + 1] = rng.choice([[token], [], [token, result[index]]])
    return result


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, with sequential IDs from 0 unless ``ids`` is given."""
    rows = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    return small_frame(spark, rows, "doc_id long, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column with the literal value ``mine`` for each name in :data:`CONFLICTING_COLUMN_NAMES`."""
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def read_column_by_key(folder: str, table: str, key_col: str, value_col: str) -> dict:
    """Read a Parquet table into a dict mapping ``key_col`` to ``value_col``."""
    columns = pq.read_table(f"{folder}/{table}.parquet").to_pydict()
    return dict(zip(columns[key_col], columns[value_col], strict=True))
