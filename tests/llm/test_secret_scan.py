"""Tests for secret pattern spans against Python regexes, and randomness checks against formulas and known tokens.

All credentials in this file are fake test data.
"""

import base64
import hashlib
import math
import random
import re
import uuid
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from callmart.llm import queries
from callmart.llm.randomness import ENCODINGS, run_randomness_tests, filter_by_fdr
from callmart.llm.secret_scan import redact_secrets, with_secret_spans
from callmart.operators.frames import small_frame
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_column_by_key,
    documents,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]
FRAGMENTS = [
    *(
        "token",
        "API_KEY",
        "Passwd",
        "ſecret",
        "apikey'",
        "=",
        " : ",
        '"',
        " ",
        "\n",
        "🙂",
        "é",
    ),
    *("AKIA", "EXAMPLE7", "MADEUP", "deadbeef", "0123456", "not.a-real_one"),
]
WORDS = "abstract buffer channel default element factory handler input listener manager number option request".split()


def find_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    matches = [
        (match.start(), pattern_index, kind, match.end())
        for pattern_index, (kind, pattern, group, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def compute_random_detection_rate(spark, tokens: list[str]) -> float:
    scanned_df = with_secret_spans(
        documents(spark, [f"see {token}, please" for token in tokens])
    )
    return scanned_df.agg(
        F.avg(F.array_contains("secrets.kind", "random").cast("int"))
    ).first()[0]


def test_pattern_spans_and_redaction_match_reference(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 120))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        'token=secret= "abcdefghijklmnop"',
        "\ufeff" + "f" * 16 + "\ufeff",
    ]
    texts += ["🙂 0123456789abcdef" * 5_000] * 2
    docs_df = with_conflicting_columns(documents(spark, texts, [None] * len(texts)))
    redacted_df = redact_secrets(with_secret_spans(docs_df), replacement="§")
    assert redacted_df.columns == docs_df.columns and not re.search(
        "Python|Arrow|Exchange", get_physical_plan(redacted_df)
    )
    for text, row in zip(texts, redacted_df.collect(), strict=True):
        assert [
            span for span in row.secrets if span.kind != "random"
        ] == find_pattern_spans(text or "")
        redacted_offsets = {
            offset for span in row.secrets for offset in range(span.start, span.end)
        }
        masked_text = "".join(
            "§" if offset in redacted_offsets else char
            for offset, char in enumerate(text or "")
        )
        assert row.text == (text and re.sub("§+", "§", masked_text))
    assert redact_secrets(documents(spark, [])).collect() == []


def test_randomness_statistics_match_formulas(spark):
    tokens = {
        "hex": "3fa9c07be1d24488e5b6",
        "base32": "MZXW6YTBOI2DGNBVGY3T",
        "base64url": "q_7ZxK-0mPwRt3vLsY9c",
    }
    results = (
        documents(spark, tokens.values())
        .select(run_randomness_tests(F.col("text")))
        .collect()
    )
    for (encoding, token), (stats,) in zip(tokens.items(), results, strict=True):
        alphabet_size, n = len(ENCODINGS[encoding]), len(token)
        codes = (
            np.array([ENCODINGS[encoding].index(symbol) for symbol in token])
            - (alphabet_size - 1) / 2
        )
        chi_squared = sum(
            (Counter(token)[symbol] - n / alphabet_size) ** 2 / (n / alphabet_size)
            for symbol in ENCODINGS[encoding]
        )
        variance = 2 / (9 * (alphabet_size - 1))
        assert stats.encoding == encoding
        assert stats.uniformity == pytest.approx(
            (np.cbrt(chi_squared / (alphabet_size - 1)) - 1 + variance) / variance**0.5
        )
        assert stats.runs == pytest.approx(
            (np.sum(np.diff(codes > 0)) - (n - 1) / 2) / math.sqrt((n - 1) / 4)
        )
        assert stats.serial == pytest.approx(
            codes[1:] @ codes[:-1] / np.var(np.arange(alphabet_size)) / math.sqrt(n - 1)
        )


def test_detects_random_keys_with_low_false_positive_rate(spark):
    rng = random.Random(1)
    keys = [
        "".join(rng.choices(alphabet, k=n))
        for alphabet in ENCODINGS.values()
        for n in (24, 32, 40, 64) * 8
    ]
    keys += [
        "made-up_" + "".join(rng.choices(ENCODINGS["upper_hex"], k=32))
        for _ in range(30)
    ]
    assert compute_random_detection_rate(spark, keys) > 0.95

    phrases = [rng.sample(WORDS, rng.randint(4, 6)) for _ in range(60)]
    non_secrets = [
        separator.join(words) for words in phrases for separator in ("", "_", "/")
    ]
    non_secrets += ["".join(map(str.title, words)) for words in phrases] + [
        "ab" * 20,
        "-" * 40,
        ENCODINGS["base62"],
    ]
    non_secrets += [str(uuid.UUID(int=rng.getrandbits(128))) for _ in range(30)]
    non_secrets += [base64.b64encode(" ".join(WORDS * 9).encode()).decode()]
    assert compute_random_detection_rate(spark, non_secrets) < 0.02


def test_fdr_filter_uses_length_weighted_step_up_procedure(spark):
    candidate_groups = [
        [(0, 20, 0.04), (30, 50, 0.045)],
        [(0, 20, 0.04), (30, 50, 0.9)],
        [(0, 20, 0.03), (30, 430, 0.9)],
        [(0, 20, 0.9), (30, 430, 0.03)],
        [],
    ]
    candidates_df = small_frame(
        spark,
        [(group,) for group in candidate_groups],
        "c array<struct<start:int, end:int, p_text:double>>",
    )
    discoveries = candidates_df.select(
        filter_by_fdr(F.col("c"), 0.05)["start"]
    ).collect()
    assert [starts for (starts,) in discoveries] == [[0, 30], [], [], [30], []]


def test_secret_findings_query_counts_and_hashes_pattern_spans(spark, sample_folder):
    texts = read_column_by_key(sample_folder, "documents", "doc_id", "text")
    rows = queries.secret_findings(spark, sample_folder).collect()
    assert len(rows) == len(texts) and any(row.n_random for row in rows)
    for row in rows:
        spans = find_pattern_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        kind_counts = Counter(kind for kind, _, _ in spans)
        assert (row.n_assign, row.n_access, row.n_hex) == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ] == serialized_spans
