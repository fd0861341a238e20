"""Credential detection and redaction with three fixed regexes and randomness tests, in pure Spark SQL."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callmart.llm.batches import text_or_empty
from callmart.llm.expressions import let, find_match_spans, replace_spans
from callmart.llm.randomness import run_randomness_tests, filter_by_fdr

# Secret kinds, in tie-break order for spans with the same start.
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 12
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{14,}"
HEX_PATTERN = "[0-9a-f]{16,}"
MIN_RANDOM_CHARS = 20

REDACTED = "[SECRET]"


def find_secret_spans(text: Column | str, false_discovery_rate: float = 0.05) -> Column:
    """Find all secrets in a text, as structs of ``kind``, ``start`` and ``end`` (code points, end exclusive).

    - ``assign``: a password, secret, token or API key assigned 12 or more characters (the span includes its name);
    - ``access``: an access key id of 18 or more characters;
    - ``hex``: 16 or more lower-case hex digits;
    - ``random``: a token of 20 or more characters that the randomness tests classify as a key, at a per-text
      ``false_discovery_rate``. Its alphanumeric subtokens are also tested, because a key may have a prefix.

    Spans may overlap. They are sorted by start, then by kind in the order above. Null and empty texts return an
    empty array.
    """

    def is_long_assignment(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match["value"], ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_CHARS
        )

    def to_sortable_spans(kind: str, matches: Column) -> Column:
        order = F.lit(KINDS.index(kind)).alias("order")
        kind_col = F.lit(kind).alias("kind")
        return F.transform(
            matches,
            lambda match: F.struct(
                match["start"].alias("start"),
                order,
                match["end"].alias("end"),
                kind_col,
            ),
        )

    def scan(text_col: Column) -> Column:
        spans = F.concat(
            to_sortable_spans(
                "assign",
                F.filter(
                    find_match_spans(text_col, ASSIGNMENT_PATTERN), is_long_assignment
                ),
            ),
            to_sortable_spans("access", find_match_spans(text_col, ACCESS_KEY_PATTERN)),
            to_sortable_spans("hex", find_match_spans(text_col, HEX_PATTERN)),
            to_sortable_spans(
                "random",
                filter_by_fdr(_score_candidate_tokens(text_col), false_discovery_rate),
            ),
        )
        fields = ("kind", "start", "end")
        return F.transform(
            F.sort_array(spans),
            lambda span: F.struct(*(span[name].alias(name) for name in fields)),
        )

    return let(text_or_empty(text), scan)


def with_secret_spans(
    docs: DataFrame,
    text: str = "text",
    name: str = "secrets",
    false_discovery_rate: float = 0.05,
) -> DataFrame:
    """Add a column ``name`` with the result of :func:`find_secret_spans` for each text.

    Requires no shuffle. Preserves all rows, including duplicates, and all other columns. An existing ``name`` column
    is overwritten.
    """
    return docs.withColumn(name, find_secret_spans(text, false_discovery_rate))


def redact_secrets(
    docs: DataFrame,
    text: str = "text",
    replacement: str = REDACTED,
    false_discovery_rate: float = 0.05,
) -> DataFrame:
    """Replace each merged span of secrets with ``replacement``. Null texts and texts without secrets are unchanged."""
    spans_expr = find_secret_spans(text, false_discovery_rate)
    return docs.withColumn(
        text,
        let(spans_expr, lambda spans: replace_spans(F.col(text), spans, replacement)),
    )


def _score_candidate_tokens(text: Column) -> Column:
    def with_subtokens(token: Column) -> Column:
        def shift_span(part: Column) -> Column:
            offset = token["start"]
            return part.withField("start", offset + part["start"]).withField(
                "end", offset + part["end"]
            )

        parts = F.transform(
            find_match_spans(token["value"], f"[A-Za-z0-9]{{{MIN_RANDOM_CHARS},}}"),
            shift_span,
        )
        return F.array_prepend(
            F.filter(parts, lambda part: part["value"] != token["value"]), token
        )

    tokens = find_match_spans(text, f"[A-Za-z0-9+/_-]{{{MIN_RANDOM_CHARS},}}")
    candidates = F.flatten(F.transform(tokens, with_subtokens))
    return F.transform(
        candidates,
        lambda token: token.withField(
            "p_text", run_randomness_tests(token["value"])["p_text"]
        ),
    )
