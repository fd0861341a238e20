"""Helpers for array columns, built from native Spark SQL expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark does no subexpression elimination inside lambdas."""
    return F.get(F.transform(F.array(value), lambda bound: body(bound)), 0)


def total(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array under an associative operation.

    Appending to an array copies it, so a fold would take quadratic time. This uses a Hillis-Steele scan instead.
    """

    def scan_step(acc: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(
                i >= stride, combine(F.get(acc, i - stride), x)
            ).otherwise(x),
        )

    def scan(array: Column) -> Column:
        powers = F.sequence(
            F.lit(0), F.floor(F.log2(F.greatest(F.size(array), F.lit(1))))
        )
        # The null-typed branch makes the accumulator's elements nullable, since each pass may produce nulls.
        return F.aggregate(powers, F.coalesce(array, F.array(F.lit(None))), scan_step)

    return let(values, scan)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return leftmost non-overlapping regex matches as structs of ``start``, ``end`` (code points) and ``value``.

    The pattern must not match the empty string. ``text`` is evaluated twice, so pass a plain or ``let``-bound column.
    """

    def build_span(value: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        segment_lengths = F.zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        ends = prefix_scan(segment_lengths, lambda acc, x: acc + x)
        return F.when(
            F.size(matches) > 0, F.zip_with(matches, ends, build_span)
        ).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace ``start``/``end`` spans, merging any that overlap or touch. Spans must be sorted by ``start``.

    Text without spans is returned unchanged. Otherwise it is sliced as UTF-32, which allows constant-time indexing.
    """

    def rewrite(encoded: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Prepend a byte order mark so the decoder cannot mistake the first character for one.
            with_bom = F.concat(
                F.lit(b"\x00\x00\xfe\xff"),
                F.substring(encoded, 4 * start + 1, 4 * (end - start)),
            )
            return F.decode(with_bom, "UTF-32")

        def render_span(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            starts_new_range = (i == 0) | (span["start"] > prev_end)
            return F.when(
                starts_new_range,
                F.concat(slice_text(prev_end, span["start"]), F.lit(replacement)),
            )

        return F.concat(
            F.array_join(F.transform(spans, render_span), ""),
            slice_text(F.array_max(max_ends), F.length(text)),
        )

    max_ends = prefix_scan(spans["end"], F.greatest)
    rewritten = let(
        F.encode(text, "UTF-32"),
        lambda encoded: let(max_ends, lambda ends: rewrite(encoded, ends)),
    )
    return F.when(F.size(spans) > 0, rewritten).otherwise(text)
