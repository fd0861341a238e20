"""Extract article text from web pages using a wrapper (page template) inferred from all pages of each host."""

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callmart.llm.batches import make_chunked_udf, map_chunks, text_or_empty
from callmart.llm.html_tokens import parse_page
from callmart.llm.main_text import extract_article_blocks
from callmart.llm.wrappers import Pattern
from callmart.operators.frames import materialize
from callmart.operators.joins import fits_broadcast, lookup


def host_of(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or an empty string if it has none."""
    return F.lower(
        F.regexp_extract(
            text_or_empty(url),
            r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)",
            1,
        )
    )


def infer_wrappers(pages: DataFrame, fan_in: int = 64) -> DataFrame:
    """Infer one ``wrapper`` per ``host`` from ``pages`` (``url``, ``html``) and materialize the result for reuse.

    Inspect a wrapper with ``print(Pattern.loads(wrapper))``. All pages are used, and duplicates count once. Page
    patterns, not page text, are shuffled and merged in a tree reduction, about ``fan_in`` at a time, so this scales to
    hosts of any size. The tree depends only on the pages, not on their order or partitioning.
    """
    host_pages = pages.select(
        host_of("url").alias("host"), text_or_empty("html").alias("html")
    )
    hosts = materialize(
        host_pages.groupBy("host").agg(F.count("*").alias("n_parts")), "hosts"
    )
    max_parts = hosts.agg(F.max("n_parts")).first()[0] or 1
    page_pattern = make_chunked_udf(_serialize_page_patterns, "string")("html").alias(
        "wrapper"
    )
    patterns = host_pages.select("host", F.xxhash64("html").alias("part"), page_pattern)
    # The shuffle join reads its input more than once, so materialize it to avoid reparsing pages.
    parts = lookup(
        patterns if fits_broadcast(hosts) else materialize(patterns, "expressions"),
        hosts,
        ["host"],
    )
    while max_parts > 1:
        n_parts = F.ceil(F.col("n_parts") / fan_in)
        max_parts = -(-max_parts // fan_in)
        groups = parts.groupBy(
            "host", n_parts.alias("n_parts"), F.pmod("part", n_parts).alias("part")
        )
        wrapper_sets = groups.agg(
            F.sort_array(F.collect_set("wrapper")).alias("wrapper")
        )
        parts = wrapper_sets.withColumn(
            "wrapper", make_chunked_udf(_merge_wrappers, "string", fan_in)("wrapper")
        )
    return materialize(parts.select("host", "wrapper"), "wrappers")


def extract_articles(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and article ``text`` for each row of ``pages``, with blank lines between blocks.

    Boilerplate (menus, headers, footers, sidebars, notices, ads, forms, scripts and comments) is detected from the
    markup or the wrapper and removed. Character references are decoded, and whitespace within a block is collapsed.
    Null or empty pages and pages without an article yield an empty string. Pages without a host count as one site, and
    pages whose host has no wrapper are processed individually. Duplicate rows are preserved; other columns are ignored.
    """

    def extract_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        serialized = batch["wrapper"].to_pylist()
        patterns = {
            wrapper: wrapper and Pattern.loads(wrapper) for wrapper in set(serialized)
        }
        texts = [
            "\n\n".join(extract_article_blocks(parse_page(html), patterns[wrapper]))
            for html, wrapper in zip(batch["html"].to_pylist(), serialized, strict=True)
        ]
        return batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )

    host_pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        host_of("url").alias("host"),
        text_or_empty("html").alias("html"),
    )
    return map_chunks(
        lookup(host_pages, wrappers, ["host"]),
        "html",
        extract_batch,
        "page_id long, url string, text string",
    )


def _serialize_page_patterns(pages: pa.Array) -> pa.Array:
    return pa.array(
        [Pattern.of(parse_page(html)).dumps() for html in pages.to_pylist()],
        pa.string(),
    )


def _merge_wrappers(groups: pa.Array) -> pa.Array:
    merged = (
        reduce(Pattern.absorb, map(Pattern.loads, group))
        for group in groups.to_pylist()
    )
    return pa.array([wrapper.dumps() for wrapper in merged], pa.string())
