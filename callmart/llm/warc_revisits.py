"""Resolve WARC "not modified" revisit records to their original responses using only Spark SQL."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callmart.llm.expressions import let
from callmart.llm.urls import canonical_url
from callmart.llm.warc_records import header_value
from callmart.operators.frames import materialize
from callmart.operators.joins import lookup, split_by_bloom_filter
from callmart.operators.ordering import RANGE_BUCKET, with_range_bucket

# Headers that a 304 response must not update (RFC 9111, sections 3.1 and 3.2): hop-by-hop headers and those that
# describe the framing of the stored payload.
CONNECTION_HEADERS = (
    "connection keep-alive proxy-authenticate proxy-authentication-info proxy-authorization proxy-connection te "
    "trailer upgrade"
).split()
FRAMING_HEADERS = "content-encoding content-length content-md5 content-range transfer-encoding".split()

_CAPTURE_ORDER = ["captured_at", "fingerprint"]


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per revisit in the parsed WARC records, joined to its original response.

    The original is the latest complete 200 response with the same canonical URL and an earlier date. Ties are broken
    by the highest record ID. ``outcome`` is the first of these that applies:

    - ``other_profile``: the profile is not "server not modified", or the revisit has a status other than 304;
    - ``malformed``: the URL or date is missing or cannot be parsed;
    - ``no_earlier_response``;
    - ``validator_mismatch``: the strongest validator present in both records differs. The order of precedence is
      payload digest, ETag (weak comparison), ``Last-Modified``, then the record ID that the revisit refers to;
    - ``unvalidated``: the revisit has validators, but the original has none of the same type;
    - ``resolved``: the only outcome that populates ``payload`` and ``headers`` (the original's, updated with the
      revisit's).

    Duplicate revisits are preserved and responses are deduplicated. Other records and columns are ignored. Only
    headers are sorted, and the required payloads are shuffled once, regardless of the number of captures per URL.
    """
    is_revisit = F.col("warc_type") == "revisit"
    is_complete_response = (
        (F.col("warc_type") == "response")
        & (F.col("status") == 200)
        & F.col("is_whole")
    )
    capture_key = (
        F.col("warc_date").alias("captured_at"),
        F.xxhash64("record_id", "target_uri", "http_head", "payload").alias(
            "fingerprint"
        ),
    )
    is_not_modified = F.col("profile").contains("/server-not-modified") & (
        F.coalesce("status", F.lit(304)) == 304
    )
    revisit = F.struct(
        "target_uri",
        "http_head",
        is_not_modified.alias("is_not_modified"),
        _cache_validators("refers_to"),
    )
    response = F.struct(*capture_key, "record_id", _cache_validators("record_id"))
    events = records.select(
        canonical_url("target_uri").alias("url"),
        "warc_date",
        "record_id",
        F.when(is_revisit, revisit).alias("revisit"),
        F.when(is_complete_response & F.col("warc_date").isNotNull(), response).alias(
            "response"
        ),
    )
    # Parsing is expensive, so materialize first to avoid recomputing it for filters and range-partition sampling.
    captures = materialize(events, "captures").filter(
        F.col("revisit").isNotNull() | F.col("response").isNotNull()
    )

    matched = _with_latest_earlier_response(captures).withColumn(
        "outcome", _resolution_status()
    )
    is_resolved = F.col("outcome") == "resolved"
    revisits = materialize(
        matched.select(
            "record_id",
            "revisit.target_uri",
            F.col("url").alias("canonical_url"),
            "warc_date",
            "outcome",
            F.col("original.record_id").alias("original_id"),
            F.col("original.captured_at").alias("original_date"),
            F.col("revisit.http_head").alias("update"),
            *(
                F.when(is_resolved, F.col("original")[name]).alias(name)
                for name in _CAPTURE_ORDER
            ),
        ),
        "revisits",
    )

    payloads = records.select(*capture_key, "http_head", "payload")
    candidates, _ = split_by_bloom_filter(
        payloads, revisits.filter(is_resolved), _CAPTURE_ORDER
    )
    originals = candidates.repartition(*_CAPTURE_ORDER).dropDuplicates(_CAPTURE_ORDER)
    enriched = lookup(
        revisits.filter(is_resolved), originals, _CAPTURE_ORDER
    ).unionByName(revisits.filter(~is_resolved), allowMissingColumns=True)
    headers = merge_headers(F.col("http_head"), F.col("update"))
    return enriched.select(
        *revisits.drop("update", *_CAPTURE_ORDER).columns,
        headers.alias("headers"),
        "payload",
    )


def merge_headers(stored_headers: Column, update_headers: Column) -> Column:
    """Apply a 304 response's permitted updates to the stored headers, returning ``name``/``value`` structs."""

    def parse_headers(header_block: Column) -> Column:
        pattern = F.lit(r"\n([^:\s]+):[ \t]*((?:[^\r\n]*[^\s])?)")
        names, values = (
            F.regexp_extract_all(header_block, pattern, group) for group in (1, 2)
        )
        return F.arrays_zip(names.alias("name"), values.alias("value"))

    def drop_headers(headers: Column, names: Column) -> Column:
        return let(
            names,
            lambda bound_names: F.filter(
                headers,
                lambda header: ~F.array_contains(bound_names, F.lower(header["name"])),
            ),
        )

    def apply_updates(updates: Column) -> Column:
        return F.concat(
            drop_headers(
                parse_headers(stored_headers),
                F.transform(updates, lambda header: F.lower(header["name"])),
            ),
            updates,
        )

    update_block = F.coalesce(update_headers, F.lit(""))
    connection_options = F.array_join(
        F.regexp_extract_all(
            F.lower(update_block), F.lit(r"\nconnection:([^\r\n]*)"), 1
        ),
        ",",
    )
    excluded_names = F.concat(
        F.lit(CONNECTION_HEADERS + FRAMING_HEADERS),
        F.split(connection_options, r"[\s,]+"),
    )
    return let(drop_headers(parse_headers(update_block), excluded_names), apply_updates)


def _cache_validators(id_col: str) -> Column:
    """Return an array of the validators that identify a page version, from strongest to weakest."""
    header_block = F.col("http_head")
    etag = F.regexp_replace(header_value(header_block, "ETag"), "^W/", "")
    last_modified = header_value(header_block, "Last-Modified")
    return F.array(F.upper("payload_digest"), etag, last_modified, id_col).alias(
        "validators"
    )


def _resolution_status() -> Column:
    revisit_validators = F.col("revisit.validators")
    validator_matches = F.get(
        F.array_compact(
            F.zip_with(
                revisit_validators,
                "original.validators",
                lambda left, right: left == right,
            )
        ),
        0,
    )
    return (
        F.when(~F.coalesce("revisit.is_not_modified", F.lit(False)), "other_profile")
        .when(F.col("url").isNull() | F.col("warc_date").isNull(), "malformed")
        .when(F.col("original").isNull(), "no_earlier_response")
        .when(~validator_matches, "validator_mismatch")
        .when(
            validator_matches.isNull()
            & (F.size(F.array_compact(revisit_validators)) > 0),
            "unvalidated",
        )
        .otherwise("resolved")
    )


def _with_latest_earlier_response(captures: DataFrame) -> DataFrame:
    """As-of join revisits to responses using sorted range buckets, carrying each bucket's last response forward."""
    # Revisits sort before responses with the same timestamp, since the original must be strictly earlier.
    sort_cols = ["url", "warc_date", "is_response", "record_id", "response.fingerprint"]
    tagged = captures.withColumns(
        {"is_response": F.col("response").isNotNull(), "origin": F.spark_partition_id()}
    )
    bucketed = with_range_bucket(tagged, [*sort_cols, "origin"])
    keyed_response = F.when(F.col("is_response"), F.struct(*sort_cols, "response"))

    preceding_buckets = Window.orderBy(RANGE_BUCKET).rowsBetween(
        Window.unboundedPreceding, -1
    )
    last_by_bucket = bucketed.groupBy(RANGE_BUCKET).agg(
        F.max(keyed_response).alias("last")
    )
    carried_forward = last_by_bucket.select(
        RANGE_BUCKET, F.max("last").over(preceding_buckets).alias("inherited")
    )
    preceding_rows = (
        Window.partitionBy(RANGE_BUCKET)
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    revisits = bucketed.withColumn(
        "seen", F.last(keyed_response, True).over(preceding_rows)
    ).filter(~F.col("is_response"))
    latest = F.coalesce("seen", "inherited")
    return revisits.join(carried_forward, RANGE_BUCKET).withColumn(
        "original", F.when(latest.url == F.col("url"), latest.response)
    )
