"""Tests for parsing synthetic WARC files and resolving revisit records, checked against a brute-force search."""

import gzip
import random
import re

import pytest
from pyspark.errors import PythonException

from callmart.llm.urls import canonical_url
from callmart.llm.warc_records import parse_records, read_warc
from callmart.llm.warc_revisits import resolve_revisits
from callmart.operators.frames import small_frame
from tests.llm.support import documents, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan, collect_rows

PROFILE = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"


def record(
    warc_type: str, record_id: str, url: str, seconds: int, block: bytes, *fields: str
) -> bytes:
    lines = [
        *(
            "WARC/1.1",
            f"WARC-Type: {warc_type}",
            f"WARC-Record-ID: {record_id}",
            f"WARC-Target-URI: {url}",
            *fields,
        ),
        *(
            f"WARC-Date: 2021-01-01T00:{seconds // 60:02}:{seconds % 60:02}Z",
            f"content-length: {len(block)}",
            "",
            "",
        ),
    ]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def response(
    record_id, path, seconds, headers="", payload=b"", fields=(), status=200
) -> bytes:
    block = f"HTTP/1.1 {status} X\r\n{headers}\r\n".encode() + payload
    return record(
        "response", record_id, f"http://example.com/{path}", seconds, block, *fields
    )


def revisit(record_id, path, seconds, headers=None, fields=(PROFILE,)) -> bytes:
    block = (
        b""
        if headers is None
        else f"HTTP/1.1 304 Not Modified\r\n{headers}\r\n".encode()
    )
    return record(
        "revisit",
        record_id,
        f"<HTTP://Example.com:80/{path}?utm_source=x#top>",
        seconds,
        block,
        *fields,
    )


def resolved(spark, records):
    records_df = small_frame(
        spark, [(raw_record,) for raw_record in records], "record binary"
    ).coalesce(3)
    return resolve_revisits(
        with_conflicting_columns(parse_records(with_conflicting_columns(records_df)))
    )


def test_resolve_revisits_assigns_outcomes_and_merges_headers(spark):
    old_headers = 'ETag: "1"\r\nContent-Length: 9\r\nVary: a\r\nvary: b\r\nX-Kept: one,\r\n  two\r\nX-Hop: old\r\n'
    new_headers = 'etag: W/"1"\r\nContent-Length: 0\r\nVARY: c\r\nConnection: close, X-Hop\r\nX-Hop: new\r\nAge: 5\r\n'
    payload = b"\x00\xff\r\n\r\n\n\n" * 300_000
    last_modified = "Last-Modified: Fri, 01 Jan 2021 00:00:00 GMT\r\n"
    records = [
        *[
            response("a", "a", 10, old_headers, payload),
            revisit("merged", "a", 30, new_headers),
        ]
        * 2,
        response("cut", "a", 20, old_headers, b"part", ["WARC-Truncated: length"]),
        response("short", "a", 21, old_headers, b"lost in transit")[:-9],
        response("failed", "a", 22, old_headers, b"sorry", status=503),
        revisit("same instant", "a", 10, new_headers),
        revisit("other page", "b", 30, new_headers),
        revisit("other tag", "a", 31, 'ETag: "2"\r\n'),
        revisit("other kind of validator", "a", 32, last_modified),
        revisit("no validator", "a", 33),
        revisit("other record", "a", 34, fields=[PROFILE, "WARC-Refers-To: z"]),
        revisit(
            "same digest", "a", 35, fields=["WARC-Profile: x/identical-payload-digest"]
        ),
        revisit("no date", "a", 9_999),
        record("revisit", "no url", "nowhere", 36, b"", PROFILE),
        record(
            "response",
            "c",
            "http://example.com/c",
            1,
            f"HTTP/1.0 200\n{last_modified[:-2]}\n\nbare\r\n\r\n".encode(),
        ),
        revisit("by date", "c", 2, last_modified),
        *(
            record(
                "request", "r", "http://example.com/a", 25, b"GET /a HTTP/1.1\r\n\r\n"
            ),
            None,
            b"",
            b"\xff junk",
        ),
    ]
    result_df = resolved(spark, records)
    rows = result_df.collect()
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(result_df)
    )
    assert_same_rows(
        [
            (
                row.record_id,
                row.outcome,
                row.original_id,
                row.payload and hash(bytes(row.payload)),
            )
            for row in rows
        ],
        [
            *[("merged", "resolved", "a", hash(payload))] * 2,
            ("same instant", "no_earlier_response", None, None),
            ("other page", "no_earlier_response", None, None),
            ("other tag", "validator_mismatch", "a", None),
            ("other kind of validator", "unvalidated", "a", None),
            ("no validator", "resolved", "a", hash(payload)),
            ("other record", "validator_mismatch", "a", None),
            ("same digest", "other_profile", "a", None),
            ("no date", "malformed", None, None),
            ("no url", "malformed", None, None),
            ("by date", "resolved", "c", hash(b"bare\r\n\r\n")),
        ],
    )
    assert all((row.headers is None) == (row.outcome != "resolved") for row in rows)
    retained_headers = [
        ("Content-Length", "9"),
        ("X-Kept", "one, two"),
        ("X-Hop", "old"),
    ]
    merged_headers = next(row.headers for row in rows if row.record_id == "merged")
    assert merged_headers == [
        *retained_headers,
        ("etag", 'W/"1"'),
        ("VARY", "c"),
        ("Age", "5"),
    ]


def test_finds_latest_prior_response_across_slices_of_skewed_url(spark, as_if_large):
    rng = random.Random(0)
    captures = [
        (rng.choice("aaaabcdefg"), rng.randrange(40), f"{n:04}") for n in range(3_000)
    ]
    responses, revisits = captures[:60], captures[60:]
    records = [
        response(record_id, path, seconds, payload=record_id.encode())
        for path, seconds, record_id in responses
    ]
    records += [
        revisit(record_id, path, seconds) for path, seconds, record_id in revisits
    ]

    def find_original_id(path: str, seconds: int) -> str | None:
        return max(
            (resp for resp in responses if resp[0] == path and resp[1] < seconds),
            default=[None],
        )[-1]

    result_df = resolved(spark, records).selectExpr(
        "record_id", "original_id", "string(payload)"
    )
    assert_same_rows(
        result_df,
        [
            (record_id, *[find_original_id(path, seconds)] * 2)
            for path, seconds, record_id in revisits
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert resolved(spark, []).collect() == []


def test_read_warc_reads_plain_and_gzip_files_and_rejects_truncated_files(
    spark, tmp_path
):
    payloads = [
        b"",
        b"WARC/1.1\r\n\r\nnot a record",
        random.Random(0).randbytes(50_000),
    ]
    records = [
        response(str(n), "a", n, payload=payload) for n, payload in enumerate(payloads)
    ]
    (tmp_path / "whole.warc").write_bytes(b"".join(records))
    (tmp_path / "whole.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "cut.warc").write_bytes(b"".join(records)[:-100])
    rows = parse_records(read_warc(spark, f"{tmp_path}/whole.*")).collect()
    assert sorted(bytes(row.payload) for row in rows) == sorted(payloads * 2)
    with pytest.raises(PythonException, match="cut.warc is not a whole WARC file"):
        read_warc(spark, f"{tmp_path}/cut.warc").collect()


def test_canonical_urls(spark):
    expected = {
        " HTTP://user@Example.COM.:80 ": "http://example.com/",
        "https://example.com:443/a/./b/../%7e%2f%zz/": "https://example.com/a/~%2F%zz/",
        "https://example.com?z=1&utm_medium=x&a=2&z=0#top": "https://example.com/?a=2&z=1&z=0",
        "https://example.com:80/../A/b/..?": "https://example.com:80/A/",
        "mailto:someone": None,
        "": None,
        None: None,
    }
    assert (
        dict(
            collect_rows(
                documents(spark, expected).select("text", canonical_url("text"))
            )
        )
        == expected
    )
