"""Tests for ARC parsing and conversion to WARC. All archives and their corruption are synthetic."""

import base64
import gzip
import hashlib
import io
import zlib
from functools import partial

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from estate_analytics.llm.arc import parse_arc, read_arc
from estate_analytics.llm.archive_files import parse_file_records, write_records
from estate_analytics.llm.warc import (
    convert_arc_to_warc,
    format_record,
    parse_warc,
    read_warc,
    resolve_revisits,
)
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import generate_text, with_task_failures

HTTP_OK_HEADERS = b"HTTP/1.0 200 OK\r\nServer: old\r\n\r\n"
HEADER_LIKE_PAYLOAD = b"\nhttp://x.example/ 1.1.1.1 19990101000000 text/html 3\nabc\n\r\n\r\nWARC/1.1\r\n\0\xff"


def make_arc_record(
    version: int,
    url: str,
    content: bytes,
    date: str = "19990102030405",
    length: int | None = None,
) -> bytes:
    v2_fields = "200 - - 0 old.arc " if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} text/html {v2_fields}{length or len(content)}\n".encode()
        + content
        + b"\n"
    )


def opening(version: int) -> bytes:
    return make_arc_record(
        version, "filedesc://old.arc", b"%d 0 Crawler\nURL IP-address ...\n" % version
    )


def parse_records(*parts: bytes) -> list[dict]:
    return list(parse_arc(io.BytesIO(b"".join(parts)), "old.arc"))


@settings(deadline=None)
@given(
    st.sampled_from([1, 2]),
    st.lists(st.binary() | st.just(HEADER_LIKE_PAYLOAD), max_size=4),
)
def test_payloads_round_trip_through_arc_and_warc(version, payloads):
    arc_records = parse_records(
        opening(version),
        *(
            make_arc_record(version, "http://a.example/", HTTP_OK_HEADERS + payload)
            for payload in payloads
        ),
    )
    warc_records = list(
        parse_warc(io.BytesIO(b"".join(map(format_record, arc_records))), "new.warc")
    )
    assert [row["payload"] for row in warc_records[1:]] == payloads and not any(
        row["fault"] for row in warc_records
    )
    digests = [
        base64.b32encode(hashlib.sha1(payload).digest()).decode()
        for payload in payloads
    ]
    assert [row["payload_digest"] for row in warc_records[1:]] == digests
    assert len({row["record_id"] for row in warc_records}) == len(payloads) + 1


def test_parses_types_dates_and_urls_across_concatenated_versions():
    rows = parse_records(
        opening(2),
        make_arc_record(2, "http://a.example/two words", b"HTTP/1.0 200 OK\n\nbody"),
        opening(1),
        make_arc_record(1, "ftp://a.example/file", b"plain", date="199612312359"),
    )
    assert [
        (row["record_type"], row["url"], row["date"], row["payload"])
        for row in rows[1::2]
    ] == [
        ("response", "http://a.example/two%20words", "1999-01-02T03:04:05Z", b"body"),
        ("resource", "ftp://a.example/file", "1996-12-31T23:59:00Z", b"plain"),
    ]
    assert [row["record_type"] for row in rows[::2]] == ["warcinfo"] * 2


@pytest.mark.parametrize(
    "damage",
    [
        b"not a header\nnor this\n",
        make_arc_record(1, "u", b"x", date="19991399000000"),
        make_arc_record(1, "u", b"too\nlong", length=2),
    ],
)
def test_parsing_resumes_after_corrupt_record(damage):
    rows = parse_records(
        opening(1),
        damage,
        make_arc_record(1, "http://a.example/", HTTP_OK_HEADERS),
        make_arc_record(1, "cut", b"abc", length=10**15),
    )
    assert ["fault" in row for row in rows] == [False, True, False, True]


@pytest.mark.parametrize("length", [30, 130, 10**15])
def test_oversized_declared_length_does_not_skip_later_records(length):
    later_records = [
        make_arc_record(1, url, HTTP_OK_HEADERS + b"body")
        for url in ("second", "third")
    ]
    rows = parse_records(
        make_arc_record(1, "first", b"abc", length=length), *later_records
    )
    assert [(row["url"], "fault" in row) for row in rows] == [
        ("first", True),
        ("second", False),
        ("third", False),
    ]
    warc = b"".join(
        map(
            format_record,
            parse_records(make_arc_record(1, "first", b"abc"), *later_records),
        )
    )
    rows = parse_warc(
        io.BytesIO(
            warc.replace(b"Content-Length: 3\r", b"Content-Length: %d\r" % length)
        ),
        "new.warc",
    )
    assert [(row["url"], bool(row["fault"])) for row in rows] == [
        ("first", True),
        ("second", False),
        ("third", False),
    ]


def test_corrupt_byte_in_gzip_member_affects_only_that_record():
    payloads = {
        url: generate_text(seed, 40).encode()
        for seed, url in enumerate(["before", "hit", "after"])
    }
    uncompressed = [
        opening(2),
        *(
            make_arc_record(2, url, HTTP_OK_HEADERS + payload)
            for url, payload in payloads.items()
        ),
    ]
    members = [gzip.compress(part, mtime=0) for part in uncompressed]
    unchecked_offsets = range(4, 10)
    for offset in range(len(members[2])):
        corrupt_member = bytearray(members[2])
        corrupt_member[offset] ^= 0xFF
        content = pa.py_buffer(
            b"".join([*members[:2], corrupt_member, members[3], bytes(9)])
        )
        _, *rows = parse_file_records(content, "old.arc.gz", parse_arc)
        valid_payloads = {
            row["url"]: row["payload"] for row in rows if "fault" not in row
        }
        assert valid_payloads == {
            url: payload
            for url, payload in payloads.items()
            if url != "hit" or offset in unchecked_offsets
        }
        assert sum(row.get("fault") == "broken compression" for row in rows) == (
            offset not in unchecked_offsets
        )


def test_truncated_single_member_gzip_preserves_leading_records():
    compressed = gzip.compress(
        b"".join(
            make_arc_record(
                1, f"page{n}", HTTP_OK_HEADERS + generate_text(n, 200).encode()
            )
            for n in range(100)
        )
    )
    *rows, last = parse_file_records(
        pa.py_buffer(compressed[: len(compressed) // 2]), "old.arc.gz", parse_arc
    )
    assert [row["url"] for row in rows] == [
        f"page{n}" for n in range(len(rows))
    ] and len(rows) > 45
    assert last["fault"] == "broken compression"


def test_detects_modified_warc_block():
    [row] = parse_records(
        make_arc_record(1, "http://a.example/", HTTP_OK_HEADERS + b"body")
    )
    assert next(
        parse_warc(io.BytesIO(format_record(row).replace(b"body", b"b0dy")), "new.warc")
    )["fault"]


def test_conversion_deduplicates_payloads_and_reports_corruption(spark, tmp_path):
    arc_dir = tmp_path / "arc"
    warc_dir = tmp_path / "warc"
    large_payload = b"x" * (17 << 20)
    arc_dir.mkdir()
    (arc_dir / "one.arc").write_bytes(
        opening(1)
        + make_arc_record(
            1, "late", HTTP_OK_HEADERS + HEADER_LIKE_PAYLOAD, "20010101000000"
        )
        + make_arc_record(1, "tiny", HTTP_OK_HEADERS + b"t") * 2
    )
    members = [
        opening(2),
        make_arc_record(2, "early", HTTP_OK_HEADERS + HEADER_LIKE_PAYLOAD),
        make_arc_record(2, "large", HTTP_OK_HEADERS + large_payload),
        opening(2),
    ]
    (arc_dir / "two.arc.gz").write_bytes(b"".join(map(gzip.compress, members))[:-30])

    faults_df = convert_arc_to_warc(
        spark, str(arc_dir), str(warc_dir), min_revisit_bytes=2
    )
    assert collect_sorted_rows(faults_df.select("fault")) == [("broken compression",)]
    valid_warc_df = read_warc(spark, str(warc_dir)).filter("fault IS NULL")
    assert collect_sorted_rows(
        resolve_revisits(valid_warc_df.filter("url IS NOT NULL"), col("url")).drop(
            "payload_digest"
        )
    ) == [
        ("early", "response", len(HEADER_LIKE_PAYLOAD), None),
        ("large", "response", len(large_payload), None),
        ("late", "revisit", len(HEADER_LIKE_PAYLOAD), "early"),
        *[("tiny", "response", 1, None)] * 2,
    ]
    valid_arc_df = read_arc(spark, str(arc_dir)).filter("fault IS NULL")
    assert collect_sorted_rows(
        valid_warc_df.select("record_id", "date")
    ) == collect_sorted_rows(valid_arc_df.select("record_id", "date"))
    first_members = [
        zlib.decompressobj(31).decompress(file.read_bytes())
        for file in warc_dir.glob("*.warc.gz")
    ]
    assert first_members and all(
        member.count(b"WARC-Record-ID") == 1 for member in first_members
    )


def test_task_retry_does_not_duplicate_output_files(spark, tmp_path):
    (tmp_path / "one.arc").write_bytes(
        opening(1) + make_arc_record(1, "http://a.example/", HTTP_OK_HEADERS + b"body")
    )
    records_df = with_task_failures(read_arc(spark, str(tmp_path / "one.arc")))
    write_records(
        records_df, str(tmp_path / "warc"), ".warc.gz", partial(map, format_record)
    )
    assert collect_sorted_rows(
        read_warc(spark, str(tmp_path / "warc")).select("record_type")
    ) == [("response",), ("warcinfo",)]


def test_conversion_handles_empty_input_directory(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    assert (
        convert_arc_to_warc(
            spark, str(tmp_path / "arc"), str(tmp_path / "warc")
        ).count()
        == 0
    )
    assert read_warc(spark, str(tmp_path / "warc")).count() == 0
