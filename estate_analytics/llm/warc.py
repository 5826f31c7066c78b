"""Convert legacy ARC archives to WARC 1.1 with payload deduplication, and read WARC files."""

import re
from collections.abc import Iterator
from functools import partial
from itertools import takewhile
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from estate_analytics.llm.arc import RECORD_SCHEMA, digest, read_arc, split_http
from estate_analytics.llm.archive_files import read_records, write_records
from estate_analytics.llm.byte_streams import PushbackStream
from estate_analytics.operators.joins import lookup_join
from estate_analytics.sources.workspace import materialize

HTTP_RESPONSE = "application/http; msgtype=response"
# WARC header fields that map directly to columns, without conversion.
PLAIN_FIELDS = {
    "WARC-Type": "record_type",
    "WARC-Date": "date",
    "WARC-Target-URI": "url",
    "WARC-IP-Address": "ip",
}


def convert_arc_to_warc(
    spark: SparkSession,
    arc_path: str,
    warc_path: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write all valid ARC records as WARC records to a new ``warc_path``, and return the corrupt records.

    Among HTTP responses with identical payloads of at least ``min_revisit_bytes``, the one with the lowest
    ``precedence`` (an expression over :func:`read_arc` columns, defaulting to the date) remains a ``response``, with
    ties broken by record id. The rest become ``revisit`` records that reference it and keep their own HTTP headers.

    The archives are read twice so that originals can be selected by a partial aggregate over digests alone. Payloads
    are shuffled only if there are too many duplicate digests to broadcast. An empty directory yields no records.
    """
    records_df = read_arc(spark, arc_path)
    can_deduplicate = (col("record_type") == "response") & (
        F.length("payload") >= min_revisit_bytes
    )
    keyed_df = records_df.withColumn(
        "content",
        when(can_deduplicate, col("payload_digest")).otherwise(col("record_id")),
    )
    sort_key = (col("date") if precedence is None else precedence).alias("precedence")
    capture = struct(sort_key, "record_id", "url", "date").alias("capture")
    index_df = materialize(keyed_df.select("content", capture, "file", "fault"))
    grouped_df = index_df.groupBy("content").agg(
        F.min("capture").alias("original"), count("content").alias("captures")
    )
    originals_df = materialize(grouped_df.filter("captures > 1").drop("captures"))
    converted_df = lookup_join(
        keyed_df.filter("fault IS NULL"), originals_df, "content", "left"
    ).drop("content", "file", "fault")
    write_records(converted_df, warc_path, ".warc.gz", partial(map, format_record))
    return index_df.filter("fault IS NOT NULL").select("file", "capture.url", "fault")


def format_record(record: dict) -> bytes:
    """Serialize a :func:`read_arc` row as a WARC record, writing a revisit if its ``original`` is another record."""
    fields = {name: record[column] for name, column in PLAIN_FIELDS.items()}
    block = record["http_headers"] + record["payload"]
    original = record.get("original")
    if record["record_type"] == "warcinfo":
        del fields["WARC-Target-URI"], fields["WARC-IP-Address"]
    else:
        fields["WARC-Payload-Digest"] = f"sha1:{record['payload_digest']}"
    if original and original["record_id"] != record["record_id"]:
        block = record["http_headers"]
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": f"<{original['record_id']}>",
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
        }
    fields |= {
        "WARC-Record-ID": f"<{record['record_id']}>",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": (
            HTTP_RESPONSE if record["http_headers"] else record["content_type"]
        ),
        "Content-Length": len(block),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files under ``path`` into one row per record, with the same schema as :func:`read_arc`.

    A revisit has an empty ``payload``, the full payload's digest, and the original's id in ``refers_to``. ``fault``
    is set for records that are truncated or fail the SHA-1 block digest check.
    """
    return read_records(spark, path, parse_warc, RECORD_SCHEMA)


def resolve_revisits(records_df: DataFrame, label: Column) -> DataFrame:
    """Build an index of :func:`read_warc` rows, resolving each revisit to its original's payload size.

    Returns each record's ``label`` (any expression over the record), ``record_type``, ``payload_digest`` and
    ``payload_bytes``, plus ``original_label`` for revisits. The last two are null if the original is missing.
    """
    derived_cols = [
        label.alias("label"),
        F.length("payload").cast("long").alias("stored_bytes"),
    ]
    index_df = materialize(
        records_df.select(
            "record_id", "refers_to", "record_type", "payload_digest", *derived_cols
        )
    )
    originals_df = index_df.selectExpr(
        "record_id AS refers_to",
        "label AS original_label",
        "stored_bytes AS payload_bytes",
    )
    revisits_df = lookup_join(
        index_df.filter("record_type <=> 'revisit'"), originals_df, "refers_to", "left"
    )
    non_revisits_df = index_df.filter("NOT record_type <=> 'revisit'").withColumn(
        "payload_bytes", col("stored_bytes")
    )
    resolved_df = revisits_df.unionByName(non_revisits_df, allowMissingColumns=True)
    return resolved_df.select(
        "label", "record_type", "payload_digest", "payload_bytes", "original_label"
    )


def parse_warc(stream: BinaryIO, file: str) -> Iterator[dict]:
    """Yield the records in a WARC file, skipping data between records and resynchronizing after an incorrect length."""
    source = PushbackStream(stream)
    while line := source.readline():
        if not line.startswith(b"WARC/1."):
            continue
        header = takewhile(bytes.strip, iter(source.readline, b""))
        lines = (line.decode(errors="replace").partition(":") for line in header)
        fields = {
            name.lower(): value.strip().removeprefix("<").removesuffix(">")
            for name, _, value in lines
        }
        if not re.fullmatch("[0-9]{1,18}", length := fields.get("content-length", "")):
            yield {"file": file, "fault": "unreadable header"}
            continue
        block = source.read(int(length))
        separator = source.readline()
        if len(block) < int(length) or separator.strip():
            source.unread(block + separator)
        algorithm, _, expected_digest = fields.get("warc-block-digest", "").partition(
            ":"
        )
        is_valid = len(block) == int(length) and (
            algorithm != "sha1" or expected_digest == digest(block)
        )
        is_http = fields.get("content-type", "").startswith("application/http")
        http_headers, payload = split_http(block) if is_http else (b"", block)
        yield {
            column: fields.get(name.lower()) for name, column in PLAIN_FIELDS.items()
        } | {
            "file": file,
            "record_id": fields.get("warc-record-id"),
            "content_type": fields.get("content-type"),
            "http_headers": http_headers,
            "payload": payload,
            "payload_digest": fields.get("warc-payload-digest", "").removeprefix(
                "sha1:"
            )
            or None,
            "refers_to": fields.get("warc-refers-to"),
            "fault": None if is_valid else "content differs from its length or digest",
        }
