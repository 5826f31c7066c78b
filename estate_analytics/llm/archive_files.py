"""Read and write archive files, uncompressed or with one gzip member per record, on any Spark file system."""

import gzip
import io
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from estate_analytics.llm.batches import chunk_by_size
from estate_analytics.llm.byte_streams import GZIP_MAGIC, GzipMemberReader
from estate_analytics.sources.folders import Folder

GZIP_LEVEL = 4
BATCH_BYTES = 4 << 20
RECORD_OVERHEAD_BYTES = 500


def read_records(
    spark: SparkSession,
    path: str,
    parse: Callable[[BinaryIO, str], Iterator[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Read records by calling ``parse`` on each file's stream and name. ``schema`` must include ``file`` and ``fault``.

    A task loads one raw file into memory (Spark limits this to 2 GB) and decompresses it incrementally. Each corrupt
    gzip region produces a row with ``fault`` set, and the valid members before and after it are kept.
    """

    def estimate_row_size(row: dict) -> int:
        return RECORD_OVERHEAD_BYTES + sum(
            len(value) for value in row.values() if isinstance(value, bytes)
        )

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for rows in chunk_by_size(
                    parse_file_records(content.as_buffer(), file_path, parse),
                    BATCH_BYTES,
                    estimate_row_size,
                ):
                    yield pa.RecordBatch.from_pylist(rows, schema)

    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return files_df.mapInArrow(parse_partition, from_arrow_schema(schema))


def parse_file_records(
    content: pa.Buffer, file_path: str, parse: Callable[[BinaryIO, str], Iterator[dict]]
) -> Iterator[dict]:
    """Yield one file's rows for :func:`read_records`. Gzip is detected by magic bytes rather than file extension."""
    raw_bytes = memoryview(content)
    if not GZIP_MAGIC.match(raw_bytes):
        yield from parse(io.BufferedReader(pa.BufferReader(content)), file_path)
        return
    gzip_reader = GzipMemberReader(raw_bytes)
    error_row = {"file": file_path, "fault": "broken compression"}
    try:
        yield from parse(io.BufferedReader(gzip_reader), file_path)
    except EOFError:
        yield error_row
    yield from [error_row] * gzip_reader.gaps


def write_records(
    df: DataFrame,
    path: str,
    suffix: str,
    serialize: Callable[[Iterator[dict]], Iterator[bytes]],
) -> None:
    """Write one file per partition under a new ``path``, with one gzip member per record from ``serialize``.

    Uses Spark's text writer so that task retries do not leave duplicate files. That writer appends a separator to each
    row, so each gzip member's final zero byte (the high byte of its length) is stripped and written as the separator.
    """

    def compress_record(record: bytes) -> bytes:
        compressed = gzip.compress(record, GZIP_LEVEL, mtime=0)
        return (
            compressed
            if compressed[-1] == 0
            else compressed + gzip.compress(b"", mtime=0)
        )[:-1]

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = serialize(
            row.as_py() for batch in batches for row in batch.to_struct_array()
        )
        for members in chunk_by_size(map(compress_record, records), BATCH_BYTES):
            yield pa.record_batch({"member": pa.array(members, pa.binary())})

    members_df = df.mapInArrow(serialize_partition, "member binary").selectExpr(
        "CAST(member AS STRING)"
    )
    members_df.write.text(path, compression="none", lineSep="\0")
    folder = Folder(df.sparkSession, path)
    for name in folder.names():
        file_system, source_path = (folder / name).hadoop()
        if name.endswith(".txt") and not file_system.rename(
            source_path, (folder / f"{name[:-4]}{suffix}").hadoop()[1]
        ):
            raise OSError(f"could not rename {source_path}")
