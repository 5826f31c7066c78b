"""Lossless CSV I/O that distinguishes nulls from empty strings and preserves whitespace, quotes and line breaks."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

CORRUPT_RECORD_COLUMN = "damaged_line"
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}


def write_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write CSV files to a new folder, encoding nulls as empty fields and empty strings as ``""``."""
    options = {
        **CSV_OPTIONS,
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        "maxRecordsPerFile": rows_per_file,
    }
    df.write.options(**options).csv(path)


def read_csv_text(
    spark: SparkSession, path: str, columns: Sequence[str], multiline: bool = True
) -> DataFrame:
    """Read ``columns`` as strings. Records with the wrong number of fields are captured in ``damaged_line``.

    The line separator (LF or CRLF) is detected from the header. The read fails if the header does not match
    ``columns``. Files are not splittable in ``multiline`` mode, so large inputs should be spread over many files.
    """
    header = spark.read.text(path, lineSep="\n").first()
    line_sep = "\r\n" if header and header[0].endswith("\r") else "\n"
    schema = ", ".join(
        f"{column} string" for column in (*columns, CORRUPT_RECORD_COLUMN)
    )
    options = {
        **CSV_OPTIONS,
        "lineSep": line_sep,
        "multiLine": multiline,
        "enforceSchema": False,
        "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
        # Spark reads empty strings as null unless nullValue is a sentinel that never occurs in the data.
        "nullValue": uuid.uuid4().hex,
    }
    return spark.read.schema(schema).options(**options).csv(path)
