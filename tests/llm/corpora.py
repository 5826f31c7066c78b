"""Small synthetic corpora and related test helpers."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names that the operators use for their own intermediate columns.
INTERMEDIATE_COLUMNS = [
    "document",
    "Finding",
    "_hash",
    "words",
    "line",
    "first",
    "row",
    "lot",
    "mask",
    "leader",
    "odd.name",
]


def generate_text(seed: int, num_words: int, per_line: int = 10) -> str:
    """Generate lines of random words. Texts with different seeds have almost no overlap."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(4, 9)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + per_line])
        for start in range(0, num_words, per_line)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty, blank, very long and non-Latin text, and duplicate IDs and rows."""
    return [
        (900, None, "en", "a"),
        (901, "", "en", "a"),
        (902, " \t\r\n\n\v\f ", None, None),
        (903, "12 34 ... !!", "en", "a"),
        (None, generate_text(904, 40), "en", "a"),
        (None, None, None, None),
        (905, generate_text(905, 40), "en", None),
        (905, generate_text(905, 40), "en", None),
        (905, generate_text(906, 40), None, "b"),
        (907, generate_text(907, 30_000), "en", "b"),
        (908, "a" * 200_000, "en", "b"),
        (
            -909,
            "ÉCOLE Straße İ ΟΔΟΣ é ́ 日本語 😀 x\x1cy \x00 \x01 <|endoftext|> it's",
            "de",
            "b",
        ),
    ]


def make_documents_table(rows: list[tuple]) -> pa.Table:
    """Build an Arrow table of documents from (doc_id, text[, lang[, source]]) tuples."""
    complete_rows = [
        (*row, *("en", "site")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in complete_rows],
        DOCUMENT_SCHEMA,
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Return the result of :func:`make_documents_table` as a DataFrame."""
    return spark.createDataFrame(make_documents_table(rows))


def read_sample_rows(sample_dir: str, table: str = "documents") -> list[tuple]:
    """Read a sample table as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()
    ]


def with_conflicting_columns(docs_df: DataFrame, *result_columns: str) -> DataFrame:
    """Add columns, all set to "mine", whose names collide with the intermediate columns and ``result_columns``."""
    return docs_df.select(
        "*",
        *(lit("mine").alias(name) for name in [*INTERMEDIATE_COLUMNS, *result_columns]),
    )


def assert_conflicting_columns_preserved(result_df: DataFrame) -> None:
    """Assert that column names are unique (ignoring case) and the caller's columns retain their values."""
    table = result_df.toArrow()
    assert len({name.lower() for name in table.column_names}) == table.num_columns
    assert {
        value for name in INTERMEDIATE_COLUMNS for value in table[name].to_pylist()
    } == {"mine"}


def with_task_failures(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, but fail each task's first attempt after it has emitted all of its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    return df.mapInArrow(fail_first_attempt, df.schema)
