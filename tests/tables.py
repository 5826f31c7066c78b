"""Helpers for building small tables from tuples. All names, numbers and keys in the tests are synthetic."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from estate_analytics.model import PLANNING_TABLES, PRICE_TYPE, RAW_TABLES, to_ddl

# Test-only encryption keys; they protect no real data.
TEST_KEY = b"first-test-key!!"
OTHER_KEY = b"second-test-key!"
TODAY = date(2024, 1, 1)
NOON = datetime(2023, 6, 1, 12)

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    PRICE_TYPE: pa.decimal128(19, 4),
}

# The small portfolio's service prices, and its bills as (service ID, apartment number, month of 2023).
PRICES = {
    "S01": 50,
    "S02": 75,
    "S03": 100,
    "S04": 150,
    "S05": 200,
    "S06": 25,
    "S07": 300,
    "S08": 350,
    "S09": 45,
    "S10": 400,
}
CHARGES = [
    ("S01", "A101", 1),
    ("S01", "A104", 1),
    ("S01", "A105", 1),
    ("S01", "A104", 2),
    ("S01", "A105", 2),
    ("S02", "A101", 2),
    ("S03", "A101", 3),
    ("S04", "A104", 4),
    ("S05", "A105", 5),
    ("S06", "A106", 6),
    ("S07", "A107", 7),
    ("S08", "A108", 8),
    ("S09", "A109", 9),
    ("S10", "A201", 10),
]


def make_arrow_table(types: Mapping[str, str], rows: Sequence[tuple]) -> pa.Table:
    schema = pa.schema({column: ARROW_TYPES[dtype] for column, dtype in types.items()})
    return pa.Table.from_pylist(
        [dict(zip(types, row, strict=True)) for row in rows], schema
    )


def parse_column_types(schema: str) -> dict[str, str]:
    return dict(map(str.split, schema.split(", ")))


def make_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame. ``schema`` is a raw table name or a DDL string such as ``"a int, b date"``."""
    types = (
        RAW_TABLES[schema].raw_types
        if schema in RAW_TABLES
        else parse_column_types(schema)
    )
    return spark.createDataFrame(make_arrow_table(types, rows), to_ddl(types))


def write_rows(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Write rows to a single Parquet file using the schema of the raw table ``table_name``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(RAW_TABLES[table_name].raw_types, rows), path)


def write_tables(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all raw and planning tables to ``folder`` and return its path. Omitted tables are written empty."""
    for name in RAW_TABLES:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    for name, schema in PLANNING_TABLES.items():
        pq.write_table(
            make_arrow_table(parse_column_types(schema), tables.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def stored_bytes(folder: Path) -> bytes:
    """Return the contents of all files under ``folder``, plus decoded Parquet values, as searchable bytes."""
    parts = []
    for path in filter(Path.is_file, folder.rglob("*")):
        parts.append(path.read_bytes())
        if path.suffix == ".parquet":
            for column in pq.ParquetFile(path).read().columns:
                parts += [
                    value if isinstance(value, bytes) else str(value).encode()
                    for value in column.to_pylist()
                ]
    return b"\n".join(parts)


def make_small_portfolio() -> dict[str, list[tuple]]:
    """Build a valid portfolio dataset small enough to verify every report by hand."""
    resident_units = ("A101", "A102", "A103", "A104", "A104")
    return {
        "building": [(1, "1 Invented Row")],
        "apartment": [
            (unit, 1, 2) for unit in (*(f"A10{n}" for n in range(1, 10)), "A201")
        ],
        "contractor": [("Brushworks", date(2025, 1, 1))],
        "service": [
            (service_id, f"Work {n}", Decimal(PRICES[service_id]), "Brushworks")
            for n, service_id in enumerate(PRICES, 1)
        ],
        "monthly_bill": [
            (n, date(2023, month, 1), unit, service_id, 1, NOON)
            for n, (service_id, unit, month) in enumerate(CHARGES, 1)
        ],
        "person": [
            (n, f"900-00-000{n}", f"Resident {n}", f"200-555-010{n}", unit)
            for n, unit in enumerate(resident_units, 1)
        ],
        "community_event": [
            (f"E{n}", f"Evening {n}", "Hall", f"2023-05-0{n}", "18:00", n + 2)
            for n in (1, 2, 3)
        ],
        "event_attendee": [(1, "E1"), (2, "E1"), (1, "E2"), (4, "E2")],
        "guest_visit": [(1, 1, NOON, NOON), (2, 2, None, NOON)],
        "parking": [("P1", "TRUE", "A101", NOON)],
        "staff": [(1, "Porter", "Employee 1", 1)],
        "recreation_room": [("R1", "08:00", "09:30:15", 12, "YOGA", "Yoga", 1)],
    }
