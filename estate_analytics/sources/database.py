"""Expose the portfolio tables as a Spark catalog database so they can be queried by name in SQL."""

import hashlib
import re
import uuid
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from estate_analytics.model import OPTIONAL_RULES, STORED_TABLES, Table, to_ddl
from estate_analytics.sources.folders import Folder
from estate_analytics.sources.stored import REASON_COLUMN, SnapshotTable

RULES = "rules"
REJECTED = "rejected"


class Database:
    """Typed Parquet tables in one folder, registered in the session's catalog.

    This class only handles storage; validation rules are enforced by the load and maintenance jobs that call it.
    Each catalog entry points to the current version of its table, so replacing the data never modifies
    files that concurrent readers may be using.
    """

    def __init__(
        self,
        folder: Folder,
        tables: Iterable[str] = tuple(STORED_TABLES),
        name: str | None = None,
    ):
        self.spark = folder.spark
        self.folder = folder
        self.tables = {table: STORED_TABLES[table] for table in tables}
        self.name = (
            name or f"estate_{hashlib.sha256(folder.uri().encode()).hexdigest()[:16]}"
        )
        if not re.fullmatch(r"\w+", self.name, re.ASCII):
            raise ValueError(f"not a database name: {self.name!r}")
        self.versions = {
            table.name: SnapshotTable(folder / table.name, to_ddl(table.stored_types))
            for table in self.tables.values()
        }

    @classmethod
    def at(cls, folder: Folder, name: str | None = None) -> "Database":
        """Open the existing database in ``folder`` and register it in this session."""
        tables = [table for table in folder.names() if table in STORED_TABLES]
        if not tables:
            raise FileNotFoundError(f"there is no database in {folder.path}")
        return cls(folder, tables, name)._register()

    def create(self, rules: Collection[str] = OPTIONAL_RULES) -> "Database":
        """Create the database with empty tables and ``rules`` enabled, superseding any existing data."""
        for snapshot_table in self.versions.values():
            snapshot_table.clear()
        self._clear_quarantines()
        self.enforce(rules)
        return self._register()

    @contextmanager
    def rebuilding(self) -> Iterator["Database"]:
        """Yield an empty staging database and commit it, with all rules enabled, if the block succeeds.

        Readers see the previous data until the commit, and continue to see it if the block fails. Only the
        quarantine tables are cleared immediately, so after a failure they show how far that load progressed.
        """
        self._clear_quarantines()
        staged_db = _StagedDatabase(self.folder, self.tables, self.name)
        yield staged_db
        for name, subfolder in staged_db.subfolders.items():
            self.versions[name].finish(subfolder, uuid.uuid4().hex)
        self.enforce(OPTIONAL_RULES)
        self._register()

    def rules(self) -> set[str]:
        """Return the enabled optional rules, which are persisted with the tables in the latest marker's file name."""
        markers = (self.folder / RULES).names()
        return set(markers[-1].split(".")[1:] if markers else OPTIONAL_RULES)

    def enforce(self, rules: Collection[str]) -> None:
        """Enable exactly these optional rules for subsequent writes. Existing rows are not revalidated."""
        if set(rules) != self.rules():
            marker_folder = self.folder / RULES
            marker_folder.mark(
                ".".join([f"{len(marker_folder.names()):09d}", *sorted(rules)])
            )

    def declared(self, name: str) -> Table:
        """Return the table definition with the currently enabled rules."""
        return self.tables[name].under(self.rules())

    def quarantine(self, name: str) -> SnapshotTable:
        """Return the raw rows rejected since the last full load, with sensitive values protected and a reason."""
        table = self.tables[name]
        types = {
            column: table.raw_types.get(column, stored_type)
            for column, stored_type in table.stored_types.items()
        }
        return SnapshotTable(
            self.folder / REJECTED / name, to_ddl(types | {REASON_COLUMN: "string"})
        )

    def qualified(self, name: str) -> str:
        """Return the database-qualified name of a table or view."""
        return f"{self.name}.{name}"

    def read(self, name: str) -> DataFrame:
        """Read a table or view. Call again after a write to see the new data."""
        return self.spark.table(self.qualified(name))

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to the table, resolving columns by name."""
        self._in_order(name, df).write.insertInto(self.qualified(name))

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace the table's contents with ``df``, which may be derived from the table itself."""
        self.versions[name].replace(self._in_order(name, df))
        self._point_at_current_version(name)

    def compact(self, name: str) -> None:
        """Compact a table fragmented by appends, so that each file covers one range of its sort order."""
        table = self.tables[name]
        self.replace(
            name,
            self.read(name).repartitionByRange(
                *table.sorted_by or [key.name for key in table.key]
            ),
        )

    def clear(self, name: str) -> None:
        """Truncate the table."""
        self.versions[name].clear()
        self._point_at_current_version(name)

    def _register(self) -> "Database":
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION :path",
            {"path": self.folder.uri()},
        )
        for name, table in self.tables.items():
            if self.spark.catalog.tableExists(self.qualified(name)):
                self._point_at_current_version(name)
            else:
                definition = f"{self.qualified(name)} ({to_ddl(table.stored_types)}) USING parquet LOCATION :path"
                self.spark.sql(
                    f"CREATE TABLE {definition}",
                    {"path": self.versions[name].location().uri()},
                )
        return self

    def _clear_quarantines(self) -> None:
        for name in set((self.folder / REJECTED).names()) & set(self.tables):
            self.quarantine(name).clear()

    def _in_order(self, name: str, df: DataFrame) -> DataFrame:
        """Select the table's columns and apply its sort order, if any, within partitions to avoid a shuffle."""
        table = self.tables[name]
        projected = df.select(*table.stored_types)
        return (
            projected.sortWithinPartitions(*table.sorted_by)
            if table.sorted_by
            else projected
        )

    def _point_at_current_version(self, name: str) -> None:
        path = self.versions[name].location().uri()
        self.spark.sql(
            f"ALTER TABLE {self.qualified(name)} SET LOCATION :path", {"path": path}
        )


class _StagedDatabase(Database):
    """Staged versions of a database's tables, not yet committed or registered in the catalog."""

    def __init__(self, folder: Folder, tables: Iterable[str], name: str):
        super().__init__(folder, tables, name)
        self.subfolders = {
            table: snapshot_table.stage_empty()
            for table, snapshot_table in self.versions.items()
        }

    def rules(self) -> set[str]:
        return set(OPTIONAL_RULES)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.versions[name].schema).parquet(
            self._path(name)
        )

    def append(self, name: str, df: DataFrame) -> None:
        self._in_order(name, df).to(self.versions[name].schema).write.mode(
            "append"
        ).parquet(self._path(name))

    def _path(self, name: str) -> str:
        return (self.folder / name / self.subfolders[name]).path
