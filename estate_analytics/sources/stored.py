"""Parquet tables with atomic, idempotent writes that can be safely interrupted and retried.

Each write is staged in a new subfolder and committed by creating an empty marker file that names the subfolder. The
marker also records the caller's label for the write, which is used to detect and skip replayed batches.
Files are never overwritten, and data from earlier runs is never deleted. Each table assumes one writer at a time.
"""

import logging
import re
import uuid
from collections.abc import Callable, Collection, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, isnull, lit, when
from pyspark.sql.types import StructType

from estate_analytics.sources.folders import Folder, ManagedFolder
from estate_analytics.sources.workspace import materialize

log = logging.getLogger(__name__)

COMMIT_MARKER_DIR = "_finished"
WRITE_PREFIX = "write="
REASON_COLUMN = "reason"


class Commit(NamedTuple):
    """A committed write. Its marker file name consists of these fields joined by dots."""

    number: str
    subfolder: str
    label: str


class StoredTable:
    """Base class for stored tables, providing labeled writes with atomic commits."""

    def __init__(
        self, folder: Folder, schema: StructType | str, partition_by: Sequence[str] = ()
    ):
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = list(partition_by)
        self._made: list[ManagedFolder] = []

    def writes(self) -> list[Commit]:
        """Return the commits, oldest first."""
        return [
            Commit(*name.split("."))
            for name in (self.folder / COMMIT_MARKER_DIR).names()
        ]

    def labels(self) -> list[str]:
        """Return the commit labels, oldest first."""
        return [commit.label for commit in self.writes()]

    def stage(self, df: DataFrame) -> str:
        """Write ``df`` to a new, uncommitted subfolder and return its name."""
        subfolder = self._new_subfolder()
        df.to(self.schema).write.partitionBy(*self.partition_by).parquet(
            (self.folder / subfolder).path
        )
        return subfolder

    def finish(self, subfolder: str, label: str) -> None:
        """Commit a staged write, making it visible to readers."""
        number = self._next_number()
        self._markers(number).mark(".".join(Commit(f"{number:09d}", subfolder, label)))
        log.info("finished write %r to %s", label, self.folder.path)

    def obsolete_folders(self) -> list[str]:
        """Return paths of superseded and abandoned writes. Retention jobs may delete them while no writer is active."""
        unused = set(self.folder.names()) - self._in_use()
        return [
            (self.folder / name).path
            for name in sorted(unused)
            if name.startswith(WRITE_PREFIX)
        ]

    def remove_own_obsolete(self) -> None:
        """Delete the obsolete folders created by this instance. DataFrames that still read from them will fail."""
        in_use = self._in_use()
        for folder in self._made:
            if folder.name not in in_use:
                folder.remove()

    def _in_use(self) -> set[str]:
        return {commit.subfolder for commit in self.writes()}

    def _markers(self, number: int) -> Folder:
        """Return the folder containing the marker for the given commit number."""
        return self.folder / COMMIT_MARKER_DIR

    def _next_number(self) -> int:
        return len(self.writes())

    def _new_subfolder(self) -> str:
        """Return a new subfolder name. The random suffix isolates a retry from files left by a failed attempt."""
        subfolder = ManagedFolder(
            self.folder, f"{WRITE_PREFIX}{self._next_number():09d}_"
        )
        self._made.append(subfolder)
        return subfolder.name

    def _write(self, df: DataFrame, label: str | None) -> bool:
        if label is not None and not re.fullmatch(r"[\w-]+", label):
            raise ValueError(
                f"a label holds only letters, digits, '_' and '-': {label!r}"
            )
        if label is not None and label in self.labels():
            log.info(
                "skipping write %r to %s: it is already finished",
                label,
                self.folder.path,
            )
            return False
        self.finish(self.stage(df), label or uuid.uuid4().hex)
        return True

    def _scan(self, subfolders: Collection[str]) -> DataFrame:
        spark = self.folder.spark
        if not subfolders:
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return spark.range(0).select(*null_columns).limit(0)
        reader = spark.read.schema(self.schema).option("basePath", self.folder.path)
        return reader.parquet(
            *((self.folder / name).path for name in subfolders)
        ).select(*self.schema.names)


class SnapshotTable(StoredTable):
    """A table where each commit is a full snapshot. Readers see the previous snapshot until a write commits."""

    def read(self) -> DataFrame:
        """Read the current snapshot. The returned DataFrame is unaffected by later writes."""
        return self._scan(self._in_use())

    def replace(self, df: DataFrame, label: str | None = None) -> bool:
        """Replace the contents with ``df``. Return False without writing if ``label`` is already committed."""
        return self._write(df, label)

    def stage_empty(self) -> str:
        """Create an empty subfolder and return its name. It is hidden from readers until :meth:`finish` commits it."""
        subfolder = self._new_subfolder()
        (self.folder / subfolder).make()
        return subfolder

    def clear(self) -> None:
        """Commit a new, empty version."""
        self.finish(self.stage_empty(), uuid.uuid4().hex)

    def extend(self, df: DataFrame) -> None:
        """Append files to the current version, creating one if none exists."""
        if not self.writes():
            self.clear()
        df.to(self.schema).write.mode("append").parquet(self.location().path)

    def location(self) -> Folder:
        """Return the plain Parquet folder containing the current version."""
        commits = self.writes()
        if not commits:
            raise FileNotFoundError(f"no table has been written to {self.folder.path}")
        return self.folder / commits[-1].subfolder

    def upsert(self, changes: DataFrame, key: str, label: str | None = None) -> bool:
        """Upsert ``changes`` by ``key``: replace matching rows, insert new rows and leave the rest unchanged."""
        if label in self.labels():
            return False
        changes = materialize(changes.to(self.schema))
        return self.replace(
            self.read().join(changes, key, "left_anti").unionByName(changes), label
        )

    def _in_use(self) -> set[str]:
        return {commit.subfolder for commit in self.writes()[-1:]}


class PartitionedTable(StoredTable):
    """A table with dynamic partition overwrite semantics: a write replaces only the partitions it has rows for."""

    def __init__(self, folder: Folder, schema: StructType | str, partition_column: str):
        super().__init__(folder, schema, [partition_column])
        # Commits are immutable, so their folder listings can be cached.
        self._entries_of = cache(lambda subfolder: (folder / subfolder).names())

    def partitions(self) -> dict[str, str]:
        """Map each partition name to the subfolder of the commit containing its current rows."""
        return {
            name: commit.subfolder
            for commit in self.writes()
            for name in self._entries_of(commit.subfolder)
            if name.startswith(f"{self.partition_by[0]}=")
        }

    def read(self) -> DataFrame:
        """Read the current rows. Filters on the partition column benefit from partition pruning."""
        return self._scan(
            [f"{subfolder}/{name}" for name, subfolder in self.partitions().items()]
        )

    def replace_partitions(self, df: DataFrame, label: str | None = None) -> bool:
        """Replace the partitions present in ``df``. Return False without writing if ``label`` is already committed."""
        return self._write(df.hint("rebalance", *self.partition_by), label)

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        label: str | None = None,
    ) -> bool:
        """Upsert by aggregation, reading and rewriting only the partitions present in ``df``.

        ``combine`` reduces rows to one per key, and the partition column must be part of that key.
        """
        if label in self.labels():
            return False
        changes = materialize(combine(df))
        partition_column = col(self.partition_by[0])
        # Collects only one value per affected partition.
        partition_values = changes.agg(collect_set(partition_column)).first()[0]
        return self.replace_partitions(
            combine(
                self.read()
                .filter(partition_column.isin(partition_values))
                .unionByName(changes)
            ),
            label,
        )

    def _in_use(self) -> set[str]:
        return set(self.partitions().values())


class AppendTable(StoredTable):
    """An append-only table whose contents are the union of all commits."""

    def append(self, df: DataFrame, label: str | None = None) -> bool:
        """Append rows. Return False without writing if ``label`` is already committed."""
        return self._write(df, label)

    def read(self, label: str | None = None) -> DataFrame:
        """Read all rows, or only those of the commit with ``label``."""
        return self._scan(
            [
                commit.subfolder
                for commit in self.writes()
                if label in (None, commit.label)
            ]
        )


class IngestionTable(AppendTable):
    """An append-only table with a quarantine partition for rejected rows.

    Input rows have a ``reason`` column, which is null for valid rows. Valid and rejected rows are written to separate
    partitions in a single pass and committed atomically, so every row ends up in exactly one of them.
    """

    def __init__(self, folder: Folder, schema: str):
        super().__init__(
            folder, f"{schema}, {REASON_COLUMN} string, outcome string", ["outcome"]
        )

    def append(self, df: DataFrame, label: str | None = None) -> bool:
        outcome = when(isnull(REASON_COLUMN), "stored").otherwise("quarantined")
        return super().append(df.withColumn("outcome", outcome), label)

    def read(self, label: str | None = None) -> DataFrame:
        """Read the valid rows."""
        return (
            super()
            .read(label)
            .filter("outcome = 'stored'")
            .drop(REASON_COLUMN, "outcome")
        )

    def read_quarantine(self, label: str | None = None) -> DataFrame:
        """Read the quarantined rows with their rejection reason."""
        return super().read(label).filter("outcome = 'quarantined'").drop("outcome")

    def read_both(self, label: str | None = None) -> DataFrame:
        """Read both valid and quarantined rows; ``reason`` is null for valid rows."""
        return super().read(label).drop("outcome")
