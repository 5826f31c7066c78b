"""Log-structured tables for frequent small writes, where write cost scales with batch size rather than table size.

A write normally adds only its own rows. Tiered compaction keeps reads cheap: every 8th commit also merges the previous
7, every 64th the previous 63, and so on. Each row is therefore rewritten only O(log n) times, and the commit number
alone determines which earlier commits are still active.
"""

import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    isnotnull,
    isnull,
    lit,
    zeroifnull,
)

from estate_analytics.operators.joins import filter_by_batch_keys
from estate_analytics.sources.folders import Folder
from estate_analytics.sources.stored import (
    COMMIT_MARKER_DIR,
    REASON_COLUMN,
    SnapshotTable,
    StoredTable,
    Commit,
)

FAN_IN = 8
IDS_PER_PARTITION = 10_000_000


def id_range_partition(column: str) -> Column:
    """Return a range partition expression for monotonically increasing IDs, so a batch touches few partitions."""
    return expr(f"{column} DIV {IDS_PER_PARTITION}")


class Ledger(StoredTable):
    """Base class for ledgers. Replay detection is only guaranteed for the label of the latest commit."""

    def writes(self) -> list[Commit]:
        """Return the active commits, oldest first. Each marker has its own folder to avoid listing the full history."""
        upper_bound = 1
        while self._markers(upper_bound).names():
            upper_bound *= 2
        number = bisect_left(
            range(1, upper_bound),
            True,
            upper_bound // 2,
            key=lambda n: not self._markers(n).names(),
        )
        active_commits = []
        while number:
            active_commits.append(Commit(*self._markers(number).names()[0].split(".")))
            number -= self._span(number)
        return active_commits[::-1]

    def _markers(self, number: int) -> Folder:
        return self.folder / COMMIT_MARKER_DIR / str(number)

    def _next_number(self) -> int:
        return max((int(commit.number) for commit in self.writes()), default=0) + 1

    def _with_earlier(self, df: DataFrame) -> DataFrame:
        """Union ``df`` with the rows of the commits that the next write will compact."""
        number = self._next_number()
        to_compact = [
            commit.subfolder
            for commit in self.writes()
            if int(commit.number) > number - self._span(number)
        ]
        return self._scan(to_compact).unionByName(df.to(self.schema))

    def _span(self, number: int) -> int:
        """Return how many commits the given commit covers, including itself."""
        return FAN_IN * self._span(number // FAN_IN) if number % FAN_IN == 0 else 1


class SnapshotLedger(Ledger, SnapshotTable):
    """A small, frequently replaced table whose latest version is found without listing earlier versions."""

    def _span(self, number: int) -> int:
        return number


class UpsertLedger(Ledger):
    """A table with one row per key, upserted by aggregation.

    ``combine`` reduces rows to one per key and must be associative: applying it in stages must not change the result.
    ``partition_by`` must be a subset of the key columns; filters on it benefit from partition pruning.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        partition_by: Sequence[str] = (),
    ):
        super().__init__(folder, schema, partition_by)
        self._combine = combine

    def merge(self, df: DataFrame, label: str | None = None) -> bool:
        """Upsert rows. Return False without writing if ``label`` matches the latest commit."""
        merged = self._combine(self._with_earlier(df))
        return self._write(
            (
                merged.hint("rebalance", *self.partition_by)
                if self.partition_by
                else merged
            ),
            label,
        )

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._combine(self._scan(self._in_use())).to(self.schema)


class IngestionLedger(Ledger):
    """An ingestion log that detects previously ingested rows. Each row has a rejection ``reason``, null if valid.

    ``part`` is a numeric partition expression derived from the key columns. Each partition is stored in its own
    folder, and lookups scan only the partitions of the requested rows.
    """

    def __init__(self, folder: Folder, schema: str, part: Column):
        super().__init__(
            folder,
            f"{schema}, {REASON_COLUMN} string, label string, part bigint",
            ["part"],
        )
        self._part = zeroifnull(part)

    def append(self, df: DataFrame, label: str | None = None) -> bool:
        """Append rows. Return False without writing if ``label`` matches the latest commit."""
        label = label or uuid.uuid4().hex
        with_metadata = df.withColumns({"label": lit(label), "part": self._part})
        return self._write(
            self._with_earlier(with_metadata).hint("rebalance", "part"), label
        )

    def near(self, batch: DataFrame) -> DataFrame:
        """Read the ingested rows, with their rejection reason, from the partitions that ``batch`` touches."""
        # Collects only one value per partition that the batch will be written to.
        batch_partitions = {
            f"part={part}" for part in batch.agg(collect_set(self._part)).first()[0]
        }
        entries = (
            (subfolder, name)
            for subfolder in self._in_use()
            for name in (self.folder / subfolder).names()
        )
        return self._scan(
            [
                f"{subfolder}/{name}"
                for subfolder, name in entries
                if name in batch_partitions
            ]
        ).drop("label", "part")

    def unseen(
        self, batch: DataFrame, key_columns: Sequence[str], *, from_files: bool = False
    ) -> DataFrame:
        """Deduplicate ``batch`` on ``key_columns`` and drop keys that have already been ingested.

        Set ``from_files`` for a batch read directly from files. Spark already knows its size, so a large batch is
        not scanned just to measure it.
        """
        deduplicated = batch.dropDuplicates(list(key_columns))
        if not self.writes():
            return deduplicated
        return deduplicated.join(
            filter_by_batch_keys(
                self.near(batch), batch, key_columns, exact=not from_files
            ),
            list(key_columns),
            "anti",
        )

    def read_both(self, label: str | None = None) -> DataFrame:
        """Read all valid and quarantined rows, or only those of the latest commit if its ``label`` is given."""
        df = self._scan(
            [
                commit.subfolder
                for commit in self.writes()
                if label in (None, commit.label)
            ]
        )
        return (df.filter(col("label") == label) if label else df).drop("label", "part")

    def read(self, label: str | None = None) -> DataFrame:
        """Read the valid rows."""
        return self.read_both(label).filter(isnull(REASON_COLUMN)).drop(REASON_COLUMN)

    def read_quarantine(self) -> DataFrame:
        """Read the quarantined rows with their rejection reason."""
        return self.read_both().filter(isnotnull(REASON_COLUMN))
