"""Base class for streaming jobs, providing a Parquet file source, checkpointing and idempotent replays."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from estate_analytics.model import Table, to_ddl
from estate_analytics.sources.folders import Folder
from estate_analytics.sources.workspace import scratch_scope


class FileStream(ABC):
    """Reads new files from ``inbox`` recursively and incrementally updates the tables in ``output``.

    Spark checkpoints a micro-batch's file list before running it, and on restart replays an unfinished batch with the
    same batch ID. Every write is labeled with that ID, and a stored table skips labels it has already committed.
    The checkpoint is stored in ``output`` and is tied to the tables there; never reset one without the other.

    Attributes:
        source: the table being streamed.
        static_tables: the static tables that the constructor takes, in order.
    """

    source: ClassVar[Table]
    static_tables: ClassVar[tuple[str, ...]] = ()

    def __init__(self, inbox: Folder, output: Folder):
        self.spark = output.spark
        self.inbox = inbox
        self.output = output

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_label: str) -> None:
        """Apply one micro-batch to the stored tables. Must be idempotent for a given ``batch_label``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the stored tables."""

    def start(
        self, interval: str | None = None, max_bytes: int | None = None
    ) -> StreamingQuery:
        """Start the stream, or resume it from its checkpoint.

        Args:
            interval: the trigger interval, such as ``"1 minute"``. If omitted, the query processes all available
                files and then stops.
            max_bytes: a soft limit on the input size of a micro-batch.
        """
        reader = self.spark.readStream.schema(to_ddl(self.source.raw_types)).option(
            "recursiveFileLookup", True
        )
        if max_bytes:
            reader = reader.option("maxBytesPerTrigger", max_bytes)
        return (
            reader.parquet(self.inbox.make().path)
            .writeStream.foreachBatch(self._run_batch)
            .option("checkpointLocation", (self.output / "progress").path)
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .start()
        )

    def catch_up(self) -> None:
        """Process all available files, then stop."""
        self.start().awaitTermination()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.absorb(batch_df, f"batch-{batch_id}")
