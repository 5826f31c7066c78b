"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, expr

from estate_analytics.sources.folders import Folder, ManagedFolder, ScratchFolder

_scratch_scope: ContextVar[ManagedFolder | None] = ContextVar(
    "scratch_scope", default=None
)
_scratch_by_application: dict[str, ScratchFolder] = {}


def get_shared_root(spark: SparkSession) -> Folder:
    """Return the root folder shared by all executors. Only local mode may fall back to a local temp directory."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return Folder(spark, checkpoint_dir)
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="estate-"))
    return Folder(spark, context.getCheckpointDir())


def resolve_output_folder(
    spark: SparkSession, prefix: str, path: str | None = None
) -> Folder:
    """Return the folder at ``path`` if given, otherwise a uniquely named folder under the shared root."""
    return (
        Folder(spark, path)
        if path
        else get_shared_root(spark) / f"{prefix}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read it back. The files last until the application or :func:`scratch_scope` ends.

    This truncates the lineage, survives executor loss, freezes non-deterministic values, and gives the optimizer
    the actual data size instead of an estimate.
    """
    spark = rows.sparkSession
    path = (_get_scratch_folder(spark) / uuid.uuid4().hex).path
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Run :func:`materialize` and count the rows matching a SQL condition in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, count_if(expr(condition)).alias("rows"))
    )
    return materialized_df, observation.get["rows"]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the data this thread materialized inside the block. Long-running jobs need this cleanup."""
    scratch = ScratchFolder(get_shared_root(spark))
    try:
        with _materializing_into(scratch):
            yield
    finally:
        scratch.remove()


class IterationWorkspace:
    """Scratch storage for loops where each iteration depends on the last. Keeps at most two iterations on disk."""

    def __init__(self, spark: SparkSession):
        self._parent = _get_scratch_folder(spark)
        self._previous: ManagedFolder | None = None

    @contextmanager
    def next_pass(self) -> Iterator[None]:
        """Start an iteration. Data materialized inside the block is retained until the next iteration succeeds."""
        folder = ManagedFolder(self._parent, "pass-")
        with _materializing_into(folder):
            yield
        if self._previous:
            self._previous.remove()
        self._previous = folder


@contextmanager
def _materializing_into(folder: ManagedFolder) -> Iterator[None]:
    token = _scratch_scope.set(folder)
    try:
        yield
    finally:
        _scratch_scope.reset(token)


def _get_scratch_folder(spark: SparkSession) -> ManagedFolder:
    if scope := _scratch_scope.get():
        return scope
    application_id = spark.sparkContext.applicationId
    if application_id not in _scratch_by_application:
        _scratch_by_application[application_id] = ScratchFolder(get_shared_root(spark))
    return _scratch_by_application[application_id]
