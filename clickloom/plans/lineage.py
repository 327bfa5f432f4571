"""Caching, checkpointing and temporary storage for intermediate results, tolerant of executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from clickloom.sources.storage import HadoopPath, write_table

_SCRATCH_OPTIONS = {
    # Each row group is read by one task, so small row groups let even a small batch use every core.
    "parquet.block.size": str(2 * 2**20),
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach: ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="clickloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/clickloom-{purpose}-{uuid.uuid4().hex}"


def reliable_checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly materialize the DataFrame and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of the context. Lost blocks are recomputed from lineage."""
    frame.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield frame
    finally:
        frame.unpersist()


class ScratchSpace:
    """Context manager for temporary Parquet tables in a dedicated directory that is deleted on exit.

    Unlike a checkpoint, a written table has size statistics that Spark uses to choose join
    strategies, and supports column and partition pruning.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._root = new_temp_path(spark, "scratch")
        self._numbers = count()
        self._current: str | None = None
        self._held = ExitStack()

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        self._held.close()
        HadoopPath(self.spark, self._root).remove()

    def new_path(self) -> str:
        return f"{self._root}/{next(self._numbers)}"

    def store(self, frame: DataFrame, *partition_by: str) -> DataFrame:
        """Write the DataFrame to a temporary table and read it back."""
        return write_table(
            frame, self.new_path(), *partition_by, options=_SCRATCH_OPTIONS
        )

    def hold(self, frame: DataFrame) -> DataFrame:
        """Cache the DataFrame until the context exits. Unlike ``store``, this preserves partitioning."""
        cached_df = self._held.enter_context(cached(frame))
        # The planner knows a cache's partitioning only after it is materialized.
        cached_df.count()
        return cached_df

    def advance(self, frame: DataFrame) -> DataFrame:
        """Store the next iteration's state and delete the state written by the previous call."""
        previous_path, self._current = self._current, self.new_path()
        # State values rarely repeat, so dictionary encoding would be wasted work.
        stored_df = write_table(
            frame,
            self._current,
            options=_SCRATCH_OPTIONS | {"parquet.enable.dictionary": "false"},
        )
        if previous_path:
            HadoopPath(self.spark, previous_path).remove()
        return stored_df
