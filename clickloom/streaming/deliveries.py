"""Helpers for exactly-once micro-batch processing.

On restart, Spark replays the unfinished micro-batch with the same batch id and the same rows, so
writes only need to be idempotent per batch id. No watermarks are used, so late data is never
dropped.

A stream stores its checkpoint and outputs under one ``root`` folder; they must be kept together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_millis
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from clickloom.sources.versions import Version

MICRO_BATCH_COLUMN = "delivery"
# An integer that increases with the time a row became available to the stream.
ARRIVAL_COLUMN = "arrival"


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders.

    If the schema has no ``arrival`` column, it is added from the file modification time.
    """
    df = (
        _create_stream_reader(spark, max_files_per_trigger)
        .schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(folder)
    )
    modified_ms = unix_millis("_metadata.file_modification_time")
    return (
        df
        if ARRIVAL_COLUMN in df.columns
        else df.withColumn(ARRIVAL_COLUMN, modified_ms)
    )


def read_text_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream a folder's top-level text files as rows of ``file_name`` and ``line``."""
    return (
        _create_stream_reader(spark, max_files_per_trigger)
        .text(folder)
        .select("_metadata.file_name", col("value").alias("line"))
    )


def for_each_micro_batch(
    stream: DataFrame,
    root: str,
    handler: Callable[[DataFrame, int], object],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``handler`` on each micro-batch, adding the batch id as the ``delivery`` column.

    With a trigger ``interval`` such as ``"1 minute"``, the query keeps running. Without one, it
    processes all available data and stops, to be restarted by a scheduler.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(
            batch_df.withColumn(MICRO_BATCH_COLUMN, lit(batch_id).cast("bigint")),
            batch_id,
        )

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{root}/checkpoint"
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()


def is_batch_committed(latest: Version | None, batch_id: int) -> bool:
    """Return whether the table's latest version already includes this micro-batch, indicating a replay."""
    if latest and latest.notes[MICRO_BATCH_COLUMN] > batch_id:
        raise RuntimeError(
            "the published table is ahead of the stream; has the stream's checkpoint been lost?"
        )
    return latest is not None and latest.notes[MICRO_BATCH_COLUMN] == batch_id


def _create_stream_reader(
    spark: SparkSession, max_files_per_trigger: int | None
) -> DataStreamReader:
    return (
        spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
        if max_files_per_trigger
        else spark.readStream
    )
