"""Build samples from a stream of impressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.calendar import day_or_undated
from clickloom.operators.samples import build_samples
from clickloom.settings import DEFAULT_RULES, SampleRules
from clickloom.sources.sample_text import SAMPLE_COLUMNS
from clickloom.sources.storage import read_parquet_or_empty, overwrite_partitions
from clickloom.streaming.deliveries import MICRO_BATCH_COLUMN, for_each_micro_batch

_SAMPLES_SCHEMA = (
    "request_id string, pos string, dt string, label int, ids array<bigint>, vals array<float>,"
    " day string, delivery bigint"
)


def stream_samples(
    log_df: DataFrame,
    root: str,
    *,
    rules: SampleRules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Write a log stream's samples to ``root/samples``, partitioned by day, and invalid rows to ``root/quarantine``."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with build_samples(batch_df, rules).cached() as result:
            samples = result.set_aside(f"{root}/quarantine", by=[MICRO_BATCH_COLUMN])
            day = day_or_undated(col("dt")).alias("day")
            output_df = samples.select(
                "request_id", "pos", "dt", *SAMPLE_COLUMNS, day, MICRO_BATCH_COLUMN
            )
            overwrite_partitions(
                output_df, f"{root}/samples", "day", MICRO_BATCH_COLUMN
            )

    return for_each_micro_batch(log_df, root, process_batch, interval)


def read_streamed_samples(spark: SparkSession, root: str) -> DataFrame:
    """Read the samples written so far by ``stream_samples``."""
    return read_parquet_or_empty(spark, f"{root}/samples", _SAMPLES_SCHEMA)
