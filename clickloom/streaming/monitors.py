"""Streaming monitors that maintain summary tables by appending each micro-batch's partial aggregates.

Keys never expire and late data must still be counted, so the aggregates are stored in versioned
tables that other jobs can read, rather than in a state store. Partial aggregates are merged on read
and periodically compacted on disk.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, isnotnull, lit, try_divide
from pyspark.sql.streaming import StreamingQuery

from clickloom.functions.calendar import hour_start
from clickloom.operators.feature_reports import summarize_feature_occurrences
from clickloom.operators.metrics import (
    metrics_from_counts,
    count_labels_by_score,
    filter_valid_scores,
)
from clickloom.operators.samples import build_daily_samples
from clickloom.plans.lineage import reliable_checkpoint
from clickloom.plans.shaping import create_local_df
from clickloom.settings import DEFAULT_RULES, SampleRules
from clickloom.sources.storage import overwrite_partitions
from clickloom.sources.versions import VersionedTable
from clickloom.streaming.deliveries import (
    MICRO_BATCH_COLUMN,
    for_each_micro_batch,
    is_batch_committed,
)

# Number of table versions a running stream retains so that slow readers can finish.
_RETAINED_VERSIONS = 10


@dataclass(frozen=True)
class SummaryTable:
    """A table with one row per ``key``. ``merge`` maps each remaining column to its aggregate function."""

    name: str
    schema: str
    key: str
    merge: dict[str, str]

    def table(self, spark: SparkSession, root: str) -> VersionedTable:
        return VersionedTable(spark, f"{root}/{self.name}", _RETAINED_VERSIONS)

    def read(self, spark: SparkSession, root: str) -> DataFrame:
        """Return the current aggregates."""
        latest = self.table(spark, root).latest()
        return (
            self._merged(latest.rows)
            if latest
            else create_local_df(spark, [], self.schema)
        )

    def add(
        self, table: VersionedTable, partial_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Idempotently append a micro-batch's partial aggregates and return the current aggregates."""
        latest = table.latest()
        if not is_batch_committed(latest, batch_id):
            latest = table.append(
                partial_df, self._merged, **{MICRO_BATCH_COLUMN: batch_id}
            )
        return self._merged(latest.rows)

    def _merged(self, partials_df: DataFrame) -> DataFrame:
        agg_exprs = (
            call_function(function, name).alias(name)
            for name, function in self.merge.items()
        )
        return partials_df.groupBy(self.key).agg(*agg_exprs)


SCORE_COUNTS = SummaryTable(
    "score_counts",
    "p double, negatives bigint, positives bigint",
    "p",
    {"negatives": "sum", "positives": "sum"},
)
HOURLY_OUTCOMES = SummaryTable(
    "hourly_outcomes",
    "hour_start timestamp_ntz, samples bigint, positives bigint, expected double",
    "hour_start",
    {"samples": "sum", "positives": "sum", "expected": "sum"},
)
UNKNOWN_FEATURES = SummaryTable(
    "unknown_features",
    "feature_id bigint, first_day string, last_day string, occurrences bigint",
    "feature_id",
    {"first_day": "min", "last_day": "max", "occurrences": "sum"},
)


def monitor_metrics(
    scores: DataFrame, root: str, *, interval: str | None = None
) -> StreamingQuery:
    """Update ``SCORE_COUNTS`` and write exact cumulative metrics to ``root/metrics`` after each micro-batch."""
    table = SCORE_COUNTS.table(scores.sparkSession, root)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals = SCORE_COUNTS.add(
            table, count_labels_by_score(filter_valid_scores(batch_df)), batch_id
        )
        overwrite_partitions(
            metrics_from_counts(totals).withColumn(MICRO_BATCH_COLUMN, lit(batch_id)),
            f"{root}/metrics",
            MICRO_BATCH_COLUMN,
        )

    return for_each_micro_batch(scores, root, process_batch, interval)


def monitor_calibration(
    scores: DataFrame, root: str, *, interval: str | None = None
) -> StreamingQuery:
    """Keep ``HOURLY_OUTCOMES`` up to date. Rows are aggregated by event-time hour, however late they arrive."""
    table = HOURLY_OUTCOMES.table(scores.sparkSession, root)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = filter_valid_scores(batch_df).filter(isnotnull("scored_at"))
        hourly_df = valid_df.groupBy(
            hour_start(col("scored_at")).alias("hour_start")
        ).agg(
            count("*").alias("samples"),
            F.sum("label").alias("positives"),
            F.sum("p").alias("expected"),
        )
        HOURLY_OUTCOMES.add(table, hourly_df, batch_id)

    return for_each_micro_batch(scores, root, process_batch, interval)


def read_hourly_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Read the hourly aggregates written by ``monitor_calibration`` and add the observed/expected ratio."""
    return HOURLY_OUTCOMES.read(spark, root).withColumn(
        "oe", try_divide("positives", "expected")
    )


def monitor_unknown_features(
    log_df: DataFrame,
    model: DataFrame,
    root: str,
    *,
    rules: SampleRules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Update ``UNKNOWN_FEATURES`` with feature ids that occur in incoming samples but not in the model."""
    table = UNKNOWN_FEATURES.table(log_df.sparkSession, root)
    known_ids = reliable_checkpoint(model.select("feature_id"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        occurrences = summarize_feature_occurrences(
            build_daily_samples(batch_df, rules).accepted()
        ).filter(isnotnull("feature_id"))
        UNKNOWN_FEATURES.add(
            table, occurrences.join(known_ids, "feature_id", "anti"), batch_id
        )

    return for_each_micro_batch(log_df, root, process_batch, interval)
