"""A typed table of samples from the log, read and overwritten by daily partition."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, size

from clickloom.functions.calendar import UNDATED, day_or_undated, is_valid_date
from clickloom.operators.samples import build_daily_samples
from clickloom.plans.shaping import create_local_df
from clickloom.settings import DEFAULT_RULES, SampleRules
from clickloom.sources.sample_text import SAMPLE_COLUMNS
from clickloom.sources.storage import read_parquet_or_empty, overwrite_partitions
from clickloom.sources.versions import VersionedTable

_SAMPLES_SCHEMA = (
    "request_id string, label int, ids array<bigint>, vals array<float>, dt string"
)
_PROGRESS_SCHEMA = (
    "day string, log_rows bigint, rejected_rows bigint, loaded_through timestamp_ntz"
)


class DayProgress(NamedTuple):
    """Ingestion progress for one day of the log."""

    day: str
    log_rows: int = 0
    rejected_rows: int = 0
    loaded_through: datetime | None = None

    @property
    def samples(self) -> int:
        return self.log_rows - self.rejected_rows


class SampleTable:
    """Stores samples in ``root/samples``, rejected rows in ``root/quarantine`` and progress in ``root/progress``.

    Progress is published last, so the next run reprocesses the days of an interrupted run.
    """

    def __init__(
        self, spark: SparkSession, root: str, rules: SampleRules = DEFAULT_RULES
    ) -> None:
        self.spark, self._rules = spark, rules
        self.samples_path = f"{root}/samples"
        self.quarantine_path = f"{root}/quarantine"
        self._progress = VersionedTable(spark, f"{root}/progress")

    def read(self) -> DataFrame:
        """Read the samples. Filter on ``dt`` for partition pruning."""
        return read_parquet_or_empty(self.spark, self.samples_path, _SAMPLES_SCHEMA)

    def progress(self) -> DataFrame:
        """Return one ``DayProgress`` row per ingested day, and one for undated rows."""
        latest = self._progress.latest()
        return (
            latest.rows if latest else create_local_df(self.spark, [], _PROGRESS_SCHEMA)
        )

    def backfill(
        self, log: DataFrame, days: Collection[str] | None = None
    ) -> list[str]:
        """Rebuild the given days, or every day in the log. Returns the days whose samples were written."""
        return self._rebuild(log, days, self._known(), only_changed=False)

    def refresh(self, log: DataFrame) -> list[str]:
        """Ingest rows that arrived since the last run. Returns the days that were rewritten.

        The log is append-only, so a day has new rows if and only if its row count differs from the
        recorded count. Counting scans one narrow column and, unlike a ``loaded_at`` watermark, also
        detects rows that arrive with an old or missing timestamp. Only days with new rows are parsed.
        """
        saved_progress = self._known()
        counts = log.groupBy(day_or_undated(col("dt"))).count().collect()
        stale_days = [
            day
            for day, row_count in counts
            if row_count != saved_progress.get(day, DayProgress(day)).log_rows
        ]
        return (
            self._rebuild(log, stale_days, saved_progress, only_changed=True)
            if stale_days
            else []
        )

    def summary(self) -> DataFrame:
        """Return log row counts and sample statistics for each ingested day."""
        samples = self.read()
        sample_stats = samples.groupBy("dt").agg(
            count("*").alias("samples"),
            F.sum("label").alias("positives"),
            F.sum(size("ids")).alias("occurrences"),
        )
        id_counts = (
            samples.select("dt", explode("ids"))
            .distinct()
            .groupBy("dt")
            .agg(count("*").alias("distinct_ids"))
        )
        log_counts = (
            self.progress()
            .filter(col("day") != UNDATED)
            .withColumnRenamed("day", "dt")
            .drop("loaded_through")
        )
        return (
            log_counts.join(sample_stats, "dt", "left")
            .join(id_counts, "dt", "left")
            .fillna(0)
        )

    def _known(self) -> dict[str, DayProgress]:
        return {row.day: DayProgress(*row) for row in self.progress().collect()}

    def _rebuild(
        self,
        log: DataFrame,
        days: Collection[str] | None,
        saved_progress: dict[str, DayProgress],
        only_changed: bool,
    ) -> list[str]:
        if days is not None:
            day_filter = col("dt").isin(sorted(days))
            log = log.filter(
                day_filter | ~is_valid_date(col("dt"))
                if UNDATED in days
                else day_filter
            )

        with build_daily_samples(log, self._rules).cached() as validated:
            max_loaded_at = (
                F.max("loaded_at") if "loaded_at" in log.columns else lit(None)
            )
            counts = (
                validated.rows.groupBy("day")
                .agg(count("*"), count("reason"), max_loaded_at)
                .collect()
            )
            current = {day: DayProgress(day) for day in days or ()} | {
                row.day: DayProgress(*row) for row in counts
            }
            previous = {
                day: saved_progress.get(day, DayProgress(day)) for day in current
            }

            changed_days = [
                day for day in current if current[day].samples != previous[day].samples
            ]
            days_to_write = [
                day
                for day in (changed_days if only_changed else current)
                if current[day].samples
            ]
            samples = validated.set_aside(self.quarantine_path, by=["day"]).select(
                "request_id", *SAMPLE_COLUMNS, "dt"
            )
            overwrite_partitions(
                samples.filter(col("dt").isin(days_to_write)), self.samples_path, "dt"
            )

            # Dynamic partition overwrite cannot empty a partition, so explicitly clear days with no rows left.
            for day in current:
                if previous[day].samples and not current[day].samples:
                    _write_empty_table(
                        samples.drop("dt"), f"{self.samples_path}/dt={day}"
                    )
                if previous[day].rejected_rows and not current[day].rejected_rows:
                    _write_empty_table(
                        validated.rejected().drop("day"),
                        f"{self.quarantine_path}/day={day}",
                    )

        self._progress.publish(
            create_local_df(
                self.spark, (saved_progress | current).values(), _PROGRESS_SCHEMA
            ).coalesce(1)
        )
        return sorted(days_to_write)


def _write_empty_table(template_df: DataFrame, path: str) -> None:
    template_df.limit(0).write.parquet(path, mode="overwrite")
