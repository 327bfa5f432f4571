"""Queries over the impression log and the samples derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.jobs.sample_table import SampleTable
from clickloom.jobs.samples import export_samples
from clickloom.operators import log_reports
from clickloom.operators.feature_reports import feature_growth, slot_presence
from clickloom.operators.samples import build_daily_samples
from clickloom.plans.lineage import new_temp_path
from clickloom.queries.display import with_feature_digest
from clickloom.sources.impression_log import validate_log
from clickloom.sources.storage import write_table
from clickloom.sources.tables import Tables

DEFAULT_DAY = "2025-03-08"


def log_to_samples_job(
    spark: SparkSession, tables: str, output: str | None = None, day: str = DEFAULT_DAY
) -> DataFrame:
    """Export one day's labelled samples as text, and return each with the key of its source impression."""
    samples_df = _export_samples(
        Tables(spark, tables).log(),
        day,
        1,
        output or new_temp_path(spark, "day-samples"),
    )
    return samples_df.select("request_id", "pos", "label", "feature_ids", "value_sum")


def samples_replicate(
    spark: SparkSession, tables: str, output: str | None = None, factor: int = 3
) -> DataFrame:
    """Export all log samples as text, oversampling deep-funnel actions to increase their training weight."""
    replicated_df = _export_samples(
        Tables(spark, tables).log(),
        None,
        factor,
        output or new_temp_path(spark, "replicated-samples"),
    )
    return replicated_df.select(
        "request_id", "pos", "dt", "action_type", "copy_no", "label", "feature_ids"
    )


def samples_backfill_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Backfill the daily sample table from the full log, and return summary counts per day."""
    table = SampleTable(spark, output or new_temp_path(spark, "sample-table"))
    table.backfill(Tables(spark, tables).log())
    return table.summary()


def log_validate(
    spark: SparkSession, tables: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Quarantine and return log rows with missing or malformed feature lists; in strict mode, fail on the first."""
    validation_result = validate_log(Tables(spark, tables).log())
    if strict:
        validation_result.set_aside(None)
    rejected_df = write_table(
        validation_result.rejected().hint("rebalance"),
        output or new_temp_path(spark, "log-quarantine"),
    )
    return rejected_df.select("request_id", "pos", "dt", "item_status", "user_status")


def log_features_extract(spark: SparkSession, tables: str) -> DataFrame:
    """Explode the log's named features into typed rows, flagging whether each is included in the samples."""
    return log_reports.explode_log_entries(Tables(spark, tables).log())


def feature_exclusion_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report how much of each feature family the exclusion rules drop from the samples."""
    return log_reports.exclusion_report(Tables(spark, tables).log())


def position_feature_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Return the feature id that samples and models use for each list position."""
    return log_reports.position_ids(Tables(spark, tables).read("impression_log"))


def action_label_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count impressions by day and action type, along with the label each action maps to."""
    return log_reports.action_shares(Tables(spark, tables).read("impression_log"))


def feature_id_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """Find id collisions, where a named feature shares its weight with another feature or with the bias."""
    return log_reports.find_id_collisions(
        log_reports.feature_names(Tables(spark, tables).log())
    )


def feature_growth_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Report the daily growth of the feature space, which drives model size."""
    return feature_growth(build_daily_samples(Tables(spark, tables).log()).accepted())


def slot_presence_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Return the daily share of samples containing each slot, to detect features that stop being logged."""
    return slot_presence(build_daily_samples(Tables(spark, tables).log()).accepted())


def label_arrival_delays(spark: SparkSession, tables: str) -> DataFrame:
    """Report how many days late impressions and positives arrive, to decide how long to wait before training."""
    return log_reports.arrival_delays(Tables(spark, tables).read("impression_log"))


def _export_samples(
    log_df: DataFrame, day: str | None, factor: int, output: str
) -> DataFrame:
    typed_path = f"{output}/typed"
    export_samples(
        log_df,
        day,
        f"{output}/samples",
        quarantine=f"{output}/quarantine",
        typed_table=typed_path,
        factor=factor,
    )
    return with_feature_digest(log_df.sparkSession.read.parquet(typed_path))
