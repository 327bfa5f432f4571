"""Queries that read, save, merge and inspect the stored models."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from clickloom.jobs import models as jobs
from clickloom.operators import model_reports
from clickloom.operators.log_reports import feature_names
from clickloom.operators.models import average_states, reconcile, filter_updated_states
from clickloom.operators.samples import build_daily_samples
from clickloom.plans.lineage import new_temp_path
from clickloom.settings import STANDARD_SETTINGS, Settings
from clickloom.sources.lines import LineTable
from clickloom.sources.model_text import read_model
from clickloom.sources.tables import Tables
from clickloom.sources.versions import VersionedTable


def model_read(
    spark: SparkSession, tables: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse the saved text model into a typed table; in strict mode, fail on an invalid line."""
    output = output or new_temp_path(spark, "typed-model")
    lines = LineTable(Tables(spark, tables).read("model_lines"), subfolders=True)
    return jobs.import_model(
        spark,
        lines,
        f"{output}/model",
        quarantine=None if strict else f"{output}/quarantine",
    )


def model_save(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Save the candidate model as text, and return it as a later run would load it."""
    output = output or new_temp_path(spark, "text-model")
    jobs.save_model(
        Tables(spark, tables).read("candidate_model"),
        f"{output}/model",
        quarantine=f"{output}/quarantine",
    )
    return read_model(spark, f"{output}/model")


def model_upsert(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish the saved model, then upsert the candidate's states as a new version."""
    reader = Tables(spark, tables)
    output = output or new_temp_path(spark, "merged-model")
    model_table = _init_model_versions(reader, f"{output}/model")
    return jobs.merge_updates(
        model_table, reader.read("candidate_model"), quarantine=f"{output}/quarantine"
    ).rows


def serving_model_export(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Export the saved model's non-zero weights as a small table for scoring."""
    return jobs.export_for_serving(
        Tables(spark, tables).saved_model(),
        output or new_temp_path(spark, "serving-model"),
    )


def shard_states_average(spark: SparkSession, tables: str) -> DataFrame:
    """Average each feature's state over the shards that updated it."""
    return average_states(
        filter_updated_states(Tables(spark, tables).read("shard_states"))
    )


def model_reconcile(spark: SparkSession, tables: str) -> DataFrame:
    """Return the candidate model with each gradient sum adjusted to be consistent with its weight."""
    return reconcile(Tables(spark, tables).candidate_model(), STANDARD_SETTINGS)


def epoch_merge(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish the saved model, then upsert the averaged and reconciled shard states as a new version."""
    reader = Tables(spark, tables)
    settings = replace(STANDARD_SETTINGS, reconcile=True)
    model_table = _init_model_versions(
        reader, output or new_temp_path(spark, "merged-epoch")
    )
    return jobs.merge_shard_reports(
        model_table, reader.read("shard_states"), settings
    ).rows


def model_diff(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the candidate model with the saved model by slot."""
    reader = Tables(spark, tables)
    return model_reports.diff_by_slot(reader.saved_model(), reader.candidate_model())


def model_coverage_by_slot(spark: SparkSession, tables: str) -> DataFrame:
    """Report the saved model's size, sparsity and coverage of the holdout features by slot."""
    reader = Tables(spark, tables)
    return model_reports.coverage_by_slot(
        reader.holdout_samples(), reader.saved_model()
    )


def top_weights_named(
    spark: SparkSession, tables: str, per_slot: int = 10
) -> DataFrame:
    """Return each slot's largest saved weights by magnitude, with their feature names from the log."""
    reader = Tables(spark, tables)
    return model_reports.top_weights_by_slot(
        reader.saved_model(), feature_names(reader.log()), per_slot
    )


def stale_feature_expiry(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the saved model without features unused in the log's last week, and return each feature's expiry status."""
    reader = Tables(spark, tables)
    samples_df = build_daily_samples(reader.log()).accepted()
    return jobs.expire_features(
        reader.saved_model(),
        samples_df,
        output or new_temp_path(spark, "trimmed-model"),
    )


def shard_disagreement(spark: SparkSession, tables: str) -> DataFrame:
    """Report the divergence between shard states by slot, which indicates how much information averaging loses."""
    return model_reports.shard_disagreement_by_slot(
        filter_updated_states(Tables(spark, tables).read("shard_states"))
    )


def warm_start_jumps(
    spark: SparkSession, tables: str, settings: Settings = STANDARD_SETTINGS
) -> DataFrame:
    """Report by slot how far the saved weights would shift on their first update after a warm start."""
    return model_reports.weight_shifts_by_slot(
        Tables(spark, tables).saved_model(), settings
    )


def _init_model_versions(reader: Tables, root: str) -> VersionedTable:
    model_table = VersionedTable(reader.spark, root)
    if not model_table.numbers():
        model_table.publish(reader.saved_model())
    return model_table
