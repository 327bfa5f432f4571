"""Jobs that load, save, merge and prune models."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit

from clickloom.operators.model_reports import mark_stale
from clickloom.operators.models import (
    average_states,
    purge_slots,
    reconcile,
    serving_weights,
    filter_updated_states,
    upsert,
)
from clickloom.plans.lineage import ScratchSpace, reliable_checkpoint
from clickloom.plans.shaping import create_local_df
from clickloom.settings import Settings
from clickloom.sources.lines import LineSource, resolve_line_source
from clickloom.sources.model_text import (
    MODEL_COLUMNS,
    MODEL_SCHEMA,
    check_model_lines,
    validate_states,
    deduplicate_states,
    write_model,
)
from clickloom.sources.storage import Paths, check_outputs, write_table
from clickloom.sources.versions import Version, VersionedTable

ModelSource = DataFrame | LineSource | str


def get_source_paths(source: ModelSource | Paths | None) -> Paths | None:
    """Return the source's input paths, or ``None`` if it has none."""
    if source is None or isinstance(source, DataFrame):
        return None
    return source.path if isinstance(source, LineSource) else source


def load_model(
    source: ModelSource | None,
    scratch: ScratchSpace,
    quarantine: str | None,
    replace: bool = False,
) -> DataFrame | None:
    """Parse a model from a text folder or line table and materialize it in ``scratch``.

    A DataFrame or ``None`` is returned unchanged.
    """
    if source is None or isinstance(source, DataFrame):
        return source
    with resolve_line_source(scratch.spark, source, subfolders=True).checked(
        check_model_lines
    ) as lines:
        return scratch.store(deduplicate_states(lines.set_aside(quarantine, replace)))


def import_model(
    spark: SparkSession,
    source: LineSource | str,
    table_path: str,
    *,
    quarantine: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Parse a text model into a typed table, and return that table.

    Valid lines superseded by a later line are also quarantined, with the reason ``overridden``.
    """
    source = resolve_line_source(spark, source, subfolders=True)
    check_outputs(spark, [table_path, quarantine], replace, inputs=[source.path])
    with source.checked(check_model_lines) as lines:
        flagged_lines = (
            lines.with_rows(
                lines.rows.unionByName(_get_overridden_lines(lines.accepted()))
            )
            if quarantine
            else lines
        )
        flagged_lines.set_aside(quarantine, replace)
        return write_table(
            deduplicate_states(lines.accepted()), table_path, replace=replace
        )


def save_model(
    model: DataFrame,
    output_path: str,
    *,
    quarantine: str | None = None,
    replace: bool = False,
) -> None:
    """Write a model table as text from which training can resume, quarantining diverged states."""
    check_outputs(model.sparkSession, [output_path, quarantine], replace)
    write_model(
        validate_states(model).set_aside(quarantine, replace), output_path, replace
    )


def merge_updates(
    versions: VersionedTable,
    updates: DataFrame,
    *,
    quarantine: str | None = None,
    replace: bool = False,
) -> Version:
    """Upsert updated states into the latest model and publish a new version. Each row records its ``outcome``."""
    valid_updates = validate_states(updates).set_aside(quarantine, replace)
    return versions.publish(upsert(_load_latest_model(versions), valid_updates))


def merge_shard_reports(
    versions: VersionedTable, shard_states: DataFrame, settings: Settings
) -> Version:
    """Average the per-shard states at the end of an epoch, and publish the new model.

    ``shards`` counts the states averaged for each feature; it is 0 for features carried over unchanged.
    """
    merged = average_states(
        filter_updated_states(shard_states), _load_latest_model(versions)
    )
    return versions.publish(
        reconcile(merged, settings, where=col("shards") > 0)
        if settings.reconcile
        else merged
    )


def export_for_serving(
    model: DataFrame, table_path: str, *, replace: bool = False
) -> DataFrame:
    """Write only the non-zero weights needed for scoring, and return that table."""
    return write_table(serving_weights(model), table_path, replace=replace)


def purge_blocked_slots(
    model: DataFrame, slots: Collection[int], output_path: str, *, replace: bool = False
) -> DataFrame:
    """Remove weights left in blocked slots after a warm start, then write and return the model."""
    purged = purge_slots(model, slots)
    write_model(purged, output_path, replace)
    return purged


def expire_features(
    model: DataFrame,
    samples: DataFrame,
    output_path: str,
    *,
    window_days: int = 7,
    replace: bool = False,
) -> DataFrame:
    """Write the model without features absent from recent samples, and return each feature's expiry status."""
    check_outputs(model.sparkSession, [output_path], replace)
    flagged_features = reliable_checkpoint(mark_stale(model, samples, window_days))
    write_model(flagged_features.filter(~col("expired")), output_path, replace)
    return flagged_features.select("feature_id", "last_seen", "expired")


def _load_latest_model(versions: VersionedTable) -> DataFrame:
    latest = versions.latest()
    return (
        latest.rows.select(*MODEL_COLUMNS)
        if latest
        else create_local_df(versions.spark, [], MODEL_SCHEMA)
    )


def _get_overridden_lines(states: DataFrame) -> DataFrame:
    """Return superseded rows with their line text rebuilt. Joining on ``line_id`` avoids skew from hot feature ids."""
    latest_line_ids = states.groupBy("feature_id").agg(
        F.max("line_id").alias("line_id")
    )
    overridden = states.join(latest_line_ids, "line_id", "anti")
    return overridden.withColumns(
        {"line": concat_ws(" ", *MODEL_COLUMNS), "reason": lit("overridden")}
    )
