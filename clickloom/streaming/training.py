"""Online model training on a stream of samples."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickloom.operators.batches import store_batch
from clickloom.operators.samples import drop_slots
from clickloom.operators.training import fit, partition_batch
from clickloom.plans.lineage import ScratchSpace
from clickloom.settings import DEFAULT_TRAINING, Training
from clickloom.sources.checked import ValidationResult
from clickloom.sources.lines import filter_top_level_files
from clickloom.sources.sample_text import check_sample_lines
from clickloom.sources.versions import VersionedTable
from clickloom.streaming.deliveries import (
    ARRIVAL_COLUMN,
    MICRO_BATCH_COLUMN,
    for_each_micro_batch,
    is_batch_committed,
)


def samples_of_lines(lines: DataFrame) -> ValidationResult:
    return check_sample_lines(filter_top_level_files(lines))


def stream_training(
    stream: DataFrame,
    root: str,
    start: DataFrame | None = None,
    training: Training = DEFAULT_TRAINING,
    *,
    to_samples: Callable[[DataFrame], ValidationResult] = samples_of_lines,
    keep_versions: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Train on each micro-batch as a single batch, then publish the full model to ``model_versions``.

    Expects a stream of sample lines; for a log stream, pass ``build_samples`` as ``to_samples``. The
    initial model is published as the first version, so readers always find one. Each version records
    the latest ``arrival`` it was trained on. Invalid rows are written to ``root/quarantine``.
    """
    spark = stream.sparkSession
    versions = model_versions(spark, root, keep_versions)
    if not versions.numbers():
        with ScratchSpace(spark) as scratch:
            versions.publish(
                fit([], start, training.settings, training.sharding, scratch),
                **{MICRO_BATCH_COLUMN: -1},
            )

    def train_on_micro_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest = versions.latest()
        if is_batch_committed(latest, batch_id):
            return
        with ScratchSpace(spark) as scratch:
            with to_samples(batch_df).cached() as validated:
                samples = validated.set_aside(
                    f"{root}/quarantine", by=[MICRO_BATCH_COLUMN]
                )
                batch = store_batch(
                    drop_slots(samples, training.blocked_slots), scratch, batch_id
                )
                max_arrival = (
                    samples.agg(F.max(ARRIVAL_COLUMN)).first()[0]
                    if ARRIVAL_COLUMN in samples.columns
                    else None
                )
            trained_until = max(
                {max_arrival, latest.notes.get(ARRIVAL_COLUMN)} - {None}, default=None
            )
            batch = partition_batch(batch, training.sharding, scratch)
            model = fit(
                [batch], latest.rows, training.settings, training.sharding, scratch
            )
            versions.publish(
                model, **{MICRO_BATCH_COLUMN: batch_id, ARRIVAL_COLUMN: trained_until}
            )

    return for_each_micro_batch(stream, root, train_on_micro_batch, interval)


def model_versions(
    spark: SparkSession, root: str, keep_versions: int | None = None
) -> VersionedTable:
    """Return the versioned table of models published by ``stream_training``."""
    return VersionedTable(spark, f"{root}/models", keep_versions)
