"""A recovery drill that checks, on real data and storage, that an interrupted training run can resume."""

from __future__ import annotations

from contextlib import suppress
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from clickloom.jobs.models import ModelSource
from clickloom.jobs.training import TrainingReport, train_model
from clickloom.settings import DEFAULT_TRAINING, Training
from clickloom.sources.lines import LineSource
from clickloom.sources.versions import Version, VersionedTable


class SimulatedFailure(Exception):
    """Raised to abort the first run of a recovery drill."""


class _FaultInjectingTable(VersionedTable):
    """Simulates a worst-case failure: after a version's rows are written but before they are published."""

    def __init__(self, spark: SparkSession, root: str, fail_at_batch: int) -> None:
        super().__init__(spark, root)
        self._stop_at = fail_at_batch

    def publish(self, rows: DataFrame, **notes: Any) -> Version:
        if (
            notes["batches"] == self._stop_at
            or notes["batch_id"] == notes["final_batch_id"]
        ):
            self.write_draft(rows)
            raise SimulatedFailure
        return super().publish(rows, **notes)


def run_recovery_drill(
    spark: SparkSession,
    train_source: LineSource | str,
    root: str,
    fail_at_batch: int,
    training_config: Training = DEFAULT_TRAINING,
    *,
    start_model: ModelSource | None = None,
) -> TrainingReport:
    """Train a model into ``root/model``, injecting one failure and then resuming.

    The failure occurs in batch ``fail_at_batch``, or in the last batch if there are fewer.
    The only state shared between the two runs is what the first persisted in ``root/versions``.
    """
    options = {"start_model": start_model, "quarantine": f"{root}/quarantine"}
    run_training = partial(
        train_model, spark, train_source, f"{root}/model", training_config, **options
    )
    with suppress(SimulatedFailure):
        return run_training(
            versions=_FaultInjectingTable(spark, f"{root}/versions", fail_at_batch)
        )
    return run_training(versions=VersionedTable(spark, f"{root}/versions"))
