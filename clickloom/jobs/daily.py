"""Jobs that incrementally update a model from the impression log."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from clickloom.functions.calendar import date_to_int, int_to_date, is_valid_date
from clickloom.jobs.models import ModelSource, get_source_paths, load_model
from clickloom.jobs.samples import ExportReport, export_samples
from clickloom.jobs.training import TrainingReport, train_and_evaluate
from clickloom.operators.batches import store_batches
from clickloom.operators.samples import build_daily_samples, drop_slots
from clickloom.operators.training import fit
from clickloom.plans.lineage import ScratchSpace, reliable_checkpoint
from clickloom.settings import DEFAULT_RULES, DEFAULT_TRAINING, SampleRules, Training
from clickloom.sources.lines import LineSource
from clickloom.sources.storage import Paths, check_outputs, subfolder
from clickloom.sources.versions import VersionedTable

_SAMPLES_PER_FILE = 500_000


class DailyReport(NamedTuple):
    export: ExportReport
    training: TrainingReport
    metrics: Row


def run_daily_pipeline(
    log: DataFrame,
    day: str,
    start_model: ModelSource | None,
    test: LineSource | Paths,
    root: str,
    training_config: Training = DEFAULT_TRAINING,
    *,
    rules: SampleRules = DEFAULT_RULES,
) -> DailyReport:
    """Build the day's samples, train on them with a warm start from ``start_model``, and evaluate the result.

    Writes ``samples``, ``model``, ``metrics`` and ``quarantine`` under ``root/day``. Reruns are idempotent:
    they overwrite these outputs and start from the same unmodified model, so a day is never applied twice.
    The day is trained as a single batch. The same log and seed produce the same model on any cluster.
    """
    spark = log.sparkSession
    output_path = f"{root}/{date.fromisoformat(day)}"
    check_outputs(
        spark,
        [output_path],
        replace=True,
        inputs=[get_source_paths(start_model), get_source_paths(test)],
    )
    samples_path = f"{output_path}/samples"
    quarantine = f"{output_path}/quarantine"

    export_report = export_samples(
        log,
        day,
        samples_path,
        quarantine=f"{quarantine}/log",
        samples_per_file=_SAMPLES_PER_FILE,
        rules=rules,
        replace=True,
    )
    training_report, metrics = train_and_evaluate(
        spark,
        samples_path,
        f"{output_path}/model",
        replace(training_config, files_per_batch=None),
        start_model=start_model,
        test=test,
        result_folder=f"{output_path}/metrics",
        quarantine=quarantine,
        replace=True,
    )
    return DailyReport(export_report, training_report, metrics)


def backfill_model_versions(
    log: DataFrame,
    versions: VersionedTable,
    training_config: Training = DEFAULT_TRAINING,
    *,
    start_model: ModelSource | None = None,
    quarantine: str | None = None,
    rules: SampleRules = DEFAULT_RULES,
) -> DataFrame:
    """Train on each day after the last published one, in date order, and publish a version per day.

    Returns the latest model, with the ``last_day`` on which each feature was updated. Each day is
    processed only once, so exclude it from ``log`` while waiting for late-arriving rows.
    """
    latest, dt = versions.latest(), col("dt")
    if latest:
        log = log.filter((date_to_int(dt) > latest.notes["day"]) | ~is_valid_date(dt))

    with ScratchSpace(log.sparkSession) as scratch:
        fit_batches = partial(
            fit,
            settings=training_config.settings,
            sharding=training_config.sharding,
            scratch=scratch,
        )
        model_quarantine = subfolder(quarantine, "model")
        model = (
            latest.rows
            if latest
            else load_model(start_model, scratch, model_quarantine, replace=True)
        )
        with build_daily_samples(log, rules).cached() as validated:
            samples = drop_slots(
                validated.set_aside(subfolder(quarantine, "log"), by=["day"]),
                training_config.blocked_slots,
            )
            daily_batches = store_batches(
                samples.withColumn("day", date_to_int(dt)), "day", scratch
            )

        for batch in daily_batches:
            model = versions.publish(fit_batches([batch], model), day=batch.number).rows
        if not daily_batches and not latest:
            model = reliable_checkpoint(fit_batches([], model))
    return model.withColumn("last_day", int_to_date(col("last_batch")))
