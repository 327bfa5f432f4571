"""Training runs and experiments on the standard tables.

Runs that use ``SEQUENTIAL_SHARDING`` involve no randomness; the others use a fixed seed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickloom.jobs import studies, tuning, validation
from clickloom.jobs.daily import backfill_model_versions, run_daily_pipeline
from clickloom.jobs.recovery import run_recovery_drill
from clickloom.operators.batches import (
    Batch,
    FileGroups,
    group_files,
    store_batch,
    store_batches,
    with_batch_ids,
)
from clickloom.operators.metrics import metrics
from clickloom.operators.samples import build_daily_samples, build_samples, drop_slots
from clickloom.operators.training import fit, progressive_scores, train_shards
from clickloom.plans.lineage import ScratchSpace, reliable_checkpoint, new_temp_path
from clickloom.plans.shaping import create_local_df
from clickloom.queries.log import DEFAULT_DAY
from clickloom.settings import (
    SEQUENTIAL_SHARDING,
    STANDARD_SETTINGS,
    Settings,
    Training,
)
from clickloom.sources.lines import LineTable, TextFile
from clickloom.sources.model_text import MODEL_COLUMNS, read_model
from clickloom.sources.tables import Tables
from clickloom.sources.versions import VersionedTable


def shard_train_pass(spark: SparkSession, tables: str) -> DataFrame:
    """Return each shard's feature states after one training pass, warm-started from the saved model."""
    reader = Tables(spark, tables)
    with ScratchSpace(spark) as scratch:
        batch = store_batch(reader.train_samples(), scratch)
        return reliable_checkpoint(
            train_shards(
                batch, reader.saved_model(), STANDARD_SETTINGS, SEQUENTIAL_SHARDING
            )
        )


def progressive_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Compute per-file metrics by scoring each sample just before training on it; no test set is needed."""
    reader = Tables(spark, tables)
    with ScratchSpace(spark) as scratch:
        batch = store_batch(reader.train_samples(), scratch, carry=["file_name"])
        scores = progressive_scores(
            batch,
            reader.saved_model(),
            STANDARD_SETTINGS,
            SEQUENTIAL_SHARDING,
            carry=["file_name"],
        )
        file_metrics = metrics(scores, by=["file_name"])
        return reliable_checkpoint(
            file_metrics.select(
                "file_name", "samples", "positives", "auc", "oe", "log_loss"
            )
        )


def train_epochs(spark: SparkSession, tables: str, epochs: int = 3) -> DataFrame:
    """Train a model from scratch for several epochs. The result is reproducible on any cluster."""
    with ScratchSpace(spark) as scratch:
        batch = store_batch(Tables(spark, tables).train_samples(), scratch)
        return _fit(
            [batch], None, replace(STANDARD_SETTINGS, epochs=epochs), scratch
        ).select(*MODEL_COLUMNS)


def train_reconciled(spark: SparkSession, tables: str, epochs: int = 2) -> DataFrame:
    """Warm-start from the saved model, reconciling gradient sums with the averaged weights after each epoch."""
    reader = Tables(spark, tables)
    settings = replace(STANDARD_SETTINGS, epochs=epochs, reconcile=True)
    with ScratchSpace(spark) as scratch:
        batch = store_batch(reader.train_samples(), scratch)
        return _fit([batch], reader.saved_model(), settings, scratch).select(
            *MODEL_COLUMNS
        )


def train_warm_start(spark: SparkSession, tables: str, epochs: int = 2) -> DataFrame:
    """Warm-start from the saved model on multi-file batches, using default settings and excluding blocked slots."""
    reader = Tables(spark, tables)
    file_groups = balanced_file_groups(LineTable(reader.read("train_lines")).files())
    samples = with_batch_ids(
        drop_slots(reader.train_samples(), reader.blocked_slots()), file_groups
    )
    with ScratchSpace(spark) as scratch:
        model = _fit(
            store_batches(samples, "batch_id", scratch),
            reader.saved_model(),
            Settings(epochs=epochs),
            scratch,
        )
    return model.select(*MODEL_COLUMNS, col("last_batch").cast("int"))


def train_resume_job(
    spark: SparkSession, tables: str, output: str | None = None, stop_at: int = 4
) -> DataFrame:
    """Continue training the saved model file by file, interrupting the run once and resuming from its checkpoint."""
    reader = Tables(spark, tables)
    output = output or new_temp_path(spark, "resumed-run")
    training = Training(
        sharding=SEQUENTIAL_SHARDING, blocked_slots=reader.blocked_slots()
    )
    lines = LineTable(reader.read_for_parsing("train_lines"))
    run_recovery_drill(
        spark, lines, output, stop_at, training, start_model=reader.saved_model()
    )
    return read_model(spark, f"{output}/model")


def train_by_day(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train the saved model on the log day by day. A rerun with the same ``output`` processes only new days."""
    reader = Tables(spark, tables)
    output = output or new_temp_path(spark, "daily-models")
    model = backfill_model_versions(
        reader.log_with_ids(),
        VersionedTable(spark, f"{output}/models"),
        Training(blocked_slots=reader.blocked_slots()),
        start_model=reader.saved_model(),
        quarantine=f"{output}/quarantine",
    )
    return model.select(*MODEL_COLUMNS, "last_day")


def daily_refresh_job(
    spark: SparkSession, tables: str, output: str | None = None, day: str = DEFAULT_DAY
) -> DataFrame:
    """Run the daily pipeline from log to metrics and return a single summary row."""
    reader = Tables(spark, tables)
    export_counts, train_result, eval_result = run_daily_pipeline(
        reader.log_with_ids(),
        day,
        LineTable(reader.read("model_lines"), subfolders=True),
        LineTable(reader.read_for_parsing("holdout_lines")),
        output or new_temp_path(spark, "daily-refresh"),
        Training(blocked_slots=reader.blocked_slots()),
    )
    eval_metrics = (
        eval_result.samples,
        eval_result.auc,
        eval_result.oe_compat,
        eval_result.mae_compat,
    )
    schema = (
        "dt string, log_rows bigint, rejected_rows bigint, train_samples bigint, model_features bigint,"
        " samples bigint, auc double, oe_compat double, mae_compat double"
    )
    return create_local_df(
        spark,
        [
            (
                day,
                *export_counts,
                train_result.samples,
                train_result.model.count(),
                *eval_metrics,
            )
        ],
        schema,
    )


def config_sweep(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train one model per stored configuration and write the one that ranks the holdout samples best."""
    reader = Tables(spark, tables)
    output = output or new_temp_path(spark, "best-config")
    train_samples = drop_slots(reader.train_samples(), reader.blocked_slots())
    return tuning.sweep_settings(
        reader.read("train_configs"), train_samples, reader.holdout_samples(), output
    )


def train_early_stopping(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train until holdout AUC stops improving, write the best epoch's model and return the AUC per epoch."""
    reader = Tables(spark, tables)
    output = output or new_temp_path(spark, "best-epoch")
    return tuning.train_with_early_stopping(
        reader.train_samples(), reader.holdout_samples(), output
    )


def blocklist_search(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Greedily search for up to three slots whose removal improves the model, and write the best blocklist."""
    reader = Tables(spark, tables)
    output = output or new_temp_path(spark, "best-blocklist")
    steps = tuning.search_blocklist(
        reader.train_samples(),
        reader.holdout_samples(),
        output,
        sharding=SEQUENTIAL_SHARDING,
    )
    return steps.withColumnRenamed("step", "round_no")


def batch_learning_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Report model size and holdout metrics as training files are added."""
    reader = Tables(spark, tables)
    files = LineTable(reader.read("train_lines")).files()
    return studies.compute_learning_curve(
        reader.train_samples(), files, reader.holdout_samples()
    )


def next_day_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """Backtest daily retraining against a static model, evaluating each day of the log before training on it."""
    reader = Tables(spark, tables)
    samples = build_daily_samples(reader.log_with_ids()).accepted()
    return studies.backtest(
        samples, reader.saved_model(), Training(blocked_slots=reader.blocked_slots())
    )


def shard_count_study(
    spark: SparkSession, tables: str, factors: Sequence[int] = (1, 2, 4)
) -> DataFrame:
    """Measure how model quality degrades as the shard count increases."""
    reader = Tables(spark, tables)
    return studies.compare_shard_counts(
        reader.train_samples(), reader.holdout_samples(), factors
    )


def train_with_replication(
    spark: SparkSession, tables: str, factors: Sequence[int] = (1, 3)
) -> DataFrame:
    """Measure how oversampling deep actions affects ranking and calibration."""
    reader = Tables(spark, tables)
    samples = build_samples(reader.log_with_ids()).accepted()
    return studies.compare_replication_factors(
        samples, reader.holdout_samples(), factors
    )


def cross_validation_job(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    settings: Settings = STANDARD_SETTINGS,
    folds: int = 5,
) -> DataFrame:
    """Cross-validate on the training files, write out-of-fold scores and report metrics and their variability."""
    output = output or new_temp_path(spark, "cross-validation")
    training = Training(settings, SEQUENTIAL_SHARDING)
    lines = LineTable(Tables(spark, tables).read_for_parsing("train_lines"))
    quarantine = f"{output}/quarantine"
    return validation.cross_validate(
        spark, lines, f"{output}/scores", folds, training, quarantine=quarantine
    )


def exclusion_rules_study(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    split_date: str = "2025-03-12",
) -> DataFrame:
    """Measure each feature exclusion's impact, training on days before ``split_date`` and evaluating on the rest."""
    reader = Tables(spark, tables)
    output = output or new_temp_path(spark, "exclusion-study")
    training = Training(blocked_slots=reader.blocked_slots())
    return validation.run_exclusion_ablation(
        reader.log_with_ids(), split_date, training, quarantine=f"{output}/quarantine"
    )


def balanced_file_groups(files: Sequence[TextFile]) -> FileGroups:
    """Group files into batches of at most three, closing a batch once it reaches a quarter of the total bytes."""
    return group_files(
        files, files_per_batch=3, max_bytes=sum(file.size for file in files) / 4
    )


def _fit(
    batches: Sequence[Batch],
    start_model: DataFrame | None,
    settings: Settings,
    scratch: ScratchSpace,
) -> DataFrame:
    return reliable_checkpoint(
        fit(batches, start_model, settings, SEQUENTIAL_SHARDING, scratch)
    )
