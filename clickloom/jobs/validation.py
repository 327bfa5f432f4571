"""Model validation without a test folder: k-fold cross-validation, time-based splits and weekly evaluation."""

from __future__ import annotations

import statistics
from collections import defaultdict
from dataclasses import replace as with_changes
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get

from clickloom.jobs.evaluation import evaluate_model
from clickloom.jobs.models import ModelSource, get_source_paths, load_model
from clickloom.jobs.samples import export_daily_samples
from clickloom.operators.batches import Batch, ensure_line_ids, store_batch
from clickloom.operators.evaluation import evaluate_variants
from clickloom.operators.metrics import metrics
from clickloom.operators.models import union_variants
from clickloom.operators.samples import assemble_samples, drop_slots, validate_days
from clickloom.operators.scoring import score_variants
from clickloom.operators.training import fit
from clickloom.plans.lineage import ScratchSpace
from clickloom.plans.shaping import create_local_df
from clickloom.settings import (
    DEFAULT_RULES,
    DEFAULT_TRAINING,
    Exclusion,
    SampleRules,
    Training,
)
from clickloom.sources.impression_log import SIDES, validate_log, read_log
from clickloom.sources.lines import LineSource, resolve_line_source
from clickloom.sources.sample_text import check_sample_lines
from clickloom.sources.storage import (
    Paths,
    check_outputs,
    literally,
    subfolder,
    write_table,
)


def cross_validate(
    spark: SparkSession,
    train: LineSource | Paths,
    scores_table: str,
    folds: int = 5,
    training: Training = DEFAULT_TRAINING,
    *,
    quarantine: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Run k-fold cross-validation, split by file, and write the out-of-fold scores.

    Files with samples are assigned to folds round-robin in name order. Returns one row per
    non-empty fold, each including the mean and standard deviation of AUC across folds.
    """
    if folds < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, not {folds}")
    source = resolve_line_source(spark, train)
    fold_col = col("fold")
    check_outputs(spark, [scores_table, quarantine], replace, inputs=[source.path])
    with ScratchSpace(spark) as scratch:
        with source.checked(check_sample_lines) as lines:
            valid_samples = lines.set_aside(quarantine, replace)
            names = sorted(
                name
                for (name,) in valid_samples.select("file_name").distinct().collect()
            )
            file_folds = create_local_df(
                spark,
                [(n, i % folds) for i, n in enumerate(names)],
                "file_name string, fold int",
            )
            samples = store_batch(
                valid_samples.join(file_folds, "file_name"), scratch, carry=["fold"]
            ).samples

        batches = [
            Batch.of(samples.filter(fold_col != fold_id))
            for fold_id in range(min(folds, len(names)) or 1)
        ]
        models = [_train_model(batch, training, scratch) for batch in batches]
        scored = score_variants(
            samples, union_variants(models), [training.settings.has_bias] * len(models)
        )
        oof_scores = scored.select(
            "line_id", fold_col, "label", get("scores", fold_col).alias("p")
        )
        results = metrics(
            write_table(oof_scores, scores_table, replace=replace), by=["fold"]
        ).collect()
        sizes = [(batch.size, model.count()) for batch, model in zip(batches, models)]

    aucs = [row.auc for row in results if row.auc is not None]
    auc_stats = statistics.fmean(aucs) if aucs else None, (
        statistics.stdev(aucs) if len(aucs) > 1 else None
    )
    rows = (
        (
            r.fold,
            *sizes[r.fold],
            r.samples,
            r.positives,
            r.auc,
            r.oe,
            r.log_loss,
            *auc_stats,
        )
        for r in sorted(results)
    )
    schema = (
        "fold int, train_samples bigint, model_features bigint, samples bigint, positives bigint,"
        " auc double, oe double, log_loss double, mean_auc double, sd_auc double"
    )
    return create_local_df(spark, rows, schema)


def run_exclusion_ablation(
    log: DataFrame,
    split_day: str,
    training: Training = DEFAULT_TRAINING,
    *,
    rules: SampleRules = DEFAULT_RULES,
    quarantine: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Compare the baseline rules against runs with the item or the user exclusion disabled.

    Each run trains on the days before ``split_day`` and tests on the rest; the ``lifted`` column names
    the disabled exclusion. The log is parsed once, and each row has the same shard and training order
    in all three runs.
    """
    spark = log.sparkSession
    is_train = col("dt") < str(date.fromisoformat(split_day))
    check_outputs(spark, [quarantine], replace)
    rule_sets = {"none": rules} | {
        side: with_changes(rules, **{f"{side}_exclusion": Exclusion()})
        for side in SIDES
    }
    rows = []
    with ScratchSpace(spark) as scratch:
        with validate_days(validate_log(log)).cached() as validated:
            valid_rows = ensure_line_ids(
                validated.set_aside(quarantine, replace),
                "dt",
                "pos",
                "action_type",
                *SIDES,
            )
            parsed_log = validated.with_rows(scratch.store(valid_rows))
        for disabled_exclusion, rule_set in rule_sets.items():
            samples = store_batch(
                assemble_samples(parsed_log, rule_set).rows, scratch, carry=["dt"]
            ).samples
            batch = Batch.of(
                drop_slots(samples.filter(is_train), training.blocked_slots)
            )
            model = union_variants(
                [
                    scratch.store(
                        fit(
                            [batch], None, training.settings, training.sharding, scratch
                        )
                    )
                ]
            )
            [result] = evaluate_variants(
                samples.filter(~is_train), model, [training.settings.has_bias]
            ).collect()
            test_metrics = result.samples, result.positives, result.auc, result.log_loss
            rows.append(
                (
                    disabled_exclusion,
                    batch.size,
                    batch.occurrences,
                    result.model_features,
                    *test_metrics,
                )
            )
    schema = (
        "lifted string, train_samples bigint, train_occurrences bigint, model_features bigint,"
        " samples bigint, positives bigint, auc double, log_loss double"
    )
    return create_local_df(spark, rows, schema)


def evaluate_by_week(
    spark: SparkSession,
    log_table: str,
    model: ModelSource,
    output: str,
    *,
    has_bias: bool = True,
    day_column: str = "dt",
    quarantine: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Export the log as daily sample folders, then evaluate a model on each week and on all days (``all``).

    Each week is identified by the date of its Monday. Samples are written to ``output/samples`` and
    each test set's metrics file to ``output/metrics``.
    """
    check_outputs(
        spark,
        [f"{output}/samples", f"{output}/metrics", quarantine],
        replace,
        inputs=[get_source_paths(model)],
    )
    log = read_log(spark, log_table, day_column)
    log_quarantine = subfolder(quarantine, "log")
    folders = export_daily_samples(
        log, f"{output}/samples", quarantine=log_quarantine, replace=replace
    )
    folders_by_week = defaultdict(list)
    for day, folder in folders.items():
        folders_by_week[str(day - timedelta(day.weekday()))].append(folder)
    test_sets = [
        (week_start, len(week_folders), week_folders)
        for week_start, week_folders in folders_by_week.items()
    ]
    if folders:
        test_sets.append(("all", len(folders), f"{literally(output)}/samples/day=*"))

    metric_names = (
        "samples",
        "positives",
        "auc",
        "oe",
        "oe_compat",
        "mae",
        "mae_compat",
    )
    rows = []
    with ScratchSpace(spark) as scratch:
        weights = load_model(model, scratch, subfolder(quarantine, "model"), replace)
        for name, day_count, test in test_sets:
            result = evaluate_model(
                spark,
                weights,
                test,
                f"{output}/metrics/{name}",
                has_bias=has_bias,
                replace=replace,
            )
            rows.append((name, day_count, *(result[metric] for metric in metric_names)))
    metric_fields = ", ".join(f"{metric} double" for metric in metric_names[2:])
    return create_local_df(
        spark,
        rows,
        f"test_set string, days bigint, samples bigint, positives bigint, {metric_fields}",
    )


def _train_model(batch: Batch, training: Training, scratch: ScratchSpace) -> DataFrame:
    filtered_batch = batch.without_slots(training.blocked_slots)
    return scratch.store(
        fit([filtered_batch], None, training.settings, training.sharding, scratch)
    )
