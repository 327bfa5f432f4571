"""Queries that score holdout samples and the impression log with the stored models."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clickloom.jobs.evaluation import score_impressions
from clickloom.jobs.models import purge_blocked_slots
from clickloom.jobs.validation import evaluate_by_week
from clickloom.operators import evaluation
from clickloom.operators.log_reports import rerank_requests
from clickloom.operators.models import recompute_weights
from clickloom.operators.ranking import replay_requests
from clickloom.operators.samples import build_samples
from clickloom.operators.scoring import explain_scores, score
from clickloom.plans.lineage import reliable_checkpoint, new_temp_path
from clickloom.settings import STANDARD_SETTINGS
from clickloom.sources.lines import LineTable
from clickloom.sources.storage import write_table
from clickloom.sources.tables import Tables

_QUALITY_COLUMNS = ("model_features", "nonzero", "samples", "auc", "oe", "log_loss")


def score_samples(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Score the holdout samples with the saved model and write their margins and probabilities to a table."""
    reader = Tables(spark, tables)
    scores = score(reader.holdout_samples(), reader.saved_model()).select(
        "line_id", "label", "margin", "p"
    )
    return write_table(scores, output or new_temp_path(spark, "sample-scores"))


def score_log(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Score the full raw log with the saved model and write the predictions partitioned by day."""
    reader = Tables(spark, tables)
    output = output or new_temp_path(spark, "log-scores")
    scores = score_impressions(
        reader.log(),
        reader.saved_model(),
        f"{output}/scores",
        quarantine=f"{output}/quarantine",
    )
    return scores.drop("day")


def request_top_items(spark: SparkSession, tables: str, items: int = 3) -> DataFrame:
    """Return the top items per logged request, re-ranked by the saved model without position bias."""
    reader = Tables(spark, tables)
    return rerank_requests(reader.log(), reader.saved_model(), items)


def rerank_replay(spark: SparkSession, tables: str) -> DataFrame:
    """Replay logged requests to measure whether the saved model ranks positives higher than the served order did."""
    reader = Tables(spark, tables)
    return replay_requests(reader.log(), reader.saved_model())


def evaluate_folders_job(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Evaluate the saved model on daily sample directories, per week and overall, reading the log from a temp view."""
    reader = Tables(spark, tables)
    output = output or new_temp_path(spark, "weekly-evaluation")
    view_name = f"impression_log_{uuid.uuid4().hex}"
    model = LineTable(reader.read("model_lines"), subfolders=True)
    reader.log().createTempView(view_name)
    try:
        return evaluate_by_week(
            spark, view_name, model, output, quarantine=f"{output}/quarantine"
        )
    finally:
        spark.catalog.dropTempView(view_name)


def score_explanations(
    spark: SparkSession, tables: str, features: int = 3
) -> DataFrame:
    """Return the top contributing features for each holdout prediction."""
    reader = Tables(spark, tables)
    return explain_scores(reader.holdout_samples(), reader.saved_model(), features)


def metrics_by_position(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the saved model's ranking and calibration metrics on the log, grouped by list position."""
    reader = Tables(spark, tables)
    position_metrics = evaluation.evaluate(
        build_samples(reader.log()).accepted(), reader.saved_model(), by=["pos"]
    )
    return position_metrics.select("pos", "samples", "positives", "mean_p", "oe", "auc")


def model_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the saved and candidate models on the holdout samples. On a tie, the saved model is marked ``best``."""
    reader = Tables(spark, tables)
    models = {"saved": reader.saved_model(), "candidate": reader.candidate_model()}
    return evaluation.compare_models(reader.holdout_samples(), **models).select(
        "model", *_QUALITY_COLUMNS, "best"
    )


def auc_gain_interval(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a 95% confidence interval for the candidate's AUC gain over the saved model."""
    reader = Tables(spark, tables)
    return evaluation.compute_auc_gain(
        reader.holdout_samples(), reader.saved_model(), reader.candidate_model()
    )


def slot_ablation(spark: SparkSession, tables: str) -> DataFrame:
    """Measure each slot's contribution by evaluating the saved model without it."""
    reader = Tables(spark, tables)
    return evaluation.ablate_slots(reader.holdout_samples(), reader.saved_model())


def blocked_weights_purge(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the saved model with blocked-slot weights removed, and compare holdout metrics before and after."""
    reader = Tables(spark, tables)
    saved = reliable_checkpoint(reader.saved_model())
    purged = purge_blocked_slots(
        saved, reader.blocked_slots(), output or new_temp_path(spark, "purged-model")
    )
    report = evaluation.compare_models(
        reader.holdout_samples(), before=saved, after=purged
    )
    return report.select(col("model").alias("stage"), *_QUALITY_COLUMNS)


def l1_sparsity_path(
    spark: SparkSession, tables: str, thresholds: Sequence[int] = (0, 1, 2, 4, 8, 16)
) -> DataFrame:
    """Evaluate the saved model's sparsity/quality trade-off across L1 thresholds, without retraining."""
    reader = Tables(spark, tables)
    models = recompute_weights(
        reader.saved_model(),
        [replace(STANDARD_SETTINGS, lambda1=l1) for l1 in thresholds],
    )
    report = evaluation.evaluate_variants(
        reader.holdout_samples(), models, [True] * len(thresholds)
    )
    return report.select(
        lit(list(thresholds))[col("variant")].alias("lambda1"),
        "nonzero",
        "auc",
        "oe",
        "log_loss",
    )
