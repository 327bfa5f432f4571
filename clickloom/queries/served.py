"""Queries over the scores served in production and their observed outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickloom.operators import score_reports
from clickloom.operators.metrics import (
    metrics,
    roc_curve,
    count_labels_by_score,
    filter_valid_scores,
    filter_valid_probabilities,
)
from clickloom.operators.recalibration import recalibration_report
from clickloom.sources.tables import Tables


def roc_points(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the full ROC curve: label counts at each distinct score and cumulative counts at or above it."""
    curve, _ = roc_curve(count_labels_by_score(_read_valid_scores(spark, tables)))
    return curve


def score_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute exact AUC, observed/expected ratio, calibration error and log loss over all served scores."""
    return metrics(_read_valid_scores(spark, tables)).drop("mean_p")


def metrics_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Compute daily ranking and calibration metrics."""
    daily_metrics = metrics(
        score_reports.with_score_date(_read_valid_scores(spark, tables)),
        by=["score_date"],
    )
    return daily_metrics.select(
        "score_date", "samples", "positives", "auc", "oe", "mae", "log_loss"
    )


def request_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Compute group AUC, which measures ranking quality within each request rather than across requests."""
    return score_reports.auc_within_requests(_read_valid_scores(spark, tables))


def calibration_deciles(spark: SparkSession, tables: str) -> DataFrame:
    """Compare predicted and observed rates per score decile and report the cumulative share of positives."""
    return score_reports.calibration_bands(
        count_labels_by_score(_read_valid_scores(spark, tables)), bands=10
    )


def operating_points(
    spark: SparkSession, tables: str, budget_percents: Sequence[int] = (1, 5, 10, 20)
) -> DataFrame:
    """Return the score threshold, precision and recall for each false positive rate budget."""
    return score_reports.thresholds_for_budgets(
        count_labels_by_score(_read_valid_scores(spark, tables)), budget_percents
    )


def score_recalibration(spark: SparkSession, tables: str) -> DataFrame:
    """Recalibrate the served scores against observed outcomes and report the correction and the improvement."""
    return recalibration_report(_read_valid_scores(spark, tables))


def approx_rolling_auc(
    spark: SparkSession, tables: str, window_days: int = 7
) -> DataFrame:
    """Estimate each day's AUC over a trailing window (one week by default), to within 0.002."""
    return score_reports.rolling_auc_estimate(
        _read_valid_scores(spark, tables), window_days
    )


def approx_score_quantiles(
    spark: SparkSession,
    tables: str,
    percentiles: Sequence[int] = (1, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate daily score quantiles to detect drift before labels are available."""
    scores = filter_valid_probabilities(Tables(spark, tables).read("served_scores"))
    return score_reports.daily_score_quantiles(scores, percentiles)


def _read_valid_scores(spark: SparkSession, tables: str) -> DataFrame:
    return filter_valid_scores(Tables(spark, tables).read("served_scores"))
