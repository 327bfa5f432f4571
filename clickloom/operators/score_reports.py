"""Reports on scored outcomes: thresholds, score bands, ranking within requests, and drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    call_function,
    col,
    count,
    date_add,
    explode,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    sequence,
    split,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from clickloom.operators.metrics import metrics, metrics_from_counts, roc_curve
from clickloom.plans.lineage import reliable_checkpoint

# At this accuracy, the quantile sketch's rank error is at most 1 / 10,000 of the row count.
_SKETCH_ACCURACY = 10_000
_POINTS_PER_SKETCH = 1_000


def with_score_date(scores: DataFrame) -> DataFrame:
    """Filter to rows with a non-null ``scored_at`` and add its date as ``score_date``."""
    return scores.filter(isnotnull("scored_at")).withColumn(
        "score_date", col("scored_at").cast("date")
    )


def calibration_bands(label_counts: DataFrame, bands: int) -> DataFrame:
    """Compare predicted and observed rates in roughly equal-sized bands, with the highest scores in band 1.

    Tied scores share a band. ``captured`` is the cumulative recall over this band and all higher-scoring bands.
    """
    curve, totals = roc_curve(label_counts)
    sample_count = col("positives") + col("negatives")
    higher_score_count = col("fp") + col("tp") - sample_count
    band = 1 + call_function(
        "div", bands * higher_score_count, lit(max(1, totals["fp"] + totals["tp"]))
    )
    return curve.groupBy(band.cast("int").alias("band")).agg(
        F.sum(sample_count).alias("samples"),
        F.sum("positives").alias("positives"),
        F.min("p").alias("min_p"),
        F.max("p").alias("max_p"),
        (F.sum(col("p") * sample_count) / F.sum(sample_count)).alias("mean_p"),
        (F.sum("positives") / F.sum(sample_count)).alias("positive_rate"),
        try_divide(F.max("tp"), lit(totals["tp"])).alias("captured"),
    )


def thresholds_for_budgets(
    label_counts: DataFrame, budget_percents: Sequence[int]
) -> DataFrame:
    """For each budget, find the lowest threshold whose false positive rate is at most that percentage."""
    curve, totals = roc_curve(label_counts)

    def select_operating_point(percent: int) -> Column:
        within_budget = col("fp") <= percent * totals["fp"] // 100
        return struct(
            lit(percent).alias("budget_percent"),
            F.min(when(within_budget, col("p"))).alias("threshold"),
            *(
                zeroifnull(F.max(when(within_budget, col(name)))).alias(name)
                for name in ("fp", "tp")
            ),
        )

    operating_points = curve.agg(
        array(*map(select_operating_point, budget_percents)).alias("points")
    ).select(inline("points"))
    precision = try_divide("tp", col("tp") + col("fp"))
    recall = try_divide("tp", lit(totals["tp"]))
    return operating_points.withColumns({"precision": precision, "recall": recall})


def auc_within_requests(scored: DataFrame) -> DataFrame:
    """Compute the unweighted and sample-weighted mean AUC over requests that have both labels."""
    request_metrics = metrics(scored.filter(isnotnull("request_id")), by=["request_id"])
    mixed_sample_count = F.sum(when(isnotnull("auc"), col("samples")))
    return request_metrics.agg(
        count("*").alias("requests"),
        count("auc").alias("mixed_requests"),
        zeroifnull(mixed_sample_count).alias("mixed_samples"),
        avg("auc").alias("mean_auc"),
        (F.sum(col("auc") * col("samples")) / mixed_sample_count).alias("weighted_auc"),
    )


def daily_score_quantiles(scores: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Compute approximate daily score percentiles in a single pass with a mergeable sketch."""
    quantiles = percentile_approx(
        "p", [percentile / 100 for percentile in percentiles], _SKETCH_ACCURACY
    )
    daily_stats = (
        with_score_date(scores)
        .groupBy("score_date")
        .agg(count("*").alias("samples"), quantiles.alias("score"))
    )
    percentile_scores = arrays_zip(lit(list(percentiles)).alias("pct"), "score")
    return daily_stats.select(
        "score_date", "samples", inline(percentile_scores)
    ).select("score_date", "pct", "samples", "score")


def rolling_auc_estimate(scored: DataFrame, days: int) -> DataFrame:
    """For each date with scores, compute exact counts and approximate AUC over a trailing window of ``days`` days.

    A single pass summarises each day and label as 1,000 evenly spaced quantiles, each representing an
    equal share of its rows; windows are built from these quantiles alone. The error in each class's
    distribution is at most 1/2,000 plus the sketch error, so the AUC error is below 0.002. Quantiles
    are rank-based, so the bound holds however tightly the scores are clustered.
    """
    quantile_levels = ",".join(
        str((index + 0.5) / _POINTS_PER_SKETCH) for index in range(_POINTS_PER_SKETCH)
    )
    quantiles = percentile_approx(
        "p", split(lit(quantile_levels), ",").cast("array<double>"), _SKETCH_ACCURACY
    )
    by_day_and_label = with_score_date(scored).groupBy(
        col("score_date").alias("day"), "label"
    )
    sketches = reliable_checkpoint(
        by_day_and_label.agg(count("*").alias("rows"), quantiles.alias("points"))
    )

    day = col("day")
    label = col("label")
    row_count = col("rows")
    windows = sketches.withColumn(
        "score_date", explode(sequence(day, date_add(day, days - 1)))
    )
    windows = windows.join(
        sketches.select(day.alias("score_date")), "score_date", "semi"
    )
    label_counts = (
        windows.select("score_date", label, row_count, explode("points").alias("p"))
        .groupBy("score_date", "p")
        .agg(
            F.sum(row_count * (1 - label)).alias("negatives"),
            F.sum(row_count * label).alias("positives"),
        )
    )
    # Rescale the counts: each quantile was weighted by its sketch's full row count to keep integer weights.
    exact_counts = (
        call_function("div", name, lit(_POINTS_PER_SKETCH)).alias(name)
        for name in ("samples", "positives")
    )
    return metrics_from_counts(label_counts, by=["score_date"]).select(
        "score_date", *exact_counts, "auc"
    )
