"""Exact ranking and calibration metrics over any number of scores.

All metrics are derived from *label counts*: the ``negatives`` and ``positives`` at each distinct score
``p``. Counts are pre-aggregated before any shuffle, so heavily tied scores cause no skew, and they can be
summed across input batches.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    explode,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from clickloom.functions.logistic import summed_log_loss
from clickloom.plans.ordering import (
    RANGE_ID_COLUMN,
    partition_by_range,
    repartition_by_range_id,
    running_totals,
)

# Pair counts can overflow a bigint, and sums of doubles would depend on the order of addition.
_PAIR_COUNT_TYPE = "decimal(38, 0)"


def filter_valid_probabilities(scores: DataFrame) -> DataFrame:
    """Keep rows whose ``p`` is in [0, 1], normalizing negative zero to zero."""
    return scores.filter(col("p").between(-0.0, 1.0)).withColumn("p", F.abs("p"))


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep rows whose ``p`` is in [0, 1] and whose ``label`` is 0 or 1."""
    return filter_valid_probabilities(scores).filter(col("label").isin(0, 1))


def count_labels_by_score(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    label = col("label")
    return scored.groupBy(*by, "p").agg(
        F.sum(1 - label).alias("negatives"), F.sum(label).alias("positives")
    )


def metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute metrics for rows with ``p`` and ``label``; see ``metrics_from_counts``."""
    return metrics_from_counts(count_labels_by_score(scored, by), by)


def metrics_from_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row of metrics per group, or exactly one row without ``by``. A metric with a zero denominator is null.

    * ``auc``: the fraction of positive-negative pairs in which the positive scores higher, with ties counting half.
    * ``oe``: the ratio of observed to expected positives, where the expected count is the sum of all scores.
    * ``mae``: the mean absolute error between a sample's score and the positive rate at that score.
    * ``oe_compat`` and ``mae_compat``: the variants written to the three-line metrics file. The first
      sums each distinct score only once; the second truncates the rate to 0 unless it is 1. Without
      tied scores they equal ``oe`` and ``mae``.
    * ``log_loss`` and ``mean_p``: the means over all samples.
    """
    return metric_sums(counts, by).select(*by, *_metric_columns())


def metric_sums(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the metric numerators. ``half_wins`` counts 2 for each concordant pair and 1 for each tie.

    Scores are range-partitioned, so a group of any size is distributed across tasks. Pairs within
    a range are counted with a window; pairs across ranges are derived from the per-range totals.
    """
    score_desc = desc("p")
    cumulative_window = (
        Window.partitionBy(*by, RANGE_ID_COLUMN)
        .orderBy(score_desc)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partitioned = repartition_by_range_id(partition_by_range(counts, [*by, score_desc]))
    ranked = partitioned.withColumn(
        "positives_so_far", F.sum("positives").over(cumulative_window)
    )
    range_aggs, group_aggs = _metric_aggregates()
    return (
        ranked.groupBy(*by, RANGE_ID_COLUMN)
        .agg(*range_aggs)
        .groupBy(*by)
        .agg(*group_aggs)
    )


def pair_count(left: Column, right: Column) -> Column:
    """Return the exact product of two counts."""
    return left.cast(_PAIR_COUNT_TYPE) * right


def compute_auc(
    half_wins: Column, positives: Column | int, negatives: Column | int
) -> Column:
    return try_divide(half_wins.cast("double"), lit(2.0) * positives * negatives)


def roc_curve(counts: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Add ``fp`` and ``tp``, the negatives and positives that score at least ``p``, and return their totals."""
    return running_totals(counts, [desc("p")], {"fp": "negatives", "tp": "positives"})


def with_outcomes_above(
    df: DataFrame, counts: DataFrame, spread_by: Sequence[str]
) -> DataFrame:
    """Add ``half_negatives_above`` and ``half_positives_above``, which count 2 for each outcome in
    ``counts`` that scores higher than the row's ``p`` and 1 for each tie.

    The counts are unioned in twice, as boundary rows that sort just before and just after the rows with
    the same score, then summed with a running total. Unlike a join on ``p``, this handles scores
    missing from ``counts``, and ``spread_by`` lets the rows of one hot score span many tasks.
    """
    boundary_rows = counts.select(
        "p",
        col("negatives").alias("fence_negatives"),
        col("positives").alias("fence_positives"),
        explode(lit([-1, 1])).alias("fence"),
    )
    data_rows = df.withColumns(
        dict.fromkeys(("fence_negatives", "fence_positives", "fence"), lit(0))
    )
    sums = {
        "half_negatives_above": "fence_negatives",
        "half_positives_above": "fence_positives",
    }
    merged = data_rows.unionByName(boundary_rows, allowMissingColumns=True)
    ranked, _ = running_totals(merged, [desc("p"), "fence", *spread_by], sums)
    return ranked.filter(col("fence") == 0).drop("fence", *sums.values())


@cache
def _metric_columns() -> list[Column]:
    positives = col("positives")
    sample_count = positives + col("negatives")
    return [
        zeroifnull(sample_count).alias("samples"),
        zeroifnull(positives).alias("positives"),
        compute_auc(col("half_wins"), positives, col("negatives")).alias("auc"),
        try_divide(positives, "expected").alias("oe"),
        try_divide(positives, "distinct_expected").alias("oe_compat"),
        try_divide("gap", sample_count).alias("mae"),
        try_divide("truncated_gap", sample_count).alias("mae_compat"),
        try_divide("loss", sample_count).alias("log_loss"),
        try_divide("expected", sample_count).alias("mean_p"),
    ]


@cache
def _metric_aggregates() -> tuple[list[Column], list[Column]]:
    """Return the partial aggregates for each score range and the final aggregates for each group."""
    p = col("p")
    positives = col("positives")
    negatives = col("negatives")
    sample_count = positives + negatives
    terms = {
        "positives": positives,
        "negatives": negatives,
        "half_wins": pair_count(2 * col("positives_so_far") - positives, negatives),
        "expected": p * sample_count,
        "distinct_expected": p,
        "gap": F.abs(p * sample_count - positives),
        "truncated_gap": when(negatives == 0, 1 - p).otherwise(p) * sample_count,
        "loss": summed_log_loss(p, positives, negatives),
    }
    totals = {name: F.sum(name) for name in terms}
    totals["half_wins"] += _half_wins_across_ranges(
        sort_array(collect_list(struct(RANGE_ID_COLUMN, positives, negatives)))
    )
    return [F.sum(terms[name]).alias(name) for name in terms], [
        totals[name].alias(name) for name in terms
    ]


def _half_wins_across_ranges(ranges: Column) -> Column:
    """Sum ``half_wins`` across a group's sorted ranges, pairing each range's negatives with all preceding positives."""

    def make_accumulator(positives: Column, half_wins: Column) -> Column:
        return struct(
            positives.cast("bigint").alias("positives"),
            half_wins.cast(_PAIR_COUNT_TYPE).alias("half_wins"),
        )

    def merge_range(acc: Column, range_counts: Column) -> Column:
        range_half_wins = pair_count(2 * acc.positives, range_counts.negatives)
        return make_accumulator(
            acc.positives + range_counts.positives, acc.half_wins + range_half_wins
        )

    return aggregate(ranges, make_accumulator(lit(0), lit(0)), merge_range).half_wins
