"""Platt scaling: calibrate scores to observed outcomes by fitting a slope and intercept on the log-odds."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, log1p, try_divide, when, zeroifnull

from clickloom.functions.logistic import clamp, logit, sigmoid, summed_log_loss
from clickloom.operators.metrics import count_labels_by_score
from clickloom.plans.lineage import ScratchSpace, reliable_checkpoint

LOWEST_SCORE, HIGHEST_SCORE = 0.000001, 0.999999

_MAX_PASSES = 200


class CalibrationCorrection(NamedTuple):
    slope: float
    intercept: float

    def apply(self, p: Column) -> Column:
        return sigmoid(
            self.slope * logit(clamp(p, LOWEST_SCORE, HIGHEST_SCORE)) + self.intercept
        )


def recalibration_report(scored: DataFrame) -> DataFrame:
    """Return one row with the fitted correction and the observed/expected ratio and log loss before and after it.

    The correction and the post-calibration metrics are null if there is no unique optimum.
    """
    with ScratchSpace(scored.sparkSession) as scratch:
        label_counts = scratch.store(
            count_labels_by_score(
                scored.withColumn("p", clamp(col("p"), LOWEST_SCORE, HIGHEST_SCORE))
            )
        )
        return reliable_checkpoint(
            label_counts.agg(*_recalibration_aggregates(fit_correction(label_counts)))
        )


def fit_correction(label_counts: DataFrame) -> CalibrationCorrection | None:
    """Minimise log loss over materialised label counts per clamped score, using Newton's method with step halving.

    Each iteration runs one aggregation that returns six values. Return None if the score ranges of
    the two classes do not overlap, since there is then no unique finite minimum.
    """
    x = logit(col("p"))
    positives = col("positives")
    negatives = col("negatives")
    positive_logits = when(positives > 0, x)
    negative_logits = when(negatives > 0, x)
    classes_overlap, mean_logit, base_odds = label_counts.agg(
        (F.min(positive_logits) < F.max(negative_logits))
        & (F.min(negative_logits) < F.max(positive_logits)),
        F.sum(x * (positives + negatives)) / F.sum(positives + negatives),
        try_divide(F.sum(positives), F.sum(negatives)),
    ).first()
    if not classes_overlap:
        return None

    # Centring keeps the 2 x 2 system well conditioned when scores are tightly clustered. Initialising
    # at the base rate with zero slope is safe however miscalibrated the scores are.
    centred = label_counts.withColumn("x", x - mean_logit)
    aggregates = _loss_and_derivatives()
    params = np.array([0.0, math.log(base_odds)])
    step = np.zeros(2)
    best_loss = math.inf
    for _ in range(_MAX_PASSES):
        slope, offset = (params + step).tolist()
        [(loss, *derivatives)] = (
            centred.withColumn("margin", slope * col("x") + offset)
            .agg(*aggregates)
            .collect()
        )
        gradient = np.array(derivatives[:2])
        hessian = np.array([derivatives[2:4], derivatives[3:]])
        if loss > best_loss * (1 + 1e-12) or np.linalg.det(hessian) <= 0:
            step /= 2
            continue
        params = params + step
        step = -np.linalg.solve(hessian, gradient)
        best_loss = loss
        if -gradient @ step <= 1e-13 * loss:
            slope, offset = (params + step).tolist()
            return CalibrationCorrection(slope, offset - slope * mean_logit)
    raise ArithmeticError(f"recalibration did not converge in {_MAX_PASSES} passes")


def _recalibration_aggregates(correction: CalibrationCorrection | None) -> list[Column]:
    p = col("p")
    positives = col("positives")
    negatives = col("negatives")
    sample_count = F.sum(positives + negatives)
    null_double = lit(None).cast("double")

    def oe_ratio(score: Column) -> Column:
        return try_divide(F.sum(positives), F.sum(score * (positives + negatives)))

    def log_loss(score: Column) -> Column:
        return F.sum(summed_log_loss(score, positives, negatives)) / sample_count

    return [
        zeroifnull(sample_count).alias("samples"),
        (lit(correction.slope) if correction else null_double).alias("slope"),
        (lit(correction.intercept) if correction else null_double).alias("intercept"),
        oe_ratio(p).alias("oe_before"),
        (oe_ratio(correction.apply(p)) if correction else null_double).alias(
            "oe_after"
        ),
        log_loss(p).alias("log_loss_before"),
        (log_loss(correction.apply(p)) if correction else null_double).alias(
            "log_loss_after"
        ),
    ]


def _loss_and_derivatives() -> list[Column]:
    """Return aggregates for the loss, two gradient entries and three unique Hessian entries (slope before offset)."""
    x, margin, positives, negatives = map(
        col, ("x", "margin", "positives", "negatives")
    )
    p_positive = sigmoid(margin)
    p_negative = sigmoid(-margin)
    misclassified_count = when(margin > 0, negatives).otherwise(positives)
    loss = (positives + negatives) * log1p(
        exp(-F.abs(margin))
    ) + misclassified_count * F.abs(margin)
    residual = negatives * p_positive - positives * p_negative
    curvature = (positives + negatives) * p_positive * p_negative
    return [
        F.sum(term)
        for term in (
            loss,
            residual * x,
            residual,
            curvature * x * x,
            curvature * x,
            curvature,
        )
    ]
