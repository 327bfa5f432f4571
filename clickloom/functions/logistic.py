"""Expressions for the logistic link, log loss, and FTRL-Proximal weights and accumulators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    exp,
    greatest,
    least,
    lit,
    log,
    signum,
    sqrt,
    try_divide,
    when,
)

from clickloom.kernels.learner import MARGIN_LIMIT
from clickloom.settings import Settings

_MIN_LIKELIHOOD = 1e-15


def clamp(value: Column, lower: float, upper: float) -> Column:
    return greatest(least(value, lit(upper)), lit(lower))


def clamp_margin(margin: Column) -> Column:
    return clamp(margin, -MARGIN_LIMIT, MARGIN_LIMIT)


def sigmoid(margin: Column) -> Column:
    return 1.0 / (1.0 + exp(-margin))


def logit(p: Column) -> Column:
    return log(p / (1.0 - p))


def summed_log_loss(p: Column, positives: Column, negatives: Column) -> Column:
    """Return the total log loss of all samples with score ``p``; finite even for a score of 0 or 1."""
    epsilon = lit(_MIN_LIKELIHOOD)
    return -positives * log(greatest(p, epsilon)) - negatives * log(
        greatest(1.0 - p, epsilon)
    )


def ftrl_weight(z: Column, n: Column, settings: Settings) -> Column:
    """Compute the FTRL weight from the gradient sum ``z`` and the squared gradient sum ``n``."""
    numerator = signum(z) * settings.lambda1 - z
    weight = when(F.abs(z) <= settings.lambda1, 0.0).otherwise(
        try_divide(numerator, _ftrl_denominator(n, settings))
    )
    return weight.cast("float")


def gradient_sum_from_weight(w: Column, n: Column, settings: Settings) -> Column:
    """Recover the gradient sum from a non-zero weight. This is the inverse of ``ftrl_weight``."""
    thresholded_z = -_ftrl_denominator(n, settings) * w
    return thresholded_z + when(thresholded_z > 0, settings.lambda1).otherwise(
        -settings.lambda1
    )


def _ftrl_denominator(n: Column, settings: Settings) -> Column:
    return (settings.beta + sqrt(n)) / settings.alpha + settings.lambda2
