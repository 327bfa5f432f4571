"""Operations on models represented as DataFrames of feature states.

One DataFrame can hold multiple models, identified by a zero-based ``variant`` column.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from clickloom.functions.features import BIAS_ID, slot_of
from clickloom.functions.logistic import gradient_sum_from_weight, ftrl_weight
from clickloom.plans.shaping import evaluate_once, union_all
from clickloom.settings import Settings
from clickloom.sources.model_text import STATE_COLUMNS, validate_states


def union_variants(models: Iterable[DataFrame]) -> DataFrame:
    return union_all(
        model.withColumn("variant", lit(variant_index))
        for variant_index, model in enumerate(models)
    )


def select_variant(models: DataFrame, variant_index: int) -> DataFrame:
    return models.filter(col("variant") == variant_index).drop("variant")


def get_used_feature_ids(samples: DataFrame, *group_cols: str) -> DataFrame:
    """Return one row per group and distinct ``feature_id`` in its samples, including the bias."""
    ids = concat(array(lit(BIAS_ID).cast("bigint")), "ids")
    return samples.select(*group_cols, explode(ids).alias("feature_id")).distinct()


def lookup_model_states(feature_ids: DataFrame, model: DataFrame) -> DataFrame:
    """Look up the model rows for each group's ids from ``get_used_feature_ids``.

    Spark broadcasts the model only if its estimated size is small enough. The outer join prevents
    Spark from broadcasting the ids, whose row count it underestimates after ``explode``.
    """
    return evaluate_once(feature_ids.join(model, "feature_id", "left"), "w").filter(
        isnotnull("w")
    )


def filter_updated_states(shard_reports: DataFrame) -> DataFrame:
    """Return the valid states of updated features (``cnt`` > 0), deduplicated by feature and shard."""
    return (
        validate_states(shard_reports.filter(col("cnt") > 0))
        .accepted()
        .dropDuplicates(["feature_id", "shard"])
    )


def average_states(
    states: DataFrame,
    model: DataFrame | None = None,
    by: Sequence[str] = (),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Compute each feature's unweighted mean state over the ``shards`` reporting it, plus ``extra`` aggregates.

    The remaining features of ``model`` pass through the same shuffle unchanged, with a shard count of 0.
    """
    all_states = (
        states if model is None else states.unionByName(model, allowMissingColumns=True)
    )
    return all_states.groupBy(*by, "feature_id").agg(*_shard_mean_aggregates(), *extra)


def reconcile(
    model: DataFrame, settings: Settings, where: Column | None = None
) -> DataFrame:
    """Recompute ``z`` to be consistent with a non-zero ``w``, then zero ``w`` where ``z`` is within the
    L1 threshold. Without this, the next update of an averaged feature discards its averaged weight.
    """
    condition = lit(True) if where is None else where
    w, z = col("w"), col("z")
    reconciled_z = when(
        condition & (w != 0), gradient_sum_from_weight(w, col("n"), settings)
    ).otherwise(z)
    thresholded_w = when(
        condition & (F.abs(z) <= settings.lambda1), lit(0.0).cast("float")
    ).otherwise(w)
    return model.withColumn("z", reconciled_z).withColumn("w", thresholded_w)


def upsert(model: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert states into the model by ``feature_id``; ``outcome`` is ``inserted``, ``replaced`` or ``kept``."""
    old_states = model.select("feature_id", struct(*STATE_COLUMNS).alias("old"))
    new_states = updates.select("feature_id", struct(*STATE_COLUMNS).alias("new"))
    merged_cols = (coalesce("new", "old")[name].alias(name) for name in STATE_COLUMNS)
    outcome = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "kept")
        .otherwise("replaced")
    )
    return old_states.join(new_states, "feature_id", "full").select(
        "feature_id", *merged_cols, outcome.alias("outcome")
    )


def serving_weights(model: DataFrame) -> DataFrame:
    """Return only the non-zero weights, which produce exactly the same scores as the full model."""
    return model.filter(col("w") != 0).select(
        "feature_id", slot_of("feature_id").alias("slot"), "w"
    )


def purge_slots(model: DataFrame, slots: Collection[int]) -> DataFrame:
    """Remove the features in ``slots`` from the model, always retaining the bias."""
    return model.filter(
        (col("feature_id") == BIAS_ID) | ~slot_of("feature_id").isin(sorted(slots))
    )


def recompute_weights(
    model: DataFrame, variant_settings: Sequence[Settings]
) -> DataFrame:
    """Recompute weights from the FTRL accumulators, producing one variant per entry in ``variant_settings``."""
    weights = array(
        *(ftrl_weight(col("z"), col("n"), settings) for settings in variant_settings)
    )
    return model.select("feature_id", posexplode(weights).alias("variant", "w"))


def model_sizes(models: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return models.groupBy(*by).agg(
        count("*").alias("model_features"), count_if(col("w") != 0).alias("nonzero")
    )


@cache
def _shard_mean_aggregates() -> tuple[Column, ...]:
    w, z, n = (when(isnotnull("shard"), col(name)) for name in STATE_COLUMNS)
    # Floating-point rounding can put the mean of equal values slightly below them, and n must never decrease.
    means = {"w": avg(w).cast("float"), "z": avg(z), "n": greatest(avg(n), F.min(n))}
    return count("shard").alias("shards"), *(
        coalesce(means[name], F.max(name)).alias(name) for name in means
    )
