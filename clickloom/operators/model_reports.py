"""Model diagnostics: weight diffs, feature coverage, top weights and stale features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count_if,
    datediff,
    explode,
    lit,
    min_by,
    nvl,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from clickloom.functions.features import BIAS_ID, slot_of
from clickloom.functions.logistic import ftrl_weight
from clickloom.operators.feature_reports import summarize_feature_occurrences
from clickloom.operators.models import serving_weights
from clickloom.plans.lineage import reliable_checkpoint
from clickloom.plans.ordering import top_per_group
from clickloom.settings import Settings


def diff_by_slot(old_model: DataFrame, new_model: DataFrame) -> DataFrame:
    """Report added, removed and shared feature ids and weight changes per slot. Missing weights count as 0."""
    before, after = col("before"), col("after")
    joined = old_model.select(
        "feature_id", col("w").cast("double").alias("before")
    ).join(
        new_model.select("feature_id", col("w").cast("double").alias("after")),
        "feature_id",
        "full",
    )
    delta = zeroifnull(after) - zeroifnull(before)
    return joined.groupBy(slot_of("feature_id").alias("slot")).agg(
        count_if(before.isNull()).alias("added"),
        count_if(after.isNull()).alias("removed"),
        count_if(before.isNotNull() & after.isNotNull()).alias("shared"),
        count_if(before * after < 0).alias("sign_flips"),
        F.max(F.abs(delta)).alias("max_change"),
        sqrt(F.sum(delta * delta)).alias("distance"),
    )


def coverage_by_slot(samples: DataFrame, model: DataFrame) -> DataFrame:
    """Report model size, sparsity, and counts of unknown and unused features per slot."""
    feature_counts = (
        samples.select(explode("ids").alias("feature_id")).groupBy("feature_id").count()
    )
    w, count = col("w"), col("count")
    return (
        feature_counts.join(model.select("feature_id", w), "feature_id", "full")
        .groupBy(slot_of("feature_id").alias("slot"))
        .agg(
            F.count(w).alias("model_features"),
            count_if(w != 0).alias("nonzero"),
            zeroifnull(F.sum(count)).alias("occurrences"),
            zeroifnull(F.sum(when(w.isNull(), count))).alias("unknown_occurrences"),
            count_if(w.isNull()).alias("unknown_ids"),
            count_if(count.isNull()).alias("unused_features"),
        )
    )


def top_weights_by_slot(
    model: DataFrame, feature_names: DataFrame, top_n: int
) -> DataFrame:
    """Return each slot's top weights by magnitude, with each id's most frequent key in ``feature_names``."""
    top_weights = top_per_group(
        serving_weights(model), "slot", [F.abs("w").desc(), asc("feature_id")], top_n
    )
    most_frequent_key = min_by(
        "feature_key", struct(-col("occurrences"), "feature_key")
    )
    key_lookup = feature_names.groupBy("feature_id").agg(
        most_frequent_key.alias("feature_key"),
        F.sum("occurrences").alias("occurrences"),
    )
    report = top_weights.join(key_lookup, "feature_id", "left").fillna(
        0, ["occurrences"]
    )
    return report.select(
        "slot", "place", "feature_id", "w", "feature_key", "occurrences"
    )


def mark_stale(model: DataFrame, samples: DataFrame, window_days: int) -> DataFrame:
    """Add each feature's ``last_seen`` date in the dated samples and an ``expired`` flag.

    The window ends on the latest sample date. The bias never expires. If there are no samples,
    no feature expires, so a logging outage cannot empty the model.
    """
    last_seen_dates = reliable_checkpoint(
        summarize_feature_occurrences(samples).select(
            "feature_id", col("last_day").alias("last_seen")
        )
    )
    latest_day = last_seen_dates.agg(F.max("last_seen")).first()[0]
    is_recent = nvl(
        datediff(lit(latest_day), "last_seen") < window_days, lit(latest_day is None)
    )
    return model.join(last_seen_dates, "feature_id", "left").withColumn(
        "expired", ~is_recent & (col("feature_id") != BIAS_ID)
    )


def shard_disagreement_by_slot(states: DataFrame) -> DataFrame:
    """Report per-slot weight divergence across shards before averaging.

    Among features updated by multiple shards, ``sign_conflicts`` counts those with both positive and
    negative weights, and a feature's spread is its maximum weight minus its minimum. Averaging discards
    these differences, so many conflicts in a slot suggest using fewer, larger shards.
    """
    w = col("w").cast("double")
    min_weight = col("low")
    max_weight = col("high")
    feature_stats = states.groupBy("feature_id").agg(
        F.count("*").alias("shards"), F.min(w).alias("low"), F.max(w).alias("high")
    )
    spread = when(col("shards") > 1, max_weight - min_weight)
    return feature_stats.groupBy(slot_of("feature_id").alias("slot")).agg(
        F.count("*").alias("features"),
        F.count(spread).alias("shared_features"),
        count_if((min_weight < 0) & (max_weight > 0)).alias("sign_conflicts"),
        avg(spread).alias("mean_spread"),
        F.max(spread).alias("max_spread"),
    )


def weight_shifts_by_slot(model: DataFrame, settings: Settings) -> DataFrame:
    """Report how much each slot's weights would shift if training resumed with ``settings``.

    A feature's next update replaces its stored weight with one derived from its FTRL accumulators.
    The two differ after averaging without reconciliation, and after a settings change.
    """
    w, implied_weight = col("w"), col("implied")
    abs_shift = F.abs(implied_weight.cast("double") - w)
    with_implied_weights = model.withColumn(
        "implied", ftrl_weight(col("z"), col("n"), settings)
    )
    return with_implied_weights.groupBy(slot_of("feature_id").alias("slot")).agg(
        F.count("*").alias("features"),
        count_if((w != 0) & (implied_weight == 0)).alias("would_vanish"),
        count_if((w == 0) & (implied_weight != 0)).alias("would_appear"),
        avg(abs_shift).alias("mean_jump"),
        F.max(abs_shift).alias("max_jump"),
    )
