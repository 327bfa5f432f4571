"""Feature statistics over samples. Hot ids that appear in every sample are pre-aggregated before any shuffle."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    call_function,
    col,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    spark_partition_id,
    transform,
)

from clickloom.functions.features import slot_of
from clickloom.plans.lineage import reliable_checkpoint
from clickloom.plans.ordering import running_totals

# 2^14 registers give a standard error of 0.8 percent.
_DISTINCT_SKETCH_BITS = 14

_SKETCH_BUCKETS = 512


def feature_support(samples: DataFrame) -> DataFrame:
    """Return the occurrence, sample and positive counts and the value range for each feature id."""
    # Append each sample's distinct ids with no value, so counting the null-valued rows gives the sample count.
    exploded_ids = posexplode(concat("ids", array_distinct("ids"))).alias(
        "at", "feature_id"
    )
    value = get("vals", "at")
    return (
        samples.select("label", "vals", exploded_ids)
        .groupBy("feature_id")
        .agg(
            slot_of("feature_id").alias("slot"),
            count(value).alias("occurrences"),
            count_if(value.isNull()).alias("samples"),
            count_if(value.isNull() & (col("label") == 1)).alias("positives"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )


def summarize_feature_occurrences(samples: DataFrame) -> DataFrame:
    """Return ``first_day``, ``last_day`` and ``occurrences`` for each feature id in samples with a ``dt`` column.

    Samples without features are counted under a null id so that their dates are preserved.
    """
    # Dates, unlike strings, are fixed-width, so Spark can compute min and max without a sort-based aggregation.
    occurrences = samples.select(
        col("dt").cast("date"), explode_outer("ids").alias("feature_id")
    )
    return occurrences.groupBy("feature_id").agg(
        F.min("dt").cast("string").alias("first_day"),
        F.max("dt").cast("string").alias("last_day"),
        count("*").alias("occurrences"),
    )


def feature_growth(samples: DataFrame) -> DataFrame:
    """Return the active, new and cumulative feature id counts for each day with samples."""
    daily_ids = samples.select(
        "dt", explode_outer("ids").alias("feature_id")
    ).distinct()
    is_new = isnotnull("feature_id") & (
        col("dt") == F.min("dt").over(Window.partitionBy("feature_id"))
    )
    daily_counts = (
        daily_ids.withColumn("is_new", is_new)
        .groupBy("dt")
        .agg(
            count("feature_id").alias("active_ids"), count_if("is_new").alias("new_ids")
        )
    )
    return running_totals(daily_counts, ["dt"], {"total_ids": "new_ids"})[0]


def slot_presence(samples: DataFrame) -> DataFrame:
    """Return daily slot coverage: the number of samples containing each slot and their ``day_share``.

    A day-over-day drop in coverage indicates an outage of the slot's upstream service.
    """
    # Also count every sample under a null slot to get the daily total in the same pass.
    slots = array_append(
        array_distinct(transform("ids", slot_of)), lit(None).cast("bigint")
    )
    per_slot = samples.select("dt", explode(slots).alias("slot")).groupBy("dt", "slot")
    counts = reliable_checkpoint(per_slot.agg(count("*").alias("samples")))
    totals = counts.filter(isnull("slot")).select("dt", col("samples").alias("total"))
    with_totals = counts.filter(isnotnull("slot")).join(totals, "dt")
    return with_totals.select(
        "dt", "slot", "samples", (col("samples") / col("total")).alias("day_share")
    )


def estimate_distinct_ids(samples: DataFrame) -> DataFrame:
    """Return the exact occurrence count and a HyperLogLog estimate of distinct ids for each slot."""
    estimate = hll_sketch_estimate(hll_sketch_agg("feature_id", _DISTINCT_SKETCH_BITS))
    return (
        samples.select(explode("ids").alias("feature_id"))
        .groupBy(slot_of("feature_id").alias("slot"))
        .agg(count("*").alias("occurrences"), estimate.alias("distinct_ids"))
    )


def estimate_frequent_ids(samples: DataFrame, share: float) -> DataFrame:
    """Find heavy hitters: every id with at least ``share`` of all occurrences, and none with less than half of that.

    A mergeable frequent-items sketch uses a fixed number of counters, sized to keep the error
    below a quarter of ``share``; the cutoff is then three quarters of ``share``. Per-task
    sketches are merged in two stages so that no task receives one from every input split.
    """
    max_items_tracked = math.ceil(14 / share)
    k = math.ceil(2 / share)
    sketch = call_function(
        "approx_top_k_accumulate", col("feature_id"), lit(max_items_tracked)
    )
    merged = call_function(
        "approx_top_k_combine", col("sketch"), lit(max_items_tracked)
    )
    top_k = call_function("approx_top_k_estimate", merged, lit(k))
    return (
        samples.select(
            (spark_partition_id() % _SKETCH_BUCKETS).alias("lane"),
            explode("ids").alias("feature_id"),
        )
        .groupBy("lane")
        .agg(sketch.alias("sketch"), count("*").alias("total"))
        .groupBy(lit("all"))
        .agg(top_k.alias("leaders"), F.sum("total").alias("total"))
        .select(inline("leaders").alias("feature_id", "occurrences"), "total")
        .filter(col("occurrences") >= 0.75 * share * col("total"))
    )
