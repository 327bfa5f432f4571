"""Reports on the impression log's entries, labels, positions and feature names."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_and,
    col,
    count,
    count_if,
    datediff,
    desc,
    get,
    inline,
    isnotnull,
    lit,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from clickloom.functions.calendar import is_valid_date
from clickloom.functions.features import BIAS_ID, feature_family, is_excluded
from clickloom.operators.samples import (
    assemble_samples,
    label_from_action,
    position_feature,
    sample_entries,
)
from clickloom.operators.scoring import score
from clickloom.plans.lineage import reliable_checkpoint
from clickloom.plans.ordering import running_totals, top_per_group
from clickloom.settings import DEFAULT_RULES, SampleRules
from clickloom.sources.impression_log import SIDES, validate_log

ITEM_KEY_PREFIX = "ITEM#"


def explode_log_entries(
    log: DataFrame, rules: SampleRules = DEFAULT_RULES
) -> DataFrame:
    """Explode valid log rows into one typed row per entry, with its 1-based index (``place``) and whether samples keep it."""
    unpivoted = (
        validate_log(log)
        .accepted()
        .unpivot(["request_id", "pos", "dt"], list(SIDES), "side", "entries")
    )
    entry = col("entry")
    return unpivoted.select(
        "request_id", "pos", "dt", "side", posexplode("entries").alias("at", "entry")
    ).select(
        "request_id",
        "pos",
        "dt",
        "side",
        (col("at") + 1).alias("place"),
        entry.key.alias("feature_key"),
        entry.id.alias("feature_id"),
        entry.value.alias("feature_value"),
        (~_is_dropped(entry.key, rules)).alias("kept"),
    )


def exclusion_report(log: DataFrame, rules: SampleRules = DEFAULT_RULES) -> DataFrame:
    """Count the entries, impressions and ids affected by the exclusion rules, per side and key family.

    An id is *lost* if it appears in no retained entry of any side or family.
    """
    unpivoted = validate_log(log).accepted().unpivot([], list(SIDES), "side", "entries")

    def annotate_entry(entry: Column) -> Column:
        is_kept = ~_is_dropped(entry.key, rules)
        return struct(
            feature_family(entry.key).alias("family"),
            is_kept.alias("kept"),
            entry.id.alias("feature_id"),
        )

    # After sorting, each impression is counted at its first entry per family, and dropped entries sort
    # first within a family. This avoids the need for a row id and a distinct count.
    sorted_entries = unpivoted.select(
        "side", sort_array(transform("entries", annotate_entry)).alias("entries")
    )
    entry, entries = col("entry"), col("entries")
    is_first_in_family = ~entry.family.eqNullSafe(get(entries, col("at") - 1).family)
    per_id = reliable_checkpoint(
        sorted_entries.select(
            "side", entries, posexplode_outer(entries).alias("at", "entry")
        )
        .filter(entry.isNotNull())
        .groupBy(
            "side", entry.family.alias("family"), entry.feature_id.alias("feature_id")
        )
        .agg(
            count("*").alias("entries"),
            count_if(~entry.kept).alias("dropped_entries"),
            count_if(is_first_in_family).alias("impressions"),
            count_if(is_first_in_family & ~entry.kept).alias("affected_impressions"),
        )
    )
    lost_flags = per_id.groupBy("feature_id").agg(
        bool_and(entries == col("dropped_entries")).alias("lost")
    )
    sums = (
        F.sum(name).alias(name)
        for name in (
            "entries",
            "dropped_entries",
            "impressions",
            "affected_impressions",
        )
    )
    return (
        per_id.join(lost_flags, "feature_id")
        .groupBy("side", "family")
        .agg(
            *sums, count("*").alias("distinct_ids"), count_if("lost").alias("lost_ids")
        )
    )


def position_ids(log: DataFrame, rules: SampleRules = DEFAULT_RULES) -> DataFrame:
    """Return each distinct position with its feature id and impression count."""
    positions = (
        log.filter(isnotnull("pos")).groupBy("pos").agg(count("*").alias("impressions"))
    )
    return positions.select(
        "pos", position_feature(col("pos"), rules).id.alias("feature_id"), "impressions"
    )


def action_shares(log: DataFrame, rules: SampleRules = DEFAULT_RULES) -> DataFrame:
    """Return the label, impression count and share of daily impressions for each ``dt`` and action."""
    action_counts = log.groupBy("dt", "action_type").agg(
        count("*").alias("impressions")
    )
    daily_totals = action_counts.groupBy(col("dt").alias("day")).agg(
        F.sum("impressions").alias("day_impressions")
    )
    return action_counts.join(daily_totals, col("dt").eqNullSafe(col("day"))).select(
        "dt",
        "action_type",
        label_from_action(col("action_type"), rules).alias("label"),
        "impressions",
        (col("impressions") / col("day_impressions")).alias("day_share"),
    )


def arrival_delays(log: DataFrame, rules: SampleRules = DEFAULT_RULES) -> DataFrame:
    """Count impressions and positives by days from ``dt`` to ``loaded_at``, with the cumulative share of each.

    Deep-funnel actions arrive later than impressions, so training on a day too early underestimates its
    positive rate. This shows how long to wait for late data. Rows lacking a valid ``dt`` or ``loaded_at`` are excluded.
    """
    timestamped = log.filter(is_valid_date(col("dt")) & isnotnull("loaded_at"))
    days_late = datediff(
        col("loaded_at").cast("date"), col("dt").try_cast("date")
    ).alias("days_late")
    delays = timestamped.groupBy(days_late).agg(
        count("*").alias("impressions"),
        F.sum(label_from_action(col("action_type"), rules)).alias("positives"),
    )
    sums = {"impressions_landed": "impressions", "positives_landed": "positives"}
    cumulative, totals = running_totals(delays, ["days_late"], sums)
    return cumulative.withColumns(
        {name: try_divide(name, lit(total)) for name, total in totals.items()}
    )


def feature_names(log: DataFrame, rules: SampleRules = DEFAULT_RULES) -> DataFrame:
    """Count occurrences in samples by ``feature_id`` and ``feature_key``, including position features."""
    entries = validate_log(log).accepted().select(inline(sample_entries(rules)))
    by_name = entries.groupBy(
        col("id").alias("feature_id"), col("key").alias("feature_key")
    )
    return by_name.agg(count("*").alias("occurrences"))


def find_id_collisions(name_counts: DataFrame) -> DataFrame:
    """Return the ids in the output of ``feature_names`` whose weight is shared by several keys, or by a key and the bias."""
    id_stats = name_counts.groupBy("feature_id").agg(
        count("*").alias("distinct_keys"),
        F.min("feature_key").alias("first_key"),
        F.max("feature_key").alias("last_key"),
        F.sum("occurrences").alias("occurrences"),
    )
    return id_stats.filter((col("distinct_keys") > 1) | (col("feature_id") == BIAS_ID))


def rerank_requests(
    log: DataFrame, model: DataFrame, top_k: int, rules: SampleRules = DEFAULT_RULES
) -> DataFrame:
    """Return the ``top_k`` items for each request, scored without the position feature.

    Each item is identified by its first key in the ``ITEM`` family and ranked by its highest score.
    """
    validated = validate_log(log.filter(isnotnull("request_id")))
    item_key = get(
        F.filter(col("item.key"), lambda key: key.startswith(ITEM_KEY_PREFIX)), 0
    )
    with_item_key = validated.with_rows(validated.rows.withColumn("item_key", item_key))
    samples = (
        assemble_samples(with_item_key, replace(rules, with_position=False))
        .accepted()
        .filter(isnotnull("item_key"))
    )

    scored = score(samples.select("request_id", "item_key", "ids", "vals"), model)
    candidates = scored.groupBy("request_id", "item_key").agg(F.max("p").alias("p"))
    top_items = top_per_group(
        candidates, "request_id", [desc("p"), asc("item_key")], top_k
    )
    return top_items.select("request_id", "place", "item_key", "p")


def _is_dropped(key: Column, rules: SampleRules) -> Column:
    is_item_side = col("side") == "item"
    return when(is_item_side, is_excluded(key, rules.item_exclusion)).otherwise(
        is_excluded(key, rules.user_exclusion)
    )
