"""Ranking metrics for comparing the logged display order with a model's ordering."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    floor,
    isnotnull,
    lit,
    log2,
    map_from_arrays,
    monotonically_increasing_id,
    sequence,
    when,
)

from clickloom.functions.numbers import matches
from clickloom.operators.samples import build_samples
from clickloom.operators.scoring import score
from clickloom.plans.lineage import reliable_checkpoint
from clickloom.plans.ordering import running_totals
from clickloom.plans.shaping import create_local_df
from clickloom.settings import DEFAULT_RULES, SampleRules

ORDERINGS = ("shown", "model")

# Join each request's rows to its totals in chunks of this size, so a skewed request is spread over many tasks.
_RUN = 10_000


def replay_requests(
    log: DataFrame, model: DataFrame, rules: SampleRules = DEFAULT_RULES
) -> DataFrame:
    """Compute ``list_quality`` for the logged requests under the ``shown`` and ``model`` orderings.

    Only valid rows with a request id and a numeric position are included. Scoring omits the position feature.
    """
    eligible_log = log.filter(
        isnotnull("request_id") & matches(col("pos"), "[0-9]{1,9}")
    )
    samples = build_samples(
        eligible_log, replace(rules, with_position=False)
    ).accepted()
    scored = score(samples.select("request_id", "pos", "label", "ids", "vals"), model)
    sort_keys = map_from_arrays(
        lit(list(ORDERINGS)), array(col("pos").try_cast("double"), -col("p"))
    )
    ranking_metrics = list_quality(
        scored.select(
            "request_id", "label", explode(sort_keys).alias("ordering", "key")
        )
    )
    orderings = create_local_df(log.sparkSession, zip(ORDERINGS), "ordering string")
    return orderings.join(ranking_metrics, "ordering", "left").fillna(
        0, ["requests", "samples"]
    )


def list_quality(df: DataFrame) -> DataFrame:
    """Compute the mean ``ndcg`` and ``top_rate`` per ``ordering`` over requests that have both labels.

    Each request's rows are ranked by ascending ``key``. Rank r has discount 1 / log2(r + 1), and tied rows
    get the mean discount of their ranks. ``top_rate`` is the positive rate among the rows tied for first.
    """
    request_keys = ["ordering", "request_id"]
    global_position = col("place")
    rank = col("rank")
    with_row_ids = reliable_checkpoint(
        df.withColumn("row", monotonically_increasing_id())
    )
    with_positions, _ = running_totals(
        with_row_ids.withColumn("one", lit(1)),
        [*request_keys, "key", "row"],
        {"place": "one"},
    )
    request_totals = (
        with_positions.groupBy(*request_keys)
        .agg(
            F.min(global_position).alias("first"),
            F.max(global_position).alias("last"),
            F.sum("label").alias("positives"),
        )
        .filter(col("positives").between(1, col("last") - col("first")))
        .withColumn(
            "run",
            explode(sequence(floor(col("first") / _RUN), floor(col("last") / _RUN))),
        )
    )
    discount = 1 / log2(rank + 1)
    tie_groups = (
        with_positions.withColumn("run", floor(global_position / _RUN))
        .join(request_totals, [*request_keys, "run"])
        .withColumn("rank", global_position - col("first") + 1)
        .groupBy(*request_keys, "key")
        .agg(
            count("*").alias("samples"),
            (F.sum(discount) * avg("label")).alias("gain"),
            F.sum(when(rank <= col("positives"), discount)).alias("ideal"),
            when(F.min(rank) == 1, avg("label")).alias("top_rate"),
        )
    )
    ndcg = (F.sum("gain") / F.sum("ideal")).alias("ndcg")
    sample_count = F.sum("samples").alias("samples")
    request_metrics = tie_groups.groupBy(*request_keys).agg(
        sample_count, ndcg, F.max("top_rate").alias("top_rate")
    )
    means = (avg(name).alias(name) for name in ("ndcg", "top_rate"))
    return request_metrics.groupBy("ordering").agg(
        count("*").alias("requests"), sample_count, *means
    )
