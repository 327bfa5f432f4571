"""Skew-tolerant group operations that avoid processing an entire group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    when,
)

from clickloom.plans.lineage import ScratchSpace
from clickloom.plans.shaping import get_shuffle_partitions


def join_group_aggregates(
    df: DataFrame,
    key: str,
    aggregates: Mapping[str, Column],
    salt_by: Sequence[str],
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to each row, like a window over ``key``, using a salted join to handle skew.

    Groups are partially aggregated before the shuffle. Rows are salted by ``salt_by``, and each group's
    aggregates are replicated only to the salts its rows use, which limits fan-out for small groups.
    Rows with a null key and groups that fail ``having`` are dropped.
    """
    num_salts = get_shuffle_partitions(df.sparkSession)
    salted_df = df.withColumn("salt", pmod(F.hash(*salt_by), lit(num_salts)))
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    agg_df = salted_df.groupBy(key).agg(collect_set("salt").alias("salt"), *agg_exprs)
    if having is not None:
        agg_df = agg_df.filter(having)
    return salted_df.join(
        agg_df.withColumn("salt", explode("salt")), [key, "salt"]
    ).drop("salt")


def connected_components(pairs_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the minimum id in its connected component.

    Root nodes have no output row. The algorithm alternates small-star and large-star steps
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014), neither of which increases
    the edge count. Every step is materialised, so losing an executor recomputes at most one step.
    """
    edges_df = pairs_df.select(
        greatest(*pairs_df.columns).alias("node"),
        least(*pairs_df.columns).alias("root"),
    )
    edges_df = scratch.advance(edges_df.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(edges_df):
        edges_df = scratch.advance(_small_star(edges_df))
        edges_df = scratch.advance(_large_star(edges_df).distinct())
    return edges_df


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.toDF("centre", "other").union(edges_df.select("root", "node"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees_df = (
        _symmetrize_edges(edges_df)
        .groupBy("centre")
        .agg(F.min("other").alias("least"), count("*").alias("degree"))
    )
    return (
        degrees_df.filter((col("least") < col("centre")) & (col("degree") > 1)).count()
        == 0
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum id among them."""
    with_min_df = join_group_aggregates(
        edges_df, "node", {"least": F.min("root")}, ["root"]
    )
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return with_min_df.select(source_node.alias("node"), col("least").alias("root"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum id among the node and its neighbours."""
    with_min_df = join_group_aggregates(
        _symmetrize_edges(edges_df), "centre", {"least": F.min("other")}, ["other"]
    )
    larger_neighbours_df = with_min_df.filter(col("other") > col("centre"))
    return larger_neighbours_df.select(
        col("other").alias("node"), least("least", "centre").alias("root")
    )
