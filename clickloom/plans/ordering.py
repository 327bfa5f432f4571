"""Ranking and running totals that avoid loading an entire group into a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id

from clickloom.plans.lineage import reliable_checkpoint
from clickloom.plans.shaping import create_local_df, get_shuffle_partitions

RANGE_ID_COLUMN = "stretch"


def top_per_group(
    df: DataFrame, group_column: str, order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their 1-based row number in ``place``.

    Spark also applies this window group limit before the shuffle, so large groups are trimmed early.
    """
    row_number = F.row_number().over(
        Window.partitionBy(group_column).orderBy(*order_by)
    )
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def partition_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows into similarly sized partitions and add the range id as ``stretch``."""
    return df.repartitionByRange(*order_by).withColumn(
        RANGE_ID_COLUMN, spark_partition_id()
    )


def repartition_by_range_id(partitioned_df: DataFrame) -> DataFrame:
    """Put each range in its own partition for a window function. Hash partitioning would load tasks unevenly."""
    return partitioned_df.repartitionById(
        get_shuffle_partitions(partitioned_df.sparkSession), RANGE_ID_COLUMN
    )


def running_totals(
    df: DataFrame, order_by: Sequence[Column | str], sum_columns: Mapping[str, str]
) -> tuple[DataFrame, dict[str, int]]:
    """Add inclusive running sums of integer columns, and return the result with the grand totals.

    ``sum_columns`` maps each output column to its source column. Ranges are summed in parallel and
    then offset by the totals of the preceding ranges; only one row per range is collected to the driver.
    """
    # Range boundaries are sampled, so checkpoint to keep the ranges consistent across both uses.
    partitioned_df = reliable_checkpoint(partition_by_range(df, order_by))
    subtotals_df = partitioned_df.groupBy(RANGE_ID_COLUMN).agg(
        *(F.sum(source).alias(name) for name, source in sum_columns.items())
    )

    totals = dict.fromkeys(sum_columns, 0)
    offsets = []
    for row in sorted(subtotals_df.collect()):
        offsets.append((row[RANGE_ID_COLUMN], list(totals.values())))
        totals = {name: total + row[name] for name, total in totals.items()}

    offsets = create_local_df(
        df.sparkSession, offsets, f"{RANGE_ID_COLUMN} int, shifts array<bigint>"
    )
    with_offsets_df = repartition_by_range_id(partitioned_df).join(
        broadcast(offsets), RANGE_ID_COLUMN
    )
    cumulative_window = (
        Window.partitionBy(RANGE_ID_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {
        name: col("shifts")[i] + F.sum(sum_columns[name]).over(cumulative_window)
        for i, name in enumerate(sum_columns)
    }
    return (
        with_offsets_df.withColumns(running_sums).drop(RANGE_ID_COLUMN, "shifts"),
        totals,
    )
