"""Split samples into batches, which are trained on sequentially, and shards, which are trained on in parallel."""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
    zeroifnull,
)

from clickloom.operators.samples import drop_slots
from clickloom.plans.lineage import ScratchSpace, reliable_checkpoint
from clickloom.plans.shaping import create_local_df, union_all
from clickloom.settings import Sharding
from clickloom.sources.lines import TextFile
from clickloom.sources.sample_text import SAMPLE_COLUMNS

# Maps each batch number to its files.
FileGroups = dict[int, list[TextFile]]

# Duplicates of a very frequent sample are numbered in chunks of this size, spread across tasks to avoid skew.
_RUN = 10_000


@dataclass(frozen=True)
class Batch:
    """``size`` materialized samples with ``occurrences`` features in total, reused across epochs without reparsing."""

    number: int
    samples: DataFrame
    size: int
    occurrences: int

    @classmethod
    def of(cls, samples: DataFrame, number: int = 1) -> Batch:
        """Create a batch from samples that are already materialized."""
        [counts] = samples.agg(F.count("*"), zeroifnull(F.sum(F.size("ids")))).collect()
        return cls(number, samples, *counts)

    def without_slots(self, slots: Collection[int]) -> Batch:
        return replace(self, samples=drop_slots(self.samples, slots))


def group_files(
    files: Iterable[TextFile],
    files_per_batch: int | None = 1,
    max_bytes: float | None = None,
) -> FileGroups:
    """Group files, sorted by name, into batches numbered from 1. ``None`` disables a limit.

    A batch closes once it has reached either limit, so the file that crosses ``max_bytes`` is still
    part of it and no file is split.
    """
    file_limit, byte_limit = (
        math.inf if limit is None else limit for limit in (files_per_batch, max_bytes)
    )
    batches: FileGroups = {}
    number, batch_bytes = 1, 0
    for file in sorted(files):
        batches.setdefault(number, []).append(file)
        batch_bytes += file.size
        if len(batches[number]) >= file_limit or batch_bytes >= byte_limit:
            number, batch_bytes = number + 1, 0
    return batches


def with_batch_ids(lines: DataFrame, file_groups: FileGroups) -> DataFrame:
    """Add ``batch_id`` to each row by joining on ``file_name``."""
    assignments = [
        (file.name, number) for number, files in file_groups.items() for file in files
    ]
    return lines.join(
        create_local_df(
            lines.sparkSession, assignments, "file_name string, batch_id int"
        ),
        "file_name",
    )


def store_batch(
    samples: DataFrame,
    scratch: ScratchSpace,
    number: int = 1,
    carry: Sequence[str] = (),
) -> Batch:
    """Materialize all samples as one batch, passing through the ``carry`` columns."""
    stored = scratch.store(_prepare_for_storage(samples, *carry))
    [counts] = stored.agg(F.count("*"), zeroifnull(F.sum("width"))).collect()
    return Batch(number, stored, *counts)


def store_batches(
    samples: DataFrame, batch_col: str, scratch: ScratchSpace
) -> list[Batch]:
    """Materialize one batch per value of the integer column ``batch_col``, in ascending order.

    All samples are parsed and stored in one parallel pass; each batch then reads only its own partition.
    """
    stored = scratch.store(
        _prepare_for_storage(samples, batch_col).hint("rebalance", batch_col), batch_col
    )
    batch_stats = sorted(
        stored.groupBy(batch_col).agg(F.count("*"), F.sum("width")).collect()
    )
    return [
        Batch(number, stored.filter(col(batch_col) == number), *counts)
        for number, *counts in batch_stats
    ]


def shard_samples(
    samples: DataFrame, shards: int, seed: int | None, epoch: int
) -> DataFrame:
    """Add each sample's ``shard``, which is stable across epochs, and its sort key ``turn``.

    Both are derived from ``line_id`` and no other column, so duplicate samples are assigned
    independently and the result is unaffected by input partitioning or task retries.
    """
    return samples.withColumns(_shard_assignment_columns(shards, seed, epoch))


def assign_training_order(
    samples: DataFrame, sharding: Sharding, epochs: int
) -> DataFrame:
    """Return the ``shard`` and 1-based position within it (``place``) for each sample of a batch in each epoch."""
    line_ids = reliable_checkpoint(samples.select("line_id"))
    shards = sharding.count(line_ids.count())
    position = (
        row_number().over(Window.partitionBy("shard").orderBy("turn")).cast("bigint")
    )
    epoch_dfs = (
        shard_samples(line_ids, shards, sharding.seed, epoch).select(
            "line_id", lit(epoch), "shard", position
        )
        for epoch in range(1, epochs + 1)
    )
    return union_all(df.toDF("line_id", "epoch", "shard", "place") for df in epoch_dfs)


def ensure_line_ids(samples: DataFrame, *columns: str) -> DataFrame:
    """Select ``line_id`` and the given columns, generating ids if the column is missing.

    A generated id is a hash of the sample's content and its index among its duplicates.
    Duplicates are interchangeable, so the ids do not depend on input order or partitioning.
    Generating them scans the samples more than once, so cache inputs that are expensive to compute.
    """
    if "line_id" in samples.columns:
        return samples.select("line_id", *columns)
    chunk_start = col("first")
    count = col("count")
    digest = xxhash64(*columns)
    rare = (
        samples.groupBy(*columns)
        .count()
        .filter(count <= _RUN)
        .withColumn("first", lit(1))
    )
    # Only samples spanning several chunks are shuffled again. Prefilter by their digests, which number fewer than the chunks.
    hot_digests = (
        samples.groupBy(digest.alias("digest"))
        .count()
        .filter(count > _RUN)
        .select("digest")
    )
    candidates = samples.join(
        broadcast(hot_digests), digest == col("digest"), "left_semi"
    )
    frequent = candidates.groupBy(*columns).count().filter(count > _RUN)
    chunks = frequent.withColumn("first", explode(sequence(lit(1), count, lit(_RUN))))
    copies = rare.union(chunks.repartition(xxhash64(*columns, chunk_start))).withColumn(
        "copy", explode(sequence(chunk_start, least(chunk_start + _RUN - 1, count)))
    )
    return copies.select(xxhash64(*columns, "copy").alias("line_id"), *columns)


@lru_cache(maxsize=64)
def _shard_assignment_columns(
    shards: int, seed: int | None, epoch: int
) -> dict[str, Column]:
    shard_key = sort_key = col("line_id")
    if seed is not None:
        shard_key = xxhash64(lit(f"seed {seed}"), shard_key)
        sort_key = xxhash64(lit(f"seed {seed} epoch {epoch}"), sort_key)
    return {"shard": pmod(shard_key, lit(shards)).cast("int"), "turn": sort_key}


def _prepare_for_storage(samples: DataFrame, *carry: str) -> DataFrame:
    with_ids = ensure_line_ids(samples, *SAMPLE_COLUMNS, *carry)
    return with_ids.select(
        "line_id", *SAMPLE_COLUMNS, F.size("ids").alias("width"), *carry
    )
