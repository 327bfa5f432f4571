"""Near-duplicate clustering using ProbMinHash over weighted word shingles.

Two documents share an edge if their signatures match in a band and the exact probability Jaccard
similarity of their shingle counts meets the threshold. Clusters are the connected components of
this graph. They are computed without enumerating the pairs in a bucket, regardless of its size:

1. Identical texts are deduplicated, and only the unique documents are hashed into LSH buckets.
2. Each document is verified against one leader, the most central document that shares a bucket
   with it. A leader and its verified followers form a family. This resolves most buckets in linear time.
3. If a bucket still contains several families, the largest is its host. Non-host documents are compared
   with each other and with the host's members, in tiles of bounded size: first by signature, then by
   text where signatures mostly match. A tile emits at most one edge per family, never document pairs.

A long passage shared by many different documents produces a skewed host group, whose tile count
would grow quadratically. Skewed groups are first pruned in linear time, using bounds that lose no edges.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    md5,
    octet_length,
    pmod,
    sequence,
    shiftleft,
    stack,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickloom.llm.corpus import sanitize_text
from clickloom.llm.groups import connected_components, join_group_aggregates
from clickloom.llm.kernels.minhash import (
    each_tile,
    promising_members,
    shingle_shares,
    compute_signatures,
    verified_followers,
    verified_links,
)
from clickloom.plans.lineage import ScratchSpace, reliable_checkpoint

_BAND_BITS = 8
# Per-row overhead added to the text size, so that blocks of short texts do not hold too many rows.
_ROW_BYTES = 4096
# Well above the floating-point error in a sum of weight shares.
_SHARE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH settings.

    The defaults miss about 1 in 15,000 pairs at the threshold, and far fewer at higher similarity.

    Each side of a comparison is expected to hold at most ``block_bytes`` of text, which bounds task
    memory. A host group is skewed if its non-host documents fill more than ``crowd_blocks`` such
    blocks. Beyond that, shuffling their shingles is cheaper than comparing their tiles. Neither
    setting affects the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    rows_per_band: int = 5
    block_bytes: int = 2 * 2**20
    crowd_blocks: int = 8

    def __post_init__(self) -> None:
        sizes = (
            self.shingle_words,
            self.bands,
            self.rows_per_band,
            self.block_bytes,
            self.crowd_blocks,
        )
        if min(sizes) < 1 or self.bands > 2**_BAND_BITS or not 0 < self.threshold <= 1:
            raise ValueError(f"unusable settings: {self}")

    @property
    def slots(self) -> int:
        return self.bands * self.rows_per_band

    @property
    def least_agreement(self) -> float:
        """Expected number of matching slots for a pair at the threshold, minus 4.5 standard deviations."""
        return self.slots * self.threshold - 4.5 * math.sqrt(
            self.slots * self.threshold * (1 - self.threshold)
        )


def cluster_near_duplicates(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return one row per ``doc_id``, with the minimum id in its cluster as ``class_id``.

    Text is lowercased and split on whitespace. A text shorter than a shingle counts as one shingle,
    so null, empty and blank texts form one cluster. Rows with a null id are dropped. Rows that share
    an id are treated as one document, using the text with the largest digest. Other columns are ignored.
    """
    texts = docs.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("bigint"),
        sanitize_text().alias("text"),
        _text_digest().alias("digest"),
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        signatures = scratch.store(_compute_document_signatures(texts, settings))
        min_id_doc = F.min(struct("doc_id", "signature")).alias("least")
        unique_docs = scratch.store(
            signatures.groupBy("digest").agg(min_id_doc).select("digest", "least.*")
        )
        candidates = scratch.store(
            _find_candidates(unique_docs.drop("digest"), texts, settings)
        )
        families = scratch.store(_assign_families(candidates, settings))
        host_groups = scratch.store(
            _group_by_host(families, scratch.store(_select_bucket_hosts(families)))
        )
        tiles = _tiles(
            _prune_host_groups(host_groups, candidates, settings, scratch), settings
        )
        edges = families.select("doc_id", "family").union(
            _find_cross_family_edges(tiles, candidates, settings)
        )
        components = connected_components(edges, scratch)

        roots = unique_docs.withColumnRenamed("doc_id", "node").join(
            components, "node", "left"
        )
        # Both sides of this join are shuffled as is, so AQE can split the partition of a skewed digest.
        clustered = signatures.select("doc_id", "digest").join(roots, "digest")
        return reliable_checkpoint(
            clustered.select("doc_id", coalesce("root", "node").alias("class_id"))
        )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one row per cluster, the one with the minimum id, plus all rows with a null id. Rows are unchanged."""
    canonical_ids = cluster_near_duplicates(docs, settings).where(
        col("doc_id") == col("class_id")
    )
    rows = docs.select(
        "doc_id", _text_digest().alias("digest"), struct("*").alias("row")
    )
    deduped = (
        rows.join(canonical_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(max_by("row", "digest").alias("row"))
    )
    return deduped.select("row.*").union(docs.where(col("doc_id").isNull()))


def _text_digest() -> Column:
    return unhex(md5(sanitize_text()))


def _compute_document_signatures(
    texts: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``digest`` and ``signature``."""
    shingle_words = settings.shingle_words
    num_slots = settings.slots

    @arrow_udf("binary")
    def signature_udf(text_batch: pa.Array) -> pa.Array:
        return compute_signatures(text_batch, shingle_words, num_slots)

    signatures = texts.select(
        "doc_id",
        struct("digest", signature_udf("text").alias("signature")).alias("signed"),
    )
    return (
        signatures.groupBy("doc_id")
        .agg(F.max("signed").alias("signed"))
        .select("doc_id", "signed.*")
    )


def _find_candidates(
    unique_docs: DataFrame, texts: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Return the documents that share an LSH bucket, with those ``buckets``, their total size and the ``text``."""
    band_bytes = 2 * settings.rows_per_band
    band_hash = xxhash64(
        substring("signature", col("band") * band_bytes + 1, lit(band_bytes))
    )
    members = unique_docs.withColumn(
        "band", explode(lit(list(range(settings.bands))))
    ).select("doc_id", (shiftleft(band_hash, _BAND_BITS) + col("band")).alias("bucket"))
    return (
        join_group_aggregates(
            members, "bucket", {"size": count("*")}, ["doc_id"], having=col("size") > 1
        )
        .groupBy("doc_id")
        .agg(collect_list("bucket").alias("buckets"), F.sum("size").alias("centrality"))
        .join(unique_docs, "doc_id")
        .join(texts, "doc_id")
        .groupBy("doc_id")
        .agg(
            max_by(
                struct("buckets", "centrality", "signature", "text"), "digest"
            ).alias("candidate")
        )
        .select(
            "doc_id",
            "candidate.*",
            (octet_length("candidate.text") + _ROW_BYTES).alias("load"),
        )
    )


def _centrality_sort_key() -> Column:
    """Return a sort key that orders documents by descending centrality, then by id."""
    return struct((-col("centrality")).alias("order"), "doc_id")


def _assign_families(candidates: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Set each candidate's ``family`` to its leader's id if the two are similar enough, or else its own id.

    A leader's centrality is an upper bound on its follower count, and determines how many blocks the
    followers are split into. The leader's text is replicated once per block.
    """
    members = candidates.select(
        "doc_id", "load", "centrality", explode("buckets").alias("bucket")
    )
    leader_id = col("best.doc_id")
    num_blocks = ceil(
        -col("best.order").cast("double") * col("load") / settings.block_bytes
    )
    block = pmod(xxhash64("doc_id"), num_blocks)
    roles = stack(lit(2), "doc_id", lit(False), leader_id, lit(True)).alias(
        "doc_id", "leads"
    )
    tiles = (
        join_group_aggregates(
            members, "bucket", {"best": F.min(_centrality_sort_key())}, ["doc_id"]
        )
        .groupBy("doc_id", "load")
        .agg(F.min("best").alias("best"))
        .select(xxhash64(leader_id, block).alias("tile"), roles)
        .distinct()
        .join(candidates, "doc_id")
        .select("tile", "doc_id", "leads", "text", "load", "buckets", "signature")
    )
    verify = partial(
        verified_followers, width=settings.shingle_words, threshold=settings.threshold
    )
    schema = "doc_id bigint, family bigint, load bigint, buckets array<bigint>, signature binary"
    return _map_tiles(tiles, verify, StructType.fromDDL(schema))


def _select_bucket_hosts(families: DataFrame) -> DataFrame:
    """Return each ``bucket`` that contains several families, with the largest family as its ``host``."""
    sizes = (
        families.select(explode("buckets").alias("bucket"), "family")
        .groupBy("bucket", "family")
        .count()
    )
    largest = max_by("family", struct("count", "family"))
    return (
        sizes.groupBy("bucket")
        .agg(when(count("*") > 1, largest).alias("host"))
        .where(isnotnull("host"))
    )


def _group_by_host(families: DataFrame, hosts: DataFrame) -> DataFrame:
    """Return one row per ``host`` and document in its buckets, with the ``bands`` of those buckets.

    ``hosts`` is materialised so that AQE can split a skewed bucket in the join.
    """
    band = pmod("bucket", lit(2**_BAND_BITS)).cast("smallint")
    with_hosts = families.withColumn("bucket", explode("buckets")).join(hosts, "bucket")
    return with_hosts.groupBy("host", "doc_id", "family", "load", "signature").agg(
        collect_list(band).alias("bands")
    )


def _prune_host_groups(
    gatherings: DataFrame,
    candidates: DataFrame,
    settings: MinHashConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Drop rows that cannot have a cross-family edge, and flag as ``weak`` those with none to each other.

    If two documents have fractions x and y of their weight in common, their similarity is at most
    1 / (1/x + 1/y - 1). To meet a threshold t, both fractions must be at least t, and one at least
    2t / (1 + t). Only skewed host groups are checked.
    """
    aggregates = {"guest_load": F.sum(when(col("family") != col("host"), col("load")))}
    is_skewed = col("guest_load") > settings.crowd_blocks * settings.block_bytes
    if (
        gatherings.groupBy("host")
        .agg(aggregates["guest_load"].alias("guest_load"))
        .where(is_skewed)
        .count()
        == 0
    ):
        return gatherings.withColumn("weak", lit(False))
    skewed_groups = join_group_aggregates(
        gatherings, "host", aggregates, ["doc_id"], having=is_skewed
    )
    members = (
        skewed_groups.select("doc_id", "family")
        .distinct()
        .join(candidates.select("doc_id", "text"), "doc_id")
    )
    exclusive_shares = skewed_groups.select("host", "doc_id").join(
        _compute_exclusive_shares(members, settings), "doc_id"
    )
    max_overlap = 1 - zeroifnull("private_share") + _SHARE_TOLERANCE
    threshold = settings.threshold
    pruned = gatherings.join(exclusive_shares, ["host", "doc_id"], "left").where(
        max_overlap >= threshold
    )
    return scratch.store(
        pruned.withColumn("weak", max_overlap < 2 * threshold / (1 + threshold)).drop(
            "private_share"
        )
    )


def _compute_exclusive_shares(members: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Compute the fraction of each member's weight in shingles that no other family in ``members`` has."""
    to_shingles = partial(shingle_shares, width=settings.shingle_words)
    shingles = members.mapInArrow(
        to_shingles, "doc_id bigint, family bigint, shingle bigint, share double"
    )
    aggregates = {"private": F.min("family") == F.max("family")}
    exclusive_shingles = join_group_aggregates(
        shingles, "shingle", aggregates, ["doc_id"], having=col("private")
    )
    return exclusive_shingles.groupBy("doc_id").agg(
        F.sum("share").alias("private_share")
    )


def _tiles(gatherings: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Split each host group into blocks and pair them into tiles, skipping weak-weak and host-host pairs.

    Blocks are numbered by kind: weak non-host, other non-host, other host, then weak host documents.
    With this ordering, each block is paired with a contiguous range of blocks.
    """
    kind, block, other_block, starts = map(col, ("kind", "part", "other", "starts"))
    weak_flag = col("weak").cast("int")
    with_kind = gatherings.withColumn(
        "kind",
        when(col("family") == col("host"), 2 + weak_flag).otherwise(1 - weak_flag),
    )
    block_counts = (
        ceil(F.sum(when(kind == n, col("load")).otherwise(0)) / settings.block_bytes)
        for n in range(4)
    )
    range_start = starts[lit([1, 0, 0, 1])[kind]]
    range_end = starts[lit([3, 4, 2, 2])[kind]]
    return (
        join_group_aggregates(
            with_kind,
            "host",
            {"starts": array(*accumulate(block_counts, initial=lit(0)))},
            ["doc_id"],
        )
        .where(range_start < range_end)
        .withColumn(
            "part",
            starts[kind] + pmod(xxhash64("doc_id"), starts[kind + 1] - starts[kind]),
        )
        .withColumn("other", explode(sequence(range_start, range_end - 1)))
        .select(
            array(
                "host", least(block, other_block), greatest(block, other_block)
            ).alias("tile"),
            "doc_id",
            "family",
            when(block == other_block, -1)
            .otherwise((block > other_block).cast("int"))
            .alias("side"),
            "bands",
            "signature",
        )
    )


def _find_cross_family_edges(
    tiles: DataFrame, candidates: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Prefilter the tiles by signature, then join and verify texts only for the remaining rows."""
    filter_kwargs = {
        "rows_per_band": settings.rows_per_band,
        "least_agreement": settings.least_agreement,
    }
    prefiltered = _map_tiles(
        tiles, partial(promising_members, **filter_kwargs), tiles.schema.toNullable()
    )
    with_texts = prefiltered.join(candidates.select("doc_id", "text"), "doc_id").select(
        *tiles.columns, "text"
    )
    verify = partial(
        verified_links,
        **filter_kwargs,
        width=settings.shingle_words,
        threshold=settings.threshold,
    )
    return _map_tiles(
        with_texts, verify, StructType.fromDDL("family bigint, root bigint")
    )


def _map_tiles(
    tiles: DataFrame, work: Callable[[list[tuple]], Iterable[tuple]], schema: StructType
) -> DataFrame:
    process_partition = partial(each_tile, work=work, schema=to_arrow_schema(schema))
    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(process_partition, schema)
    )
