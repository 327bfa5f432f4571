"""Pack tokenised documents into as few fixed-capacity training sequences as possible.

Chunks of equal length are interchangeable, so a single plan for the whole corpus is built from the
length histogram, which has at most ``capacity`` rows. Spark then ranks the chunks of each length,
and a chunk's rank determines its sequence and offset.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_list,
    flatten,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickloom.llm.bin_plans import PackingPlan, plan_bins
from clickloom.llm.byte_pairs import read_vocabulary
from clickloom.llm.corpus import sanitize_text
from clickloom.llm.kernels.tokens import tokenize_and_chunk, build_tokenizers_encoder
from clickloom.plans.lineage import reliable_checkpoint
from clickloom.plans.ordering import running_totals
from clickloom.plans.shaping import create_local_df

_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)
_SLOT_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, first_sequence bigint, each bigint, base bigint"

# Chunks of the same length are ranked in this many independent hash buckets.
_RANK_BUCKETS = 4096


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 1024,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenise, chunk and pack documents, adding ``sequence_id`` and ``offset`` to the ``chunk_documents`` columns."""
    return pack_pieces(
        chunk_documents(docs, tokenizer_path, eos_id, capacity, with_ids), capacity
    )


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 1024,
    with_ids: bool = False,
) -> DataFrame:
    """Return one row per chunk: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and optionally ``ids``.

    Each document is encoded with a byte-level ``tokenizers`` file and terminated with ``eos_id``; a null
    or empty text yields only that id. Only documents that exceed the capacity are split, into a shorter
    first chunk followed by full ones. Duplicate rows and null ids are included. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("the capacity must be positive")
    tokenizer_json = read_vocabulary(tokenizer_path).decode()
    _validate_byte_level_tokenizer(json.loads(tokenizer_json))
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    schema = StructType.fromDDL(
        _PIECE_SCHEMA + (", ids array<int>" if with_ids else "")
    )
    arrow_schema = to_arrow_schema(schema)
    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    return texts.mapInArrow(
        lambda batches: tokenize_and_chunk(
            batches,
            build_tokenizers_encoder(tokenizer_bc.value),
            eos_id,
            capacity,
            arrow_schema,
        ),
        schema,
    )


def pack_pieces(chunks: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign each row of ``chunk_documents`` a zero-based ``sequence_id`` and an ``offset`` in that sequence.

    Chunks of equal length are ordered by a hash, so the result does not depend on the partitioning.
    """
    chunks = reliable_checkpoint(chunks.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    # The plan has a few patterns per length, so its size is bounded by the capacity.
    slots = create_local_df(
        chunks.sparkSession,
        _iter_slot_assignments(plan_bins(histogram, capacity), histogram),
        _SLOT_SCHEMA,
    )
    with_slots = _rank_by_length(chunks).join(broadcast(slots), "length")
    rank_in_slot = col("rank") - col("first_rank")
    return with_slots.where(
        (rank_in_slot >= 0) & (col("rank") < col("end_rank"))
    ).select(
        "row.*",
        (col("first_sequence") + call_function("div", rank_in_slot, col("each"))).alias(
            "sequence_id"
        ),
        (col("base") + rank_in_slot % col("each") * col("length")).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build each sequence's ``ids``, ``doc_ids`` and ``offsets`` from chunks packed with their token ids."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select("sequence_id", flatten("parts.ids"), "parts.doc_id", "parts.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )


def _validate_byte_level_tokenizer(tokenizer_config: dict) -> None:
    pre_tokenizer = tokenizer_config.get("pre_tokenizer") or {}
    has_supported_options = pre_tokenizer.get(
        "use_regex", True
    ) and not pre_tokenizer.get("add_prefix_space")
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or not has_supported_options
        or tokenizer_config.get("normalizer")
    ):
        raise ValueError(
            "packing needs a byte-level tokenizer without a normaliser or a prefix space"
        )


def _rank_by_length(chunks: DataFrame) -> DataFrame:
    """Return each ``row`` with its ``length`` and zero-based global ``rank`` by ascending length."""
    bucket = pmod(xxhash64("doc_id", "piece", "ids_crc32"), lit(_RANK_BUCKETS))
    bucketed = chunks.select(struct("*").alias("row"), "length", bucket.alias("lane"))
    totals, _ = running_totals(
        bucketed.groupBy("length", "lane").count(),
        ["length", "lane"],
        {"so_far": "count"},
    )
    bucket_offsets = totals.select(
        "length", "lane", (col("so_far") - col("count")).alias("before")
    )
    window = Window.partitionBy("length", "lane").orderBy(
        "row.doc_id", "row.piece", "row.ids_crc32"
    )
    return bucketed.join(bucket_offsets, ["length", "lane"]).withColumn(
        "rank", col("before") + row_number().over(window) - 1
    )


def _iter_slot_assignments(
    plan: PackingPlan, histogram: Mapping[int, int]
) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and sequence placement for each chunk length in each packing pattern."""
    lengths, first_sequence = sorted(histogram), 0
    next_rank = dict(zip(lengths, accumulate(map(histogram.get, lengths), initial=0)))
    for pattern, num_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, count in Counter(pattern).items():
            yield length, next_rank[length], next_rank[
                length
            ] + count * num_sequences, first_sequence, count, offset
            next_rank[length] += count * num_sequences
            offset += count * length
        first_sequence += num_sequences
