import math
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from clickloom.llm import queries
from clickloom.llm.bin_plans import best_fit_decreasing, plan_bins, reduce_by_dominance
from clickloom.llm.byte_pairs import get_tokenizer_path
from clickloom.llm.packing import assemble_sequences, chunk_documents, pack_documents
from tests.comparing import assert_same_rows
from tests.llm.making import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_text,
    read_table_rows,
)

VOCABULARY_FILE = "byte_bpe_50k.json"


def optimal_bin_count(items, capacity):
    @cache
    def min_bins(index, residuals):
        if index == len(items):
            return len(residuals)
        choices = [
            residuals[:i] + residuals[i + 1 :] + (residual - items[index],)
            for i, residual in enumerate((*residuals, capacity))
        ]
        return min(
            min_bins(index + 1, tuple(sorted(choice)))
            for choice in choices
            if choice[-1] >= 0
        )

    return min_bins(0, ())


def count_packed_lengths(plan):
    return sum(
        (
            Counter({length: bin_count})
            for pattern, bin_count in plan.items()
            for length in pattern
        ),
        Counter(),
    )


def reference_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(VOCABULARY_FILE))
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        boundaries = [0, *reversed(range(len(ids), 0, -capacity))]
        for chunk_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            yield doc_id, chunk_index, start, end - start, zlib.crc32(
                struct.pack(f"<{end - start}I", *ids[start:end])
            )


def sequence_lengths(packed_rows):
    lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    return lengths


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 30) | st.integers(7, 15), max_size=10))
def test_dominance_reduction_preserves_optimal_bin_count(items):
    fixed_bins, remaining = reduce_by_dominance(Counter(items), 30)
    assert count_packed_lengths(fixed_bins) + remaining == Counter(items) and all(
        sum(pattern) <= 30 for pattern in fixed_bins
    )
    assert fixed_bins.total() + optimal_bin_count(
        sorted(remaining.elements())[::-1], 30
    ) == optimal_bin_count(sorted(items)[::-1], 30)


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_histogram_best_fit_matches_per_item_best_fit(items):
    loads = []
    for item in sorted(items, reverse=True):
        loads = sorted([*filter(None, loads), 0], reverse=True)
        loads[next(i for i, load in enumerate(loads) if load + item <= 20)] += item
    plan = best_fit_decreasing(Counter(items), 20)
    assert sorted(map(sum, plan.elements())) == sorted(
        filter(None, loads)
    ) and count_packed_lengths(plan) == Counter(items)


def test_dominance_fixes_single_items_pairs_and_triples():
    fixed_bins, remaining = reduce_by_dominance(
        Counter([99, 70, 30, 40, 31, 29, 28]), 100
    )
    assert (
        fixed_bins == {(99,): 1, (70, 30): 1, (40, 31, 29): 1, (28,): 1}
        and not remaining
    )


def test_bin_plan_stays_compact_for_trillions_of_chunks():
    histogram = {length: 10**9 + length**3 % 10**8 for length in range(1, 1025)}
    plan = plan_bins(histogram, 1024)
    assert len(plan) < 4 * 1024 and count_packed_lengths(plan) == histogram


def test_packing_edge_cases_is_lossless_and_independent_of_partitioning(spark):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                make_text(1, 20_000),
                *(" a" * n for n in (14, 15, 16, 31, 32)),
            ]
        ),
        *[(None, "x")] * 40,
    ]
    docs_df = make_documents_df(spark, rows).withColumns(
        {name: lit("mine") for name in ("length", "ids", "offset", "rank")}
    )
    packed_df = pack_documents(
        docs_df, get_tokenizer_path(VOCABULARY_FILE), 2, 16, with_ids=True
    )
    packed_rows = packed_df.collect()
    assert_same_rows([row[:5] for row in packed_rows], reference_chunks(rows, 16))
    assert max(sequence_lengths(packed_rows).values()) == 16

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][row.offset :][: row.length] == row.ids
        for row in packed_rows
    )
    assert_same_rows(
        pack_documents(
            docs_df.coalesce(1),
            get_tokenizer_path(VOCABULARY_FILE),
            2,
            16,
            with_ids=True,
        ),
        packed_rows,
    )
    assert (
        pack_documents(docs_df.limit(0), get_tokenizer_path(VOCABULARY_FILE), 2).count()
        == 0
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        chunk_documents(
            make_documents_df(spark, []), get_tokenizer_path("word_bpe_49k.json"), 2
        )


def test_packing_query_sequence_count_is_near_lower_bound(spark, tables):
    packed_rows = queries.packed_pieces(spark, tables).collect()
    documents = (
        (row["doc_id"], row["text"]) for row in read_table_rows(tables, "documents")
    )
    assert_same_rows(
        [row[:5] for row in packed_rows], reference_chunks(documents, 1024)
    )
    lengths = sequence_lengths(packed_rows).values()
    assert max(lengths) == 1024 and len(lengths) <= 1.03 * math.ceil(
        sum(lengths) / 1024
    )
