import random
import re

import pytest
import regex
import xxhash
from pyspark.sql.functions import lit

from clickloom.llm.fingerprints import (
    WinnowingConfig,
    compare_with_next,
    compare_with_revision,
    fingerprint_documents,
)
from tests.comparing import get_executed_plan
from tests.llm.making import EDGE_CASE_TEXTS, make_documents_df, make_text


def reference_fingerprints(text, ngram_size=3, window_size=4):
    """Compute winnowing fingerprints with the textbook algorithm, using a rolling hash over word n-grams."""

    def rotate_left(value, bits):
        return (value << bits | value >> 64 - bits) % 2**64

    words = regex.findall(r"[\p{L}\p{N}\p{M}]+", text or "")
    word_hashes = [xxhash.xxh64_intdigest(word.lower().encode(), 42) for word in words]
    word_hashes += [0] * (ngram_size - len(word_hashes) if word_hashes else 0)
    state, rolling_hashes = 0, []
    for i, word_hash in enumerate(word_hashes):
        state = (
            rotate_left(state, 1)
            ^ word_hash
            ^ (
                rotate_left(word_hashes[i - ngram_size], ngram_size)
                if i >= ngram_size
                else 0
            )
        )
        rolling_hashes.append(state >> 32)
    ngrams = list(zip(rolling_hashes[ngram_size - 1 :], range(len(rolling_hashes))))
    windows = (
        ngrams[i : i + window_size]
        for i in range(max(len(ngrams) - window_size + 1, bool(ngrams)))
    )
    return list(
        dict.fromkeys(
            min(window, key=lambda ngram: (ngram[0], -ngram[1])) for window in windows
        )
    )


def reference_jaccard(text_a, text_b):
    hashes_a, hashes_b = (
        {value for value, _ in reference_fingerprints(text)}
        for text in (text_a, text_b)
    )
    return (
        len(hashes_a & hashes_b) / len(hashes_a | hashes_b)
        if hashes_a | hashes_b
        else 1.0
    )


@pytest.mark.parametrize("gram, window", [(3, 4), (1, 1), (5, 7)])
def test_fingerprints_match_reference(spark, gram, window):
    rng = random.Random(gram)
    texts = [" ".join(rng.choices("abC", k=size)) for size in range(60)] + [
        *EDGE_CASE_TEXTS,
        make_text(1, 50_000),
    ]
    actual = fingerprint_documents(
        make_documents_df(spark, enumerate(texts)), WinnowingConfig(gram, window)
    ).collect()
    assert [row.marks for row in sorted(actual)] == [
        reference_fingerprints(text, gram, window) for text in texts
    ]


def test_hash_ties_select_rightmost_position(spark):
    [row] = fingerprint_documents(make_documents_df(spark, [(1, "la " * 8)])).collect()
    assert [fingerprint.position for fingerprint in row.marks] == [3, 4, 5]


def test_detects_shared_passage_of_guaranteed_length_at_correct_position(spark):
    passages = [make_text(seed, 6) for seed in range(50)]
    texts = [
        f"{make_text(passage + str(offset), offset)} {passage} {make_text(str(offset) + passage, 5)}"
        for passage in passages
        for offset in (9, 20)
    ]
    rows = sorted(
        fingerprint_documents(make_documents_df(spark, enumerate(texts))).collect()
    )
    for first, second in zip(rows[::2], rows[1::2]):
        assert {
            (value, position + 11)
            for value, position in first.marks
            if 9 <= position <= 12
        } & set(second.marks)


@pytest.mark.parametrize(
    "ids", [[5], [2**63 - 1, -(2**63)], [n**3 for n in range(-40, 60)]]
)
def test_compares_each_document_with_next_by_id(spark, ids):
    texts = [*EDGE_CASE_TEXTS, *(make_text(i // 2, 30 + i) for i in range(100))][
        : len(ids)
    ]
    result = compare_with_next(make_documents_df(spark, zip(sorted(ids), texts)))
    next_texts = [*texts[1:], texts[0]]
    expected = [
        (next_text or "", reference_jaccard(text, next_text))
        for text, next_text in zip(texts, next_texts)
    ]
    assert [
        (row.next_text, row.near_next) for row in sorted(result.collect())
    ] == expected


def test_plan_has_one_shuffle_and_no_python_udf_or_single_partition(spark, tables):
    plan = get_executed_plan(
        compare_with_next(spark.read.parquet(f"{tables}/documents.parquet"))
    )
    assert plan.count("Exchange") == 1 and not re.search(
        "Python|Arrow|SinglePartition", plan
    )


def test_handles_edge_case_inputs(spark):
    docs = make_documents_df(
        spark, [(None, "a b c"), (1, "d e f"), (1, "d e f"), (2, None)]
    )
    docs = docs.withColumns(
        {name: lit("A, b; c!") for name in ("marks", "stretch", "home", "next_text")}
    )
    pairs = sorted(
        (row.text, row.next_text) for row in compare_with_next(docs).collect()
    )
    assert pairs == [
        ("", "a b c"),
        ("a b c", "d e f"),
        ("d e f", ""),
        ("d e f", "d e f"),
    ]
    revision_rows = compare_with_revision(fingerprint_documents(docs), "home").collect()
    assert {row.doc_id: row.near_revision for row in revision_rows} == {
        None: 1.0,
        1: 0.0,
        2: 0.0,
    }
    assert compare_with_next(docs.limit(0)).count() == 0
