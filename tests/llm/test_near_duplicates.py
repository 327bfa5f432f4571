import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, lower

from clickloom.llm import near_duplicates, queries
from clickloom.llm.kernels.minhash import (
    weighted_minhash,
    probability_jaccard,
    compute_signatures,
    similarity_upper_bounds,
)
from clickloom.llm.kernels.texts import mix64
from clickloom.llm.near_duplicates import (
    MinHashConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from clickloom.plans.shaping import create_local_df
from tests.comparing import assert_same_rows
from tests.llm.making import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_text,
    read_table_rows,
    replace_random_words,
)


def count_shingles(text):
    words = (text or "").lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def reference_similarity(x, y):
    weight_pairs = Counter((x[key], y[key]) for key in x.keys() | y.keys())
    shared = ((a, b, count) for (a, b), count in weight_pairs.items() if a and b)
    return sum(
        count / sum(n * max(c / a, d / b) for (c, d), n in weight_pairs.items())
        for a, b, count in shared
    )


def reference_clusters(texts):
    """Map each document to the lowest id in its cluster by comparing every pair that shares a shingle."""
    weights = {doc_id: count_shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, counts in weights.items():
        for shingle in counts:
            inverted_index[shingle].append(doc_id)
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for a, b in {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }:
        if (
            clusters[a] is not clusters[b]
            and reference_similarity(weights[a], weights[b]) >= 0.8 - 1e-9
        ):
            clusters |= dict.fromkeys(
                clusters[a] | clusters[b], clusters[a] | clusters[b]
            )
    return {doc_id: min(members) for doc_id, members in clusters.items()}


def as_arrays(counts):
    hashes = mix64(np.array(list(counts), np.uint64))
    return np.sort(hashes), np.array(list(counts.values()))[hashes.argsort()]


@pytest.mark.parametrize("seed", range(6))
def test_signatures_approximate_exact_weighted_similarity(seed):
    rng = random.Random(seed)
    x, y = (
        Counter({key: rng.choice([1, 1, 2, 30]) for key in range(start, 4**seed + 2)})
        for start in (0, seed % 2)
    )
    exact = probability_jaccard(as_arrays(x), as_arrays(y))
    assert exact == pytest.approx(reference_similarity(x, y))
    assert (
        similarity_upper_bounds(as_arrays(x), [as_arrays(x), as_arrays(y)])[1]
        >= exact - 1e-12
    )
    signature_x, signature_y = (
        weighted_minhash(*as_arrays(counts), np.array([len(counts)]), 4000)
        for counts in (x, y)
    )
    assert (signature_x == signature_y).mean() == pytest.approx(exact, abs=0.03)


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        make_text(1, 5000),
        make_text(2, 7),
    ]
    unbatched_signatures = [
        compute_signatures(pa.array([text]), 5, 125)[0].as_py() for text in texts
    ]
    assert (
        compute_signatures(pa.array(texts), 5, 125).to_pylist() == unbatched_signatures
    )


@pytest.mark.parametrize("crowd_blocks", [1, 64])
def test_skewed_groups_chains_and_shared_passages_match_brute_force(
    spark, many_partitions, crowd_blocks
):
    base = make_text("base", 150)
    passage = make_text("passage", 100)
    chain = [make_text("chain", 100)]
    for step in range(15):
        chain.append(replace_random_words(chain[-1], 2, step))
    texts = (
        [replace_random_words(base, 1 + seed % 5, seed) for seed in range(150)]
        + chain
        + [make_text("copy")] * 100
    )
    texts += [f"{passage} {make_text(seed, 5 + seed)}" for seed in range(60)] + [
        *EDGE_CASE_TEXTS,
        "TWO  words",
    ]
    texts += [
        make_text("long", 40_000),
        replace_random_words(make_text("long", 40_000), 200, 0),
    ]
    texts_by_id = dict(
        zip(random.Random(0).sample(range(-(10**12), 10**12), len(texts)), texts)
    )
    small_tile_config = MinHashConfig(block_bytes=40_000, crowd_blocks=crowd_blocks)
    actual = dict(
        cluster_near_duplicates(
            make_documents_df(spark, texts_by_id.items()), small_tile_config
        ).collect()
    )
    assert (
        actual == reference_clusters(texts_by_id)
        and 50 < len(set(actual.values())) < 200
    )


def test_widely_shared_passage_needs_few_tiles_and_misses_no_duplicates(
    spark, monkeypatch
):
    passage = make_text("passage", 200)
    make_tiles = near_duplicates._tiles
    tile_row_counts = []

    def spy_on_tiles(*args):
        tiles = make_tiles(*args)
        tile_row_counts.append(tiles.count())
        return tiles

    monkeypatch.setattr(near_duplicates, "_tiles", spy_on_tiles)
    texts = [f"{passage} {make_text(seed, 27 + seed % 60)}" for seed in range(240)]
    texts += [
        replace_random_words(text, 3, seed) for seed, text in enumerate(texts[::81])
    ]
    texts_by_id = dict(enumerate(texts))
    result = cluster_near_duplicates(
        make_documents_df(spark, texts_by_id.items()),
        MinHashConfig(block_bytes=40_000, crowd_blocks=1),
    )
    assert dict(result.collect()) == reference_clusters(texts_by_id)
    assert result.select("class_id").distinct().count() == 240
    assert tile_row_counts[0] < 10 * len(texts)


def test_each_candidate_pair_appears_in_exactly_one_tile(spark):
    members = [
        (host, n, host if n % 3 == 0 else n, n % 2 < host)
        for host in (0, 1, 2)
        for n in range(10, 40)
    ]
    members_df = create_local_df(
        spark, members, "host bigint, doc_id bigint, family bigint, weak boolean"
    )
    input_df = members_df.withColumns(
        {name: lit(1) for name in ("load", "bands", "signature")}
    )
    tiles = (
        near_duplicates._tiles(input_df, MinHashConfig(block_bytes=3))
        .orderBy("doc_id")
        .collect()
    )
    actual_pairs = [
        (a, b)
        for a, b in combinations(tiles, 2)
        if a.tile == b.tile and (a.side < 0 or a.side != b.side)
    ]
    expected_pairs = [
        (host, a, b)
        for (host, a, a_family, a_weak), (b_host, b, b_family, b_weak) in combinations(
            members, 2
        )
        if host == b_host and a_family != b_family and not (a_weak and b_weak)
    ]
    assert (
        sorted((a.tile[0], a.doc_id, b.doc_id) for a, b in actual_pairs)
        == expected_pairs
    )


def test_handles_edge_case_inputs(spark):
    text, other_text = make_text(1), make_text(2)
    rows = [
        (1, text),
        (1, text),
        (2, text + " more"),
        (3, None),
        (4, ""),
        (None, text),
        (5, other_text),
        (5, other_text.upper()),
    ]
    docs = make_documents_df(spark, rows).withColumns(
        {name: lit(7) for name in ("class_id", "digest", "row")}
    )
    deduped_df = drop_near_duplicates(docs).withColumn("text", lower("text"))
    assert_same_rows(
        deduped_df,
        [
            (*row, 7, 7, 7)
            for row in [(1, text), (3, None), (None, text), (5, other_text)]
        ],
    )


def test_query_matches_brute_force(spark, tables):
    texts = {row["doc_id"]: row["text"] for row in read_table_rows(tables, "documents")}
    assert_same_rows(
        queries.duplicate_clusters(spark, tables), reference_clusters(texts).items()
    )
