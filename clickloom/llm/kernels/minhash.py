"""ProbMinHash signatures and pairwise document comparisons within a tile of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, chain, compress, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa

from clickloom.llm.kernels.texts import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    shingle_hashes,
    slice_by_bytes,
    count_values_per_text,
    word_hashes,
)

_MAX_DRAWS = 64
# Floating-point tolerance, so rounding does not drop pairs exactly at the threshold.
_EPSILON = 1e-9

# Sorted distinct shingle hashes and their weights.
WeightedShingles = tuple[np.ndarray, np.ndarray]


def weighted_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingles, their frequencies, and the distinct count per text."""
    return count_values_per_text(*shingle_hashes(*word_hashes(texts), width))


def shingle_shares(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Explode ``text`` into one row per distinct ``shingle``, with its normalised weight as ``share``."""
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"]):
            shingles, weights, lengths = weighted_shingles(batch["text"][chunk], width)
            segment_ids = lengths_to_segment_ids(lengths)
            exploded = (
                batch[chunk]
                .drop_columns("text")
                .take(segment_ids)
                .append_column("shingle", shingles.view(np.int64))
            )
            yield exploded.append_column(
                "share", weights / np.bincount(segment_ids, weights)[segment_ids]
            )


def weighted_minhash(
    shingles: np.ndarray, weights: np.ndarray, lengths: np.ndarray, num_slots: int
) -> np.ndarray:
    """Return the shingle with the earliest arrival time for each text and signature slot.

    Each shingle seeds a Poisson process with its weight as the rate, and each arrival is assigned a random
    slot. A shingle is pruned once its time reaches the largest slot minimum of its text, because it can no
    longer update any slot (Ertl, "ProbMinHash", 2020). In long texts, most shingles are pruned after one draw.
    """
    min_times = np.full(len(lengths) * num_slots, np.inf)
    signatures = np.zeros(len(min_times), np.uint64)
    segment_ids = lengths_to_segment_ids(lengths)
    last_times = np.zeros(len(shingles))
    num_draws = 0
    while len(shingles):
        steps = (
            np.arange(
                num_draws,
                num_draws + min(num_draws // 2 + 1, _MAX_DRAWS),
                dtype=np.uint64,
            )
            + 1
        )
        random_bits = mix64(shingles + steps[:, None] * GOLDEN_RATIO_64)
        times = (
            last_times
            + np.cumsum(-np.log(((random_bits >> 24) + 1) / 2**40), axis=0) / weights
        )
        slot_indices = segment_ids * num_slots + (
            (random_bits & 0xFFFFFF) * num_slots >> 24
        ).astype(np.int64)
        np.minimum.at(min_times, slot_indices.ravel(), times.ravel())
        is_min = times == min_times[slot_indices]
        signatures[slot_indices[is_min]] = np.broadcast_to(shingles, is_min.shape)[
            is_min
        ]

        active = times[-1] < min_times.reshape(-1, num_slots).max(axis=1)[segment_ids]
        shingles = shingles[active]
        weights = weights[active]
        segment_ids = segment_ids[active]
        last_times = times[-1][active]
        num_draws += len(steps)
    return signatures.reshape(-1, num_slots)


def compute_signatures(texts: pa.Array, width: int, num_slots: int) -> pa.Array:
    """Compute a binary signature per text, keeping the low 16 bits of each slot's selected shingle."""
    signature_chunks = (
        weighted_minhash(*weighted_shingles(texts[chunk], width), num_slots)
        for chunk in slice_by_bytes(texts)
    )
    return pa.array(
        [
            row.tobytes()
            for signatures in signature_chunks
            for row in signatures.astype("<u2")
        ],
        pa.binary(),
    )


def probability_jaccard(left: WeightedShingles, right: WeightedShingles) -> float:
    """Compute probability Jaccard similarity: the sum over shared i of 1 / sum_j max(x_j / x_i, y_j / y_i).

    Sorting shared elements by x / y determines each maximum, so the inner sums reduce to cumulative sums.
    """
    (left_shingles, left_weights), (right_shingles, right_weights) = left, right
    indices = np.minimum(
        right_shingles.searchsorted(left_shingles), len(right_shingles) - 1
    )
    is_shared = right_shingles[indices] == left_shingles
    x = left_weights[is_shared]
    y = right_weights[indices[is_shared]]
    order = (x / y).argsort()
    x, y = x[order], y[order]
    right_only_weight = right_weights.sum() - y.sum()
    return float(
        (
            1
            / (
                (left_weights.sum() - x.cumsum()) / x
                + (right_only_weight + y.cumsum()) / y
            )
        ).sum()
    )


def similarity_upper_bounds(
    query: WeightedShingles, candidates: Sequence[WeightedShingles]
) -> np.ndarray:
    """Compute upper bounds on ``probability_jaccard`` from the fraction of each side's weight in shared shingles."""
    (query_shingles, query_weights), (candidate_shingles, candidate_weights) = (
        query,
        map(np.concatenate, zip(*candidates)),
    )
    starts = lengths_to_offsets([len(shingles) for shingles, _ in candidates])[:-1]
    indices = np.minimum(
        query_shingles.searchsorted(candidate_shingles), len(query_shingles) - 1
    )
    is_shared = query_shingles[indices] == candidate_shingles
    x = (
        np.add.reduceat(query_weights[indices] * is_shared, starts)
        / query_weights.sum()
    )
    y = np.add.reduceat(candidate_weights * is_shared, starts) / np.add.reduceat(
        candidate_weights, starts
    )
    return x * y / np.maximum(x + y - x * y, _EPSILON)


def each_tile(
    batches: Iterator[pa.RecordBatch],
    work: Callable[[list[tuple]], Iterable[tuple]],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Apply ``work`` to the rows of one tile at a time. Rows must be sorted by the tile key in the first column."""
    chunks = (
        batch.slice(start, 256)
        for batch in batches
        for start in range(0, len(batch), 256)
    )
    rows = chain.from_iterable(
        zip(*(column.to_pylist() for column in chunk.columns)) for chunk in chunks
    )
    results = chain.from_iterable(
        work(list(tile)) for _, tile in groupby(rows, itemgetter(0))
    )
    return (
        pa.record_batch(list(zip(*output_rows)), schema)
        for output_rows in batched(results, 5000)
    )


def verified_followers(
    tile: list[tuple], width: int, threshold: float
) -> Iterator[tuple]:
    """Assign each non-leader to its block leader's cluster if their similarity meets ``threshold``, else to its own."""
    _, doc_ids, leader_flags, texts, *_ = zip(*tile)
    leader_idx = leader_flags.index(True)
    shingle_sets = _shingle_texts(texts, width)
    for (_, doc_id, is_leader, _, *extra_fields), shingles in zip(tile, shingle_sets):
        if not is_leader:
            is_similar = (
                probability_jaccard(shingles, shingle_sets[leader_idx])
                >= threshold - _EPSILON
            )
            yield doc_id, doc_ids[leader_idx] if is_similar else doc_id, *extra_fields


def promising_members(
    tile: list[tuple], rows_per_band: int, least_agreement: float
) -> Iterator[tuple]:
    """Filter a tile to the rows that appear in at least one candidate pair."""
    is_candidate = np.zeros(len(tile), bool)
    for i, candidates in _find_candidate_pairs(tile, rows_per_band, least_agreement):
        is_candidate[i] = is_candidate[candidates] = True
    return compress(tile, is_candidate)


def verified_links(
    tile: list[tuple],
    rows_per_band: int,
    least_agreement: float,
    width: int,
    threshold: float,
) -> set[tuple[int, int]]:
    """Link each cluster to the minimum cluster id reachable via the tile's similar pairs. Text is the last column."""
    _, _, cluster_ids, *_, texts = zip(*tile)
    shingle_sets = _shingle_texts(texts, width)
    roots = np.array(cluster_ids)
    for i, candidates in _find_candidate_pairs(tile, rows_per_band, least_agreement):
        unmerged = candidates[roots[candidates] != roots[i]]
        if len(unmerged):
            unmerged = unmerged[
                similarity_upper_bounds(
                    shingle_sets[i], [shingle_sets[k] for k in unmerged]
                )
                >= threshold - _EPSILON
            ]
        for j in unmerged:
            min_root, max_root = sorted(roots[[i, j]])
            if (
                min_root < max_root
                and probability_jaccard(shingle_sets[i], shingle_sets[j])
                >= threshold - _EPSILON
            ):
                roots[roots == max_root] = min_root
    return {
        (cluster_id, root)
        for cluster_id, root in zip(cluster_ids, roots.tolist())
        if cluster_id != root
    }


def _find_candidate_pairs(
    tile: list[tuple], rows_per_band: int, min_matching_slots: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row's candidates: rows in other clusters sharing an LSH band and at least ``min_matching_slots`` slots.

    A tile holds one chunk to compare with itself (side -1) or two to compare with each other (sides 0 and 1).
    A pair is emitted only if its first matching band is among the row's bands, which deduplicates it across tiles.
    """
    _, _, cluster_ids, sides, bands, packed_signatures, *_ = zip(*tile)
    signatures = np.frombuffer(b"".join(packed_signatures), "<u2").reshape(
        len(tile), -1
    )
    cluster_ids = np.array(cluster_ids)
    sides = np.array(sides)
    for i in np.flatnonzero(sides <= 0):
        should_compare = np.arange(len(tile)) > i if sides[i] < 0 else sides > 0
        other_indices = np.flatnonzero(should_compare & (cluster_ids != cluster_ids[i]))
        slot_matches = signatures[other_indices] == signatures[i]
        is_similar = np.count_nonzero(slot_matches, axis=1) >= min_matching_slots
        if is_similar.any():
            band_matches = (
                slot_matches[is_similar]
                .reshape(is_similar.sum(), -1, rows_per_band)
                .all(axis=2)
            )
            candidates = other_indices[is_similar][
                band_matches.any(axis=1)
                & np.isin(band_matches.argmax(axis=1), bands[i])
            ]
            if len(candidates):
                yield i, candidates


def _shingle_texts(texts: Sequence[str], width: int) -> list[WeightedShingles]:
    shingles, weights, lengths = weighted_shingles(
        pa.array(texts, pa.large_string()), width
    )
    return [
        (shingles[start:end], weights[start:end])
        for start, end in pairwise(lengths_to_offsets(lengths))
    ]
