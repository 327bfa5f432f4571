"""Vectorised NumPy helpers for chunking, hashing and shingling Arrow text arrays."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def slice_by_bytes(texts: pa.Array, chunk_bytes: int = 2**20) -> Iterator[slice]:
    """Yield slices of whole texts totalling about ``chunk_bytes`` each, to bound a task's memory usage."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 64)[:-1]
    chunk_starts = np.flatnonzero(np.diff(byte_offsets // chunk_bytes, prepend=-1))
    return (
        slice(start, end)
        for start, end in pairwise([*chunk_starts.tolist(), len(texts)])
    )


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all lowercased, whitespace-delimited words in order, and the word count per text."""
    tokens = pc.utf8_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = (
        pc.utf8_lower(encoded.dictionary)
        .cast(pa.binary())
        .to_numpy(zero_copy_only=False)
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    indices = encoded.indices.to_numpy()
    is_word = pc.binary_length(encoded.dictionary).to_numpy()[indices] > 0
    segment_ids = lengths_to_segment_ids(pc.list_value_length(tokens).to_numpy())[
        is_word
    ]
    return hashes[indices[is_word]], np.bincount(segment_ids, minlength=len(texts))


def shingle_hashes(
    words: np.ndarray, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all ``width``-word shingle hashes and the count per text. Short texts are padded to one shingle."""
    padding = np.maximum(width - lengths, 0)
    padded = np.insert(words, np.repeat(np.cumsum(lengths), padding), 0)
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        hashes = hashes * GOLDEN_RATIO_64 + padded[offset : offset + len(hashes)]
    counts = lengths + padding - width + 1
    return (
        mix64(
            hashes[
                np.arange(counts.sum()) + (width - 1) * lengths_to_segment_ids(counts)
            ]
        ),
        counts,
    )


def count_values_per_text(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's sorted distinct values, their frequencies, and the distinct count per text."""
    sorted_values = values.copy()
    segment_ids = lengths_to_segment_ids(lengths)
    for start, end in pairwise(lengths_to_offsets(lengths).tolist()):
        sorted_values[start:end].sort()
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = (sorted_values[1:] != sorted_values[:-1]) | (
        segment_ids[1:] != segment_ids[:-1]
    )
    run_starts = np.flatnonzero(is_run_start)
    return (
        sorted_values[run_starts],
        np.diff(run_starts, append=len(sorted_values)),
        np.bincount(segment_ids[run_starts], minlength=len(lengths)),
    )
