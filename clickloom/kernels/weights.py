"""Multiply batches of sparse samples by model weights, preserving feature order."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

# (feature ids, offsets, variant ids, weights, variant count). Executors can unpickle a plain tuple without this package.
SparseWeights = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]


def index_weights(table: pa.Table, variants: int) -> SparseWeights:
    """Build a CSR-style matrix from ``variant, feature_id, w`` rows, using memory proportional to the row count.

    Feature ids are sorted, so tasks do not need a hash table of the whole model. The weights and
    variant ids of the ``i``-th feature are stored between ``offsets[i]`` and ``offsets[i + 1]``.
    """
    ids = table["feature_id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    unique_ids, starts = np.unique(ids[order], return_index=True)
    offsets = np.append(starts, len(ids)).astype(np.min_scalar_type(len(ids)))
    variant_ids = table["variant"].to_numpy().astype(np.min_scalar_type(variants))
    return (
        unique_ids,
        offsets,
        variant_ids[order],
        table["w"].to_numpy().astype(np.float32)[order],
        variants,
    )


def margins(
    weights: SparseWeights,
    ids: pa.ListArray,
    vals: pa.ListArray,
    has_bias: Sequence[bool],
) -> pa.ListArray:
    """Compute each sample's margin for every variant. The float32 products are summed in float64,
    bias first and then in feature order, so identical samples get identical margins."""
    num_samples = len(ids)
    matrix, indices = _look_up_weights(
        weights,
        np.concatenate([np.zeros(num_samples, np.int64), ids.flatten().to_numpy()]),
    )
    values = np.concatenate(
        [np.ones(num_samples, np.float32), vals.flatten().to_numpy()]
    )
    sample_ids = np.concatenate(
        [
            np.arange(num_samples),
            np.repeat(np.arange(num_samples), ids.value_lengths().to_numpy()),
        ]
    )

    result = np.empty((num_samples, len(matrix)))
    for variant, use_bias in enumerate(has_bias):
        values[:num_samples] = use_bias
        with np.errstate(over="ignore"):
            result[:, variant] = np.bincount(
                sample_ids, matrix[variant][indices] * values, num_samples
            )
    return pa.ListArray.from_arrays(
        np.arange(num_samples + 1, dtype=np.int32) * len(matrix), result.ravel()
    )


def products(
    weights: SparseWeights, ids: pa.ListArray, vals: pa.ListArray
) -> pa.ListArray:
    """Compute the float32 product of weight and value for every feature of every sample."""
    matrix, indices = _look_up_weights(weights, ids.flatten().to_numpy())
    with np.errstate(over="ignore"):
        terms = matrix[0][indices] * vals.flatten().to_numpy()
    offsets = ids.offsets.to_numpy()
    return pa.ListArray.from_arrays(offsets - offsets[0], terms)


def _look_up_weights(
    weights: SparseWeights, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a dense variant-by-feature matrix for ``ids`` and each id's column index. Unknown ids get weight 0."""
    model_ids, offsets, variant_ids, w, variants = weights
    indices, unique_ids = pd.factorize(ids, sort=True)
    starts, ends = (
        offsets[np.searchsorted(model_ids, unique_ids, side)].astype(np.int64)
        for side in ("left", "right")
    )
    counts = ends - starts
    entry_indices = np.arange(counts.sum()) + np.repeat(
        ends - np.cumsum(counts), counts
    )
    matrix = np.zeros((variants, len(unique_ids)), np.float32)
    matrix[
        variant_ids[entry_indices], np.repeat(np.arange(len(unique_ids)), counts)
    ] = w[entry_indices]
    return matrix, indices
