"""Tests for the executor-side weight lookup, using generated input."""

import pickle
import tracemalloc

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.kernels.weights import index_weights, margins, products

SCHEMA = pa.schema({"variant": pa.int32(), "feature_id": pa.int64(), "w": pa.float32()})

feature_ids = st.sampled_from([0, 1, 2, -1, 2**63 - 2, 2**63 - 1, -(2**63)])
values = st.sampled_from([1.0, -1.0, 0.25, 3.0])
variants = st.lists(
    st.tuples(st.dictionaries(feature_ids, values), st.booleans()),
    min_size=1,
    max_size=3,
)
feature_lists = st.lists(
    st.lists(st.tuples(feature_ids, values), max_size=5), max_size=5
)


def columns(samples):
    ids = pa.array(
        [[feature_id for feature_id, _ in features] for features in samples],
        pa.list_(pa.int64()),
    )
    return ids, pa.array(
        [[x for _, x in features] for features in samples], pa.list_(pa.float32())
    )


def compute_margin_terms(model, features):
    return [model.get(feature_id, 0.0) * x for feature_id, x in features]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(variants, feature_lists)
def test_lookup_returns_per_variant_weights_and_zero_for_unknown_ids(models, samples):
    rows = [
        (variant, *weight)
        for variant, (model, _) in enumerate(models)
        for weight in model.items()
    ]
    weights = index_weights(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA),
        len(models),
    )

    expected = [
        [
            sum(compute_margin_terms(model, [(0, has_bias), *features]))
            for model, has_bias in models
        ]
        for features in samples
    ]
    assert (
        margins(
            weights, *columns(samples), [has_bias for _, has_bias in models]
        ).to_pylist()
        == expected
    )
    assert products(weights, *columns(samples)).to_pylist() == [
        compute_margin_terms(models[0][0], features) for features in samples
    ]


def test_memory_scales_with_weight_count_for_mixed_sparse_and_dense_variants():
    dense_size, sparse_ids = 200_000, np.arange(1, 32)
    variant_ids = np.append(np.zeros(dense_size, int), sparse_ids)
    ids = np.append(np.arange(dense_size), sparse_ids)
    serialized_weights = pickle.dumps(
        index_weights(
            pa.table([variant_ids, ids, np.ones(len(ids))], schema=SCHEMA), 32
        )
    )

    tracemalloc.start()
    try:
        actual_margins = margins(
            pickle.loads(serialized_weights),
            *columns([[(1, 2.0), (31, 4.0), (dense_size, 8.0)]]),
            [True] * 32,
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert actual_margins.to_pylist() == [[7.0, 2.0, *[0.0] * 29, 4.0]]
    assert peak_bytes < 24 * len(ids)


def test_executors_can_unpickle_weights_without_the_package():
    assert b"clickloom" not in pickle.dumps(
        index_weights(pa.table([[0], [7], [0.5]], schema=SCHEMA), 1)
    )
