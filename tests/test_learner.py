"""Compare the per-task learner with the pure-Python reference implementation on generated input."""

import tracemalloc
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.kernels import learner
from clickloom.settings import Settings
from tests import plain
from tests.building import SLOT_SIZE, make_random_samples
from tests.comparing import assert_same_rows

SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "label": pa.int32(),
        "ids": pa.list_(pa.int64()),
        "vals": pa.list_(pa.float32()),
        "line_id": pa.int64(),
        "variant": pa.int32(),
        "feature_id": pa.int64(),
        "w": pa.float32(),
        "z": pa.float64(),
        "n": pa.float64(),
    }
)

feature_ids = st.sampled_from(
    [0, 1, 2, -1, SLOT_SIZE, SLOT_SIZE + 1, 2**63 - 1, -(2**63)]
)
values = st.sampled_from([0.0, 1.0, -1.0, plain.to_float32(0.1), 3.0, 4096.0])
labelled_samples = st.lists(
    st.tuples(st.integers(0, 1), st.lists(st.tuples(feature_ids, values), max_size=6)),
    max_size=25,
)
models = st.dictionaries(
    feature_ids,
    st.tuples(values, st.integers(-3, 3).map(float), st.sampled_from([0.5, 9.0])),
)
rates = st.sampled_from([0.0, 0.25, 1.0])
training_settings = st.builds(
    Settings, st.sampled_from([0.15, 1.0]), rates, rates, rates, st.booleans()
)


def build_input_batches(samples, model, num_shards, num_variants, batch_size):
    state_rows = [
        {
            "variant": variant,
            "feature_id": feature_id,
            "w": w,
            "z": z,
            "n": n,
            "ids": [],
            "vals": [],
        }
        for variant in range(num_variants)
        for feature_id, w, z, n in plain.model_to_rows(model)
    ]
    sample_rows = [
        {"shard": line_id % num_shards, "label": label, "line_id": line_id}
        | {
            "ids": [feature_id for feature_id, _ in features],
            "vals": [x for _, x in features],
        }
        for line_id, label, features, _ in samples
    ]
    return pa.Table.from_pylist(state_rows + sample_rows, SCHEMA).to_batches(batch_size)


def build_learner_config(params, excluded_slot=None):
    return learner.VariantConfig(
        params.alpha,
        params.beta,
        params.lambda1,
        params.lambda2,
        params.has_bias,
        excluded_slot,
    )


def batches_to_rows(batches):
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    labelled_samples,
    models,
    st.lists(
        st.tuples(training_settings, st.sampled_from([None, 0, 1, -1])),
        min_size=1,
        max_size=3,
    ),
    st.integers(1, 4),
    st.sampled_from([3, 20, 10**6]),
)
def test_shards_and_variants_train_independently(
    rows, model, variants, num_shards, chunk_size
):
    samples = [plain.Sample(line_id, *row) for line_id, row in enumerate(rows)]
    expected = []
    for variant, (params, excluded_slot) in enumerate(variants):
        shard_states, _ = plain.run_shard_pass(
            plain.without_slots(samples, [excluded_slot]), model, params, num_shards
        )
        expected += [
            (variant, shard, *row)
            for shard in shard_states
            for row in plain.model_to_rows(shard_states[shard])
        ]

    batches = build_input_batches(samples, model, num_shards, len(variants), 7)
    configs = [build_learner_config(*pair) for pair in variants]
    with mock.patch.object(learner, "_UPDATES_PER_CHUNK", chunk_size):
        states = batches_to_rows(
            learner.learn_states(batches, configs, num_shards, stamp=1)
        )
    assert_same_rows([state[:6] for state in states], expected, 1e-6)


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(labelled_samples, models, training_settings, st.integers(1, 3))
def test_each_sample_is_scored_immediately_before_its_update(
    rows, model, params, num_shards
):
    samples = [plain.Sample(line_id, *row) for line_id, row in enumerate(rows)]
    scored = learner.score_then_learn(
        build_input_batches(samples, model, num_shards, 1, 5),
        build_learner_config(params),
        num_shards,
        ["line_id"],
    )
    assert_same_rows(
        batches_to_rows(scored),
        plain.run_shard_pass(samples, model, params, num_shards)[1].items(),
        1e-6,
    )


def test_shard_states_are_identical_when_trained_separately_or_together():
    samples = make_random_samples(3000)
    configs = [build_learner_config(Settings(alpha=0.15))]

    def compute_states(subset):
        return batches_to_rows(
            learner.learn_states(
                build_input_batches(subset, {}, 3, 1, 1000), configs, 3, stamp=1
            )
        )

    per_shard_states = [
        row for shard in range(3) for row in compute_states(samples[shard::3])
    ]
    assert sorted(compute_states(samples)) == sorted(per_shard_states)


@pytest.mark.parametrize(("count", "variants"), [(64_000, 1), (16_000, 4)])
def test_task_peak_memory_is_bounded(count, variants):
    row_indices = np.arange(count, dtype=np.int32)
    offsets = np.arange(count + 1) * 15
    ids = np.random.default_rng(0).integers(1, count // 8, offsets[-1])
    features = {"ids": ids, "vals": np.ones(len(ids), np.float32)}
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, column)
        for name, column in features.items()
    }
    batches = pa.table(
        {"shard": row_indices % 32, "label": row_indices % 3 // 2} | list_columns
    ).to_batches(10_000)

    tracemalloc.start()
    try:
        states = learner.learn_states(
            batches, [build_learner_config(Settings())] * variants, 32, stamp=1
        )
        updates = sum(batch["updates"].to_numpy().sum() for batch in states)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert updates == count * 16 * variants
    assert peak_bytes < 35 * 2**20
