"""Tests for the training operators, using small worked examples and generated data."""

from dataclasses import replace
from unittest import mock

import pytest
from pyspark.sql.functions import col

from clickloom.operators.batches import store_batch, store_batches
from clickloom.operators.models import average_states, select_variant
from clickloom.operators.training import Variant, fit, fit_variants, train_shards
from clickloom.plans import lineage
from clickloom.plans.lineage import ScratchSpace
from clickloom.plans.shaping import create_local_df
from clickloom.settings import (
    SEQUENTIAL_SHARDING,
    SHUFFLED_SHARDING,
    STANDARD_SETTINGS,
    Settings,
    Sharding,
)
from clickloom.sources.model_text import (
    MODEL_COLUMNS,
    MODEL_SCHEMA,
    read_model,
    write_model,
)
from clickloom.sources.storage import write_table
from tests import plain
from tests.building import make_model_df, make_random_samples, make_samples_df
from tests.comparing import assert_training_invariants, assert_same_rows

SETTINGS = Settings(alpha=0.5, lambda1=0.25)
TWO_SHARDS = Sharding(seed=None, shards=2)
EXAMPLE_SAMPLES = [
    plain.Sample(0, 1, [(1, 1.0), (2, 2.0)]),
    plain.Sample(1, 1, [(1, 1.0), (3, 0.5)]),
    plain.Sample(2, 0, [(1, 1.0)]),
]
INITIAL_MODEL = {0: (-0.5, 3.0, 2.0), 1: (0.25, 0.1, 4.0), 9: (0.5, 0.1, 4.0)}


@pytest.fixture
def scratch(spark):
    with ScratchSpace(spark) as scratch_space:
        yield scratch_space


def assert_model_matches(model_df, expected):
    assert_same_rows(
        model_df.select(*MODEL_COLUMNS), plain.model_to_rows(expected), 1e-6
    )


def test_shards_train_independently(spark, scratch):
    states_df = train_shards(
        store_batch(make_samples_df(spark, EXAMPLE_SAMPLES), scratch),
        None,
        SETTINGS,
        TWO_SHARDS,
    )
    first_shard = [
        (0, 0, 0.0, 0.0025207, 0.5321834),
        (0, 1, 0.0, 0.0025207, 0.5321834),
        (0, 2, 0.15, -1.0, 1.0),
    ]
    second_shard = [
        (1, 0, 0.0625, -0.5, 0.25),
        (1, 1, 0.0625, -0.5, 0.25),
        (1, 3, 0.0, -0.25, 0.0625),
    ]
    assert_same_rows(states_df, first_shard + second_shard, 1e-6)


@pytest.mark.parametrize(
    ("reconcile", "shared_z"), [(False, -0.2487396), (True, -0.3828358)]
)
def test_averaging_counts_only_shards_that_updated_a_feature(
    spark, scratch, reconcile, shared_z
):
    batch = store_batch(make_samples_df(spark, EXAMPLE_SAMPLES), scratch)
    untouched_states = {9: INITIAL_MODEL[9]}
    model_df = fit(
        [batch],
        make_model_df(spark, untouched_states),
        replace(SETTINGS, reconcile=reconcile),
        TWO_SHARDS,
        scratch,
    )
    shared_state = (0.03125, shared_z, 0.3910917)
    assert_model_matches(
        model_df,
        {
            0: shared_state,
            1: shared_state,
            2: (0.15, -1.0, 1.0),
            3: (0.0, -0.25, 0.0625),
        }
        | untouched_states,
    )


def test_duplicate_feature_id_is_updated_twice(spark, scratch):
    batch = store_batch(
        make_samples_df(spark, [plain.Sample(0, 1, [(5, 1.0), (5, 1.0)])]),
        scratch,
        number=7,
    )
    model_df = fit(
        [batch], None, replace(SETTINGS, has_bias=False), SHUFFLED_SHARDING, scratch
    )
    assert_same_rows(model_df, [(5, 0.1757705, -1.0258883, 0.5, 2, 7)], 1e-6)


def test_averaging_does_not_decrease_n(spark):
    states_df = create_local_df(
        spark,
        [(shard, 1, 0.0, 0.0, 0.1) for shard in range(10)],
        f"shard int, {MODEL_SCHEMA}",
    )
    assert average_states(states_df.coalesce(1)).first().n == 0.1


def test_empty_input_leaves_model_unchanged(spark, scratch):
    empty_batch = store_batch(make_samples_df(spark, []), scratch)
    assert fit([empty_batch], None, SETTINGS, SHUFFLED_SHARDING, scratch).isEmpty()
    assert fit([], None, SETTINGS, SHUFFLED_SHARDING, scratch).isEmpty()
    assert (
        plain.rows_to_model(
            fit(
                [empty_batch],
                make_model_df(spark, INITIAL_MODEL),
                SETTINGS,
                SHUFFLED_SHARDING,
                scratch,
            ).collect()
        )
        == INITIAL_MODEL
    )


@pytest.mark.parametrize(
    ("shards", "id_step"),
    [(300, 1), (12, 4)],
    ids=["many shards per task", "uneven shards"],
)
def test_fit_matches_reference_across_shard_layouts(
    spark, scratch, many_partitions, set_conf, shards, id_step
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    samples = [
        sample._replace(line_id=(sample.line_id - 700) * id_step)
        for sample in make_random_samples(1500)
    ]
    batch = store_batch(make_samples_df(spark, samples).repartition(5), scratch)
    settings = replace(SETTINGS, epochs=2)
    model_df = fit(
        [batch],
        make_model_df(spark, INITIAL_MODEL),
        settings,
        Sharding(seed=None, shards=shards),
        scratch,
    )
    assert_model_matches(
        model_df, plain.fit([samples], INITIAL_MODEL, settings, shards)
    )


def test_resuming_from_saved_model_matches_uninterrupted_run(spark, scratch, tmp_path):
    samples = make_random_samples(400)
    samples_df = make_samples_df(spark, samples).withColumn("half", col("line_id") % 2)
    first_batch, second_batch = store_batches(samples_df, "half", scratch)
    uninterrupted_rows = fit(
        [first_batch, second_batch], None, STANDARD_SETTINGS, SHUFFLED_SHARDING, scratch
    ).collect()
    assert_training_invariants(
        uninterrupted_rows, {}, plain.sum_squared_values(samples)
    )
    assert {
        row.feature_id: row.updates for row in uninterrupted_rows
    } == plain.occurrences(samples)

    write_model(
        fit([first_batch], None, STANDARD_SETTINGS, SHUFFLED_SHARDING, scratch),
        f"{tmp_path}/model",
    )
    resumed_df = fit(
        [second_batch],
        read_model(spark, f"{tmp_path}/model"),
        STANDARD_SETTINGS,
        SHUFFLED_SHARDING,
        scratch,
    )
    assert_model_matches(resumed_df, plain.rows_to_model(uninterrupted_rows))


def test_variants_match_separate_runs(spark, scratch):
    variants = [
        Variant(Settings(0.3, 0.5, 0.0, 0.0, reconcile=True, epochs=3)),
        Variant(Settings(has_bias=False, epochs=2), hidden_slot=2),
        Variant(STANDARD_SETTINGS, hidden_slot=0),
    ]
    samples = make_random_samples(400)
    models_df = fit_variants(
        store_batch(make_samples_df(spark, samples), scratch),
        variants,
        SEQUENTIAL_SHARDING,
        scratch,
    )
    for variant_id, variant in enumerate(variants):
        expected = plain.fit(
            [plain.without_slots(samples, [variant.hidden_slot])], {}, variant.settings
        )
        assert_model_matches(select_variant(models_df, variant_id), expected)


def test_model_learns_synthetic_signal(spark, scratch):
    # The labels depend on which ids are present, so the signal is linear once every value is 1.
    samples = [
        s._replace(features=[(feature_id, 1.0) for feature_id, _ in s.features])
        for s in make_random_samples(6000)
    ]
    batch = store_batch(make_samples_df(spark, samples[:4000]), scratch)
    model = plain.rows_to_model(
        fit([batch], None, STANDARD_SETTINGS, SHUFFLED_SHARDING, scratch).collect()
    )
    assert plain.auc(plain.predict_with_labels(samples[4000:], model)) > 0.8


def test_untouched_features_are_not_rewritten_between_epochs(spark, scratch):
    initial_model = INITIAL_MODEL | dict.fromkeys(range(1000, 21_000), (0.5, -3.0, 1.0))
    settings = replace(SETTINGS, epochs=2)
    sample_batches = [make_random_samples(30, seed) for seed in range(3)]
    written_row_counts = []
    batches = [
        store_batch(make_samples_df(spark, samples), scratch)
        for samples in sample_batches
    ]

    def write_table_spy(*args, **kwargs):
        written_df = write_table(*args, **kwargs)
        written_row_counts.append(written_df.count())
        return written_df

    with mock.patch.object(lineage, "write_table", write_table_spy):
        model_df = fit(
            batches,
            make_model_df(spark, initial_model),
            settings,
            SEQUENTIAL_SHARDING,
            scratch,
        )
    assert_model_matches(model_df, plain.fit(sample_batches, initial_model, settings))
    assert sum(written_row_counts) < 1000
