"""Tests for the shuffle volume of training jobs."""

import random
import uuid

import pytest
from pyspark.sql.functions import spark_partition_id, xxhash64

from clickloom.jobs.tuning import search_blocklist, train_with_early_stopping
from clickloom.operators.batches import ensure_line_ids, store_batch
from clickloom.operators.training import (
    Variant,
    fit_variants,
    fit_weights,
    partition_batch,
)
from clickloom.plans.lineage import ScratchSpace, cached
from clickloom.settings import (
    SEQUENTIAL_SHARDING,
    SHUFFLED_SHARDING,
    Settings,
    Sharding,
)
from tests import plain
from tests.building import SLOT_SIZE, make_random_samples, make_samples_df
from tests.comparing import assert_same_rows


def measure_shuffle_write(spark, action, unit="Records"):
    """Run ``action`` and return the total shuffle write of its stages, in ``Records`` or ``Bytes``."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    attempts = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    return sum(getattr(attempt, f"shuffleWrite{unit}")() for attempt in attempts)


def test_blocklist_search_shuffles_each_feature_once_for_all_candidates(
    spark, tmp_path
):
    samples = [
        plain.Sample(i, i % 2, [(slot * SLOT_SIZE + i, 1.0) for slot in range(1, 11)])
        for i in range(300)
    ]
    train_df = make_samples_df(spark, samples)
    holdout_df = make_samples_df(spark, samples[:10])
    shuffle_records = measure_shuffle_write(
        spark,
        lambda: search_blocklist(
            train_df, holdout_df, f"{tmp_path}/slots", max_slots=1
        ),
    )
    assert 3000 <= shuffle_records < 6000


def test_partition_batch_assigns_one_partition_per_task(spark):
    with ScratchSpace(spark) as scratch:
        batch = store_batch(make_samples_df(spark, make_random_samples(90)), scratch)
        partitioned_batch = partition_batch(
            batch, Sharding(seed=None, shards=9), scratch, variants=10**6
        )
        tasks, partitions = zip(
            *set(
                partitioned_batch.samples.select("task", spark_partition_id()).collect()
            )
        )
    assert len(tasks) == len(set(tasks)) == len(set(partitions)) == 9
    assert not partitioned_batch.samples.storageLevel.useMemory


@pytest.mark.parametrize("reconcile", [False, True])
def test_fit_weights_matches_fit_variants(spark, reconcile):
    combinations = [
        (has_bias, slot) for has_bias in (True, False) for slot in (None, 0, -2)
    ]
    variants = [
        Variant(Settings(has_bias=has_bias, reconcile=reconcile), slot)
        for has_bias, slot in combinations
    ]
    with ScratchSpace(spark) as scratch:
        batch = store_batch(make_samples_df(spark, make_random_samples(90)), scratch)
        expected = (
            fit_variants(batch, variants, SHUFFLED_SHARDING, scratch)
            .select("variant", "feature_id", "w")
            .collect()
        )
        for initial_sharding in (SHUFFLED_SHARDING, SEQUENTIAL_SHARDING):
            partitioned_batch = partition_batch(batch, initial_sharding, scratch)
            assert_same_rows(
                fit_weights(partitioned_batch, variants, SHUFFLED_SHARDING, scratch),
                expected,
            )


def test_later_epochs_do_not_reshuffle_samples(spark, tmp_path, many_partitions):
    samples = make_random_samples(4000)
    train_df = make_samples_df(spark, samples)
    holdout_df = make_samples_df(spark, samples[:10])
    shuffle_records = measure_shuffle_write(
        spark,
        lambda: train_with_early_stopping(
            train_df, holdout_df, f"{tmp_path}/model", max_epochs=2
        ),
    )
    assert 4000 <= shuffle_records < 6000


def test_missing_line_ids_are_assigned_in_one_shuffle(spark):
    rng = random.Random(0)
    columns = ("label", "ids", "vals")
    rows = []
    unique_samples = [
        plain.Sample(1, 0, [(rng.getrandbits(63), 1.0) for _ in range(100)])
        for _ in range(1000)
    ]
    duplicate_samples = [
        plain.Sample(i + 1, label, [])
        for label in (0, 1)
        for i in range(10_000 + label)
    ]
    numbered_df = make_samples_df(spark, unique_samples + duplicate_samples)
    with cached(numbered_df.drop("line_id")) as samples_df:
        shuffle_bytes = measure_shuffle_write(
            spark,
            lambda: rows.extend(ensure_line_ids(samples_df, *columns).collect()),
            unit="Bytes",
        )
    expected = numbered_df.select(xxhash64(*columns, "line_id")).collect()
    assert sorted(row.line_id for row in rows) == sorted(
        line_id for (line_id,) in expected
    )
    assert 800_000 <= shuffle_bytes < 1_400_000
