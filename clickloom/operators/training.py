"""Train sparse logistic models with parameter mixing (McDonald, Hall and Mann, NAACL 2010).

In each epoch, every shard starts from the current model and trains on its samples sequentially.
Each feature's state is then averaged over the shards that updated it. The model remains a
distributed table throughout: a task receives only the states of the features in its own samples.

In addition to ``w``, ``z`` and ``n``, a trained model records each feature's update count
(``updates``) and the number of the last batch that updated it (``last_batch``).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    count_if,
    get,
    isnotnull,
    lit,
    max_by,
    pmod,
    posexplode,
    try_divide,
    zeroifnull,
)

from clickloom.kernels.learner import (
    VariantConfig,
    learn_states,
    learn_weights,
    score_then_learn,
)
from clickloom.operators.batches import Batch, shard_samples
from clickloom.operators.models import (
    union_variants,
    average_states,
    lookup_model_states,
    reconcile,
    get_used_feature_ids,
)
from clickloom.plans.lineage import ScratchSpace
from clickloom.plans.shaping import create_local_df, get_shuffle_partitions, union_all
from clickloom.settings import Settings, Sharding
from clickloom.sources.model_text import MODEL_COLUMNS, MODEL_SCHEMA
from clickloom.sources.sample_text import SAMPLE_COLUMNS

# Target workload per task. Training several shards together is faster; this limit bounds task memory.
_UPDATES_PER_TASK = 4_000_000


@dataclass(frozen=True)
class Variant:
    """One of several models trained on the same samples in the same order."""

    settings: Settings
    hidden_slot: int | None = None


@dataclass(frozen=True)
class _PartitionedBatch(Batch):
    """A batch hash-partitioned by ``task`` into ``tasks`` partitions for the given ``sharding``."""

    sharding: Sharding
    tasks: int


def partition_batch(
    batch: Batch, sharding: Sharding, scratch: ScratchSpace, variants: int = 1
) -> Batch:
    """Partition the samples by training task and cache them until ``scratch`` closes.

    Epochs over the result shuffle only feature states. Tasks are sized for the given number of ``variants``.
    """
    sharded_df, num_tasks = _assign_tasks(batch, variants, sharding, 1)
    # Only hash partitioning is preserved by a union, so choose task keys that hash to different partitions.
    candidate_keys_df = scratch.spark.range(32 * num_tasks).select(
        col("id").cast("int").alias("name")
    )
    task_keys = sorted(
        key
        for _, key in candidate_keys_df.groupBy(pmod(F.hash("name"), lit(num_tasks)))
        .min("name")
        .collect()
    )
    samples_df = sharded_df.withColumn(
        "task", lit(task_keys)[col("task") % len(task_keys)]
    ).drop("shard", "turn")
    cached_df = scratch.hold(samples_df.repartition(num_tasks, "task"))
    return _PartitionedBatch(
        batch.number, cached_df, batch.size, batch.occurrences, sharding, num_tasks
    )


def fit(
    batches: Iterable[Batch],
    start: DataFrame | None,
    settings: Settings,
    sharding: Sharding,
    scratch: ScratchSpace,
) -> DataFrame:
    """Train from ``start`` or an empty model, running all epochs of each batch before the next batch.

    The features used by the batches are split off once, and only those are stored in ``scratch``
    between epochs. The final epoch and the unused features are returned unevaluated so that they
    are written only once. The caller must write the result before ``scratch`` closes.
    """
    batches = list(batches)
    if not batches:
        return with_history(
            create_local_df(scratch.spark, [], MODEL_SCHEMA) if start is None else start
        )
    if len(batches) * settings.epochs == 1:
        return train_epoch(batches[0], start, settings, sharding)

    task_features_df = scratch.store(
        _required_features_by_task(batches, sharding), "place"
    )
    model_df = None
    unchanged_dfs = []
    if start is not None:
        start = with_history(start)
        used_ids_df = task_features_df.select("feature_id").distinct()
        model_df = union_variants([start.join(used_ids_df, "feature_id", "left_semi")])
        unchanged_dfs.append(start.join(used_ids_df, "feature_id", "left_anti"))
    for step, (batch_index, epoch) in enumerate(
        product(range(len(batches)), range(1, settings.epochs + 1))
    ):
        stored_df = scratch.advance(model_df) if step else model_df
        required_ids_df = task_features_df.filter(col("place") == batch_index).drop(
            "place"
        )
        model_df = _train_variants_epoch(
            batches[batch_index],
            stored_df,
            [Variant(settings)],
            sharding,
            epoch,
            required_ids_df,
        )
    return union_all([model_df.drop("variant"), *unchanged_dfs])


def fit_variants(
    batch: Batch, variants: Sequence[Variant], sharding: Sharding, scratch: ScratchSpace
) -> DataFrame:
    """Train several models from scratch while reading and shuffling the samples once per epoch.

    The variants must be sorted by epoch count, descending. The result is stored in ``scratch``.
    """
    epochs = [variant.settings.epochs for variant in variants]
    if epochs != sorted(epochs, reverse=True):
        raise ValueError(
            f"variants must be in descending order of epochs, not {epochs}"
        )
    models_df = None
    for epoch in range(1, epochs[0] + 1):
        active_variants = [
            variant for variant in variants if variant.settings.epochs >= epoch
        ]
        models_df = _train_variants_epoch(
            batch, models_df, active_variants, sharding, epoch
        )
        models_df = (
            scratch.advance(models_df)
            if epoch < epochs[0]
            else scratch.store(models_df)
        )
    return models_df


def fit_weights(
    batch: Batch, variants: Sequence[Variant], sharding: Sharding, scratch: ScratchSpace
) -> DataFrame:
    """Train scoring-only models, returning the ``variant``, ``feature_id`` and ``w`` columns of ``fit_variants``.

    With a single epoch and no reconciliation, ``z`` and ``n`` are not needed downstream. Each shard then
    emits one row per feature for all variants, omitting the weights if the L1 threshold kept them all at zero.
    """
    if any(
        variant.settings.epochs > 1 or variant.settings.reconcile
        for variant in variants
    ):
        return fit_variants(batch, variants, sharding, scratch).select(
            "variant", "feature_id", "w"
        )

    kernel = partial(
        learn_weights,
        recipes=list(map(_build_recipe, variants)),
        shard_count=sharding.count(batch.size),
    )
    task_input_df = _build_task_input(batch, None, len(variants), sharding, 1)
    shard_weights_df = task_input_df.mapInArrow(
        kernel, "feature_id bigint, touched array<boolean>, weights array<float>"
    )
    mean_weights = (
        try_divide(
            zeroifnull(F.sum(get("weights", i))), count_if(get("touched", i))
        ).cast("float")
        for i in range(len(variants))
    )
    # Repartition before aggregating to shuffle the compact shard rows instead of a partial sum and count per variant.
    averaged_df = (
        shard_weights_df.repartition("feature_id")
        .groupBy("feature_id")
        .agg(array(*mean_weights).alias("weights"))
    )
    exploded_df = scratch.store(averaged_df).select(
        "feature_id", posexplode("weights").alias("variant", "w")
    )
    return exploded_df.filter(isnotnull("w")).select("variant", "feature_id", "w")


def train_epoch(
    batch: Batch,
    model_df: DataFrame | None,
    settings: Settings,
    sharding: Sharding,
    epoch: int = 1,
) -> DataFrame:
    """Train the model for one epoch on the batch. Features with no updates are preserved exactly."""
    return _train_variants_epoch(
        batch, _as_variant(model_df), [Variant(settings)], sharding, epoch
    ).drop("variant")


def train_shards(
    batch: Batch,
    model_df: DataFrame | None,
    settings: Settings,
    sharding: Sharding,
    epoch: int = 1,
) -> DataFrame:
    """Train for one epoch and return the feature states updated by each ``shard``, before averaging."""
    task_input_df = _build_task_input(batch, _as_variant(model_df), 1, sharding, epoch)
    return _learn(batch, task_input_df, [Variant(settings)], sharding).select(
        "shard", *MODEL_COLUMNS
    )


def progressive_scores(
    batch: Batch,
    model_df: DataFrame | None,
    settings: Settings,
    sharding: Sharding,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Score each sample just before its shard trains on it, returning the ``carry`` columns, ``label`` and ``p``."""
    num_shards = sharding.count(batch.size)
    columns = [*carry, "label"]
    task_input_df = _build_task_input(
        batch, _as_variant(model_df), 1, sharding, 1, carry=carry
    )
    kernel = partial(
        score_then_learn,
        recipe=_build_recipe(Variant(settings)),
        shard_count=num_shards,
        columns=columns,
    )
    return task_input_df.mapInArrow(
        kernel,
        task_input_df.select(*columns, lit(None).cast("double").alias("p")).schema,
    )


def with_history(model_df: DataFrame) -> DataFrame:
    """Add ``updates`` and ``last_batch`` to a model that does not record them yet."""
    if "updates" in model_df.columns:
        return model_df.select(*MODEL_COLUMNS, "updates", "last_batch")
    history_columns = lit(0).cast("bigint").alias("updates"), lit(None).cast(
        "bigint"
    ).alias("last_batch")
    return model_df.select(*MODEL_COLUMNS, *history_columns)


def _train_variants_epoch(
    batch: Batch,
    models_df: DataFrame | None,
    variants: Sequence[Variant],
    sharding: Sharding,
    epoch: int,
    required_ids_df: DataFrame | None = None,
) -> DataFrame:
    states_df = _learn(
        batch,
        _build_task_input(
            batch, models_df, len(variants), sharding, epoch, required_ids_df
        ),
        variants,
        sharding,
    )
    merged_df = average_states(
        states_df, models_df, by=["variant"], extra=_history_aggregates()
    )
    for variant_index, variant in enumerate(variants):
        if variant.settings.reconcile:
            merged_df = reconcile(
                merged_df,
                variant.settings,
                where=(col("variant") == variant_index) & (col("shards") > 0),
            )
    return merged_df.drop("shards")


@cache
def _history_aggregates() -> list[Column]:
    return [
        F.sum("updates").alias("updates"),
        max_by("last_batch", isnotnull("shard")).alias("last_batch"),
    ]


def _learn(
    batch: Batch,
    task_input_df: DataFrame,
    variants: Sequence[Variant],
    sharding: Sharding,
) -> DataFrame:
    variant_configs = list(map(_build_recipe, variants))
    num_shards = sharding.count(batch.size)
    kernel = partial(
        learn_states,
        recipes=variant_configs,
        shard_count=num_shards,
        stamp=batch.number,
    )
    return task_input_df.mapInArrow(
        kernel,
        f"variant int, shard int, {MODEL_SCHEMA}, updates bigint, last_batch bigint",
    )


def _assign_tasks(
    batch: Batch, variants: int, sharding: Sharding, epoch: int
) -> tuple[DataFrame, int]:
    """Return the samples with ``shard``, ``turn`` and ``task``, plus the task count, which affects only performance."""
    num_shards = sharding.count(batch.size)
    sharded_df = shard_samples(batch.samples, num_shards, sharding.seed, epoch)
    if _is_partitioned(batch, sharding):
        return sharded_df, batch.tasks
    num_cores = batch.samples.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(
        num_shards,
        max(
            num_cores,
            math.ceil((batch.size + batch.occurrences) * variants / _UPDATES_PER_TASK),
        ),
    )
    return sharded_df.withColumn("task", col("shard") % num_tasks), num_tasks


def _is_partitioned(batch: Batch, sharding: Sharding) -> bool:
    return isinstance(batch, _PartitionedBatch) and batch.sharding == sharding


def _required_features_by_task(
    batches: Sequence[Batch], sharding: Sharding
) -> DataFrame:
    """Return the feature ids required per batch index (``place``) and ``task``. They are the same in every epoch."""
    samples_df = union_all(
        _assign_tasks(batch, 1, sharding, 1)[0].select(
            lit(batch_index).alias("place"), "task", "ids"
        )
        for batch_index, batch in enumerate(batches)
    )
    return get_used_feature_ids(
        samples_df.repartition(
            get_shuffle_partitions(samples_df.sparkSession), "place", "task"
        ),
        "place",
        "task",
    )


def _build_task_input(
    batch: Batch,
    models_df: DataFrame | None,
    variants: int,
    sharding: Sharding,
    epoch: int,
    required_ids_df: DataFrame | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Build one partition per task: its initial feature states, followed by its shards' samples in training order.

    Spark's sort spills to disk and the learner streams its input, so no shard has to fit in memory.
    """
    sharded_df, num_tasks = _assign_tasks(batch, variants, sharding, epoch)
    task_input_df = sharded_df.select("task", "shard", "turn", *SAMPLE_COLUMNS, *carry)
    is_prepartitioned = _is_partitioned(batch, sharding)

    def repartition_by_task(df: DataFrame) -> DataFrame:
        # Spark skips the shuffle if the rows already have the same hash partitioning.
        return (
            df.repartition(num_tasks, "task")
            if is_prepartitioned
            else df.repartitionById(num_tasks, "task")
        )

    if models_df is not None:
        if required_ids_df is None:
            # Repartition by task first to shuffle one row per sample instead of one per feature.
            required_ids_df = get_used_feature_ids(
                repartition_by_task(task_input_df), "task"
            )
        states_df = lookup_model_states(
            required_ids_df,
            models_df.filter(col("variant") < variants).select(
                "variant", *MODEL_COLUMNS
            ),
        )
        if is_prepartitioned:
            states_df = repartition_by_task(states_df)
        # Use empty arrays because converting a long run of null arrays to Arrow takes quadratic time.
        task_input_df = task_input_df.unionByName(
            states_df.withColumns({"ids": array(), "vals": array()}),
            allowMissingColumns=True,
        )
    return (
        repartition_by_task(task_input_df)
        .sortWithinPartitions(asc_nulls_first("turn"))
        .drop("task", "turn")
    )


def _as_variant(model_df: DataFrame | None) -> DataFrame | None:
    return None if model_df is None else union_variants([with_history(model_df)])


def _build_recipe(variant: Variant) -> VariantConfig:
    settings = variant.settings
    hyperparameters = (
        settings.alpha,
        settings.beta,
        settings.lambda1,
        settings.lambda2,
    )
    return VariantConfig(
        *hyperparameters, has_bias=settings.has_bias, hidden_slot=variant.hidden_slot
    )
