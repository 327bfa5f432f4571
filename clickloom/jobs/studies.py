"""Experiments that measure how data, sharding, replication and retraining affect a model."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from itertools import batched, chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, lit, posexplode, xxhash64

from clickloom.functions.calendar import date_to_int, int_to_date
from clickloom.jobs.tuning import assess_variants
from clickloom.operators.batches import (
    Batch,
    group_files,
    store_batch,
    store_batches,
    with_batch_ids,
)
from clickloom.operators.evaluation import evaluate_variants
from clickloom.operators.metrics import metrics
from clickloom.operators.models import union_variants
from clickloom.operators.samples import drop_slots, oversample_deep_actions
from clickloom.operators.scoring import score_variants
from clickloom.operators.training import fit, with_history
from clickloom.plans.lineage import ScratchSpace
from clickloom.plans.shaping import create_local_df, union_all
from clickloom.settings import DEFAULT_TRAINING, Training
from clickloom.sources.lines import TextFile
from clickloom.sources.sample_text import SAMPLE_COLUMNS

# Models evaluated per Spark job. A higher value reduces job overhead but holds more weights in memory.
_MODELS_PER_JOB = 16


def compute_learning_curve(
    train: DataFrame,
    files: Sequence[TextFile],
    holdout: DataFrame,
    training: Training = DEFAULT_TRAINING,
) -> DataFrame:
    """Return the model size and holdout AUC after each non-empty batch; ``file_name`` is the batch's last file."""
    spark = train.sparkSession
    groups = group_files(files, training.files_per_batch, training.max_batch_bytes)
    rows, samples_seen = [], 0
    with ScratchSpace(spark) as scratch:
        batches = store_batches(with_batch_ids(train, groups), "batch_id", scratch)
        test = scratch.store(holdout.select(*SAMPLE_COLUMNS))
        trials = chain.from_iterable(
            assess_variants(
                test, union_variants(models), [training.settings.has_bias] * len(models)
            )
            for models in batched(
                _train_incrementally(batches, None, training, scratch), _MODELS_PER_JOB
            )
        )
        for batch_id, (batch, trial) in enumerate(zip(batches, trials), start=1):
            samples_seen += batch.size
            rows.append(
                (batch_id, groups[batch.number][-1].name, samples_seen, *trial[1:])
            )
    schema = "batch_id int, file_name string, samples_seen bigint, model_features bigint, nonzero bigint, auc double"
    return create_local_df(spark, rows, schema)


def backtest(
    samples: DataFrame, start_model: DataFrame, training: Training = DEFAULT_TRAINING
) -> DataFrame:
    """For each day (``dt``), evaluate the model trained on all earlier days and the frozen ``start_model``."""
    spark, results = samples.sparkSession, []
    with ScratchSpace(spark) as scratch:
        daily_batches = store_batches(
            samples.withColumn("day", date_to_int(col("dt"))), "day", scratch
        )
        frozen_model = scratch.store(with_history(start_model))
        prior_models = chain(
            [frozen_model],
            _train_incrementally(daily_batches[:-1], frozen_model, training, scratch),
        )
        for chunk in batched(zip(daily_batches, prior_models), _MODELS_PER_JOB):
            models = union_variants([frozen_model, *(model for _, model in chunk)])
            test = union_all(
                batch.samples.withColumn("own", lit(i))
                for i, (batch, _) in enumerate(chunk, start=1)
            )
            scored = score_variants(
                test, models, [training.settings.has_bias] * (len(chunk) + 1)
            )
            exploded_scores = posexplode(
                array(get("scores", 0), get("scores", "own"))
            ).alias("retrained", "p")
            daily_metrics = metrics(
                scored.select("day", "label", exploded_scores), by=["day", "retrained"]
            )
            results += daily_metrics.withColumn("dt", int_to_date(col("day"))).collect()

    pairs = batched(sorted(results), 2)
    rows = (
        (old.dt, old.samples, old.positives, old.auc, old.oe, new.auc, new.oe)
        for old, new in pairs
    )
    schema = "dt string, samples bigint, positives bigint, frozen_auc double, frozen_oe double, auc double, oe double"
    return create_local_df(spark, rows, schema)


def compare_shard_counts(
    train: DataFrame,
    holdout: DataFrame,
    factors: Sequence[int],
    training: Training = DEFAULT_TRAINING,
) -> DataFrame:
    """Return the size and holdout AUC of models trained with multiples of the baseline shard count."""
    spark = train.sparkSession
    settings = training.settings
    with ScratchSpace(spark) as scratch:
        batch = store_batch(drop_slots(train, training.blocked_slots), scratch)
        shard_counts = [
            factor * training.sharding.count(batch.size) for factor in factors
        ]
        shardings = (replace(training.sharding, shards=count) for count in shard_counts)
        models = [
            scratch.store(fit([batch], None, settings, sharding, scratch))
            for sharding in shardings
        ]
        trials = assess_variants(
            holdout, union_variants(models), [settings.has_bias] * len(models)
        )
    rows = (
        (factor, count, *trial[1:])
        for factor, count, trial in zip(factors, shard_counts, trials)
    )
    return create_local_df(
        spark,
        rows,
        "factor int, shards int, model_features bigint, nonzero bigint, auc double",
    )


def compare_replication_factors(
    samples: DataFrame,
    holdout: DataFrame,
    factors: Sequence[int],
    training: Training = DEFAULT_TRAINING,
) -> DataFrame:
    """Return the holdout AUC and calibration of models trained with each deep action replicated ``factor`` times."""
    spark = samples.sparkSession
    settings = training.settings
    sizes, models = [], []
    with ScratchSpace(spark) as scratch:
        originals = store_batch(
            drop_slots(samples, training.blocked_slots), scratch, carry=["action_type"]
        ).samples
        for factor in factors:
            # Give each copy its own line_id so that it is sharded and ordered independently.
            copies = oversample_deep_actions(originals, factor).withColumn(
                "line_id", xxhash64("line_id", "copy_no")
            )
            size, positives, occurrences = (
                copies.agg(F.count("*"), F.sum("label"), F.sum("width"))
                .fillna(0)
                .first()
            )
            sizes.append((size, positives))
            batch = Batch(factor, copies, size, occurrences)
            models.append(
                scratch.store(fit([batch], None, settings, training.sharding, scratch))
            )
        results = sorted(
            evaluate_variants(
                holdout, union_variants(models), [settings.has_bias] * len(models)
            ).collect()
        )
    rows = (
        (factor, *size, row.model_features, row.auc, row.oe)
        for factor, size, row in zip(factors, sizes, results)
    )
    schema = "factor int, train_samples bigint, train_positives bigint, model_features bigint, auc double, oe double"
    return create_local_df(spark, rows, schema)


def _train_incrementally(
    batches: Iterable[Batch],
    model: DataFrame | None,
    training: Training,
    scratch: ScratchSpace,
) -> Iterator[DataFrame]:
    for batch in batches:
        filtered_batch = batch.without_slots(training.blocked_slots)
        model = scratch.store(
            fit([filtered_batch], model, training.settings, training.sharding, scratch)
        )
        yield model
