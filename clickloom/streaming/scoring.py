"""Streaming inference for sample lines and impression logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from clickloom.jobs.evaluation import score_daily_samples
from clickloom.operators.samples import build_samples
from clickloom.operators.scoring import Scorer
from clickloom.settings import DEFAULT_RULES, SampleRules
from clickloom.sources.storage import read_parquet_or_empty, overwrite_partitions
from clickloom.sources.versions import Version, VersionedTable
from clickloom.streaming.deliveries import (
    ARRIVAL_COLUMN,
    MICRO_BATCH_COLUMN,
    for_each_micro_batch,
)
from clickloom.streaming.training import samples_of_lines

_LINE_SCORES_SCHEMA = (
    "line_id bigint, valid boolean, label int, p double, delivery bigint"
)
_PREDICTIONS_SCHEMA = "request_id string, pos string, dt string, label int, p double, model_version int, day string, delivery bigint"


def stream_line_scores(
    lines: DataFrame,
    model: DataFrame,
    root: str,
    *,
    has_bias: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Score each input line and append it to ``root/scores``. Invalid lines get a null label and score."""
    scorer = Scorer.of(model, has_bias)

    def score_micro_batch(batch_df: DataFrame, _: int) -> None:
        is_valid = isnull("reason")
        # Score invalid lines as empty samples so that each micro-batch is read only once.
        features = {
            name: when(is_valid, col(name)).otherwise(array())
            for name in ("ids", "vals")
        }
        scored_df = scorer.score(
            samples_of_lines(batch_df).rows.drop("line").withColumns(features)
        )
        result_columns = (
            when(is_valid, col(name)).alias(name) for name in ("label", "p")
        )
        output_df = scored_df.select(
            "line_id", is_valid.alias("valid"), *result_columns, MICRO_BATCH_COLUMN
        )
        overwrite_partitions(output_df, f"{root}/scores", MICRO_BATCH_COLUMN)

    return for_each_micro_batch(lines, root, score_micro_batch, interval)


def read_streamed_line_scores(spark: SparkSession, root: str) -> DataFrame:
    """Read the scores written so far by ``stream_line_scores``."""
    return read_parquet_or_empty(spark, f"{root}/scores", _LINE_SCORES_SCHEMA)


def stream_predictions(
    log: DataFrame,
    models: VersionedTable,
    root: str,
    *,
    has_bias: bool = True,
    rules: SampleRules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Score each micro-batch of a log stream with the latest eligible model published by another job.

    Each micro-batch uses one complete model version, recorded as ``model_version`` in
    ``root/predictions``. Versions trained on rows at or after the micro-batch's earliest
    ``arrival`` are skipped, which prevents label leakage even if the training job is ahead.
    Invalid rows are written to ``root/quarantine``.
    """
    if not models.numbers():
        raise FileNotFoundError(f"no model has been published in {models.root}")
    scorer_cache: dict[int, Scorer] = {}

    def score_micro_batch(batch_df: DataFrame, _: int) -> None:
        with build_samples(batch_df, rules).cached() as validated:
            samples = validated.set_aside(f"{root}/quarantine", by=[MICRO_BATCH_COLUMN])
            min_arrival = (
                samples.agg(F.min(ARRIVAL_COLUMN)).first()[0]
                if ARRIVAL_COLUMN in samples.columns
                else None
            )
            version = _get_latest_version_before(models, min_arrival)
            if version.number not in scorer_cache:
                while scorer_cache:
                    scorer_cache.popitem()[1].release()
                scorer_cache[version.number] = Scorer.of(version.rows, has_bias)
            predictions = score_daily_samples(
                samples, scorer_cache[version.number], carry=[MICRO_BATCH_COLUMN]
            )
            output_df = predictions.withColumn("model_version", lit(version.number))
            overwrite_partitions(
                output_df, f"{root}/predictions", "day", MICRO_BATCH_COLUMN
            )

    return for_each_micro_batch(log, root, score_micro_batch, interval)


def read_streamed_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Read the predictions written so far by ``stream_predictions``."""
    return read_parquet_or_empty(spark, f"{root}/predictions", _PREDICTIONS_SCHEMA)


def _get_latest_version_before(models: VersionedTable, arrival: int | None) -> Version:
    for version in map(models.version, reversed(models.numbers())):
        trained_until = version.notes.get(ARRIVAL_COLUMN)
        if arrival is None or trained_until is None or trained_until < arrival:
            return version
    raise RuntimeError(
        f"every model in {models.root} may have learnt the rows to score; keep more versions"
    )
