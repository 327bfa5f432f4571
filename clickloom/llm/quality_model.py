"""Quality scoring with a factorisation machine over hashed words, structural statistics and metadata.

Pairwise feature interactions use low-rank factors, so scoring a document takes time linear in its
feature count. Shards of labelled examples are trained in parallel, with parameter averaging after each epoch.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    floor,
    lit,
    log1p,
    pmod,
    signum,
    xxhash64,
)
from pyspark.sql.types import NumericType

from clickloom.llm.corpus import sample_labelled_examples, sanitize_text
from clickloom.llm.kernels.factorisation import DENSE_FEATURES, scores, train
from clickloom.plans.lineage import ScratchSpace


@dataclass(frozen=True)
class FactorisationMachineConfig:
    """Hyperparameters. ``max_examples`` caps the training set size; ``buckets`` and ``rank`` set the model size."""

    buckets: int = 2**16
    rank: int = 8
    max_examples: int = 12_000
    shard_examples: int = 2000
    epochs: int = 3
    learning_rate: float = 0.1
    decay: float = 1e-4
    seed: int = 0


@dataclass(frozen=True, eq=False)
class QualityModel:
    parameters: np.ndarray
    metadata: tuple[str, ...]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    metadata: Sequence[str] = (),
    settings: FactorisationMachineConfig = FactorisationMachineConfig(),
) -> QualityModel:
    """Train a binary classifier for ``label_col`` on the text and ``metadata`` columns of the labelled documents.

    The result does not depend on the input partitioning. If there are no usable labels, the model
    scores every document 0.5.
    """
    shape = 1 + settings.rank, DENSE_FEATURES + settings.buckets
    with ScratchSpace(docs.sparkSession) as scratch:
        hashes = _metadata_hashes(docs, metadata)
        examples = scratch.store(
            sample_labelled_examples(
                docs, labels, label_col, settings.max_examples, [hashes]
            )
        )
        num_shards = math.ceil(examples.count() / settings.shard_examples)
        if not num_shards:
            return QualityModel(np.zeros(shape, np.float32), tuple(metadata))
        sharded = examples.withColumn(
            "shard", pmod(F.hash("doc_id"), lit(num_shards))
        ).repartitionById(num_shards, "shard")
        params = (
            np.random.default_rng(settings.seed)
            .normal(0, 0.01, shape)
            .astype(np.float32)
        )
        for epoch in range(settings.epochs):
            params = _train_averaged_epoch(
                sharded, params, settings, settings.seed + epoch
            )
    return QualityModel(params, tuple(metadata))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace a ``score`` column with values from 0 to 1. Higher is better.

    Null text is scored as empty text, and null metadata is a separate category. Rows are scored
    independently, without a shuffle, so duplicate rows and null ids are preserved.
    """
    params_bc = docs.sparkSession.sparkContext.broadcast(model.parameters)

    @arrow_udf("double")
    def score_udf(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        return pa.array(scores(texts, metadata, params_bc.value))

    return docs.withColumn(
        "score", score_udf(sanitize_text(), _metadata_hashes(docs, model.metadata))
    )


def _metadata_hashes(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Hash each column into one feature, bucketing numeric values by sign and order of magnitude."""

    def to_category(name: str) -> Column:
        if not isinstance(docs.schema[name].dataType, NumericType):
            return col(name)
        return signum(name) * floor(log1p(F.abs(col(name).cast("double"))))

    hashes = (xxhash64(lit(name), to_category(name)) for name in columns)
    return array(*hashes).cast("array<bigint>").alias("metadata")


def _train_averaged_epoch(
    sharded: DataFrame,
    initial_params: np.ndarray,
    settings: FactorisationMachineConfig,
    seed: int,
) -> np.ndarray:
    steps = settings.shard_examples
    learning_rate = settings.learning_rate
    decay = settings.decay

    def train_shard(shard: pa.Table) -> pa.Table:
        trained_params = train(shard, initial_params, steps, learning_rate, decay, seed)
        return pa.table(
            {"shard": shard["shard"][:1], "parameters": [trained_params.tobytes()]}
        )

    models = sorted(
        sharded.groupBy("shard")
        .applyInArrow(train_shard, "shard int, parameters binary")
        .collect()
    )
    return np.mean(
        [np.frombuffer(model["parameters"], np.float32) for model in models], axis=0
    ).reshape(initial_params.shape)
