"""Score samples with one or more models.

Margins are summed in feature order so that identical samples get identical scores, which the metrics
use as grouping keys. Exploding samples and joining them to the model would require re-sorting every
sample's terms and would skew the join, sending each frequent feature to a single task. Instead,
samples stay intact and the weights are distributed in one of two ways:

* Up to ``spark.clickloom.maxBroadcastWeights`` non-zero weights are broadcast, so scoring needs no
  shuffle. L1 regularisation keeps most models within this limit.
* Above the limit, samples are split into small blocks and each block is joined to the weights it uses.

Both strategies produce bitwise-identical results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    asc,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    shiftright,
    transform,
)

from clickloom.functions.features import BIAS_ID
from clickloom.functions.logistic import clamp_margin, sigmoid
from clickloom.kernels.weights import SparseWeights, index_weights, margins, products
from clickloom.operators.models import (
    union_variants,
    lookup_model_states,
    get_used_feature_ids,
)
from clickloom.plans.lineage import reliable_checkpoint
from clickloom.plans.ordering import top_per_group
from clickloom.plans.shaping import evaluate_once

BROADCAST_LIMIT_SETTING = "spark.clickloom.maxBroadcastWeights"
DEFAULT_BROADCAST_LIMIT = 4_000_000

# A block of 2^14 samples is large enough to amortise lookups of frequent ids and small enough for any task.
_BLOCK_BITS = 14

_Kernel = Callable[[SparseWeights, pa.ListArray, pa.ListArray], pa.Array]


class Scorer:
    """Prepare the weights of one or more variants once and reuse them to score any number of DataFrames.

    The weights are checkpointed and counted, and are collected to the driver only if they are within
    the broadcast limit. ``has_bias`` has one entry per variant.
    """

    def __init__(self, models: DataFrame, has_bias: Sequence[bool]) -> None:
        spark = models.sparkSession
        self._has_bias = list(has_bias)
        self._stored = reliable_checkpoint(
            models.filter(col("w") != 0).select("variant", "feature_id", "w")
        )
        self._shared = None
        if self._stored.count() <= int(
            spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
        ):
            self._shared = spark.sparkContext.broadcast(
                index_weights(self._stored.toArrow(), len(has_bias))
            )

    def __enter__(self) -> Scorer:
        return self

    def __exit__(self, *_: object) -> None:
        self.release()

    @classmethod
    def of(cls, model: DataFrame, has_bias: bool = True) -> Scorer:
        return cls(union_variants([model]), [has_bias])

    def score(self, samples: DataFrame) -> DataFrame:
        """Add each sample's clamped ``margin`` and its probability ``p`` under the first variant."""
        scored = self._with_margins(samples).withColumn(
            "margin", clamp_margin(col("margins")[0])
        )
        return scored.drop("margins").withColumn("p", sigmoid(col("margin")))

    def score_variants(self, samples: DataFrame) -> DataFrame:
        """Add ``scores``, the probability under each variant, in one pass."""
        scores = transform("margins", lambda margin: sigmoid(clamp_margin(margin)))
        return self._with_margins(samples).withColumn("scores", scores).drop("margins")

    def with_products(self, samples: DataFrame) -> DataFrame:
        """Add ``products``: each feature value multiplied by its weight in the first variant."""
        return self._with_weighted(samples, products, "products", "array<float>")

    def release(self) -> None:
        """Destroy the broadcast weights. DataFrames scored with them can no longer be evaluated."""
        if self._shared:
            self._shared.destroy()

    def _with_margins(self, samples: DataFrame) -> DataFrame:
        return self._with_weighted(
            samples,
            partial(margins, has_bias=self._has_bias),
            "margins",
            "array<double>",
        )

    def _with_weighted(
        self, samples: DataFrame, kernel: _Kernel, output_col: str, sql_type: str
    ) -> DataFrame:
        """Add ``output_col`` by applying ``kernel`` to the weights and the samples' ids and values."""
        broadcast_weights = self._shared
        num_variants = len(self._has_bias)

        def process_batch(ids: pa.Array, vals: pa.Array) -> pa.Array:
            return kernel(broadcast_weights.value, ids, vals)

        def process_block(block: pa.Table, weights: pa.Table) -> pa.Table:
            ids = block["ids"].combine_chunks()
            vals = block["vals"].combine_chunks()
            return block.append_column(
                output_col, kernel(index_weights(weights, num_variants), ids, vals)
            )

        if broadcast_weights:
            return evaluate_once(
                samples.withColumn(
                    output_col, arrow_udf(process_batch, sql_type)("ids", "vals")
                ),
                output_col,
            )

        # Assign blocks by row position so duplicate samples cannot cause skew; the checkpoint keeps block ids stable.
        blocks = reliable_checkpoint(
            samples.withColumn(
                "block", shiftright(monotonically_increasing_id(), _BLOCK_BITS)
            )
        )
        block_weights = lookup_model_states(
            get_used_feature_ids(
                blocks.withColumnRenamed("block", "for_block"), "for_block"
            ),
            self._stored,
        )
        schema = blocks.withColumn(output_col, lit(None).cast(sql_type)).schema
        return (
            blocks.groupBy("block")
            .cogroup(block_weights.groupBy("for_block"))
            .applyInArrow(process_block, schema)
            .drop("block")
        )


def score(samples: DataFrame, model: DataFrame, has_bias: bool = True) -> DataFrame:
    """Add each sample's clamped ``margin`` and its probability ``p``. Unknown feature ids have zero weight."""
    return Scorer.of(model, has_bias).score(samples)


def score_variants(
    samples: DataFrame, models: DataFrame, has_bias: Sequence[bool]
) -> DataFrame:
    """Add ``scores``, the probability under each variant, in one pass. ``has_bias`` has one entry per variant."""
    return Scorer(models, has_bias).score_variants(samples)


def with_products(samples: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``products``: each feature value multiplied by its weight."""
    return Scorer.of(model).with_products(samples)


def explain_scores(samples: DataFrame, model: DataFrame, features: int) -> DataFrame:
    """Return the top features per ``line_id`` by absolute effect on the margin, with their signed ``contribution``.

    The bias and features with zero contribution are excluded. Ties are broken by ascending feature id.
    """
    terms = arrays_zip(col("ids").alias("feature_id"), col("products").alias("product"))
    contributions = (
        # Repartition before exploding so the aggregation and the ranking share a single shuffle.
        with_products(samples.select("line_id", "ids", "vals"), model)
        .repartition("line_id")
        .select("line_id", inline(terms))
        .filter((col("feature_id") != BIAS_ID) & (col("product") != 0))
        .groupBy("line_id", "feature_id")
        .agg(F.sum("product").alias("contribution"))
        .filter(col("contribution") != 0)
    )
    top_contributions = top_per_group(
        contributions,
        "line_id",
        [F.abs("contribution").desc(), asc("feature_id")],
        features,
    )
    return top_contributions.select("line_id", "place", "feature_id", "contribution")
