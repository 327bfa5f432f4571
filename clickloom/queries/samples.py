"""Queries over the sample lines in the training and test directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from clickloom.jobs.samples import import_samples
from clickloom.operators import feature_reports
from clickloom.operators.batches import assign_training_order
from clickloom.operators.samples import add_bias, drop_slots
from clickloom.plans.lineage import new_temp_path
from clickloom.plans.shaping import union_all
from clickloom.queries.display import with_feature_digest
from clickloom.settings import SHUFFLED_SHARDING
from clickloom.sources.lines import LineTable, filter_top_level_files
from clickloom.sources.sample_text import check_sample_lines
from clickloom.sources.storage import write_table
from clickloom.sources.tables import Tables


def samples_read(
    spark: SparkSession, tables: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse the training lines into a typed sample table; in strict mode, fail on an invalid line."""
    output = output or new_temp_path(spark, "typed-samples")
    lines = LineTable(Tables(spark, tables).read_for_parsing("train_lines"))
    samples = import_samples(
        spark,
        lines,
        f"{output}/samples",
        quarantine=None if strict else f"{output}/quarantine",
    )
    digests = with_feature_digest(samples)
    return digests.select(
        "line_id", "file_name", "label", "n_features", "feature_ids", "value_sum"
    )


def sample_lines_validate(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid training and test lines and return them with their rejection reasons."""
    lines = union_all(
        Tables(spark, tables)
        .read_for_parsing(f"{source}_lines")
        .withColumn("source", lit(source))
        for source in ("train", "holdout")
    )
    rejected = (
        check_sample_lines(filter_top_level_files(lines)).rejected().hint("rebalance")
    )
    quarantine = write_table(
        rejected, output or new_temp_path(spark, "line-quarantine")
    )
    return quarantine.select("source", "line_id", "file_name", "reason", "bad_token")


def samples_block_slots(spark: SparkSession, tables: str) -> DataFrame:
    """Return the training samples with features in blocked slots removed and the bias term prepended."""
    reader = Tables(spark, tables)
    filtered = drop_slots(
        reader.train_samples().withColumn("listed", size("ids")), reader.blocked_slots()
    )
    prepared = add_bias(filtered.withColumn("dropped", col("listed") - size("ids")))
    return with_feature_digest(prepared).select(
        "line_id", "label", "dropped", "feature_ids"
    )


def feature_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Compute support, positive count and value range per training feature to help identify slots to block."""
    return feature_reports.feature_support(Tables(spark, tables).train_samples())


def shard_shuffle(spark: SparkSession, tables: str, epochs: int = 2) -> DataFrame:
    """Assign each training sample a shard and a per-epoch position within it, using a seeded shuffle."""
    return assign_training_order(
        Tables(spark, tables).train_samples(), SHUFFLED_SHARDING, epochs
    )


def approx_distinct_features(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate feature cardinality per slot to size the model before training."""
    return feature_reports.estimate_distinct_ids(Tables(spark, tables).train_samples())


def approx_frequent_features(
    spark: SparkSession, tables: str, min_support: float = 0.001
) -> DataFrame:
    """Estimate the most frequent feature IDs (heavy hitters) in the training data without a counter per ID."""
    return feature_reports.estimate_frequent_ids(
        Tables(spark, tables).train_samples(), min_support
    )
