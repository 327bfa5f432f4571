"""The standard click-prediction tables, stored as ``<name>.parquet`` in a single folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.sources.impression_log import LOG_SCHEMA, with_row_ids
from clickloom.sources.lines import filter_top_level_files
from clickloom.sources.model_text import (
    MODEL_SCHEMA,
    check_model_lines,
    validate_states,
    deduplicate_states,
)
from clickloom.sources.sample_text import check_sample_lines
from clickloom.sources.small_files import collect_blocked_slots
from clickloom.sources.storage import HadoopPath

LINES_SCHEMA = "line_id bigint, file_name string, line string"

SCHEMAS = {
    "impression_log": LOG_SCHEMA,
    "train_lines": LINES_SCHEMA,
    "holdout_lines": LINES_SCHEMA,
    "model_lines": LINES_SCHEMA,
    "candidate_model": MODEL_SCHEMA,
    "shard_states": "feature_id bigint, shard bigint, w float, z double, n double, cnt smallint",
    "served_scores": "request_id string, pos string, scored_at timestamp_ntz, p double, label int",
    "blocked_slots": "slot bigint",
    "train_configs": (
        "config_id bigint, alpha float, beta float, lambda1 float, lambda2 float,"
        " has_bias boolean, re_check boolean, num_iterations int"
    ),
}

# Spark's default minimum input split size, regardless of how expensive the compressed data is to process.
_MIN_SPLIT_BYTES = 4 * 2**20


class Tables:
    """Reads the tables with their declared schemas and loads samples and models from them."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def read_for_parsing(self, name: str) -> DataFrame:
        """Read a table of raw text, repartitioning it if it has too few input splits to use all cores.

        This does not affect results: sharding and ordering depend on ids, never on partitioning.
        """
        df = self.read(name)
        num_cores = self.spark.sparkContext.defaultParallelism
        estimated_splits = (
            HadoopPath(self.spark, self._path(name)).size() / _MIN_SPLIT_BYTES
        )
        return (
            df.repartition(num_cores, "_metadata.row_index")
            if estimated_splits < num_cores
            else df
        )

    def log(self) -> DataFrame:
        return self.read_for_parsing("impression_log")

    def log_with_ids(self) -> DataFrame:
        return with_row_ids(self.log(), self._path("impression_log"))

    def train_samples(self) -> DataFrame:
        return self._samples("train_lines")

    def holdout_samples(self) -> DataFrame:
        return self._samples("holdout_lines")

    def saved_model(self) -> DataFrame:
        return deduplicate_states(
            check_model_lines(self.read("model_lines")).accepted()
        )

    def candidate_model(self) -> DataFrame:
        return validate_states(self.read("candidate_model")).accepted()

    def blocked_slots(self) -> frozenset[int]:
        return collect_blocked_slots(self.read("blocked_slots"))

    def _samples(self, name: str) -> DataFrame:
        return check_sample_lines(
            filter_top_level_files(self.read_for_parsing(name))
        ).accepted()

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
