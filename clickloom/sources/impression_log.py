"""Impression log source: one row per impression, with item and user features as JSON."""

from __future__ import annotations

import re
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, regexp_replace, when, xxhash64

from clickloom.functions.feature_lists import parse_feature_list
from clickloom.plans.shaping import evaluate_once
from clickloom.sources.checked import ValidationResult
from clickloom.sources.storage import SCHEME_AND_HOST, HadoopPath

LOG_COLUMNS = ("request_id", "pos", "item_feat", "user_feat", "action_type", "dt")
LOG_SCHEMA = (
    ", ".join(f"{name} string" for name in LOG_COLUMNS) + ", loaded_at timestamp_ntz"
)
SIDES = ("item", "user")


def read_log(spark: SparkSession, source: str, day_column: str = "dt") -> DataFrame:
    """Read the log from a Parquet path, or from a catalog table if ``source`` contains no slash."""
    log_df = (
        with_row_ids(spark.read.parquet(source), source)
        if "/" in source
        else spark.table(source)
    )
    return log_df.withColumnRenamed(day_column, "dt").withColumns(
        {c: col(c).cast("string") for c in LOG_COLUMNS}
    )


def with_row_ids(log_df: DataFrame, root: str) -> DataFrame:
    """Add a ``line_id`` hashed from each row's Parquet file path, relative to ``root``, and its row index.

    Log rows have no natural key. This surrogate key makes shard assignment deterministic for a
    given seed, regardless of the log's location or partitioning.
    """
    base_path = re.sub(
        rf"{SCHEME_AND_HOST}|/[^/]*[*?\[{{].*",
        "",
        HadoopPath(log_df.sparkSession, root).uri,
    )
    relative_path = regexp_replace(
        "_metadata.file_path",
        f"{SCHEME_AND_HOST}(/[^/]*){{{base_path.count('/')}}}",
        "",
    )
    return log_df.withColumn("line_id", xxhash64(relative_path, "_metadata.row_index"))


def scan_day(log_df: DataFrame, day: str | None) -> DataFrame:
    """Select ``LOG_COLUMNS``, plus ``line_id`` if present, for one day or for all days if ``day`` is ``None``.

    Both the filter and the projection are pushed down to the scan.
    """
    filtered_df = log_df if day is None else log_df.filter(col("dt") == day)
    return filtered_df.select(*LOG_COLUMNS, *({"line_id"} & set(log_df.columns)))


def validate_log(log_df: DataFrame) -> ValidationResult:
    """Parse both feature lists into the ``item`` and ``user`` columns and validate them.

    ``item_status`` and ``user_status`` are ``ok``, ``missing`` or ``malformed``. A row is valid if
    both are ``ok``, regardless of its other columns.
    """
    feature_columns, validation_columns = _log_validation_columns()
    validated_df = evaluate_once(
        log_df.withColumns(feature_columns), *SIDES
    ).withColumns(validation_columns)
    return ValidationResult(
        validated_df, SIDES, ("item_feat", "user_feat", "item_status", "user_status")
    )


@cache
def _log_validation_columns() -> tuple[dict[str, Column], dict[str, Column]]:
    feature_columns = {side: parse_feature_list(col(f"{side}_feat")) for side in SIDES}
    status_columns = {
        f"{side}_status": when(isnull(f"{side}_feat"), "missing")
        .when(isnull(side), "malformed")
        .otherwise("ok")
        for side in SIDES
    }
    return feature_columns, status_columns | {
        "reason": when(isnull("item") | isnull("user"), "invalid features")
    }
