"""Summarize sample features as scalar columns for display."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from clickloom.functions.features import ordered_sum, join_with_spaces


def with_feature_digest(samples_df: DataFrame) -> DataFrame:
    """Add ``n_features``, the ordered ``feature_ids`` as text, and ``value_sum``."""
    digest_columns = {
        "n_features": size("ids"),
        "feature_ids": join_with_spaces(col("ids")),
        "value_sum": ordered_sum("vals"),
    }
    return samples_df.withColumns(digest_columns)
