"""Helpers for sanitising document text and sampling labelled examples for classifier training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)


def sanitize_text(column: str = "text") -> Column:
    """Convert the column to valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the deterministic 25% test split. Null ids are never held out."""
    return coalesce(crc32(doc_id.cast("string")) % 4 == 2, lit(False))


def sample_labelled_examples(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str,
    limit: int,
    columns: Sequence[Column] = (),
) -> DataFrame:
    """Sample up to ``limit`` documents by id hash, returning ``doc_id``, ``label``, ``text`` and ``columns``.

    Labels other than 0 and 1 are ignored. Rows are deduplicated by id, keeping the maximum label and text.
    """
    valid_labels_df = labels_df.filter(
        col(label_col).isin(0, 1) & col("doc_id").isNotNull()
    )
    sample_key = pmod(xxhash64("doc_id"), lit(2**40)) / 2**40
    sampled_labels_df = (
        valid_labels_df.filter(sample_key < 2 * limit / max(valid_labels_df.count(), 1))
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
        .orderBy(sample_key, "doc_id")
        .limit(limit)
    )
    return (
        docs_df.select(
            "doc_id", struct(sanitize_text().alias("text"), *columns).alias("example")
        )
        .join(broadcast(sampled_labels_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("example").alias("example"))
        .select("doc_id", "label", "example.*")
    )
