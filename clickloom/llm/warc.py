"""Write pages as deduplicated WARC archives, and read archives with recovery from corruption."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    regexp_extract,
    sha1,
    struct,
    substring_index,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickloom.llm.corpus import sanitize_text
from clickloom.llm.groups import join_group_aggregates
from clickloom.llm.kernels.warc_records import build_archives, salvage_files
from clickloom.sources.storage import HadoopPath

ENTRY_SCHEMA = (
    "archive string, offset bigint, length bigint, damage string,"
    " headers map<string, string>, http_header string, payload binary"
)

# Each rename is a round trip to the file system, so run them concurrently.
_MAX_CONCURRENT_RENAMES = 32


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 32 * 2**20,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new directory of ``.warc.gz`` files.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id gets a
    response record and the others get revisit records. A null html becomes an empty payload, a null url
    becomes ``about:blank`` and a null id sorts lowest. Duplicate rows produce duplicate records. Other
    columns are ignored. Writes use Spark's commit protocol, so a failed task leaves no partial archive.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = sanitize_text("html").cast("binary")
    hashed = pages.select(
        "page_id", "url", payload.alias("payload"), unhex(sha1(payload)).alias("digest")
    )
    grouped = join_group_aggregates(
        hashed, "digest", {"last": F.max(struct("page_id", "url"))}, ["page_id", "url"]
    )
    is_revisit = ~col("page_id").eqNullSafe(col("last.page_id")) & (
        length("payload") >= min_revisit_bytes
    )
    records = grouped.select(
        *hashed.columns, when(is_revisit, col("last")).alias("original")
    )

    # The text writer emits raw bytes and appends the line separator, which restores the archive's last byte.
    def serialize_archives(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for archive in build_archives(batches, warc_date, archive_bytes):
            yield pa.record_batch({"value": [archive[:-1]]})

    serialized = records.mapInArrow(serialize_archives, "value binary").select(
        col("value").cast("string")
    )
    serialized.write.option("maxRecordsPerFile", 1).text(
        output_dir, compression="none", lineSep="\0"
    )
    _rename_archive_files(pages.sparkSession, output_dir)


def scan_archives(spark: SparkSession, path: str) -> DataFrame:
    """Return all records and corrupt byte ranges in the plain or gzipped archives at a path, as ``ENTRY_SCHEMA``.

    A corrupt range has the reason in ``damage`` and its raw bytes in ``payload``. Records must pass gzip
    checksum, header syntax, length and block digest validation. A truncated gzip member has no checksum,
    so it is reported as corrupt and its complete records are recovered only if they have a block digest.
    Empty files produce no rows. Each archive is read by one task, which needs memory for a few copies of it.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    schema = StructType.fromDDL(ENTRY_SCHEMA)
    return files.mapInArrow(
        partial(salvage_files, schema=to_arrow_schema(schema)), schema
    )


def read_archives(spark: SparkSession, path: str, quarantine_path: str) -> DataFrame:
    """Return the valid records from ``scan_archives``, writing corrupt ranges to a new Parquet table at ``quarantine_path``."""
    entries = scan_archives(spark, path)
    entries.where(col("damage").isNotNull()).drop(
        "headers", "http_header"
    ).write.parquet(quarantine_path)
    return entries.where(col("damage").isNull()).drop("damage")


def extract_captures(records: DataFrame) -> DataFrame:
    """Extract response and revisit records. A revisit reports the size and digest of the payload it references."""
    headers = col("headers")
    record_type = col("headers")["warc-type"]
    content_length = regexp_extract(
        "http_header", r"(?im)^content-length:\s*([0-9]+)", 1
    ).try_cast("bigint")
    return records.where(record_type.isin("response", "revisit")).select(
        headers["page-id"].try_cast("bigint").alias("page_id"),
        when(record_type == "revisit", content_length)
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        record_type.alias("record_type"),
        headers["refers-to-page-id"].try_cast("bigint").alias("refers_to"),
        headers["warc-target-uri"].alias("url"),
        when(record_type == "response", col("payload")).alias("payload"),
    )


def _rename_archive_files(spark: SparkSession, output_dir: str) -> None:
    """Rename the files committed by the text writer from ``.txt`` to ``.warc.gz``."""

    def rename(stem: str) -> None:
        HadoopPath(spark, f"{output_dir}/{stem}.txt").move_to(
            f"{output_dir}/{stem}.warc.gz"
        )

    stems = [
        name.removesuffix(".txt")
        for name in HadoopPath(spark, output_dir).names()
        if name.endswith(".txt")
    ]
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(rename, stems))
