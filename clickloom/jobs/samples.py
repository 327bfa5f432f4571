"""Jobs that convert between the log, sample text and typed samples."""

from __future__ import annotations

import math
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull, lit, pmod, xxhash64

from clickloom.operators.batches import FileGroups, ensure_line_ids, with_batch_ids
from clickloom.operators.samples import (
    build_daily_samples,
    build_samples,
    oversample_deep_actions,
)
from clickloom.plans.lineage import reliable_checkpoint
from clickloom.plans.shaping import create_local_df
from clickloom.settings import DEFAULT_RULES, SampleRules
from clickloom.sources.impression_log import scan_day
from clickloom.sources.lines import LineSource, resolve_line_source
from clickloom.sources.sample_text import (
    SAMPLE_COLUMNS,
    check_sample_lines,
    write_samples,
)
from clickloom.sources.storage import HadoopPath, check_outputs, write_table


class ExportReport(NamedTuple):
    log_rows: int
    rejected_rows: int


def export_samples(
    log: DataFrame,
    day: str | None,
    folder: str,
    *,
    quarantine: str | None = None,
    typed_table: str | None = None,
    factor: int = 1,
    samples_per_file: int | None = None,
    rules: SampleRules = DEFAULT_RULES,
    replace: bool = False,
) -> ExportReport:
    """Write samples as text files for one day, or for the whole log if ``day`` is ``None``.

    Deep actions are oversampled by ``factor``. Text lines have no key, so set ``typed_table`` to also
    store the samples with their source request, position and action. With ``samples_per_file``,
    file assignment and line order are deterministic: they depend only on the log's rows, not on
    how Spark partitions them.
    """
    check_outputs(log.sparkSession, [folder, quarantine, typed_table], replace)
    with build_samples(scan_day(log, day), rules).cached() as validated:
        samples = oversample_deep_actions(
            validated.set_aside(quarantine, replace), factor, rules
        )
        write_samples(
            (
                _repartition_deterministically(samples, samples_per_file)
                if samples_per_file
                else samples
            ),
            folder,
            replace,
        )
        if typed_table:
            write_table(samples, typed_table, replace=replace)
        return ExportReport(*validated.rows.agg(count("*"), count("reason")).first())


def export_daily_samples(
    log: DataFrame,
    folder: str,
    *,
    quarantine: str | None = None,
    rules: SampleRules = DEFAULT_RULES,
    replace: bool = False,
) -> dict[date, str]:
    """Write sample text partitioned by day in one pass, and return the partition paths keyed by date."""
    check_outputs(log.sparkSession, [folder, quarantine], replace)
    with build_daily_samples(scan_day(log, None), rules).cached() as validated:
        write_samples(
            validated.set_aside(quarantine, replace).hint("rebalance", "day"),
            folder,
            replace,
            by=["day"],
        )
    partition_names = sorted(
        name
        for name in HadoopPath(log.sparkSession, folder).names()
        if name.startswith("day=")
    )
    return {
        date.fromisoformat(name.removeprefix("day=")): f"{folder}/{name}"
        for name in partition_names
    }


def import_samples(
    spark: SparkSession,
    source: LineSource | str,
    table_path: str,
    *,
    quarantine: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Parse a folder of sample text into a typed table, and return that table."""
    source = resolve_line_source(spark, source)
    check_outputs(spark, [table_path, quarantine], replace, inputs=[source.path])
    with source.checked(check_sample_lines) as lines:
        return write_table(
            lines.set_aside(quarantine, replace), table_path, replace=replace
        )


def split_into_batches(
    source: LineSource,
    file_groups: FileGroups,
    table_path: str,
    *,
    quarantine: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Parse grouped files into a typed table partitioned by ``batch_id``, so batches can be read independently.

    Returns each file's batch id, size in bytes, line count and valid sample count.
    """
    check_outputs(source.spark, [table_path, quarantine], replace, inputs=[source.path])
    files = [file for batch_files in file_groups.values() for file in batch_files]
    with source.checked(check_sample_lines, files) as validated:
        lines = validated.with_rows(with_batch_ids(validated.rows, file_groups))
        write_table(
            lines.set_aside(quarantine, replace),
            table_path,
            "batch_id",
            replace=replace,
        )
        counts = lines.rows.groupBy("file_name", "batch_id").agg(
            count("*").alias("line_count"), count_if(isnull("reason")).alias("samples")
        )
        report = counts.join(
            create_local_df(source.spark, files, "file_name string, bytes bigint"),
            "file_name",
        )
        return reliable_checkpoint(
            report.select("file_name", "batch_id", "bytes", "line_count", "samples")
        )


def _repartition_deterministically(
    samples: DataFrame, samples_per_file: int
) -> DataFrame:
    num_files = max(math.ceil(samples.count() / samples_per_file), 1)
    row_hash = xxhash64("line_id", "copy_no")
    keyed_samples = ensure_line_ids(samples, *SAMPLE_COLUMNS, "copy_no")
    return keyed_samples.repartitionById(
        num_files, pmod(row_hash, lit(num_files)).cast("int")
    ).sortWithinPartitions(row_hash)
