"""Tests for text file sources, versioned tables, scratch space and output path validation."""

from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit

from clickloom.operators.batches import group_files
from clickloom.plans.lineage import ScratchSpace, get_checkpoint_dir
from clickloom.sources.lines import LINE_IDS_PER_FILE, LineFolder, TextFile
from clickloom.sources.sample_text import check_sample_lines
from clickloom.sources.storage import check_outputs
from clickloom.sources.versions import VersionedTable
from tests.building import list_part_files, write_files


def test_listing_skips_empty_and_hidden_files_and_subfolders(spark, tmp_path):
    files = {
        "b": ["0"],
        "B": ["1 1:1"],
        "empty": [],
        "_SUCCESS": ["0"],
        "old/a": ["0"],
        "dt=1/a": ["0"],
    }
    input_dir = write_files(
        tmp_path, files | {".gone.crc": ["0"], "_temporary/0/a": ["0"], ".keep": []}
    )
    assert LineFolder(spark, input_dir).files() == [("B", 6), ("b", 2)]
    assert [
        file.name for file in LineFolder(spark, input_dir, subfolders=True).files()
    ] == ["B", "b", "dt=1/a", "old/a"]


@pytest.mark.parametrize(
    ("name", "subfolders"),
    [("_a", False), (".a", False), ("old/_a", True), ("_old/a", True)],
)
def test_data_in_hidden_path_raises_error_naming_the_path(
    spark, tmp_path, name, subfolders
):
    input_dir = write_files(tmp_path, {"b": ["0"], "old/b": ["0"], name: ["1 5:1"]})
    with pytest.raises(ValueError, match=f"{name.removesuffix('/a')} holds data"):
        LineFolder(spark, input_dir, subfolders)


def test_carriage_returns_split_lines_unless_separator_is_set(spark, tmp_path):
    input_dir = write_files(tmp_path, {"a": ["1 5:1\r", "0 6:1\r1 8:1", "0 9:1"]})
    for line_sep, expected_counts in ((None, (4, 4)), ("\n", (3, 1))):
        with LineFolder(spark, input_dir, line_end=line_sep).checked(
            check_sample_lines
        ) as lines:
            assert (lines.rows.count(), lines.accepted().count()) == expected_counts


@pytest.mark.parametrize("split_bytes", [97, 10**6])
def test_line_ids_are_independent_of_file_splits(
    spark, tmp_path, set_conf, split_bytes
):
    set_conf("spark.sql.files.maxPartitionBytes", split_bytes)
    names = ["a 100%", "a+b,c", "a[1]*{x}"]
    files = {
        name: [f"1 {file_idx}:{line_no}" for line_no in range(1, 41)]
        for file_idx, name in enumerate(names)
    }
    source = LineFolder(spark, write_files(tmp_path / "odd [name] 5%", files))

    with source.checked(check_sample_lines, source.files()[1:]) as lines:
        rows = lines.accepted().collect()
    assert len(rows) == 80
    for row in rows:
        assert (row.file_name, row.line_id) == (
            names[row.ids[0]],
            row.ids[0] * LINE_IDS_PER_FILE + row.vals[0],
        )


def test_reads_single_file_or_empty_folder(spark, tmp_path):
    write_files(tmp_path, {"one": ["1 1:1", "0"], "none/empty": []})
    for name, expected_count in (("one", 2), ("none", 0)):
        with LineFolder(spark, f"{tmp_path}/{name}").checked(
            check_sample_lines
        ) as lines:
            assert lines.accepted().count() == expected_count


@pytest.mark.parametrize(
    ("files_per_batch", "max_bytes", "expected"),
    [
        (1, None, "a c d"),
        (3, None, "acd"),
        (None, None, "acd"),
        (2, None, "ac d"),
        (3, 100, "ac d"),
        (3, 60, "a c d"),
    ],
)
def test_groups_files_into_batches(files_per_batch, max_bytes, expected):
    groups = group_files(
        [TextFile("d", 10), TextFile("a", 60), TextFile("c", 60)],
        files_per_batch,
        max_bytes,
    )
    names = {
        number: "".join(file.name for file in files) for number, files in groups.items()
    }
    assert names == dict(enumerate(expected.split(), start=1))


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    assert table.latest() is None
    table.publish(spark.range(3), step="first")
    with pytest.raises(SparkRuntimeException):
        table.publish(spark.range(100).filter(assert_true(col("id") < 99).isNull()))

    reopened = VersionedTable(spark, str(tmp_path))
    latest = reopened.latest()
    assert (latest.number, latest.notes, latest.rows.count()) == (
        1,
        {"step": "first"},
        3,
    )
    assert reopened.publish(latest.rows.filter("id > 5")).rows.dtypes == [
        ("id", "bigint")
    ]
    assert reopened.version(1).rows.count() == 3


def test_writer_deletes_only_its_own_expired_versions(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).publish(spark.range(1))
    table = VersionedTable(spark, str(tmp_path), keep=2)
    for _ in range(4):
        table.publish(table.latest().rows)
    assert table.numbers() == [1, 4, 5]
    assert len(list((tmp_path / "data").iterdir())) == 3


def test_reopened_table_enforces_retention_and_lists_superseded_paths(spark, tmp_path):
    other_writer_version = VersionedTable(spark, str(tmp_path)).publish(spark.range(1))
    for _ in range(4):
        table = VersionedTable(spark, str(tmp_path), keep=2)
        table.publish(spark.range(1))
    assert table.numbers() == [1, 4, 5]
    metadata_path, data_dir = table.superseded(2)
    assert (
        metadata_path.endswith("00000001")
        and data_dir in other_writer_version.rows.inputFiles()[0]
    )


def test_append_writes_only_new_rows_until_compaction(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    def count_stored_rows():
        return sum(
            pq.read_metadata(path).num_rows for path in list_part_files(tmp_path)
        )

    row_counts = []
    for size in (1000, *[2] * 8):
        batch_df = spark.range(size, numPartitions=1).withColumn(
            "n", lit(1).cast("bigint")
        )
        latest = VersionedTable(spark, str(tmp_path), keep=2).append(
            batch_df, sum_by_id
        )
        row_counts.append(count_stored_rows())
    assert row_counts == [*range(1000, 1013, 2), 2012, 1002]
    assert dict(sum_by_id(latest.rows).collect()) == dict.fromkeys(range(1000), 1) | {
        0: 9,
        1: 9,
    }


def test_scratch_space_uses_checkpoint_dir_and_cleans_up(spark):
    def list_scratch_paths():
        return list(Path(get_checkpoint_dir(spark)).glob("clickloom-scratch-*/*"))

    with ScratchSpace(spark) as scratch:
        initial_df = state_df = scratch.store(spark.range(5))
        for _ in range(3):
            state_df = scratch.advance(state_df.select((col("id") + 1).alias("id")))
        assert (
            len(list_scratch_paths()),
            initial_df.count(),
            state_df.agg(F.min("id")).first()[0],
        ) == (2, 5, 3)
    assert not list_scratch_paths()


def test_checkpoint_dir_is_required_on_cluster():
    session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)


def test_check_outputs_rejects_existing_or_overlapping_paths(spark, tmp_path):
    existing_dir = write_files(tmp_path / "model", {"a": ["0"]})
    check_outputs(
        spark, [f"{existing_dir}2", None], replace=False, inputs=[existing_dir, None]
    )
    check_outputs(spark, [existing_dir], replace=True)
    with pytest.raises(FileExistsError):
        check_outputs(spark, [existing_dir], replace=False)
    for output in (f"file://{existing_dir}/", f"{existing_dir}/new", str(tmp_path)):
        with pytest.raises(ValueError, match="overlaps"):
            check_outputs(spark, [output], replace=True, inputs=[existing_dir])
