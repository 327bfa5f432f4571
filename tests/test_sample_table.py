from datetime import datetime

import pytest

from clickloom.jobs.sample_table import SampleTable
from tests.building import (
    make_feature_json,
    make_impression,
    make_log_df,
    list_part_files,
)

FIRST = "2025-03-01"
SECOND = "2025-03-02"
THIRD = "2025-03-03"
ITEM_FEATURES = make_feature_json(("A#", 5, 1), ("A#", 5, 0), ("B#", 6, 1))
ROWS = [
    make_impression(
        "a", item=ITEM_FEATURES, action="2", dt=FIRST, loaded_at=datetime(2025, 3, 1)
    ),
    make_impression("b", dt=SECOND, loaded_at=datetime(2025, 3, 5)),
    make_impression("invalid", item="", dt=THIRD),
    make_impression("undated", dt="03/01"),
]


@pytest.fixture
def table(spark, tmp_path):
    sample_table = SampleTable(spark, str(tmp_path))
    assert sample_table.backfill(make_log_df(spark, ROWS)) == [FIRST, SECOND]
    return sample_table


def read_stored_rows(table):
    return sorted((row.dt, row.request_id) for row in table.read().collect())


def read_quarantined_rows(table):
    return sorted(
        (row.request_id, row.reason)
        for row in table.spark.read.parquet(table.quarantine_path).collect()
    )


def test_backfill_is_idempotent(spark, table):
    table.backfill(make_log_df(spark, ROWS))
    expected = [
        (FIRST, 1, 0, 1, 1, 3, 2),
        (SECOND, 1, 0, 1, 0, 0, 0),
        (THIRD, 1, 1, 0, 0, 0, 0),
    ]
    assert sorted(table.summary().collect()) == expected
    assert read_quarantined_rows(table) == [
        ("invalid", "invalid features"),
        ("undated", "no proper day"),
    ]


def test_backfill_overwrites_or_clears_only_requested_partitions(spark, table):
    files_before = list_part_files(f"{table.samples_path}/dt={FIRST}")
    corrected_rows = [
        make_impression("ignored", dt=FIRST),
        make_impression("mended", dt=THIRD),
    ]
    assert table.backfill(make_log_df(spark, corrected_rows), [SECOND, THIRD]) == [
        THIRD
    ]
    assert read_stored_rows(table) == [(FIRST, "a"), (THIRD, "mended")]
    assert read_quarantined_rows(table) == [("undated", "no proper day")]
    assert list_part_files(f"{table.samples_path}/dt={FIRST}") == files_before


def test_refresh_rewrites_only_partitions_with_new_valid_rows(spark, table, tmp_path):
    files_before = list_part_files(f"{table.samples_path}/dt={SECOND}")
    late_rows = [
        ROWS[0],
        make_impression("late invalid", user=None, dt=SECOND),
        make_impression("no timestamp", dt=THIRD),
    ]
    log_df = make_log_df(spark, ROWS + late_rows)

    assert SampleTable(spark, str(tmp_path)).refresh(log_df) == [FIRST, THIRD]
    assert read_stored_rows(table) == [
        (FIRST, "a"),
        (FIRST, "a"),
        (SECOND, "b"),
        (THIRD, "no timestamp"),
    ]
    assert len(read_quarantined_rows(table)) == 3
    assert list_part_files(f"{table.samples_path}/dt={SECOND}") == files_before

    all_files = list_part_files(tmp_path)
    assert table.refresh(log_df) == []
    assert list_part_files(tmp_path) == all_files
