"""Tests for the outputs that queries write to disk and for strict-mode validation."""

import pyarrow.parquet as pq
import pytest

from clickloom.jobs.samples import split_into_batches
from clickloom.operators.batches import group_files
from clickloom.queries import log, log_sql, models, models_sql, samples, scoring
from clickloom.sources.checked import InvalidInputError
from clickloom.sources.lines import LineTable
from clickloom.sources.model_text import read_model
from clickloom.sources.tables import Tables
from tests import plain
from tests.building import make_impression
from tests.comparing import assert_same_rows
from tests.odd_tables import write_tables


def test_purge_removes_only_blocked_slots(spark, tables, data, tmp_path):
    scoring.blocked_weights_purge(spark, tables, f"{tmp_path}/model")
    expected = {
        key: state
        for key, state in data.saved.items()
        if key == 0 or key >> 32 not in data.blocked
    }
    assert (
        plain.rows_to_model(read_model(spark, f"{tmp_path}/model").collect())
        == expected
        != data.saved
    )


def test_expiry_removes_only_expired_features(spark, tables, data, tmp_path):
    models.stale_feature_expiry(spark, tables, f"{tmp_path}/model")
    expected = {
        key: data.saved[key]
        for key, _, expired in data.rows(models_sql.FEATURE_EXPIRY_STATUS)
        if not expired
    }
    assert (
        plain.rows_to_model(read_model(spark, f"{tmp_path}/model").collect())
        == expected
        != data.saved
    )


def test_batch_partition_can_be_read_independently(spark, tables, data, tmp_path):
    source = LineTable(Tables(spark, tables).read("train_lines"))
    groups = group_files(source.files(), files_per_batch=3)
    split_into_batches(
        source, groups, f"{tmp_path}/batches", quarantine=f"{tmp_path}/quarantine"
    )
    file_names = {file.name for file in groups[2]}
    rows = pq.read_table(tmp_path / "batches/batch_id=2").to_pylist()
    actual = [
        (
            row["line_id"],
            row["label"],
            list(zip(row["ids"], row["vals"])),
            row["file_name"],
        )
        for row in rows
    ]
    assert sorted(actual) == [
        sample for sample in data.train if sample.group in file_names
    ]


def test_diverged_states_are_quarantined(spark, tmp_path):
    states = [(1, 0.5, 1.0, 1.0), (2, float("nan"), 1.0, 1.0), (3, 0.5, 1.0, -1.0)]
    models.model_save(
        spark, write_tables(tmp_path, {"candidate_model": states}), f"{tmp_path}/saved"
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/saved/quarantine").select(
        "feature_id", "reason"
    )
    assert_same_rows(rejected_df, [(2, "not finite"), (3, "negative n")])


def test_unscorable_log_rows_are_quarantined(spark, tables, data, tmp_path):
    scoring.score_log(spark, tables, str(tmp_path))
    rejected_df = spark.read.parquet(f"{tmp_path}/quarantine/log")
    expected = data.rows(log_sql.INVALID_LOG_ROWS)
    assert expected
    assert_same_rows(
        rejected_df.select("request_id", "pos", "dt", "item_status", "user_status"),
        expected,
    )


@pytest.mark.parametrize(
    ("query", "table", "valid", "invalid", "rows"),
    [
        (
            log.log_validate,
            "impression_log",
            make_impression(),
            make_impression(item="["),
            0,
        ),
        (samples.samples_read, "train_lines", (1, "a", "1 5:1"), (2, "a", "1 x"), 1),
        (models.model_read, "model_lines", (1, "a", "5 1 1 1"), (2, "a", "5 1"), 1),
    ],
)
def test_strict_mode_fails_only_on_an_invalid_row(
    spark, tmp_path_factory, query, table, valid, invalid, rows
):
    clean, dirty = (
        write_tables(tmp_path_factory.mktemp(table), {table: [valid, *extra]})
        for extra in ([], [invalid])
    )
    assert query(spark, clean, strict=True).count() == rows
    with pytest.raises(InvalidInputError):
        query(spark, dirty, strict=True)
