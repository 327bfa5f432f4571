"""Tests that the same rows and seed produce the same model, regardless of input path or partitioning."""

import shutil

import pytest
from pyspark.sql.functions import col, count, count_distinct

from clickloom.jobs.samples import export_samples
from clickloom.operators.batches import ensure_line_ids
from clickloom.operators.samples import build_samples
from clickloom.queries import training
from clickloom.sources.impression_log import LOG_SCHEMA, read_log
from clickloom.sources.tables import SCHEMAS, Tables
from clickloom.streaming.deliveries import read_parquet_stream
from clickloom.streaming.training import model_versions, stream_training
from tests.building import list_part_files
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def two_days(spark, tables, tmp_path_factory):
    """Copy the standard tables, filtering the impression log to two days."""
    tables_dir = tmp_path_factory.mktemp("two-days")
    for name in SCHEMAS.keys() - {"impression_log"}:
        shutil.copyfile(f"{tables}/{name}.parquet", tables_dir / f"{name}.parquet")
    log_df = (
        Tables(spark, tables)
        .read("impression_log")
        .filter(col("dt").isin("2025-03-07", "2025-03-08"))
    )
    log_df.write.parquet(f"{tables_dir}/impression_log.parquet")
    return str(tables_dir)


@pytest.mark.parametrize(
    "query",
    [
        training.daily_refresh_job,
        training.train_by_day,
        training.next_day_backtest,
        training.train_with_replication,
    ],
    ids=lambda query: query.__name__,
)
def test_results_are_independent_of_input_path_and_partitioning(
    spark, two_days, tmp_path, monkeypatch, query
):
    expected = query(spark, two_days).collect()
    copied_dir = shutil.copytree(two_days, tmp_path / "somewhere else/deeper")
    monkeypatch.setattr(Tables, "read_for_parsing", Tables.read)
    assert_same_rows(query(spark, str(copied_dir)), expected, 1e-6)


def test_streaming_training_is_independent_of_file_layout(spark, two_days, tmp_path):
    models = []
    for num_files in (1, 5):
        input_dir = f"{tmp_path}/inbox-{num_files}"
        root = f"{tmp_path}/trainer-{num_files}"
        Tables(spark, two_days).read("impression_log").repartition(
            num_files
        ).write.parquet(input_dir)
        stream_training(
            read_parquet_stream(spark, input_dir, LOG_SCHEMA),
            root,
            to_samples=build_samples,
        ).awaitTermination()
        models.append(model_versions(spark, root).latest().rows.collect())
    assert_same_rows(*models, 1e-6)


def test_export_without_line_ids_is_independent_of_partitioning(
    spark, two_days, tmp_path
):
    log_df = Tables(spark, two_days).read("impression_log")
    for num_partitions in (1, 5):
        options = {
            "quarantine": f"{tmp_path}/rejected-{num_partitions}",
            "samples_per_file": 500,
        }
        export_samples(
            log_df.repartition(num_partitions),
            None,
            f"{tmp_path}/{num_partitions}",
            **options,
        )
    first, second = (
        [path.read_text() for path in list_part_files(tmp_path / name)]
        for name in ("1", "5")
    )
    assert first == second and len(first) > 1


def test_line_ids_are_unique_across_files_with_same_name(spark, tables, tmp_path):
    for day in ("a", "b"):
        (tmp_path / day).mkdir()
        shutil.copyfile(
            f"{tables}/impression_log.parquet", tmp_path / day / "part.parquet"
        )
    log_df = read_log(spark, f"{tmp_path}/*/part.parquet")
    assert log_df.select("line_id").distinct().count() == log_df.count()


def test_line_ids_are_unique_across_many_duplicate_samples(spark):
    samples_df = ensure_line_ids(
        spark.range(25_001).select((col("id") == 0).alias("label")), "label"
    )
    assert samples_df.agg(count("*"), count_distinct("line_id")).first() == (
        25_001,
        25_001,
    )
