"""End-to-end tests for the file-based jobs. The malformed lines are synthetic test data."""

import json

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import raise_error

from clickloom.cli import main
from clickloom.jobs import models
from clickloom.jobs.daily import backfill_model_versions, run_daily_pipeline
from clickloom.jobs.samples import export_samples
from clickloom.jobs.training import train_and_evaluate, train_model
from clickloom.settings import SEQUENTIAL_SHARDING, Settings, Training
from clickloom.sources.checked import InvalidInputError
from clickloom.sources.model_text import read_model
from clickloom.sources.versions import VersionedTable
from tests import plain
from tests.building import (
    SLOT_SIZE,
    make_feature_json,
    make_impression,
    line_of,
    read_output_lines,
    make_log_df,
    make_model_df,
    make_random_samples,
    write_files,
)
from tests.comparing import assert_training_invariants, assert_same_rows

SAMPLES_BY_FILE = {
    name: make_random_samples(120, seed) for seed, name in enumerate(["a", "c", "d"])
}
HOLDOUT = make_random_samples(200, seed=9)
INITIAL_MODEL = {
    0: (-0.5, 3.0, 2.0),
    2 * SLOT_SIZE: (0.25, 0.1, 4.0),
    99: (0.5, 0.1, 4.0),
}
SAMPLES_BY_DAY = dict(
    zip(["2025-03-01", "2025-03-02", "2025-03-10"], SAMPLES_BY_FILE.values())
)


class FailingTable(VersionedTable):
    """Simulates a task failure that aborts the run while the second version is being written."""

    def publish(self, df, **notes):
        return super().publish(
            df.filter(raise_error("stopped").isNull()) if self.numbers() else df,
            **notes,
        )


@pytest.fixture
def train(tmp_path):
    lines = {name: map(line_of, samples) for name, samples in SAMPLES_BY_FILE.items()}
    return write_files(
        tmp_path / "train",
        lines | {"b": ["", "1 2:"], "empty": [], "old/a": ["1 77:1"]},
    )


@pytest.fixture
def test(tmp_path):
    return write_files(tmp_path / "test", {"part": [*map(line_of, HOLDOUT), "2 1:1"]})


@pytest.fixture
def start(tmp_path):
    return write_files(
        tmp_path / "start",
        {
            "part-0": [
                " ".join(map(str, row)) for row in plain.model_to_rows(INITIAL_MODEL)
            ]
        },
    )


def build_impression_log(spark, days):
    rows = [
        make_impression(
            item=make_feature_json(*(("A#", *feature) for feature in s.features)),
            action=str(1 + s.label),
            dt=day,
        )
        for day in days
        for s in SAMPLES_BY_DAY[day]
    ]
    return make_log_df(
        spark,
        [
            *rows,
            make_impression(user="[{"),
            make_impression(item=make_feature_json(("A#", 77, 1)), dt="20250303"),
        ],
    )


def test_train_and_evaluate(spark, tmp_path, train, test, start, monkeypatch):
    monkeypatch.setattr("clickloom.jobs.training._BATCHES_AHEAD", 3)
    report, metrics = train_and_evaluate(
        spark,
        train,
        f"{tmp_path}/model",
        Training(sharding=SEQUENTIAL_SHARDING, blocked_slots=frozenset({2})),
        start_model=start,
        test=test,
        result_folder=f"{tmp_path}/metrics",
        quarantine=f"{tmp_path}/quarantine",
    )
    expected = plain.fit(
        [plain.without_slots(samples, [2]) for samples in SAMPLES_BY_FILE.values()],
        INITIAL_MODEL,
    )
    assert_same_rows(
        read_model(spark, f"{tmp_path}/model"), plain.model_to_rows(expected), 1e-6
    )
    assert (report.batches, report.samples, metrics.samples) == (3, 360, 200)
    assert metrics.auc == pytest.approx(
        plain.auc(plain.predict_with_labels(HOLDOUT, expected))
    )
    assert list(map(float, read_output_lines(tmp_path / "metrics"))) == [
        metrics.auc,
        metrics.oe_compat,
        metrics.mae_compat,
    ]

    def read_quarantined_rows(step):
        rows = spark.read.parquet(f"{tmp_path}/quarantine/{step}/samples").collect()
        return sorted(
            (row.file_name, row.line_id % 10**12, row.line, row.reason) for row in rows
        )

    assert read_quarantined_rows("training") == [
        ("b", 1, "", "blank"),
        ("b", 2, "1 2:", "feature"),
    ]
    assert read_quarantined_rows("evaluation") == [("part", 201, "2 1:1", "label")]


def test_invalid_run_fails_before_writing_output(spark, tmp_path, train, test, start):
    with pytest.raises(FileExistsError):
        train_model(spark, train, start)
    with pytest.raises(FileExistsError):
        train_and_evaluate(
            spark, train, f"{tmp_path}/model", test=test, result_folder=start
        )
    with pytest.raises(FileNotFoundError):
        train_and_evaluate(
            spark,
            train,
            f"{tmp_path}/model",
            test=f"{test}s",
            result_folder=f"{tmp_path}/metrics",
        )
    with pytest.raises(ValueError, match="overlaps"):
        train_model(spark, train, start, start_model=start, replace=True)
    with pytest.raises(InvalidInputError, match="'file_name': 'b'"):
        train_model(spark, train, start, replace=True)
    assert plain.rows_to_model(read_model(spark, start).collect()) == INITIAL_MODEL
    assert not (tmp_path / "model").exists()


def test_empty_input_folder_produces_empty_model(spark, tmp_path):
    report = train_model(
        spark, write_files(tmp_path / "train", {}), f"{tmp_path}/model"
    )
    assert (report.batches, report.samples) == (0, 0)
    assert read_model(spark, f"{tmp_path}/model").isEmpty()


def test_resumed_run_matches_uninterrupted_run(
    spark, tmp_path, train, start, set_conf, monkeypatch
):
    def run_training(name, versions, training=Training()):
        options = {
            "start_model": start,
            "versions": versions,
            "quarantine": f"{tmp_path}/{name}-quarantine",
        }
        return train_model(spark, train, f"{tmp_path}/{name}", training, **options)

    uninterrupted = run_training("unbroken", None)
    versions = VersionedTable(spark, f"{tmp_path}/versions")
    with pytest.raises(SparkRuntimeException, match="stopped"):
        run_training("resumed", FailingTable(spark, versions.root))
    with pytest.raises(ValueError, match="other options"):
        run_training("resumed", versions, Training(Settings()))

    set_conf("spark.sql.files.maxPartitionBytes", 1000)
    monkeypatch.setattr("clickloom.jobs.training._BATCHES_AHEAD", 1)
    resumed = run_training("resumed", versions)
    assert (versions.numbers(), resumed[1:]) == ([1, 2, 3], uninterrupted[1:])
    assert_same_rows(resumed.model, uninterrupted.model.collect(), 1e-6)
    assert spark.read.parquet(f"{tmp_path}/resumed-quarantine/samples").count() == 2


def test_export_samples_writes_expected_lines(spark, tmp_path):
    rows = [
        make_impression("r", "1", make_feature_json(("A#", -5, 0.25)), action="7"),
        make_impression(),
        make_impression(item=None),
    ]
    log_df = make_log_df(spark, [*rows, make_impression(dt="2025-03-02")])
    output_dir = f"{tmp_path}/samples"
    with pytest.raises(InvalidInputError):
        export_samples(log_df, "2025-03-01", output_dir)

    assert export_samples(
        log_df, "2025-03-01", output_dir, quarantine=f"{tmp_path}/bad", factor=2
    ) == (3, 1)
    assert sorted(read_output_lines(output_dir)) == [
        "0",
        *["1 -5:0.25 15917725:1.0"] * 2,
    ]
    with pytest.raises(FileExistsError):
        export_samples(log_df, "2025-03-02", output_dir)
    export_samples(log_df, "2025-03-02", output_dir, replace=True)
    assert read_output_lines(output_dir) == ["0"]


def test_daily_rerun_does_not_train_on_samples_twice(spark, tmp_path, test, start):
    log_df = build_impression_log(spark, SAMPLES_BY_DAY)
    training = Training(blocked_slots=frozenset({2}))
    for _ in range(2):
        report = run_daily_pipeline(
            log_df, "2025-03-01", start, test, f"{tmp_path}/days", training
        )
    train_samples = plain.without_slots(SAMPLES_BY_DAY["2025-03-01"], [2])
    model_rows = report.training.model.collect()
    saved_df = read_model(spark, f"{tmp_path}/days/2025-03-01/model")

    assert (report.export, report.training[1:]) == ((121, 1), (1, 120))
    assert {
        row.feature_id: row.updates for row in model_rows if row.updates
    } == plain.occurrences(train_samples)
    assert_training_invariants(
        saved_df.collect(), INITIAL_MODEL, plain.sum_squared_values(train_samples)
    )
    assert plain.rows_to_model(read_model(spark, start).collect()) == INITIAL_MODEL


def test_empty_day_leaves_model_unchanged(spark, tmp_path, test, start):
    report = run_daily_pipeline(
        build_impression_log(spark, []), "2025-04-01", start, test, f"{tmp_path}/days"
    )
    assert (report.export, report.training[1:], report.metrics.samples) == (
        (0, 0),
        (0, 0),
        200,
    )
    assert (
        plain.rows_to_model(
            read_model(spark, f"{tmp_path}/days/2025-04-01/model").collect()
        )
        == INITIAL_MODEL
    )


def test_backfill_trains_on_each_day_once(spark, tmp_path, start):
    versions = VersionedTable(spark, f"{tmp_path}/models")
    quarantine = f"{tmp_path}/quarantine"
    for days in (list(SAMPLES_BY_DAY)[:1], SAMPLES_BY_DAY, SAMPLES_BY_DAY):
        model = backfill_model_versions(
            build_impression_log(spark, days),
            versions,
            start_model=start,
            quarantine=quarantine,
        ).collect()

    last_days = {
        feature_id: day
        for day, samples in SAMPLES_BY_DAY.items()
        for feature_id in plain.occurrences(samples)
    }
    assert [versions.version(number).notes["day"] for number in versions.numbers()] == [
        20250301,
        20250302,
        20250310,
    ]
    assert {row.feature_id: row.last_day for row in model} == last_days | {99: None}
    assert {
        row.feature_id: row.updates for row in model if row.updates
    } == plain.occurrences(sum(SAMPLES_BY_DAY.values(), []))
    assert spark.read.parquet(f"{tmp_path}/quarantine/log").count() == 2


def test_import_model_quarantines_overridden_lines(spark, tmp_path):
    source = write_files(
        tmp_path / "text",
        {"part": ["1 1 1 1", "2 2 2 2", "oops"], "patch": ["1 3 3 3"]},
    )
    model_df = models.import_model(
        spark, source, f"{tmp_path}/typed", quarantine=f"{tmp_path}/quarantine"
    )
    assert sorted(model_df.collect()) == [(1, 3, 3, 3), (2, 2, 2, 2)]
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "file_name", "line_id", "reason"
    )
    assert sorted(quarantined_df.collect()) == [
        ("part", 1, "overridden"),
        ("part", 3, "unreadable"),
    ]


def test_merge_updates_is_idempotent(spark, tmp_path):
    versions = VersionedTable(spark, f"{tmp_path}/model")
    versions.publish(make_model_df(spark, INITIAL_MODEL))
    valid_updates = {0: (0.0, 0.0, 0.0), 5: (1.0, 1.0, 1.0)}
    updates_df = make_model_df(
        spark, valid_updates | {99: (float("nan"), 1.0, 1.0), 6: (1.0, 1.0, -1.0)}
    )
    for _ in range(2):
        merged = models.merge_updates(
            versions, updates_df, quarantine=f"{tmp_path}/quarantine", replace=True
        )
        assert (
            plain.rows_to_model(merged.rows.collect()) == INITIAL_MODEL | valid_updates
        )
    assert plain.rows_to_model(versions.version(1).rows.collect()) == INITIAL_MODEL


def test_cli_from_catalog_table_to_metrics(spark, tmp_path, test, capsys):
    def run_cli(command):
        main(command.format(tmp=tmp_path, test=test).split())
        return json.loads(capsys.readouterr().out)

    build_impression_log(spark, SAMPLES_BY_DAY).withColumnRenamed(
        "dt", "date"
    ).write.partitionBy("date").saveAsTable("shown")
    write_files(
        tmp_path, {"settings": ["alpha=0.5", "hasBias=false"], "slots": ["0", "3"]}
    )
    export_result = run_cli("samples shown 2025-03-02 {tmp}/train --day-column date")
    train_result = run_cli(
        "train {tmp}/train {tmp}/model --settings {tmp}/settings --blocklist {tmp}/slots --files-per-batch 99"
    )
    eval_result = run_cli(
        "evaluate {tmp}/model {test} {tmp}/metrics --no-bias --quarantine {tmp}/bad"
    )

    model = plain.rows_to_model(read_model(spark, f"{tmp_path}/model").collect())
    assert export_result == {"log_rows": 120, "rejected_rows": 0}
    assert train_result == {
        "batches": 1,
        "train_samples": 120,
        "model_features": len(model),
        "metrics": None,
    }
    assert not {feature_id // SLOT_SIZE for feature_id in model} & {0, 3}
    assert eval_result["auc"] == pytest.approx(
        plain.auc(plain.predict_with_labels(HOLDOUT, model, has_bias=False))
    )
    assert run_cli(
        "score shown {tmp}/model {tmp}/scores --day-column date --quarantine {tmp}/rest"
    ) == {"scored_rows": 361}
    assert run_cli("sample-table shown {tmp}/table --day-column date") == {
        "days_written": list(SAMPLES_BY_DAY)
    }
