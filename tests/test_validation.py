"""Tests for multi-directory evaluation, cross-validation, out-of-time validation and ranking metrics."""

import json
import math
import statistics
from unittest import mock

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, least, lit

from clickloom import cli
from clickloom.jobs.evaluation import evaluate_model
from clickloom.jobs.validation import cross_validate, run_exclusion_ablation
from clickloom.operators.ranking import list_quality
from clickloom.queries import training
from clickloom.settings import Training
from tests import plain
from tests.building import (
    SLOT_SIZE,
    make_feature_json,
    make_impression,
    line_of,
    read_output_lines,
    make_log_df,
    make_random_samples,
    write_files,
)
from tests.comparing import assert_same_rows

MODEL_FILES = {"part": ["0 -0.5 1 1", f"{SLOT_SIZE} 1.5 1 1", "1 0.25 1 1"]}


def test_evaluating_multiple_directories_or_glob_matches_their_union(spark, tmp_path):
    lines = list(map(line_of, make_random_samples(90)))
    model_dir = write_files(tmp_path / "model", MODEL_FILES)
    write_files(
        tmp_path,
        {"day-1/part": lines[:40], "day-2/part": lines[30:], "day-2/old/part": ["1"]},
    )
    union_dir = write_files(tmp_path / "union", {"part": lines[:40] + lines[30:]})
    test_inputs = (
        union_dir,
        [f"{tmp_path}/day-2", f"{tmp_path}/day-1"],
        f"{tmp_path}/day-*",
    )
    results = [
        evaluate_model(spark, model_dir, test_input, f"{tmp_path}/result-{i}")
        for i, test_input in enumerate(test_inputs)
    ]
    assert results[0].samples == 100
    assert_same_rows(results, results[:1] * 3)
    for missing_input in ([union_dir, f"{tmp_path}/day-3"], f"{tmp_path}/week-*"):
        with pytest.raises(FileNotFoundError):
            evaluate_model(spark, model_dir, missing_input, f"{tmp_path}/result")


def test_weekly_job_reads_catalog_table_and_writes_samples_and_metrics(
    spark, tmp_path, capsys
):
    positive_impression = make_impression(
        item=make_feature_json(("A#", SLOT_SIZE, 1)), action="2"
    )
    rows = [
        positive_impression,
        make_impression(dt="2025-03-02"),
        make_impression(dt="2025-03-03"),
        make_impression(dt="3/3"),
        make_impression(item="["),
    ]
    make_log_df(spark, rows).createOrReplaceTempView("weekly_log")
    argv = [
        "evaluate-weeks",
        "weekly_log",
        write_files(tmp_path / "model", MODEL_FILES),
        f"{tmp_path}/out",
    ]
    argv += ["--quarantine", f"{tmp_path}/rejected"]
    cli.main(argv)

    test_sets = json.loads(capsys.readouterr().out)["test_sets"]
    assert [(row["test_set"], row["days"]) for row in test_sets] == [
        ("2025-02-24", 2),
        ("2025-03-03", 1),
        ("all", 3),
    ]
    assert read_output_lines(tmp_path / "out/samples/day=2025-03-01") == [
        f"1 {SLOT_SIZE}:1.0"
    ]
    overall_metrics = [
        str(test_sets[2][key]) for key in ("auc", "oe_compat", "mae_compat")
    ]
    assert read_output_lines(tmp_path / "out/metrics/all") == overall_metrics
    reasons = {
        row.reason for row in spark.read.parquet(f"{tmp_path}/rejected/log").collect()
    }
    assert reasons == {"no proper day", "invalid features"}
    with pytest.raises(FileExistsError):
        cli.main(argv)


@pytest.mark.parametrize(
    ("flags", "options"),
    [([], None), (["--hive"], {"spark.sql.catalogImplementation": "hive"})],
)
def test_hive_flag_sets_session_config(monkeypatch, flags, options):
    mock_build_session = mock.Mock(side_effect=InterruptedError)
    monkeypatch.setattr(SparkSession, "getActiveSession", lambda: None)
    monkeypatch.setattr(cli, "build_session", mock_build_session)
    with pytest.raises(InterruptedError):
        cli.main(["samples", "logs.impressions", "2025-03-01", "out", *flags])
    mock_build_session.assert_called_once_with(options=options)


def test_cross_validation_matches_reference(spark, tables, data, tmp_path):
    fold_by_file = {
        file_name: i % 5 for i, file_name in enumerate(plain.group_samples(data.train))
    }
    expected_rows, expected_scores = [], []
    for fold in range(5):
        train, test = (
            [s for s in data.train if (fold_by_file[s.group] == fold) == is_test]
            for is_test in (False, True)
        )
        model = plain.fit([train], {})
        predictions = plain.predict_with_labels(test, model)
        metrics = (
            plain.auc(predictions),
            plain.oe(predictions),
            plain.log_loss(predictions),
        )
        expected_rows.append(
            (
                fold,
                len(train),
                len(model),
                len(test),
                sum(sample.label for sample in test),
                *metrics,
            )
        )
        expected_scores += [
            (sample.line_id, fold, label, p)
            for sample, (p, label) in zip(test, predictions)
        ]
    auc_stats = [
        statistic(row[5] for row in expected_rows)
        for statistic in (statistics.fmean, statistics.stdev)
    ]
    assert_same_rows(
        training.cross_validation_job(spark, tables, str(tmp_path)),
        [(*r, *auc_stats) for r in expected_rows],
        1e-6,
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/scores"), expected_scores, 1e-6)
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() > 0


def test_cross_validation_with_one_or_no_valid_files(spark, tmp_path):
    cases = {
        "one": ([(0, 0, 0, 2, 1, 0.5, 1.0, math.log(2), 0.5, None)], ["1 5:1", "0"]),
        "none": ([], ["x"]),
    }
    for name, (expected, lines) in cases.items():
        input_dir = write_files(tmp_path / name, {"a": ["x"], "b": lines})
        assert_same_rows(
            cross_validate(
                spark,
                input_dir,
                f"{input_dir}-scores",
                quarantine=f"{input_dir}-rejected",
            ),
            expected,
        )


def test_exclusion_ablation_recovers_signal_and_is_noop_for_unused_rule(
    spark, tmp_path
):
    def make_log_row(index, day):
        item = make_feature_json(("A#", 1 + index % 3, 1), ("B#", SLOT_SIZE, 1))
        user = make_feature_json(("PRICE#", 8 + index % 2, 1))
        return make_impression(item=item, user=user, action="12"[index % 2], dt=day)

    log_rows = [
        *(make_log_row(i, "2025-03-01") for i in range(240)),
        *(make_log_row(i, "2025-03-02") for i in range(60)),
        make_log_row(0, None),
    ]
    options = {
        "training": Training(blocked_slots=frozenset({1})),
        "quarantine": f"{tmp_path}/rejected",
    }
    baseline, item_ablation, user_ablation = run_exclusion_ablation(
        make_log_df(spark, log_rows), "2025-03-02", **options
    ).collect()
    assert baseline[:7] == ("none", 240, 240, 4, 60, 30, 0.5) and item_ablation[
        1:
    ] == pytest.approx(baseline[1:])
    assert user_ablation[:7] == ("user", 240, 480, 6, 60, 30, 1.0)
    assert spark.read.parquet(f"{tmp_path}/rejected").first().reason == "no proper day"


def test_exclusion_ablation_baseline_uses_standard_samples(spark, tables, data):
    baseline, item_ablation, user_ablation = training.exclusion_rules_study(
        spark, tables
    ).collect()
    train, test = (
        [s for s in data.log_by_day if (s.group < "2025-03-12") == is_train]
        for is_train in (True, False)
    )
    train = plain.without_slots(train, data.blocked)
    model = plain.fit([train], {})
    assert baseline[1:5] == (
        len(train),
        sum(len(sample.features) for sample in train),
        len(model),
        len(test),
    )
    assert baseline.auc == pytest.approx(
        plain.auc(plain.predict_with_labels(test, model)), abs=0.02
    )
    assert baseline.train_occurrences < min(
        item_ablation.train_occurrences, user_ablation.train_occurrences
    )


def test_ranking_metrics_are_exact_for_long_list_with_many_ties(spark, many_partitions):
    size = 30_000
    label = (col("id") % 3 == 0).cast("int")
    columns = {
        "ordering": lit("any"),
        "request_id": lit("r"),
        "key": least("id", lit(1)),
        "label": label,
    }
    discounts = [1 / math.log2(rank + 1) for rank in range(1, size + 1)]
    ndcg = (1 + (size / 3 - 1) * statistics.fmean(discounts[1:])) / sum(
        discounts[: size // 3]
    )
    assert_same_rows(
        list_quality(spark.range(size).withColumns(columns)),
        [("any", 1, size, ndcg, 1.0)],
    )
