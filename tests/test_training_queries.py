"""Compare training on the standard tables with the Python reference: exactly for a fixed sample order, otherwise by holdout AUC."""

import random
from dataclasses import replace
from itertools import accumulate, pairwise

import pytest

from clickloom.queries import training
from clickloom.settings import STANDARD_SETTINGS, Settings
from clickloom.sources.lines import TextFile
from clickloom.sources.model_text import read_model
from clickloom.sources.small_files import read_blocklist, read_settings
from clickloom.sources.versions import VersionedTable
from tests import plain
from tests.comparing import assert_training_invariants, assert_same_rows

# A rounding difference in a sum can change a weight by one float32 ULP.
FLOAT32_TOLERANCE = 1e-6


def shuffled(samples):
    line_ids = random.Random(1).sample(range(len(samples)), len(samples))
    return [
        sample._replace(line_id=line_id) for sample, line_id in zip(samples, line_ids)
    ]


def test_shard_pass(spark, tables, data):
    shards, _ = plain.run_shard_pass(data.train, data.saved)
    expected = [
        (shard, *row)
        for shard, states in shards.items()
        for row in plain.model_to_rows(states)
    ]
    assert_same_rows(
        training.shard_train_pass(spark, tables), expected, FLOAT32_TOLERANCE
    )


def test_progressive_validation(spark, tables, data):
    _, scores = plain.run_shard_pass(data.train, data.saved)
    expected = []
    for file_name, samples in plain.group_samples(data.train).items():
        predictions = [(scores[sample.line_id], sample.label) for sample in samples]
        positives = sum(sample.label for sample in samples)
        expected.append(
            (
                file_name,
                len(predictions),
                positives,
                plain.auc(predictions),
                plain.oe(predictions),
                plain.log_loss(predictions),
            )
        )
    assert_same_rows(training.progressive_validation(spark, tables), expected)


def test_epochs(spark, tables, data):
    expected = plain.fit([data.train], {}, replace(STANDARD_SETTINGS, epochs=3))
    assert_same_rows(
        training.train_epochs(spark, tables),
        plain.model_to_rows(expected),
        FLOAT32_TOLERANCE,
    )


def test_reconciled_epochs(spark, tables, data):
    expected = plain.fit(
        [data.train], data.saved, replace(STANDARD_SETTINGS, epochs=2, reconcile=True)
    )
    assert_same_rows(
        training.train_reconciled(spark, tables),
        plain.model_to_rows(expected),
        FLOAT32_TOLERANCE,
    )


def test_warm_start(spark, tables, data):
    file_sizes = data.rows(
        "SELECT file_name, sum(strlen(line) + 1) FROM train_lines WHERE '/' NOT IN file_name GROUP BY 1"
    )
    samples_by_file = plain.group_samples(plain.without_slots(data.train, data.blocked))
    file_groups = training.balanced_file_groups([TextFile(*row) for row in file_sizes])
    batches = {
        batch_id: [sample for file in files for sample in samples_by_file[file.name]]
        for batch_id, files in file_groups.items()
    }
    last_batch = {
        feature_id: batch_id
        for batch_id, batch in batches.items()
        for feature_id in plain.occurrences(batch)
    }

    model = plain.fit(batches.values(), data.saved, Settings(epochs=2))
    expected = [(*row, last_batch.get(row[0])) for row in plain.model_to_rows(model)]
    assert_same_rows(
        training.train_warm_start(spark, tables), expected, FLOAT32_TOLERANCE
    )


def test_resumed_run_applies_each_batch_exactly_once(spark, tables, data, tmp_path):
    samples_by_file = plain.group_samples(plain.without_slots(data.train, data.blocked))
    expected = plain.model_to_rows(plain.fit(samples_by_file.values(), data.saved))
    assert_same_rows(
        training.train_resume_job(spark, tables, str(tmp_path)),
        expected,
        FLOAT32_TOLERANCE,
    )
    published_versions = VersionedTable(spark, f"{tmp_path}/versions").numbers()
    data_dirs = (tmp_path / "versions/data").iterdir()
    assert (len(published_versions), len(list(data_dirs))) == (
        len(samples_by_file),
        len(samples_by_file) + 1,
    )


def test_training_by_day(spark, tables, data):
    samples = plain.without_slots(data.log_by_day, data.blocked)
    samples_by_day = plain.group_samples(samples)
    rows = training.train_by_day(spark, tables).collect()

    assert_training_invariants(rows, data.saved, plain.sum_squared_values(samples))
    last_day = {
        feature_id: day
        for day, batch in samples_by_day.items()
        for feature_id in plain.occurrences(batch)
    }
    assert {row.feature_id: row.last_day for row in rows if row.last_day} == last_day
    reference_model = plain.fit(map(shuffled, samples_by_day.values()), data.saved)
    assert (
        data.holdout_auc(plain.rows_to_model(rows))
        >= data.holdout_auc(reference_model) - 0.01
    )


def test_daily_refresh(spark, tables, data, tmp_path):
    day_samples = plain.without_slots(
        plain.group_samples(data.log_by_day)["2025-03-08"], data.blocked
    )
    [(log_row_count,)] = data.rows(
        "SELECT count(*) FROM impression_log WHERE dt = '2025-03-08'"
    )
    [row] = training.daily_refresh_job(spark, tables, str(tmp_path)).collect()
    model_rows = read_model(spark, f"{tmp_path}/2025-03-08/model").collect()

    assert_training_invariants(
        model_rows, data.saved, plain.sum_squared_values(day_samples)
    )
    assert row[:6] == (
        "2025-03-08",
        log_row_count,
        log_row_count - len(day_samples),
        len(day_samples),
        len(model_rows),
        len(data.holdout),
    )
    assert row.auc == pytest.approx(data.holdout_auc(plain.rows_to_model(model_rows)))
    assert (
        row.auc
        >= data.holdout_auc(plain.fit([shuffled(day_samples)], data.saved)) - 0.01
    )


def test_hyperparameter_sweep(spark, tables, data, tmp_path):
    train = plain.without_slots(data.train, data.blocked)
    output_dir = tmp_path / "best"
    rows = {
        row.config_id: row
        for row in training.config_sweep(spark, tables, str(output_dir)).collect()
    }
    best = max(
        (row for row in rows.values() if row.valid),
        key=lambda row: (row.auc, -row.config_id),
    )
    assert [row for row in rows.values() if row.best] == [best]

    results = {}
    for config_id, *config_values in data.rows("FROM train_configs"):
        row = rows.pop(config_id)
        if config_values[0] == 0:
            assert row[1:] == (False, None, None, None, False)
            continue
        defaults = (1, 1, 1, 1, True, False, 1)
        settings = Settings(
            *(
                default if value is None else value
                for value, default in zip(config_values, defaults)
            )
        )
        model = plain.fit([train], {}, settings)
        assert row.model_features == len(model)
        assert row.auc == pytest.approx(
            data.holdout_auc(model, settings.has_bias), abs=0.03
        )
        assert results.setdefault(settings, row[2:5]) == row[2:5]
    assert not rows

    written_settings = read_settings(spark, f"{output_dir}/settings")
    written_model = plain.rows_to_model(
        read_model(spark, f"{output_dir}/model").collect()
    )
    assert results[written_settings] == best[2:5]
    assert (len(written_model), plain.nonzero(written_model)) == (
        best.model_features,
        best.nonzero,
    )
    assert data.holdout_auc(written_model, written_settings.has_bias) == pytest.approx(
        best.auc
    )


def test_early_stopping(spark, tables, data, tmp_path):
    rows = training.train_early_stopping(spark, tables, f"{tmp_path}/kept").collect()
    auc_gains = [current.auc - previous.auc for previous, current in pairwise(rows)]
    assert [row.epoch for row in rows] == list(range(1, len(rows) + 1))
    assert all(gain >= 0.001 for gain in auc_gains[:-1]) and (
        auc_gains[-1] < 0.001 or len(rows) == 10
    )

    model = {}
    for row in rows:
        model = plain.fit([data.train], model)
        assert (row.model_features, row.auc) == (
            len(model),
            pytest.approx(data.holdout_auc(model), abs=0.02),
        )

    [best_epoch] = [row for row in rows if row.kept]
    assert best_epoch.auc == max(row.auc for row in rows)
    assert data.holdout_auc(
        plain.rows_to_model(read_model(spark, f"{tmp_path}/kept").collect())
    ) == pytest.approx(best_epoch.auc)


def test_blocklist_search(spark, tables, data, tmp_path):
    def evaluate_blocklist(blocklist):
        model = plain.fit([plain.without_slots(data.train, blocklist)], {})
        return len(model), data.holdout_auc(model)

    slots = {
        feature_id // 2**32
        for sample in data.train
        for feature_id, _ in sample.features
    }
    expected = [(0, None, *evaluate_blocklist([]))]
    blocked_slots = []
    for step in (1, 2, 3):
        trials = [
            (step, slot, *evaluate_blocklist([*blocked_slots, slot]))
            for slot in sorted(slots - set(blocked_slots))
        ]
        expected.append(max(trials, key=lambda trial: trial[3]))
        blocked_slots.append(expected[-1][1])

    assert_same_rows(
        training.blocklist_search(spark, tables, f"{tmp_path}/slots"), expected
    )
    best_step = max(expected, key=lambda row: row[3])[0]
    assert read_blocklist(spark, f"{tmp_path}/slots") == set(blocked_slots[:best_step])


def test_learning_curve(spark, tables, data):
    samples_by_file = plain.group_samples(data.train)
    rows = training.batch_learning_curve(spark, tables).collect()
    assert [row[:3] for row in rows] == list(
        zip(
            range(1, len(samples_by_file) + 1),
            samples_by_file,
            accumulate(map(len, samples_by_file.values())),
        )
    )

    model = {}
    for row in rows:
        model = plain.fit([samples_by_file[row.file_name]], model)
        assert row.model_features == len(model)
        assert row.samples_seen < 2000 or row.auc == pytest.approx(
            data.holdout_auc(model), abs=0.03
        )


def test_backtest(spark, tables, data):
    samples_by_day = plain.group_samples(data.log_by_day)
    rows = training.next_day_backtest(spark, tables).collect()
    assert [row.dt for row in rows] == list(samples_by_day)
    assert (rows[0].auc, rows[0].oe) == (
        rows[0].frozen_auc,
        pytest.approx(rows[0].frozen_oe, rel=1e-12),
    )

    model = data.saved
    for row in rows:
        frozen_predictions, current_predictions = plain.predict_with_labels(
            samples_by_day[row.dt], data.saved
        ), plain.predict_with_labels(samples_by_day[row.dt], model)
        positives = sum(label for _, label in frozen_predictions)
        assert_same_rows(
            [row[1:5]],
            [
                (
                    len(frozen_predictions),
                    positives,
                    plain.auc(frozen_predictions),
                    plain.oe(frozen_predictions),
                )
            ],
        )
        if positives >= 50:
            assert row.auc == pytest.approx(plain.auc(current_predictions), abs=0.02)
            assert row.oe == pytest.approx(plain.oe(current_predictions), rel=0.1)
        model = plain.fit(
            [shuffled(plain.without_slots(samples_by_day[row.dt], data.blocked))], model
        )


def test_shard_count_study(spark, tables, data):
    rows = training.shard_count_study(spark, tables).collect()
    assert [row[:2] for row in rows] == [
        (factor, factor * plain.shard_count(data.train)) for factor in (1, 2, 4)
    ]
    for row in rows:
        model = plain.fit([data.train], {}, shards=row.shards)
        assert (row.model_features, row.auc) == (
            len(model),
            pytest.approx(data.holdout_auc(model), abs=0.03),
        )


def test_oversampling_study(spark, tables, data):
    rows = training.train_with_replication(spark, tables).collect()
    assert [row.factor for row in rows] == [1, 3]
    for row in rows:
        oversampled = [
            s
            for s in data.log_by_action
            for _ in range(row.factor if s.group in ("3", "7", "18") else 1)
        ]
        model = plain.fit([shuffled(oversampled)], {})
        predictions = plain.predict_with_labels(data.holdout, model)
        assert row[1:4] == (
            len(oversampled),
            sum(sample.label for sample in oversampled),
            len(model),
        )
        assert row.auc == pytest.approx(plain.auc(predictions), abs=0.02)
        assert row.oe == pytest.approx(plain.oe(predictions), rel=0.3)
    assert rows[1].oe < rows[0].oe
