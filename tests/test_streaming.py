"""Streaming idempotency: replaying a micro-batch whose output is already written must not double-count it."""

from collections import Counter
from datetime import datetime
from unittest import mock

import pytest
from pyspark import SparkContext
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from clickloom.operators.samples import build_samples
from clickloom.plans.shaping import create_local_df
from clickloom.settings import SEQUENTIAL_SHARDING, Training
from clickloom.sources.model_text import MODEL_COLUMNS
from clickloom.sources.tables import SCHEMAS
from clickloom.streaming import monitors, scoring
from clickloom.streaming.deliveries import read_parquet_stream, read_text_stream
from clickloom.streaming.samples import stream_samples, read_streamed_samples
from clickloom.streaming.training import model_versions, stream_training
from tests import plain
from tests.building import (
    make_feature_json,
    make_impression,
    line_of,
    make_model_df,
    make_random_samples,
    write_files,
)
from tests.comparing import assert_same_rows

INITIAL_MODEL = {0: (-0.5, 3.0, 2.0), 1: (0.25, 0.1, 4.0), 2: (0.0, 0.0, 1.0)}
SAMPLES = make_random_samples(200)
LINES = [(sample.line_id, "part", line_of(sample)) for sample in SAMPLES]
LINE_BATCHES = [
    LINES[:120],
    [*LINES[120:], (900, "part", "1 x"), (901, "old/part", "1 77:1")],
]
ITEM_FEATURES = make_feature_json(
    ("A#", 1, 2), ("A#", 2, 1), ("A#", 8, 0), ("A#", 8, 1)
)
LOG_BATCHES = [
    [
        make_impression("twice", item=ITEM_FEATURES, action="2", dt="2025-03-05"),
        make_impression("bare", dt=""),
    ],
    [
        make_impression("twice", item=ITEM_FEATURES, action="2", dt="2025-03-05"),
        make_impression("late", item=ITEM_FEATURES),
        make_impression(user=None),
    ],
]
NOON = datetime(2025, 3, 1, 12)
LAST_YEAR = datetime(2024, 3, 1, 1)
SCORE_BATCHES = [
    [
        ("r", "1", NOON, 0.5, 1),
        ("r", "1", LAST_YEAR, 0.0, 0),
        ("r", "1", NOON, -1.0, 1),
    ],
    [
        ("r", "1", NOON.replace(minute=59), 0.5, 0),
        ("r", "1", LAST_YEAR, -0.0, 0),
        ("r", "1", None, 0.25, 1),
    ],
]


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "stream")


@pytest.fixture
def land(spark, tmp_path):
    """Return a helper that appends rows to the source directory and reads it as a stream."""

    def append_rows(table, rows):
        create_local_df(spark, rows, SCHEMAS[table]).coalesce(2).write.parquet(
            f"{tmp_path}/inbox", mode="append"
        )
        return read_parquet_stream(spark, f"{tmp_path}/inbox", SCHEMAS[table])

    return append_rows


@pytest.fixture
def deliver_with_a_stop(land, monkeypatch):
    """Return a helper that runs two micro-batches; the second fails once, after writing but before Spark commits it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("stopped on purpose")

        return original_foreach_batch(writer, process_then_fail)

    def run(table, batches, start_query):
        start_query(land(table, batches[0])).awaitTermination()
        stream_df = land(table, batches[1])
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped on purpose"
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            start_query(stream_df).awaitTermination()
        start_query(stream_df).awaitTermination()

    return run


def test_sample_stream_is_idempotent(spark, root, deliver_with_a_stop):
    deliver_with_a_stop(
        "impression_log", LOG_BATCHES, lambda log_df: stream_samples(log_df, root)
    )
    rows = sorted(
        read_streamed_samples(spark, root)
        .select("request_id", "dt", "day", "label", "ids")
        .collect()
    )
    duplicate_row = ("twice", "2025-03-05", "2025-03-05", 1, [1, 2, 8, 8])
    assert rows == [
        ("bare", "", "undated", 0, []),
        ("late", "2025-03-01", "2025-03-01", 0, [1, 2, 8, 8]),
        duplicate_row,
        duplicate_row,
    ]
    assert spark.read.parquet(f"{root}/quarantine").count() == 1


def test_line_scoring_is_idempotent(spark, root, deliver_with_a_stop):
    model_df = make_model_df(spark, INITIAL_MODEL)
    deliver_with_a_stop(
        "holdout_lines",
        LINE_BATCHES,
        lambda lines_df: scoring.stream_line_scores(lines_df, model_df, root),
    )
    expected = [
        (
            s.line_id,
            True,
            s.label,
            plain.predict(INITIAL_MODEL, plain.features_with_bias(s)),
        )
        for s in SAMPLES
    ]
    assert_same_rows(
        scoring.read_streamed_line_scores(spark, root).drop("delivery"),
        [*expected, (900, False, None, None)],
    )


def test_training_is_idempotent(spark, root, deliver_with_a_stop):
    initial_model_df = make_model_df(spark, INITIAL_MODEL)
    training = Training(sharding=SEQUENTIAL_SHARDING, blocked_slots=frozenset({3}))
    deliver_with_a_stop(
        "train_lines",
        LINE_BATCHES,
        lambda lines_df: stream_training(lines_df, root, initial_model_df, training),
    )

    train_samples = plain.without_slots(SAMPLES, [3])
    latest = model_versions(spark, root).latest()
    expected = plain.fit([train_samples[:120], train_samples[120:]], INITIAL_MODEL)
    update_counts = plain.occurrences(train_samples)
    assert latest.number == 3
    expected_rows = [
        (*row, update_counts[row[0]]) for row in plain.model_to_rows(expected)
    ]
    assert_same_rows(latest.rows.select(*MODEL_COLUMNS, "updates"), expected_rows, 1e-6)
    assert [
        row.line_id for row in spark.read.parquet(f"{root}/quarantine").collect()
    ] == [900]


def test_training_with_one_text_file_per_trigger(spark, root, tmp_path):
    files = {
        "a": map(line_of, SAMPLES[:50]),
        "b": map(line_of, SAMPLES[50:]),
        "old/a": ["1 77:1"],
    }
    stream_training(
        read_text_stream(spark, write_files(tmp_path / "inbox", files), 1), root
    ).awaitTermination()
    latest = model_versions(spark, root).latest()
    assert latest.number == 3
    assert {
        row.feature_id: row.updates for row in latest.rows.collect()
    } == plain.occurrences(SAMPLES)


def test_metrics_monitor_is_idempotent(spark, root, deliver_with_a_stop):
    deliver_with_a_stop(
        "served_scores",
        SCORE_BATCHES,
        lambda scores_df: monitors.monitor_metrics(scores_df, root),
    )
    assert sorted(monitors.SCORE_COUNTS.read(spark, root).collect()) == [
        (0.0, 2, 0),
        (0.25, 0, 1),
        (0.5, 1, 1),
    ]
    metrics_df = spark.read.parquet(f"{root}/metrics").select(
        "delivery", "samples", "auc", "oe"
    )
    assert_same_rows(metrics_df, [(0, 2, 1.0, 2.0), (1, 5, 0.75, 1.6)])


def test_hourly_calibration_monitor_is_idempotent(spark, root, deliver_with_a_stop):
    deliver_with_a_stop(
        "served_scores",
        SCORE_BATCHES,
        lambda scores_df: monitors.monitor_calibration(scores_df, root),
    )
    hourly_rows = sorted(monitors.read_hourly_calibration(spark, root).collect())
    assert hourly_rows == [(LAST_YEAR, 2, 0, 0.0, None), (NOON, 2, 1, 1.0, 1.0)]


def test_unknown_feature_monitor_is_idempotent(spark, root, deliver_with_a_stop):
    model_df = make_model_df(spark, INITIAL_MODEL)
    deliver_with_a_stop(
        "impression_log",
        LOG_BATCHES,
        lambda log_df: monitors.monitor_unknown_features(log_df, model_df, root),
    )
    assert monitors.UNKNOWN_FEATURES.read(spark, root).collect() == [
        (8, "2025-03-01", "2025-03-05", 6)
    ]


def test_running_scorer_loads_models_published_by_concurrent_trainer(spark, root, land):
    log_df = land("impression_log", LOG_BATCHES[0])
    models = model_versions(spark, f"{root}/trainer")
    options = {"to_samples": build_samples, "interval": "200 milliseconds"}
    trainer = stream_training(
        log_df, f"{root}/trainer", make_model_df(spark, INITIAL_MODEL), **options
    )
    scorer = scoring.stream_predictions(
        log_df, models, f"{root}/scorer", interval="200 milliseconds"
    )
    try:
        for rows in ([], LOG_BATCHES[1]):
            land("impression_log", rows)
            trainer.processAllAvailable()
            scorer.processAllAvailable()
    finally:
        trainer.stop()
        scorer.stop()

    predictions = scoring.read_streamed_predictions(spark, f"{root}/scorer").collect()
    assert Counter(row.request_id for row in predictions) == {
        "twice": 2,
        "bare": 1,
        "late": 1,
    }
    for row in predictions:
        model = plain.rows_to_model(models.version(row.model_version).rows.collect())
        features = (
            [] if row.request_id == "bare" else [(1, 2.0), (2, 1.0), (8, 0.0), (8, 1.0)]
        )
        assert row.p == pytest.approx(plain.predict(model, [(0, 1.0), *features]))
        assert row.request_id != "late" or model != INITIAL_MODEL


def test_lagging_scorer_avoids_label_leakage(spark, root, land):
    models = model_versions(spark, f"{root}/trainer")
    for rows in LOG_BATCHES:
        log_df = land("impression_log", rows)
        stream_training(
            log_df,
            f"{root}/trainer",
            make_model_df(spark, INITIAL_MODEL),
            to_samples=build_samples,
        ).awaitTermination()
        scoring.stream_predictions(log_df, models, f"{root}/scorer").awaitTermination()
    versions_used = (
        scoring.read_streamed_predictions(spark, f"{root}/scorer")
        .select("delivery", "model_version")
        .collect()
    )
    assert set(versions_used) == {(0, 1), (1, 2)} and models.numbers() == [1, 2, 3]


def test_unchanged_model_is_broadcast_once_across_micro_batches(spark, root, tmp_path):
    source_dir = f"{tmp_path}/inbox"
    schema = SCHEMAS["impression_log"]
    create_local_df(spark, LOG_BATCHES[0] * 3, schema).coalesce(3).write.parquet(
        source_dir
    )
    models = model_versions(spark, f"{root}/trainer")
    models.publish(make_model_df(spark, INITIAL_MODEL))
    with mock.patch.object(
        SparkContext, "broadcast", autospec=True, side_effect=SparkContext.broadcast
    ) as mock_broadcast:
        scoring.stream_predictions(
            read_parquet_stream(spark, source_dir, schema, 1), models, root
        ).awaitTermination()
    assert {
        row.delivery for row in scoring.read_streamed_predictions(spark, root).collect()
    } == {0, 1, 2}
    assert mock_broadcast.call_count == 1
