"""Check that sketch-based reports stay within their error bounds on the standard tables and on adversarial input."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import array, col

from clickloom.operators import feature_reports, score_reports
from clickloom.plans.shaping import create_local_df
from clickloom.queries import samples, served
from tests import plain
from tests.building import SLOT_SIZE

TIMED_SCORES = """
SELECT scored_at, p, label FROM served_scores WHERE p BETWEEN 0 AND 1 AND NOT isnan(p) AND scored_at IS NOT NULL"""


@pytest.fixture(scope="module")
def crowded():
    """Return rows with skewed daily counts, date gaps and scores that differ only in their least significant digits."""
    rng, rows = random.Random(0), []
    for day, row_count in {
        1: 1,
        2: 3,
        3: 7,
        4: 60_000,
        5: 1500,
        14: 2100,
        30: 5,
    }.items():
        for _ in range(row_count):
            step = rng.randrange(5000) if rng.random() < 0.7 else 2500
            label = int(day < 30 and rng.random() < step / 8000)
            rows.append((datetime(2025, 1, day, 23, 59), 0.05 + step * 1e-16, label))
    return rows


def assert_rolling_auc(result, rows):
    assert sorted(row.score_date for row in result) == sorted(
        {scored_at.date() for scored_at, _, _ in rows}
    )
    for day, row_count, positives, auc in result:
        window = [
            (p, label)
            for scored_at, p, label in rows
            if timedelta(0) <= day - scored_at.date() <= timedelta(6)
        ]
        assert (row_count, positives) == (
            len(window),
            sum(label for _, label in window),
        )
        assert auc == pytest.approx(plain.auc(window), abs=0.002)


def assert_quantiles(result, rows):
    scores_by_day = defaultdict(list)
    for scored_at, p, _ in sorted(rows, key=lambda row: row[1]):
        scores_by_day[scored_at.date()].append(p)
    assert len(result) == 6 * len(scores_by_day)
    for day, percentile, row_count, score in result:
        target_rank = percentile * row_count / 100
        tolerance = 0.001 * row_count + 1
        assert row_count == len(scores_by_day[day]) and score in scores_by_day[day]
        assert (
            bisect_left(scores_by_day[day], score) + 1 - tolerance
            <= target_rank
            <= bisect_right(scores_by_day[day], score) + tolerance
        )


def assert_distinct_ids(result, counts):
    assert {row.slot for row in result} == {
        feature_id // SLOT_SIZE for feature_id in counts
    }
    for slot, occurrences, estimate in result:
        slot_counts = [
            count
            for feature_id, count in counts.items()
            if feature_id // SLOT_SIZE == slot
        ]
        assert occurrences == sum(slot_counts)
        assert estimate >= 1 and estimate == pytest.approx(
            len(slot_counts), rel=0.05, abs=2
        )


def assert_frequent_ids(result, counts):
    total = counts.total()
    reported_ids = {row.feature_id for row in result}
    assert {
        feature_id for feature_id, count in counts.items() if count >= 0.001 * total
    } <= reported_ids
    for row in result:
        assert counts[row.feature_id] >= 0.0005 * total
        assert (row.occurrences, row.total) == (
            pytest.approx(counts[row.feature_id], abs=0.0005 * total),
            total,
        )


def test_score_sketches_on_served_scores(spark, tables, data):
    rows = data.rows(TIMED_SCORES)
    assert_rolling_auc(
        served.approx_rolling_auc(spark, tables).collect(),
        [row for row in rows if row[2] in (0, 1)],
    )
    assert_quantiles(served.approx_score_quantiles(spark, tables).collect(), rows)


def test_score_sketches_on_nearly_identical_scores(spark, crowded, many_partitions):
    scores_df = create_local_df(
        spark, crowded, "scored_at timestamp_ntz, p double, label int"
    ).repartition(16)
    assert_rolling_auc(
        score_reports.rolling_auc_estimate(scores_df, days=7).collect(), crowded
    )
    assert_quantiles(
        score_reports.daily_score_quantiles(
            scores_df, [1, 25, 50, 75, 90, 99]
        ).collect(),
        crowded,
    )


def test_feature_sketches_on_training_samples(spark, tables, data):
    counts = Counter(
        feature_id for sample in data.train for feature_id, _ in sample.features
    )
    assert_distinct_ids(
        samples.approx_distinct_features(spark, tables).collect(), counts
    )
    assert_frequent_ids(
        samples.approx_frequent_features(spark, tables).collect(), counts
    )


def test_feature_sketches_when_cardinality_exceeds_capacity(spark):
    row_id = col("id")
    borderline_frequent_id = SLOT_SIZE + row_id % 200
    borderline_rare_id = 2 * SLOT_SIZE + row_id % 401
    ids = array(
        row_id, -1 - row_id, borderline_frequent_id, borderline_rare_id, row_id * 0
    )
    df = spark.range(200_000, numPartitions=6).select(ids.alias("ids"))
    counts = Counter(df.toArrow()["ids"].combine_chunks().flatten().to_pylist())
    assert_distinct_ids(feature_reports.estimate_distinct_ids(df).collect(), counts)
    assert_frequent_ids(
        feature_reports.estimate_frequent_ids(df, share=0.001).collect(), counts
    )
