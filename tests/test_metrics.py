"""Tests that metrics are exact when scores are distributed across many partitions."""

import math
import random

import pytest

from clickloom.operators import metrics as m
from clickloom.operators.recalibration import recalibration_report
from clickloom.operators.score_reports import calibration_bands, thresholds_for_budgets
from clickloom.plans.shaping import create_local_df
from clickloom.queries.common_sql import OUTCOMES, build_query
from clickloom.queries.served import score_recalibration
from tests import plain
from tests.comparing import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_partitions")

EXAMPLE_COUNTS = [(0.8, 0, 2), (0.6, 1, 2), (0.2, 2, 1)]


def create_counts_df(spark, rows):
    return create_local_df(spark, rows, "p double, negatives bigint, positives bigint")


def create_scores_df(spark, rows):
    return create_local_df(spark, rows, "p double, label int")


def test_metrics_match_known_values(spark):
    metrics_df = m.metrics_from_counts(create_counts_df(spark, EXAMPLE_COUNTS))
    assert_same_rows(
        metrics_df.drop("log_loss"), [(8, 5, 0.8, 1.25, 3.125, 0.125, 0.35, 0.5)]
    )
    roc_df, totals = m.roc_curve(create_counts_df(spark, EXAMPLE_COUNTS))
    assert sorted(roc_df.collect()) == [
        (0.2, 2, 1, 3, 5),
        (0.6, 1, 2, 1, 4),
        (0.8, 0, 2, 0, 2),
    ]
    assert totals == {"fp": 3, "tp": 5}


def test_undefined_metrics_are_null(spark):
    assert m.metrics(create_scores_df(spark, [])).collect() == [(0, 0, *[None] * 7)]
    [result] = m.metrics(create_scores_df(spark, [(0.0, 1)])).collect()
    assert (result.auc, result.oe, result.mae, result.log_loss) == (
        None,
        None,
        1.0,
        pytest.approx(-math.log(1e-15)),
    )


def test_invalid_scores_and_labels_are_filtered_out(spark):
    rows = [
        (-0.0, 0),
        (0.0, 1),
        (1.0, 1),
        (math.nan, 1),
        (-1.0, 0),
        (1.5, 0),
        (None, 1),
        (0.5, -1),
        (0.5, None),
    ]
    counts = sorted(
        m.count_labels_by_score(
            m.filter_valid_scores(create_scores_df(spark, rows))
        ).collect()
    )
    assert repr([tuple(row) for row in counts]) == "[(0.0, 1, 1), (1.0, 0, 1)]"


def test_auc_equals_fraction_of_correctly_ranked_pairs(spark):
    rng = random.Random(0)
    group_sizes = {"huge": 1500, "small": 30, "": 40, None: 200, "single": 1}
    adjacent_floats = (0.3 + step * 2**-54 for step in range(20))
    scores = [
        0.0,
        0.05,
        0.05,
        0.05,
        1.0,
        *adjacent_floats,
        *(rng.random() for _ in range(99)),
    ]
    scored = {
        group: [(rng.choice(scores), rng.randrange(2)) for _ in range(size)]
        for group, size in group_sizes.items()
    }
    df = create_local_df(
        spark,
        [(g, *row) for g in scored for row in scored[g]],
        "key string, p double, label int",
    )

    def compute_pairwise_auc(rows):
        wins = [
            (p > q) + (p == q) / 2
            for p, label in rows
            if label
            for q, other_label in rows
            if not other_label
        ]
        return sum(wins) / len(wins) if wins else None

    expected = [
        (group, compute_pairwise_auc(rows), plain.oe(rows), plain.log_loss(rows))
        for group, rows in scored.items()
    ]
    assert_same_rows(
        m.metrics(df, by=["key"]).select("key", "auc", "oe", "log_loss"),
        expected,
        1e-12,
    )


def test_large_label_counts_do_not_overflow(spark):
    scaled_counts = [
        (p, negatives * 10**12, positives * 10**12)
        for p, negatives, positives in EXAMPLE_COUNTS
    ]
    assert (
        m.metric_sums(create_counts_df(spark, scaled_counts)).first().half_wins
        == 24 * 10**24
    )


def test_counts_outcomes_above_arbitrary_scores(spark):
    df = create_local_df(
        spark,
        [(p, copy) for p in (0.9, 0.6, 0.5, 0.2) for copy in range(50)],
        "p double, copy int",
    )
    ranked = (
        m.with_outcomes_above(
            df, create_counts_df(spark, EXAMPLE_COUNTS), spread_by=["copy"]
        )
        .drop("copy")
        .collect()
    )
    assert sorted(ranked) == sorted(
        [(0.9, 0, 0), (0.6, 1, 6), (0.5, 2, 8), (0.2, 4, 9)] * 50
    )


def test_bands_and_thresholds_do_not_split_tied_scores(spark):
    bands_df = calibration_bands(
        create_counts_df(spark, EXAMPLE_COUNTS), bands=4
    ).select("band", "samples", "captured")
    assert sorted(bands_df.collect()) == [(1, 2, 0.4), (2, 3, 0.8), (3, 3, 1.0)]
    operating_points = thresholds_for_budgets(
        create_counts_df(spark, EXAMPLE_COUNTS[1:]), [33, 34, 100]
    ).collect()
    expected = [
        (33, None, 0, 0, None, 0.0),
        (34, 0.6, 1, 2, 2 / 3, 2 / 3),
        (100, 0.2, 3, 3, 0.5, 1.0),
    ]
    assert_same_rows(operating_points, expected)


def assert_minimises_log_loss(report, scored):
    """Assert that both partial derivatives are zero, which implies a minimum because log loss is convex."""
    points = [
        (math.log(q / (1 - q)), label)
        for p, label in scored
        for q in [min(max(p, 0.000001), 0.999999)]
    ]
    residuals = [
        (0.5 + math.tanh((report.slope * x + report.intercept) / 2) / 2 - label, x)
        for x, label in points
    ]
    assert sum(residual for residual, _ in residuals) == pytest.approx(0, abs=1e-6)
    assert sum(residual * x for residual, x in residuals) == pytest.approx(0, abs=1e-6)
    assert (report.samples, report.oe_after) == (len(scored), pytest.approx(1))
    assert report.log_loss_after <= report.log_loss_before


def test_recalibration_of_served_scores(spark, tables, data):
    scored = data.rows(build_query(OUTCOMES, "SELECT p, label FROM outcomes"))
    assert_minimises_log_loss(score_recalibration(spark, tables).first(), scored)


@pytest.mark.parametrize(
    "scored",
    [
        [(0.0, 1)] * 90 + [(0.0, 0), (1.0, 1)] + [(1.0, 0)] * 40,
        [(0.05, 0)] * 30 + [(0.05, 1), (0.0500001, 0)] + [(0.0500001, 1)] * 9,
        [(0.001, 0)] * 500 + [(0.4, 1), (0.41, 0), (0.9, 1)],
    ],
    ids=["confidently wrong", "crowded", "almost separable"],
)
def test_recalibration_converges_from_poor_starting_point(spark, scored):
    assert_minimises_log_loss(
        recalibration_report(create_scores_df(spark, scored)).first(), scored
    )


@pytest.mark.parametrize(
    "scored",
    [
        [],
        [(0.1, 1), (0.2, 1)],
        [(0.0, 0), (1e-9, 1), (1e-8, 0)],
        [(0.1, 1), (0.2, 1), (0.2, 0), (0.3, 0)],
    ],
    ids=["no rows", "one class", "one score once clamped", "separable but for a tie"],
)
def test_recalibration_without_a_finite_minimum(spark, scored):
    report = recalibration_report(create_scores_df(spark, scored)).first()
    assert (report.slope, report.intercept, report.oe_after, report.log_loss_after) == (
        None,
    ) * 4
    assert (report.samples, report.oe_before is None) == (len(scored), not scored)
