"""Scoring tests, run with both broadcast weights and the join fallback for large models."""

from unittest import mock

import pytest

from clickloom.operators.evaluation import ablate_slots, compare_models
from clickloom.operators.models import union_variants, serving_weights
from clickloom.operators.scoring import (
    BROADCAST_LIMIT_SETTING,
    Scorer,
    explain_scores,
    score,
    score_variants,
)
from tests import plain
from tests.building import (
    SLOT_SIZE,
    make_model_df,
    make_random_samples,
    make_samples_df,
)
from tests.comparing import assert_same_rows, get_executed_plan

MODEL = {0: (0.5, -2.5, 1.0), 1: (2.0, -7.0, 1.0), 2: (0.0, 0.25, 1e-5)}
SAMPLES = make_random_samples(300)
TRAINED_MODEL = plain.fit([make_random_samples(2000, seed=1)], {})


@pytest.fixture(autouse=True, params=["broadcast", "join"])
def way(request, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 13)
    if request.param == "join":
        set_conf(BROADCAST_LIMIT_SETTING, 1)
        request.getfixturevalue("many_partitions")
    return request.param


def compute_scores(spark, feature_lists, model, has_bias):
    samples_df = make_samples_df(
        spark,
        [plain.Sample(i, 0, features) for i, features in enumerate(feature_lists)],
    )
    return [
        (row.margin, row.p)
        for row in sorted(
            score(samples_df, make_model_df(spark, model), has_bias).collect()
        )
    ]


def test_scores_match_known_values(spark):
    with_bias = compute_scores(
        spark, [[(1, 0.5)], [(2, 1.0), (99, 1.0)], [(0, -1.0)]], MODEL, True
    )
    assert with_bias == [
        (1.5, 0.8175744761936437),
        (0.5, 0.6224593312018546),
        (0.0, 0.5),
    ]
    without_bias = compute_scores(
        spark, [[], [(1, 100.0)], [(1, -100.0)], [(1, 3e38)]], MODEL, False
    )
    assert without_bias == [
        (0.0, 0.5),
        (50.0, 1.0),
        (-50.0, 1.928749847963918e-22),
        (50.0, 1.0),
    ]
    assert compute_scores(spark, [[(1, 1.0)]], {}, True) == [(0.0, 0.5)]


def test_terms_are_added_in_feature_order(spark):
    large_pos = (1, 2.0**80)
    large_neg = (1, -(2.0**80))
    small = (1, 1.0)
    margins = [
        margin
        for margin, _ in compute_scores(
            spark,
            [[large_pos, large_neg, small], [large_pos, *[small] * 20, large_neg]],
            MODEL,
            True,
        )
    ]
    assert margins == [2.0, 0.0]


def test_only_a_small_model_is_broadcast(spark, way):
    plan = get_executed_plan(
        score(make_samples_df(spark, SAMPLES), make_model_df(spark, MODEL))
    )
    assert ("Exchange" in plan) == (way == "join")


def test_variants_are_scored_with_their_own_weights_and_bias(spark):
    models = [TRAINED_MODEL, {}, MODEL]
    has_bias = [True, True, False]
    variants_df = union_variants(
        serving_weights(make_model_df(spark, model)) for model in models
    )
    scored = score_variants(
        make_samples_df(spark, SAMPLES * 2), variants_df, has_bias
    ).collect()
    expected = [
        (
            s.line_id,
            *(
                plain.predict(m, plain.features_with_bias(s, b))
                for m, b in zip(models, has_bias)
            ),
        )
        for s in SAMPLES
    ]
    assert_same_rows(
        [(row.line_id, *row.scores) for row in scored], expected * 2, 1e-14
    )


def test_explanations_sum_contributions_of_duplicate_feature_ids(spark):
    model = dict.fromkeys(range(7), (1.0, 0.0, 0.0))
    features = [
        (0, 9.0),
        (1, 5.0),
        (2, 1.0),
        (1, -5.0),
        (4, -2.0),
        (2, 1.0),
        (3, 0.5),
        (5, -3.0),
        (99, 7.0),
    ]
    samples_df = make_samples_df(
        spark, [plain.Sample(1, 0, features), plain.Sample(2, 0, [(6, 0.0)])]
    )
    explanations_df = explain_scores(
        samples_df, make_model_df(spark, model), features=3
    )
    assert sorted(explanations_df.collect()) == [
        (1, 1, 5, -3.0),
        (1, 2, 2, 2.0),
        (1, 3, 4, -2.0),
    ]


def test_ablation_equals_rescoring_without_each_slot(spark):
    baseline_scores = plain.predict_with_labels(SAMPLES, TRAINED_MODEL)
    expected = []
    for slot in {
        feature_id // SLOT_SIZE
        for sample in SAMPLES
        for feature_id, _ in sample.features
    }:
        ablated_samples = plain.without_slots(SAMPLES, [slot])
        num_affected = sum(map(tuple.__ne__, ablated_samples, SAMPLES))
        ablated_scores = plain.predict_with_labels(ablated_samples, TRAINED_MODEL)
        losses = plain.log_loss(baseline_scores), plain.log_loss(ablated_scores)
        expected.append(
            (
                slot,
                num_affected,
                plain.auc(baseline_scores),
                plain.auc(ablated_scores),
                *losses,
            )
        )
    assert_same_rows(
        ablate_slots(
            make_samples_df(spark, SAMPLES), make_model_df(spark, TRAINED_MODEL)
        ),
        expected,
    )


def test_compare_models_prefers_earlier_model_on_tie(spark):
    trained_df = make_model_df(spark, TRAINED_MODEL)
    empty_df = make_model_df(spark, {})
    rows = compare_models(
        make_samples_df(spark, SAMPLES),
        empty=empty_df,
        first=trained_df,
        second=trained_df,
    ).collect()
    assert {row.model: row.best for row in rows} == {
        "empty": False,
        "first": True,
        "second": False,
    }
    assert [
        (row.model_features, row.nonzero, row.auc)
        for row in rows
        if row.model == "empty"
    ] == [(0, 0, 0.5)]


def test_weights_are_collected_only_within_broadcast_limit(spark, way):
    model_df = make_model_df(spark, TRAINED_MODEL).repartition(4)
    samples_df = make_samples_df(spark, SAMPLES)
    with mock.patch.object(
        type(model_df), "toArrow", autospec=True, side_effect=type(model_df).toArrow
    ) as to_arrow_spy:
        scorer = Scorer.of(model_df)
        first_df, second_df = (scorer.score(samples_df) for _ in range(2))
    assert to_arrow_spy.call_count == (
        way == "broadcast"
    ) and "SinglePartition" not in get_executed_plan(first_df)
    assert sorted(first_df.collect()) == sorted(second_df.collect())
    scorer.release()
