"""Pure-Python reference implementations of training, scoring and evaluation metrics.

They are written for clarity rather than speed, and share no logic with the library under test.
"""

import math
import statistics
import struct
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from functools import cached_property
from itertools import groupby
from typing import NamedTuple

from clickloom.queries.common_sql import (
    HOLDOUT_SAMPLES,
    LOG_SAMPLES,
    TRAIN_SAMPLES,
    build_query,
)
from clickloom.queries.models_sql import SAVED_STATES
from clickloom.settings import STANDARD_SETTINGS
from tests.comparing import run_sql

INITIAL_STATE = (0.0, 0.0, 0.0)
_FLOAT32 = struct.Struct("f")


class Sample(NamedTuple):
    line_id: int
    label: int
    features: list[tuple[int, float]]
    group: str | None = None


class ReferenceData:
    """Samples and saved model, lazily loaded from the standard tables. Samples are grouped by file, day or action type."""

    def __init__(self, tables):
        self.tables = tables

    @cached_property
    def train(self):
        return self._samples(TRAIN_SAMPLES, "train", "file_name")

    @cached_property
    def holdout(self):
        return self._samples(HOLDOUT_SAMPLES, "holdout", "file_name")

    @cached_property
    def log_by_day(self):
        return [
            sample
            for sample in self._samples(LOG_SAMPLES, "log", "if(dated, dt, NULL)")
            if sample.group
        ]

    @cached_property
    def log_by_action(self):
        return self._samples(LOG_SAMPLES, "log", "action_type")

    @cached_property
    def saved(self):
        return {
            feature_id: tuple(state) for feature_id, *state in self.rows(SAVED_STATES)
        }

    @cached_property
    def blocked(self):
        return {slot for (slot,) in self.rows("SELECT slot FROM blocked_slots")}

    def holdout_auc(self, model, has_bias=True):
        return auc(predict_with_labels(self.holdout, model, has_bias))

    def rows(self, sql):
        return run_sql(sql, self.tables)[1]

    def _samples(self, ctes, source, group_expr):
        select_sql = f"""
            SELECT line_id, label, coalesce(ids, []), coalesce(xs, []), {group_expr}
            FROM {source}_samples LEFT JOIN (
                SELECT line_id, list(feature_id ORDER BY place) AS ids, list(x ORDER BY place) AS xs
                FROM {source}_features GROUP BY line_id
            ) USING (line_id) ORDER BY line_id"""
        rows = self.rows(build_query(ctes, select_sql))
        return [
            Sample(line_id, label, list(zip(ids, xs)), group)
            for line_id, label, ids, xs, group in rows
        ]


def to_float32(number):
    return _FLOAT32.unpack(_FLOAT32.pack(number))[0]


def group_samples(samples):
    sorted_samples = sorted(samples, key=lambda sample: sample.group)
    return {
        group: list(members)
        for group, members in groupby(sorted_samples, key=lambda sample: sample.group)
    }


def without_slots(samples, slots):
    return [
        s._replace(features=[(i, x) for i, x in s.features if i // 2**32 not in slots])
        for s in samples
    ]


def features_with_bias(sample, has_bias=True):
    return [(0, 1.0), *sample.features] if has_bias else sample.features


def predict(model, features):
    margin = 0.0
    for feature_id, x in features:
        margin += to_float32(model.get(feature_id, INITIAL_STATE)[0] * x)
    return 1 / (1 + math.exp(-max(-50, min(50, margin))))


def ftrl_denominator(n, settings):
    return (settings.beta + math.sqrt(n)) / settings.alpha + settings.lambda2


def ftrl_update(state, gradient, settings):
    w, z, n = state
    new_n = n + gradient**2
    z += gradient - w * (math.sqrt(new_n) - math.sqrt(n)) / settings.alpha
    excess = abs(z) - settings.lambda1
    return (
        (
            to_float32(-math.copysign(excess, z) / ftrl_denominator(new_n, settings))
            if excess > 0
            else 0.0
        ),
        z,
        new_n,
    )


def shard_count(samples):
    return max(4, math.ceil(len(samples) / 10_000))


def run_shard_pass(samples, model, settings=STANDARD_SETTINGS, shards=None):
    """Train for one pass and return each shard's updated feature states and each sample's pre-update score."""
    shards = shards or shard_count(samples)
    shard_models = defaultdict(lambda: dict(model))
    updated_states = defaultdict(dict)
    scores = {}
    for sample in sorted(samples, key=lambda sample: sample.line_id):
        shard = sample.line_id % shards
        features = features_with_bias(sample, settings.has_bias)
        scores[sample.line_id] = p = predict(shard_models[shard], features)
        for feature_id, x in features:
            state = ftrl_update(
                shard_models[shard].get(feature_id, INITIAL_STATE),
                (p - sample.label) * x,
                settings,
            )
            shard_models[shard][feature_id] = updated_states[shard][feature_id] = state
    return updated_states, scores


def reconcile_state(state, settings):
    w, z, n = state
    if w:
        z = -w * ftrl_denominator(n, settings) - math.copysign(settings.lambda1, w)
    return w if abs(z) > settings.lambda1 else 0.0, z, n


def fit(batches, model, settings=STANDARD_SETTINGS, shards=None):
    model = dict(model)
    for batch in batches:
        for _ in range(settings.epochs):
            states_by_feature = defaultdict(list)
            for states in run_shard_pass(batch, model, settings, shards)[0].values():
                for feature_id, state in states.items():
                    states_by_feature[feature_id].append(state)
            for feature_id, states in states_by_feature.items():
                w, z, n = map(statistics.fmean, zip(*states))
                model[feature_id] = (
                    reconcile_state((to_float32(w), z, n), settings)
                    if settings.reconcile
                    else (to_float32(w), z, n)
                )
    return model


def model_to_rows(model):
    return [(feature_id, *state) for feature_id, state in model.items()]


def rows_to_model(rows):
    return {feature_id: (w, z, n) for feature_id, w, z, n, *_ in rows}


def nonzero(model):
    return sum(w != 0 for w, _, _ in model.values())


def occurrences(samples):
    return Counter(
        feature_id for sample in samples for feature_id, _ in features_with_bias(sample)
    )


def sum_squared_values(samples):
    sums_of_squares = defaultdict(float)
    for sample in samples:
        for feature_id, x in features_with_bias(sample):
            sums_of_squares[feature_id] += x * x
    return sums_of_squares


def predict_with_labels(samples, model, has_bias=True):
    return [
        (predict(model, features_with_bias(sample, has_bias)), sample.label)
        for sample in samples
    ]


def auc(predictions):
    negatives = sorted(p for p, label in predictions if label == 0)
    concordant_counts = [
        (bisect_left(negatives, p) + bisect_right(negatives, p)) / 2
        for p, label in predictions
        if label == 1
    ]
    return (
        sum(concordant_counts) / (len(concordant_counts) * len(negatives))
        if concordant_counts and negatives
        else None
    )


def oe(predictions):
    return sum(label for _, label in predictions) / sum(p for p, _ in predictions)


def log_loss(predictions):
    return statistics.fmean(
        -math.log(max(p if label else 1 - p, 1e-15)) for p, label in predictions
    )
