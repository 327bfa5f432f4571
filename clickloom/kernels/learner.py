"""FTRL-Proximal training for the shards of one task.

Within a shard each update depends on the previous one, so samples cannot be vectorised. Shards and
hyperparameter variants are independent, so training is vectorised across them instead: step ``t``
trains on the ``t``-th sample of every shard, for every variant, in one set of array operations.
A *cell* is the state of one (feature, shard, variant) combination.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from math import sqrt
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa

MARGIN_LIMIT = 50.0

# Preparing a chunk takes several times the memory of the cells that it updates.
_UPDATES_PER_CHUNK = 2**17
_CELLS_PER_BATCH = 100_000


class VariantConfig(NamedTuple):
    """Hyperparameters for one variant. The variant ignores features in ``hidden_slot``."""

    alpha: float
    beta: float
    lambda1: float
    lambda2: float
    has_bias: bool
    hidden_slot: int | None


class _FeatureOccurrences(NamedTuple):
    """Parallel arrays with one entry per active feature occurrence and variant, bias first: the score
    index, the cell index, the feature value and the number of prior occurrences of its id in the sample.
    """

    feeds: np.ndarray
    cells: np.ndarray
    values: np.ndarray
    repeats: np.ndarray


class _KeyIndexer:
    """Assigns zero-based indices to distinct keys. Known keys are found by binary search to avoid rehashing."""

    def __init__(self) -> None:
        self.keys = np.empty(0, np.int64)
        self._ascending = np.empty(0, np.int64)

    def __len__(self) -> int:
        return len(self.keys)

    def number(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key in ``self.keys``, appending unseen keys."""
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        ranks = np.searchsorted(self.keys, unique_keys, sorter=self._ascending)
        known_count = len(self)
        indices = np.empty(len(unique_keys), np.int64)
        is_new = ranks == known_count
        in_bounds = ~is_new
        indices[in_bounds] = self._ascending[ranks[in_bounds]]
        is_new[in_bounds] = self.keys[indices[in_bounds]] != unique_keys[in_bounds]

        indices[is_new] = known_count + np.arange(is_new.sum())
        _grow_in_place(self.keys, known_count + is_new.sum())
        self.keys[known_count:] = unique_keys[is_new]
        self._ascending = np.insert(self._ascending, ranks[is_new], indices[is_new])
        return indices[inverse]


class Learner:
    """Streaming FTRL learner that holds the cells updated by a task's shards. Samples are not retained."""

    def __init__(self, recipes: Sequence[VariantConfig], shard_count: int) -> None:
        self._recipes = recipes
        self._width = len(recipes)
        self._shard_count = shard_count
        params = np.array([(r.alpha, r.beta, r.lambda1, r.lambda2) for r in recipes]).T
        # A tiny L2 penalty does not affect results, but avoids a 0 / 0 check in every update.
        params[3] = np.maximum(params[3], np.finfo(float).tiny)
        self._rates = params
        self._shared_rates = (
            [np.array(param) for param in params[:, 0]]
            if (params == params[:, :1]).all()
            else None
        )

        # _ids encodes each feature id as a dense integer code. Features with an initial state come first,
        # and _starts holds their initial w, z and n for each variant.
        self._ids = _KeyIndexer()
        self._starts = np.empty((0, 3, self._width))
        # Each (code, shard) pair is packed into one key and maps to a contiguous block of cells, one per variant.
        self._pairs = _KeyIndexer()
        self._w = np.empty(0, np.float32)
        self._z = np.empty(0)
        self._n = np.empty(0)
        self._updates = np.empty(0, np.int64)

    def run(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Consume initial states (rows with a null shard) followed by samples in training order.

        Yields each chunk of samples with every variant's score from just before training on each sample.
        """
        for chunk in _rechunk_batches(batches, self._chunk_size):
            state_count = chunk["shard"].null_count
            if state_count:
                self._load(chunk.slice(0, state_count))
            if state_count < len(chunk):
                with np.errstate(over="ignore"):
                    scored_chunk = self._learn(chunk.slice(state_count))
                yield scored_chunk

    def states(self) -> Iterator[pa.RecordBatch]:
        """Yield the state and update count of every updated cell."""
        state_arrays = {
            "w": self._w,
            "z": self._z,
            "n": self._n,
            "updates": self._updates,
        }
        for chunk in _fixed_size_slices(len(self._updates), _CELLS_PER_BATCH):
            updated_cells = chunk.start + np.flatnonzero(self._updates[chunk])
            pair, variant = np.divmod(updated_cells, self._width)
            code, shard = np.divmod(self._pairs.keys[pair], self._shard_count)
            keys = {
                "variant": variant.astype(np.int32),
                "shard": shard.astype(np.int32),
            }
            states = {
                name: column[updated_cells] for name, column in state_arrays.items()
            }
            yield pa.record_batch(keys | {"feature_id": self._ids.keys[code]} | states)

    def weights(self) -> Iterator[pa.RecordBatch]:
        """Yield batches with one row per shard and feature.

        ``touched`` flags the variants that updated the feature. ``weights`` has one weight per variant,
        or is empty if all are zero.
        """
        for chunk in _fixed_size_slices(
            len(self._pairs), _CELLS_PER_BATCH // self._width + 1
        ):
            touched = self._updates.reshape(-1, self._width)[chunk] > 0
            w = self._w.reshape(-1, self._width)[chunk]
            has_nonzero = w.any(axis=1)
            offsets = (
                np.cumsum(np.insert(has_nonzero, 0, False), dtype=np.int32)
                * self._width
            )
            columns = {
                "feature_id": self._ids.keys[
                    self._pairs.keys[chunk] // self._shard_count
                ],
                "touched": pa.ListArray.from_arrays(
                    np.arange(len(w) + 1) * self._width, touched.ravel()
                ),
                "weights": pa.ListArray.from_arrays(offsets, w[has_nonzero].ravel()),
            }
            yield pa.record_batch(columns)

    def _chunk_size(self) -> int:
        """Scale the chunk size with the key count to keep work linear, since each chunk copies the sorted key index."""
        return max(
            _UPDATES_PER_CHUNK // self._width,
            len(self._ids) // 32,
            len(self._pairs) // 32,
        )

    def _load(self, states: pa.RecordBatch) -> None:
        codes = self._ids.number(states["feature_id"].to_numpy())
        variants = states["variant"].to_numpy()
        _grow_in_place(self._starts, len(self._ids))
        for i, name in enumerate("wzn"):
            self._starts[codes, i, variants] = states[name].to_numpy()

    def _first_cells(self, shards: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return each occurrence's cell index for variant 0. New cells get their feature's initial state, or zero."""
        known_count = len(self._pairs)
        pair_indices = self._pairs.number(
            self._ids.number(ids) * self._shard_count + shards
        )
        for state in (self._w, self._z, self._n, self._updates):
            _grow_in_place(state, len(self._pairs) * self._width)
        codes = self._pairs.keys[known_count:] // self._shard_count
        warm_started = np.flatnonzero(codes < len(self._starts))
        for i, state in enumerate((self._w, self._z, self._n)):
            state.reshape(-1, self._width)[known_count + warm_started] = self._starts[
                codes[warm_started], i
            ]
        return pair_indices * self._width

    def _occurrences(self, samples: pa.RecordBatch) -> _FeatureOccurrences:
        lengths = samples["ids"].value_lengths().to_numpy()
        offsets = np.cumsum(lengths) - lengths
        ids = np.insert(samples["ids"].flatten().to_numpy(), offsets, 0)
        values = np.insert(samples["vals"].flatten().to_numpy(), offsets, 1)
        row_idx = np.repeat(np.arange(len(samples)), lengths + 1)

        is_active = np.ones((len(ids), self._width), bool)
        for variant, config in enumerate(self._recipes):
            if config.hidden_slot is not None:
                is_active[:, variant] = ids >> 32 != config.hidden_slot
        is_active[offsets + np.arange(len(samples))] = [
            config.has_bias for config in self._recipes
        ]

        cells = self._first_cells(samples["shard"].to_numpy()[row_idx], ids)
        repeats = _count_prior_occurrences(row_idx * len(self._w) + cells)
        idx, variant = np.nonzero(is_active)
        return _FeatureOccurrences(
            row_idx[idx] * self._width + variant,
            cells[idx] + variant,
            values[idx],
            repeats[idx],
        )

    def _learn(self, samples: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
        steps = _count_prior_occurrences(samples["shard"].to_numpy())
        samples = samples.take(np.argsort(steps, kind="stable"))
        occurrences = self._occurrences(samples)
        np.add.at(self._updates, occurrences.cells, 1)

        labels = np.repeat(samples["label"].to_numpy().astype(float), self._width)
        step_sizes = np.bincount(steps) * self._width
        if step_sizes.max() == 1:
            scores = self._learn_alone(occurrences, labels)
        else:
            scores = self._learn_in_lockstep(occurrences, labels, step_sizes)
        return samples, scores.reshape(-1, self._width)

    def _learn_in_lockstep(
        self,
        occurrences: _FeatureOccurrences,
        labels: np.ndarray,
        step_sizes: np.ndarray,
    ) -> np.ndarray:
        score_indices, cells, values, repeats = occurrences
        score_offsets = np.concatenate([[0], np.cumsum(step_sizes)])
        offsets = np.searchsorted(score_indices, score_offsets)
        score_indices = score_indices - np.repeat(score_offsets[:-1], np.diff(offsets))
        steps_with_repeats = set(
            (np.searchsorted(offsets, np.flatnonzero(repeats), "right") - 1).tolist()
        )

        scores = np.empty(len(labels))
        for step, (step_slice, score_slice) in enumerate(
            zip(_slices_from_offsets(offsets), _slices_from_offsets(score_offsets))
        ):
            cell = cells[step_slice]
            value = values[step_slice]
            score_idx = score_indices[step_slice]
            # bincount sums left to right, matching the feature order used in scoring.
            margin = np.bincount(
                score_idx, self._w[cell] * value, score_slice.stop - score_slice.start
            )
            margin = np.minimum(np.maximum(margin, -MARGIN_LIMIT), MARGIN_LIMIT)
            scores[score_slice] = p = 1.0 / (1.0 + np.exp(-margin))
            gradient = (p - labels[score_slice])[score_idx] * value
            if step in steps_with_repeats:
                for repeat in range(repeats[step_slice].max() + 1):
                    mask = repeats[step_slice] == repeat
                    self._update(cell[mask], gradient[mask])
            else:
                self._update(cell, gradient)
        return scores

    def _learn_alone(
        self, occurrences: _FeatureOccurrences, labels: np.ndarray
    ) -> np.ndarray:
        """Run the equivalent scalar loop for a single shard and variant, where steps are too small to benefit from NumPy."""
        alpha, beta, lambda1, lambda2 = self._rates[:, 0].tolist()
        w = memoryview(self._w)
        z = memoryview(self._z)
        n = memoryview(self._n)
        features = list(zip(occurrences.cells.tolist(), occurrences.values.tolist()))
        offsets = np.searchsorted(occurrences.feeds, np.arange(len(labels) + 1))

        scores = []
        for step_slice, label in zip(_slices_from_offsets(offsets), labels.tolist()):
            margin = reduce(
                add,
                array("f", [w[cell] * value for cell, value in features[step_slice]]),
                0.0,
            )
            p = 1.0 / (
                1.0 + float(np.exp(-min(max(margin, -MARGIN_LIMIT), MARGIN_LIMIT)))
            )
            scores.append(p)
            for cell, value in features[step_slice]:
                gradient, n_old = (p - label) * value, n[cell]
                n[cell] = n_new = n_old + gradient * gradient
                sqrt_n = sqrt(n_new)
                z[cell] = z_new = (
                    z[cell] + gradient - (sqrt_n - sqrt(n_old)) / alpha * w[cell]
                )
                thresholded = (
                    lambda1 - z_new
                    if z_new > lambda1
                    else -lambda1 - z_new if z_new < -lambda1 else 0.0
                )
                w[cell] = thresholded / ((beta + sqrt_n) / alpha + lambda2)
        return np.array(scores)

    def _update(self, cell: np.ndarray, gradient: np.ndarray) -> None:
        """Apply one FTRL-Proximal update. The cell indices must be unique."""
        alpha, beta, lambda1, lambda2 = (
            self._shared_rates or self._rates[:, cell % self._width]
        )
        n_old = self._n[cell]
        self._n[cell] = n_new = n_old + gradient * gradient
        sqrt_n = np.sqrt(n_new)
        self._z[cell] = z = (
            self._z[cell] + gradient - (sqrt_n - np.sqrt(n_old)) / alpha * self._w[cell]
        )
        self._w[cell] = (np.minimum(np.maximum(z, -lambda1), lambda1) - z) / (
            (beta + sqrt_n) / alpha + lambda2
        )


def learn_states(
    batches: Iterable[pa.RecordBatch],
    recipes: Sequence[VariantConfig],
    shard_count: int,
    stamp: int,
) -> Iterator[pa.RecordBatch]:
    """Train on a task's input and yield the final states, with ``last_batch`` set to ``stamp``."""
    learner = Learner(recipes, shard_count)
    for _ in learner.run(batches):
        pass
    for states in learner.states():
        yield states.append_column("last_batch", pa.repeat(stamp, len(states)))


def learn_weights(
    batches: Iterable[pa.RecordBatch],
    recipes: Sequence[VariantConfig],
    shard_count: int,
) -> Iterator[pa.RecordBatch]:
    """Train on a task's input and yield only the final weights, as arrays indexed by variant."""
    learner = Learner(recipes, shard_count)
    for _ in learner.run(batches):
        pass
    yield from learner.weights()


def score_then_learn(
    batches: Iterable[pa.RecordBatch],
    recipe: VariantConfig,
    shard_count: int,
    columns: list[str],
) -> Iterator[pa.RecordBatch]:
    """Train on a task's input and yield each sample's ``columns`` with its pre-update score."""
    for samples, scores in Learner([recipe], shard_count).run(batches):
        yield samples.select(columns).append_column("p", pa.array(scores[:, 0]))


def _rechunk_batches(
    batches: Iterable[pa.RecordBatch], size: Callable[[], int]
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into chunks of about ``size()`` features to bound memory usage."""
    buffer, remaining = [], size()
    for batch in batches:
        while len(batch):
            cumulative_sizes = np.cumsum(batch["ids"].value_lengths().to_numpy() + 1)
            row_count = min(
                len(batch), int(np.searchsorted(cumulative_sizes, remaining)) + 1
            )
            buffer.append(batch.slice(0, row_count))
            batch = batch.slice(row_count)
            remaining = remaining - cumulative_sizes[row_count - 1]
            if remaining <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining = [], size()
    if buffer:
        yield pa.concat_batches(buffer)


def _grow_in_place(arr: np.ndarray, length: int) -> None:
    """Zero-pad the array to ``length`` rows in place, avoiding a copy. No view of the array may be in use."""
    arr.resize((length, *arr.shape[1:]), refcheck=False)


def _count_prior_occurrences(keys: np.ndarray) -> np.ndarray:
    """Return, for each key, the number of times it occurs earlier in the array."""
    order = np.argsort(keys, kind="stable")
    positions = np.arange(len(keys))
    run_starts = np.where(np.diff(keys[order], prepend=-1) != 0, positions, 0)
    counts = np.empty(len(keys), np.int64)
    counts[order] = positions - np.maximum.accumulate(run_starts)
    return counts


def _slices_from_offsets(offsets: np.ndarray) -> Iterator[slice]:
    return map(slice, offsets[:-1].tolist(), offsets[1:].tolist())


def _fixed_size_slices(total: int, length: int) -> Iterator[slice]:
    return _slices_from_offsets(np.append(np.arange(0, total, length), total))
