"""A factorisation machine over sparse document features (Rendle, "Factorization Machines", 2010).

Parameters are stored in a matrix with one column per feature: linear weights in row 0 and latent factors
in the other rows. Feature 0 is the bias, followed by the text structure statistics and the hashed features.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickloom.llm.kernels.texts import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    shingle_hashes,
    slice_by_bytes,
    count_values_per_text,
    word_hashes,
)

# Uppercase letters, digits, symbols, sentence punctuation, newlines and a catch-all class.
_CHARACTER_CLASSES = 6
DENSE_FEATURES = 12
# Scale down hashed features so the model favours structural features on small training sets.
_HASHED_SCALE = 0.25

SparseFeatures = tuple[np.ndarray, np.ndarray]


def featurise(texts: pa.Array, metadata: pa.Array, width: int) -> list[SparseFeatures]:
    """Return each document's feature indices and values. ``metadata`` holds a list of hashes per document."""
    num_buckets = width - DENSE_FEATURES
    words, lengths = word_hashes(texts)
    bucket_ids, counts, num_distinct = count_values_per_text(
        (words % num_buckets).astype(np.int32), lengths
    )
    segment_ids = lengths_to_segment_ids(num_distinct)
    term_freqs = counts / lengths[segment_ids]
    dense = _dense_features(
        texts,
        words,
        lengths,
        num_distinct,
        np.bincount(segment_ids, term_freqs**2, len(texts)),
    )

    offsets = lengths_to_offsets(num_distinct)
    word_values = _HASHED_SCALE * np.sqrt(term_freqs)
    rows = []
    for dense_values, start, end, field_hashes in zip(
        dense, offsets, offsets[1:], metadata.to_pylist()
    ):
        sparse_indices = (
            np.concatenate(
                (bucket_ids[start:end], np.array(field_hashes, np.int64) % num_buckets)
            )
            + DENSE_FEATURES
        )
        values = np.concatenate(
            (dense_values, word_values[start:end], [_HASHED_SCALE] * len(field_hashes)),
            dtype=np.float32,
        )
        rows.append(
            (np.concatenate((np.arange(DENSE_FEATURES), sparse_indices)), values)
        )
    return rows


def margin_and_sums(
    columns: np.ndarray, values: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return a document's log-odds and per-row weighted sums, given the parameter columns of its features.

    For each factor, the pairwise interaction term is (square of the sum - sum of squares) / 2.
    """
    sums = columns @ values
    return (
        sums[0] + (sums[1:] @ sums[1:] - (columns[1:] ** 2 @ values**2).sum()) / 2,
        sums,
    )


def scores(texts: pa.Array, metadata: pa.Array, params: np.ndarray) -> np.ndarray:
    rows = (
        row
        for chunk in slice_by_bytes(texts)
        for row in featurise(texts[chunk], metadata[chunk], params.shape[1])
    )
    margins = [
        margin_and_sums(params.take(indices, axis=1), values)[0]
        for indices, values in rows
    ]
    return _sigmoid(np.array(margins, float))


def train(
    examples: pa.Table,
    initial_params: np.ndarray,
    num_steps: int,
    learning_rate: float,
    l2_penalty: float,
    seed: int,
) -> np.ndarray:
    """Fit parameters with ``num_steps`` single-example AdaGrad steps on logistic loss, cycling over shuffled examples."""
    examples = examples.sort_by("doc_id")
    texts = examples["text"].combine_chunks()
    metadata = examples["metadata"].combine_chunks()
    rows = [
        row
        for chunk in slice_by_bytes(texts)
        for row in featurise(texts[chunk], metadata[chunk], initial_params.shape[1])
    ]
    labels = examples["label"].to_numpy()
    params = initial_params.copy()
    grad_sq_sums = np.full_like(initial_params, 0.01)
    for i in np.resize(np.random.default_rng(seed).permutation(len(rows)), num_steps):
        indices, values = rows[i]
        columns = params.take(indices, axis=1)
        margin, sums = margin_and_sums(columns, values)
        margin_gradient = values * (sums[:, None] - columns * values)
        margin_gradient[0] = values
        gradient = (
            np.float32(_sigmoid(margin) - labels[i]) * margin_gradient
            + l2_penalty * columns
        )
        grad_sq_sums[:, indices] = updated_sq_sums = (
            grad_sq_sums.take(indices, axis=1) + gradient**2
        )
        params[:, indices] = columns - learning_rate * gradient / np.sqrt(
            updated_sq_sums
        )
    return params


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -35, 35)))


def _character_class(char: str) -> int:
    category = unicodedata.category(char)
    is_punct = char in ".,;:?'\"()-"
    matches = (
        category == "Lu",
        category[0] == "N",
        category[0] in "PS" and not is_punct,
        is_punct,
        char == "\n",
        True,
    )
    return matches.index(True)


def _dense_features(
    texts: pa.Array,
    words: np.ndarray,
    lengths: np.ndarray,
    num_distinct: np.ndarray,
    concentration: np.ndarray,
) -> np.ndarray:
    """Compute the bias feature and structure statistics for each text, scaled to roughly [0, 1]."""
    strings = texts.to_pylist()
    char_counts = pc.utf8_length(texts).to_numpy()
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    class_lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    class_lookup[unique_code_points] = [
        _character_class(chr(code_point)) for code_point in unique_code_points.tolist()
    ]
    flat_indices = (
        lengths_to_segment_ids(char_counts) * _CHARACTER_CLASSES
        + class_lookup[code_points]
    )
    class_counts = np.bincount(
        flat_indices, minlength=len(texts) * _CHARACTER_CLASSES
    ).reshape(len(texts), -1)

    trigrams, num_trigrams = shingle_hashes(words, lengths, 3)
    lines_per_text = [text.split("\n") for text in strings]
    safe_lengths = np.maximum(lengths, 1)
    return np.column_stack(
        (
            np.ones(len(texts)),
            np.sqrt(class_counts[:, :-1] / np.maximum(char_counts, 1)[:, None]),
            np.log1p(lengths) / 10,
            np.log1p(char_counts / safe_lengths) / 4,
            1 - num_distinct / safe_lengths,
            np.sqrt(concentration),
            1 - count_values_per_text(trigrams, num_trigrams)[2] / num_trigrams,
            [1 - len(set(lines)) / len(lines) for lines in lines_per_text],
        )
    )
