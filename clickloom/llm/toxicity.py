"""Toxicity scoring with a weighted lexicon.

Homoglyphs and digit substitutions are normalized, then all terms are matched in one Aho-Corasick pass.
Matches inside an exception phrase are ignored. The total weight per hundred words, plus the bias, gives
the log-odds of the score. A lexicon can be written by hand or learnt from labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    count,
    exp,
    explode,
    lit,
    log,
    when,
)

from clickloom.llm.corpus import sample_labelled_examples, sanitize_text
from clickloom.llm.kernels.lexicon import AhoCorasickMatcher, count_words
from clickloom.plans.lineage import ScratchSpace

# Added to every word count so that a single match does not dominate the score of a very short text.
_SMOOTHING_WORDS = 30
_MIN_RATE_RATIO = 6
_MIN_LOG_LIKELIHOOD_RATIO = 6.0
_STEM_LENGTHS = range(3, 9)
_PRIOR_STRENGTH = 0.05
_FIT_ITERATIONS = 400


@dataclass(frozen=True)
class Lexicon:
    """Weights of words, phrases and stems (``idiot*``), in log-odds per match in a hundred words."""

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()
    bias: float = -4.0


# Common English insults, context-dependent insults, and harmless phrases that contain them.
_INSULTS = "asshole* bastard* bitch* cretin* dumbass* fuck* idiot* imbecile* moron* scumbag* shithead*".split()
_HARSH_WORDS = "clown creep disgusting dumb filthy freak jerk loser pathetic scum stupid trash ugly worthless".split()
DEFAULT_LEXICON = Lexicon(
    dict.fromkeys([*_INSULTS, "go to hell", "kill yourself"], 6.0)
    | dict.fromkeys([*_HARSH_WORDS, "shut up"], 3.0),
    (
        "clown fish",
        "dumb terminal",
        "feature creep",
        "idiot proof",
        "knee jerk",
        "pond scum",
        "trash can",
    ),
)


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, and the ``matches`` and ``words`` counts for each row.

    Text with no matches, including null or empty text, is scored from the bias alone. Rows are
    scored independently, so duplicate rows and null ids are preserved. Other columns are ignored.
    """
    matched = docs.select("doc_id", _match_lexicon(lexicon).alias("found"))
    return matched.select(
        "doc_id",
        _toxicity_score(col("found"), lexicon).alias("score"),
        "found.matches",
        "found.words",
    )


def drop_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float) -> DataFrame:
    """Return the rows that score below the threshold, unchanged."""
    return docs.filter(_toxicity_score(_match_lexicon(lexicon), lexicon) < threshold)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    base_lexicon: Lexicon = DEFAULT_LEXICON,
    max_examples: int = 20_000,
    max_terms: int = 3000,
) -> Lexicon:
    """Extend ``base_lexicon`` with words and stems that indicate toxicity, and fit all weights.

    Uses at most ``max_examples`` labelled documents, deduplicated by text, and adds at most
    ``max_terms`` terms. Returns ``base_lexicon`` unchanged unless both classes are present.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        by_text = sample_labelled_examples(docs, labels, label, max_examples).groupBy(
            "text"
        )
        examples = scratch.store(
            by_text.agg(F.min("doc_id").alias("doc_id"), F.max("label").alias("label"))
        )
        targets = examples.select("doc_id", "label").toArrow().sort_by("doc_id")
        if len(targets["label"].unique()) < 2:
            return base_lexicon
        word_counts = examples.select("label", "text").mapInArrow(
            count_words, "word string, toxic bigint, clean bigint"
        )
        terms = list(
            dict.fromkeys(
                [
                    *base_lexicon.weights,
                    *_select_toxic_terms(scratch.store(word_counts), max_terms),
                ]
            )
        )
        rates = _term_rates(examples, terms, base_lexicon.exceptions).toArrow()

    rates = rates.sort_by([("doc_id", "ascending"), ("term", "ascending")])
    row_indices = np.searchsorted(
        targets["doc_id"].to_numpy(), rates["doc_id"].to_numpy()
    )
    prior = np.array(
        [*(base_lexicon.weights.get(term, 0.0) for term in terms), base_lexicon.bias]
    )
    *weights, bias = _fit_logistic_regression(
        row_indices,
        rates["term"].to_numpy(),
        rates["rate"].to_numpy(),
        targets["label"].to_numpy(),
        prior,
    )
    return replace(
        base_lexicon,
        weights={term: weight for term, weight in zip(terms, weights) if weight > 0},
        bias=bias,
    )


def _match_lexicon(lexicon: Lexicon) -> Column:
    terms = list(lexicon.weights)
    weights = list(lexicon.weights.values())
    exceptions = lexicon.exceptions
    result_type = pa.struct(
        {"weight": pa.float64(), "matches": pa.int64(), "words": pa.int64()}
    )

    @arrow_udf("weight double, matches bigint, words bigint")
    def compute_match_stats(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = AhoCorasickMatcher(terms, exceptions)
        for texts in batches:
            matched = (matcher.match(text.as_py()) for text in texts)
            yield pa.array(
                [
                    (sum(weights[hit] for hit in hits), len(hits), word_count)
                    for hits, word_count in matched
                ],
                result_type,
            )

    return compute_match_stats(sanitize_text())


def _per_hundred_words(amount: Column, word_count: Column) -> Column:
    return 100 * amount / (word_count + _SMOOTHING_WORDS)


def _toxicity_score(match_stats: Column, lexicon: Lexicon) -> Column:
    return 1 / (
        1
        + exp(
            -lexicon.bias
            - _per_hundred_words(match_stats["weight"], match_stats["words"])
        )
    )


def _select_toxic_terms(word_counts: DataFrame, limit: int) -> list[str]:
    """Return the words and stems overrepresented in toxic documents, ranked by log-likelihood ratio."""
    total_toxic, total_clean = (
        max(total or 0, 1)
        for total in word_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    )
    word = col("word")
    toxic = col("toxic")
    clean = col("clean")
    stems = (
        when(F.length(word) >= length, concat(word.substr(1, length), lit("*")))
        for length in _STEM_LENGTHS
    )
    toxic_share = total_toxic / (total_toxic + total_clean)
    log_likelihood_ratio = sum(
        when(
            observed > 0, observed * log(observed / ((toxic + clean) * expected_share))
        ).otherwise(0.0)
        for observed, expected_share in ((toxic, toxic_share), (clean, 1 - toxic_share))
    )
    candidates = (
        word_counts.select(explode(array(word, *stems)).alias("term"), toxic, clean)
        .filter(col("term").isNotNull())
        .groupBy("term")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .filter(
            (toxic / total_toxic >= _MIN_RATE_RATIO * clean / total_clean)
            & (log_likelihood_ratio >= _MIN_LOG_LIKELIHOOD_RATIO)
        )
    )
    return [
        row["term"]
        for row in candidates.orderBy(log_likelihood_ratio.desc(), "term")
        .limit(limit)
        .collect()
    ]


def _term_rates(
    examples: DataFrame, terms: list[str], exceptions: tuple[str, ...]
) -> DataFrame:
    """Return matches per hundred words as ``rate``, for each example and matched ``term`` index."""
    result_type = pa.struct({"hits": pa.list_(pa.int32()), "words": pa.int64()})

    @arrow_udf("hits array<int>, words bigint")
    def match_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = AhoCorasickMatcher(terms, exceptions)
        return (
            pa.array([matcher.match(text.as_py()) for text in texts], result_type)
            for texts in batches
        )

    matched = examples.select("doc_id", match_terms("text").alias("found"))
    hits = matched.select("doc_id", "found.words", explode("found.hits").alias("term"))
    return hits.groupBy("doc_id", "term").agg(
        _per_hundred_words(count("*"), F.max("words")).alias("rate")
    )


def _fit_logistic_regression(
    row_indices: np.ndarray,
    term_indices: np.ndarray,
    rates: np.ndarray,
    labels: np.ndarray,
    prior: np.ndarray,
) -> list[float]:
    """Fit with projected AdaGrad, L2-regularized toward the prior. Return the non-negative weights, then the bias."""
    params = prior.copy()
    grad_sq_sum = np.ones(len(prior))
    for _ in range(_FIT_ITERATIONS):
        margins = params[-1] + np.bincount(
            row_indices, params[term_indices] * rates, len(labels)
        )
        errors = (1 + np.tanh(margins / 2)) / 2 - labels
        gradient = np.append(
            np.bincount(term_indices, errors[row_indices] * rates, len(prior) - 1),
            errors.sum(),
        )
        gradient += _PRIOR_STRENGTH * (params - prior)
        grad_sq_sum += gradient**2
        params -= 2 * gradient / np.sqrt(grad_sq_sum)
        params[:-1] = np.maximum(params[:-1], 0)
    return params.tolist()
