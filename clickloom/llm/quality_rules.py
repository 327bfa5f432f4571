"""Heuristic quality rules, run as a cascade that stops at a document's first failure.

A sample tells what each rule costs and what it rejects. The rules that reject the most per second
then run first, so the costly ones see few of the bad documents. The order changes the work and the
reported reason, never the verdict. Everything is a built-in expression over one row.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from clickloom.functions.binding import let
from clickloom.llm.corpus import sanitize_text
from clickloom.plans.lineage import reliable_checkpoint
from clickloom.plans.shaping import evaluate_once

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
_NGRAM_SIZE = 3
_MIN_DURATION_SECONDS = 0.001


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """The items whose key, which must lead their order, occurs more than once."""

    def beside_twin(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, at: (key(item) == key(get(ordered, at - 1)))
            | (key(item) == key(get(ordered, at + 1))),
        )

    return let(sort_array(items), beside_twin)


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs more than once.

    Sorting one number per window, its hash above its start, leaves few suspects. Only those are
    compared as text, so the count is exact.
    """

    def window(start: Column) -> list[Column]:
        return [words[start + step] for step in range(_NGRAM_SIZE)]

    def spelt(start: Column) -> Column:
        return struct(
            concat_ws(" ", *window(start)).alias("text"), start.alias("start")
        )

    def covered(starts: Column) -> Column:
        gains = transform(
            starts,
            lambda start, at: least(start - get(starts, at - 1), lit(_NGRAM_SIZE)),
        )
        return aggregate(gains, lit(0), lambda total, gain: total + gain)

    heads = F.slice(words, 1, greatest(size(words) - _NGRAM_SIZE + 1, lit(0)))
    hashed = transform(
        heads, lambda _, start: shiftleft(xxhash64(*window(start)), 32) + start
    )
    suspects = _items_with_duplicate_keys(hashed, lambda number: shiftright(number, 32))
    spellings = transform(
        suspects, lambda number: spelt(number.bitwiseAND(2**31 - 1).cast("int"))
    )
    return let(
        sort_array(
            _items_with_duplicate_keys(spellings, lambda spelling: spelling["text"])[
                "start"
            ]
        ),
        covered,
    )


# Each count as a function of a text and its words.
COUNT_EXPRESSIONS: Mapping[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: size(words),
    "word_chars": lambda text, words: length(concat_ws("", words)),
    "n_symbols": lambda text, words: regexp_count(text, lit(SYMBOL_PATTERN)),
    "n_dup_lines": lambda text, words: _count_duplicate_lines(text),
    "n_repeat_words": lambda text, words: _count_repeated_words(words),
    "n_lines": lambda text, words: size(
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    ),
    "n_capitals": lambda text, words: regexp_count(text, lit(r"\p{Lu}")),
    "n_digits": lambda text, words: regexp_count(text, lit("[0-9]")),
}


@dataclass(frozen=True)
class DocumentStats:
    """What a rule sees. Indexing gives one of ``COUNTS``, computed only where the rule is reached."""

    text: Column
    words: Column
    known: Mapping[str, Column]

    def __getitem__(self, count: str) -> Column:
        return (
            self.known[count]
            if count in self.known
            else COUNT_EXPRESSIONS[count](self.text, self.words).cast("bigint")
        )


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[DocumentStats], Column]


BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
BASE_RULES = (
    Rule("too_short", lambda doc: doc["n_words"] < 50),
    Rule(
        "repeated_phrases",
        lambda doc: 100 * doc["n_repeat_words"] > 50 * doc["n_words"],
    ),
)
STANDARD_RULES = (
    *BASE_RULES,
    Rule("symbols", lambda doc: 10 * doc["n_symbols"] > doc["n_words"]),
    Rule("capitals", lambda doc: 5 * doc["n_capitals"] > 2 * doc["word_chars"]),
    Rule("digits", lambda doc: 2 * doc["n_digits"] > doc["word_chars"]),
    Rule(
        "word_length",
        lambda doc: ~try_divide(doc["word_chars"], doc["n_words"]).between(2.5, 15),
    ),
    Rule("repeated_lines", lambda doc: 2 * doc["n_dup_lines"] > doc["n_lines"]),
)


@dataclass(frozen=True)
class RuleProfile:
    """What a rule did on the sample: the seconds it took and the rows it rejected."""

    rule: Rule
    seconds: float
    rejected: frozenset[int]


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_size: int = 1000
) -> list[RuleProfile]:
    """Time each rule alone on a random sample of at most ``sample_size`` documents."""
    drawn = docs.select(sanitize_text().alias("text")).sample(
        min(sample_size / max(docs.count(), 1), 1.0), seed=0
    )
    numbered = drawn.limit(sample_size).withColumn("row", monotonically_increasing_id())
    sample = reliable_checkpoint(numbered.withColumn("words", _words(col("text"))))
    document = DocumentStats(col("text"), col("words"), {})

    def run(rejects: Column) -> tuple[float, frozenset[int]]:
        query = sample.filter(rejects).select("row")
        began = time.perf_counter()
        rows = query.collect()
        return time.perf_counter() - began, frozenset(row for (row,) in rows)

    overhead = min(run(col("row") < 0)[0] for _ in range(2))
    runs = [run(rule.rejects(document)) for rule in rules]
    return [
        RuleProfile(rule, max(seconds - overhead, _MIN_DURATION_SECONDS), rejected)
        for rule, (seconds, rejected) in zip(rules, runs)
    ]


def order_rules(profiles: Sequence[RuleProfile]) -> list[Rule]:
    """Order rules by rejections per second, counting only the rows that earlier rules let through."""
    waiting, gone, ordered = list(profiles), frozenset(), []
    while waiting:
        best = max(
            waiting,
            key=lambda profile: (
                len(profile.rejected - gone) / profile.seconds,
                -profile.seconds,
            ),
        )
        waiting.remove(best)
        ordered.append(best.rule)
        gone |= best.rejected
    return ordered


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule] = STANDARD_RULES, sample_size: int = 1000
) -> list[Rule]:
    """The rules in the order that suits these documents. A plan can be reused for similar ones."""
    return order_rules(profile_rules(docs, rules, sample_size))


def apply_quality_rules(
    docs: DataFrame, cascade: Sequence[Rule], counts: Sequence[str] = ()
) -> DataFrame:
    """For every row: ``doc_id``, the named ``counts``, ``kept``, and the first rule it fails as ``rejected_by``.

    A null or empty text has no words and zero counts. Rows are judged one by one, so repeated rows
    and null ids stay as they are. A rule that yields null does not reject. Other columns are ignored.
    """
    judged = evaluate_once(
        docs.select(
            "doc_id", _build_cascade_expression(cascade, counts).alias("verdict")
        ),
        "verdict",
    )
    reported = (col("verdict")[name].alias(name) for name in counts)
    return judged.select(
        "doc_id",
        *reported,
        isnull("verdict.rejected_by").alias("kept"),
        "verdict.rejected_by",
    )


def fails_base_rules(judged: DataFrame) -> Column:
    """Whether the ``BASE_COUNTS`` that ``judge_documents`` reported are enough to reject a row."""
    return reduce(or_, (rule.rejects(judged) for rule in BASE_RULES))


def drop_low_quality(docs: DataFrame, cascade: Sequence[Rule]) -> DataFrame:
    """The rows that ``judge_documents`` keeps, unchanged."""
    return docs.filter(_build_cascade_expression(cascade, ())["rejected_by"].isNull())


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def _build_cascade_expression(cascade: Sequence[Rule], counts: Sequence[str]) -> Column:
    """One expression, so that a text is split once and the reported counts serve the rules too."""

    def decide(text: Column, words: Column, values: Column) -> Column:
        known = {name: values[at] for at, name in enumerate(counts)}
        failures = (
            when(rule.rejects(DocumentStats(text, words, known)), rule.name)
            for rule in cascade
        )
        first_failure = coalesce(*failures, lit(None).cast("string"))
        return struct(
            *(value.alias(name) for name, value in known.items()),
            first_failure.alias("rejected_by"),
        )

    def measure(text: Column, words: Column) -> Column:
        values = array(*(DocumentStats(text, words, {})[name] for name in counts))
        return let(values, lambda values: decide(text, words, values))

    return let(
        sanitize_text(),
        lambda text: let(_words(text), lambda words: measure(text, words)),
    )
