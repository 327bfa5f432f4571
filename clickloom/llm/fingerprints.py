"""Document fingerprints by winnowing, as built-in expressions.

Every run of ``gram`` words gets a rolling hash, and of every ``window`` consecutive hashes the
least is kept with its position, the rightmost if they tie (Schleimer, Wilkerson and Aiken,
"Winnowing: Local Algorithms for Document Fingerprinting", 2003). Two texts that share a run of
``gram + window - 1`` words are certain to share a mark inside it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_percentile,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    greatest,
    lead,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from clickloom.functions.binding import let
from clickloom.llm.corpus import sanitize_text
from clickloom.plans.shaping import get_shuffle_partitions

_WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"
_SAMPLE_KEYS_PER_RANGE = 200
_POSITION_BITS = 31
_MAX_POSITION = 2**_POSITION_BITS - 1


@dataclass(frozen=True)
class WinnowingConfig:
    gram: int = 3
    window: int = 4

    def __post_init__(self) -> None:
        if not (1 <= self.gram <= 64 and self.window >= 1):
            raise ValueError("gram must be from 1 to 64 and window at least 1")


def winnow(text: Column, settings: WinnowingConfig = WinnowingConfig()) -> Column:
    """A text's marks in order: an array of a 32-bit ``hash`` and the ``position`` of its first word, from 0.

    Words are runs of letters and digits, so case, punctuation and spacing do not matter. A text too
    short for a gram or a window has one mark, and one without words has none.
    """
    words = regexp_extract_all(coalesce(text, lit("")), lit(_WORD_PATTERN), 0)
    hashes = transform(words, lambda word: xxhash64(lower(word)))
    grams = let(hashes, lambda hashes: _rolling_hashes(hashes, settings.gram))
    # With the position counted down below the hash, the least number is the rightmost least hash.
    ranked = transform(
        grams,
        lambda gram, at: shiftleft(shiftrightunsigned(gram, 32), _POSITION_BITS)
        + (_MAX_POSITION - at),
    )
    chosen = array_distinct(
        let(ranked, lambda ranked: _window_minima(ranked, settings.window))
    )
    return transform(
        chosen,
        lambda rank: struct(
            shiftright(rank, _POSITION_BITS).alias("hash"),
            (_MAX_POSITION - rank.bitwiseAND(_MAX_POSITION))
            .cast("int")
            .alias("position"),
        ),
    )


def jaccard_similarity(marks: Column, others: Column) -> Column:
    """The Jaccard similarity of two fingerprints' hashes, from 0 to 1. Two empty ones are alike."""
    ours, theirs = marks["hash"], others["hash"]
    shared = F.size(array_intersect(ours, theirs))
    either = F.size(array_union(ours, theirs))
    return coalesce(try_divide(shared, either), lit(1.0))


def format_fingerprint(marks: Column) -> Column:
    """A fingerprint as text: ``hash@position`` for each mark, the hash in hexadecimal."""
    spelt = transform(
        marks,
        lambda mark: concat(
            F.hex(mark["hash"]), lit("@"), mark["position"].cast("string")
        ),
    )
    return array_join(spelt, " ")


def fingerprint_documents(
    docs: DataFrame, settings: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Every row with its ``marks``, which replace a column of that name. A null text has none."""
    return docs.withColumn("marks", winnow(sanitize_text(), settings))


def compare_with_revision(
    fingerprinted: DataFrame,
    revision: str,
    settings: WinnowingConfig = WinnowingConfig(),
) -> DataFrame:
    """For rows with ``marks``, add ``revision_marks`` of the text in ``revision`` and their ``near_revision``."""
    both = fingerprinted.withColumn(
        "revision_marks", winnow(sanitize_text(revision), settings)
    )
    return both.withColumn(
        "near_revision", jaccard_similarity(col("marks"), col("revision_marks"))
    )


def compare_with_next(
    docs: DataFrame, settings: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Each row beside its successor by ``doc_id``: ``doc_id``, ``text``, ``marks``, ``next_text``, ``near_next``.

    The first row follows the last. Null ids come first, and rows with the same id are ordered by a
    hash of their text; repeated rows follow each other. Other columns are ignored.

    The rows are cut into stretches of similar size at quantiles of their ids. A stretch's first row
    is also sent to the end of the stretch before, so texts are shuffled and fingerprinted once.
    """
    rows = docs.select("doc_id", sanitize_text().alias("text"))
    key = coalesce(col("doc_id").cast("bigint"), lit(-(2**63)))
    starts = _sample_range_boundaries(rows, key)
    bounds = from_json(lit(str(starts)), "array<bigint>")
    placed = rows.withColumn("home", _binary_search_floor(bounds, len(starts), key))
    visits = when(key == bounds[col("home")], lit([0, 1])).otherwise(lit([0]))
    order = ["visiting", "doc_id", "version"]
    stretches = (
        placed.withColumn("visiting", explode(visits))
        .withColumn("stretch", pmod(col("home") - col("visiting"), lit(len(starts))))
        .withColumn("version", xxhash64("text"))
        .repartitionById(len(starts), "stretch")
        .sortWithinPartitions("stretch", *order)
    )
    in_order = Window.partitionBy("stretch").orderBy(*order)
    return (
        fingerprint_documents(stretches, settings)
        .withColumns(
            {
                "next_text": lead("text").over(in_order),
                "next_marks": lead("marks").over(in_order),
            }
        )
        .filter(col("visiting") == 0)
        .withColumn("near_next", jaccard_similarity(col("marks"), col("next_marks")))
        .select("doc_id", "text", "marks", "next_text", "near_next")
    )


def _sample_range_boundaries(rows: DataFrame, key: Column) -> list[int]:
    """The least key, then keys that cut the rows about evenly. They affect only the balance, so a sample will do."""
    count = get_shuffle_partitions(rows.sparkSession)
    sampled = when(
        pmod(xxhash64(key), lit(max(rows.count(), 1))) < _SAMPLE_KEYS_PER_RANGE * count,
        key,
    )
    quantiles = approx_percentile(
        sampled, [number / count for number in range(count)], 100 * count
    )
    least, cuts = rows.agg(F.min(key), quantiles).first()
    return sorted({least or 0, *(cuts or [])[1:]})


def _drop_first(values: Column, skipped: int) -> Column:
    return F.slice(values, skipped + 1, F.size(values))


def _drop_partial_windows(runs: Column, values: Column, width: int) -> Column:
    """Drop the runs that pass the end of ``values``, except the first."""
    return F.slice(runs, 1, greatest(F.size(values) - width + 1, lit(1)))


def _rolling_hashes(hashes: Column, gram: int) -> Column:
    """The cyclic-polynomial rolling hash of each gram. Each step rolls one more word in, at all positions."""

    def roll(state: Column, entering: Column) -> Column:
        rotated = shiftleft(state, 1).bitwiseOR(shiftrightunsigned(state, 63))
        return rotated.bitwiseXOR(coalesce(entering, lit(0).cast("bigint")))

    states = hashes
    for step in range(1, gram):
        states = zip_with(states, _drop_first(hashes, step), roll)
    return _drop_partial_windows(states, hashes, gram)


def _window_minima(values: Column, window: int) -> Column:
    """The least value of each window, by doubling the width that each position covers."""
    minima, width = values, 1
    while width < window:
        step = min(width, window - width)
        minima = let(
            minima,
            lambda known: zip_with(
                known, _drop_first(known, step), lambda a, b: F.least(a, b)
            ),
        )
        width += step
    return _drop_partial_windows(minima, values, window)


def _binary_search_floor(ascending: Column, size: int, value: Column) -> Column:
    """The index of the last element that does not exceed ``value``, by binary search."""
    strides = lit([2**power for power in reversed(range(size.bit_length()))])
    return aggregate(
        strides,
        lit(0),
        lambda at, stride: when(
            get(ascending, at + stride) <= value, at + stride
        ).otherwise(at),
    )
