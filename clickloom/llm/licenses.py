"""Detect licences by matching digests of canonicalised text.

Canonicalisation lowercases the text, normalises spelling, strips copyright statements and list markers,
and keeps only letters and digits. Texts with the same canonical form share a digest, so licence
detection is a hash join. Each paragraph and line is looked up as well as the full text, to detect
notices inside longer documents. Matching is exact: changing a word prevents a match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    col,
    collect_set,
    concat,
    create_map,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    sha2,
    sort_array,
    split,
    transform,
    when,
)

from clickloom.functions.binding import let
from clickloom.llm.corpus import sanitize_text
from clickloom.llm.known_licenses import iter_license_statements
from clickloom.plans.lineage import reliable_checkpoint
from clickloom.plans.shaping import create_local_df

# Maps words that are interchangeable in licence text to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labelling": "labeling",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

_WORD_PATTERN = r"[\p{L}\p{N}]+|&"
# Ignored line prefixes: a copyright statement (up to any "all rights reserved") or a list marker.
_COPYRIGHT_PATTERN = (
    r"(?:copyright\W*(?:\(c\)|©|\d{4})|©|\(c\)\s*\d{4}).*?(?=all rights reserved|$)"
)
_LIST_MARKER_PATTERN = r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)]\s"
_IGNORED_PREFIX_PATTERN = (
    rf"(?is)^[^\p{{L}}\p{{N}}(©]*(?:{_COPYRIGHT_PATTERN}|{_LIST_MARKER_PATTERN})"
)

_MAX_BROADCAST_DIGESTS = 500_000


def build_default_catalogue(spark: SparkSession) -> DataFrame:
    """Return the built-in licence catalogue with ``license`` and ``text`` columns."""
    return create_local_df(
        spark, iter_license_statements(), "license string, text string"
    )


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalogue from a directory with one text file per licence, such as ``EPL-2.0.txt``."""
    license_id = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return spark.read.text(path, wholetext=True).select(
        license_id.alias("license"), col("value").alias("text")
    )


def canonical_digest(text: Column) -> Column:
    """Return the SHA-256 hex digest of a text's canonical form."""
    return sha2(array_join(_canonical_lines(text), ""), 256)


def scan_licenses(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return one row per document with ``doc_id``, its canonical ``digest``, ``text_license`` and ``licenses``.

    ``text_license`` is the licence matching the full text, or null. ``licenses`` is a sorted array of
    all licences matching the full text, a paragraph or a line. Null or empty text has no matches.
    If several licences share a text, all are listed and ``text_license`` is the first by name. Rows are
    deduplicated by id (including null ids) and canonical text. Other columns are ignored.
    """
    license_digests = reliable_checkpoint(
        catalogue.select("license", canonical_digest(sanitize_text()).alias("passage"))
        .filter(col("license").isNotNull() & (col("passage") != sha2(lit(""), 256)))
        .distinct()
    )
    if license_digests.count() <= _MAX_BROADCAST_DIGESTS:
        license_digests = broadcast(license_digests)

    doc_digests = docs.select(
        "doc_id",
        let(_canonical_lines(sanitize_text()), _passage_digests).alias("passages"),
    )
    passages = doc_digests.withColumn("digest", col("passages")[0]).select(
        "doc_id", "digest", posexplode_outer("passages").alias("place", "passage")
    )
    is_full_text = col("place") == 0
    return (
        passages.join(license_digests, "passage", "left")
        .filter(is_full_text | col("license").isNotNull())
        .groupBy("doc_id", "digest")
        .agg(
            F.min(when(is_full_text, col("license"))).alias("text_license"),
            sort_array(collect_set("license")).alias("licenses"),
        )
    )


def _canonical_lines(text: Column) -> Column:
    spelling_map = create_map(
        *(lit(word) for pair in EQUIVALENT_SPELLINGS.items() for word in pair)
    )

    def normalize_spelling(word: Column) -> Column:
        return when(word.isin(*EQUIVALENT_SPELLINGS), spelling_map[word]).otherwise(
            word
        )

    def canonicalize_line(line: Column) -> Column:
        words = regexp_extract_all(
            lower(regexp_replace(line, _IGNORED_PREFIX_PATTERN, "")),
            lit(_WORD_PATTERN),
            0,
        )
        return array_join(transform(words, normalize_spelling), "")

    return transform(split(text, "\n"), canonicalize_line)


def _passage_digests(lines: Column) -> Column:
    """Return the digest of the full text, followed by the digests of its distinct paragraphs and lines."""
    paragraphs = split(
        array_join(transform(lines, lambda line: when(line != "", line)), "", "\n"),
        "\n",
    )
    passages = array_distinct(concat(array(array_join(lines, "")), paragraphs, lines))
    return transform(passages, lambda passage: sha2(passage, 256))
