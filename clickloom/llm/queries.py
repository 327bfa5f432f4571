"""Queries that run the corpus operators with production settings on the standard tables in a directory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from clickloom.llm import warc
from clickloom.llm.byte_pairs import ByteCodec, get_tokenizer_path
from clickloom.llm.corpus import is_held_out, sanitize_text
from clickloom.llm.licenses import scan_licenses, build_default_catalogue
from clickloom.llm.line_dedup import deduplicate_lines
from clickloom.llm.near_duplicates import cluster_near_duplicates
from clickloom.llm.packing import pack_documents
from clickloom.llm.quality_model import fit_quality_model, score_quality
from clickloom.llm.quality_rules import (
    BASE_COUNTS,
    fails_base_rules,
    apply_quality_rules,
    plan_cascade,
)
from clickloom.llm.toxicity import learn_lexicon, score_toxicity
from clickloom.plans.lineage import new_temp_path

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.3
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for classifier training, excluding the 25% holdout set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out(col("doc_id")))


def pack_for_training(docs: DataFrame, with_ids: bool = False) -> DataFrame:
    return pack_documents(
        docs,
        get_tokenizer_path("byte_bpe_50k.json"),
        END_OF_DOCUMENT_ID,
        SEQUENCE_TOKENS,
        with_ids,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is to be high quality, based on its text and recorded length."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(
        docs, read_training_labels(spark, data_dir), metadata=["n_chars"]
    )
    return _to_predictions(score_quality(docs, model), QUALITY_THRESHOLD)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document chunk."""
    return pack_for_training(read_table(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and their decoded bytes."""
    codec = ByteCodec(spark, get_tokenizer_path("byte_bpe_50k.tiktoken"))
    digests = _round_trip_digests(codec.round_trip(sanitize_text())).alias("digests")
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", digests)
        .select("doc_id", "digests.*")
    )


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives with deduplicated payloads, and return the archived captures."""
    output_dir = output_dir or new_temp_path(spark, "crawl")
    warc.write_archives(read_table(spark, data_dir, "pages"), f"{output_dir}/archives")
    return warc.extract_captures(
        warc.read_archives(spark, f"{output_dir}/archives", f"{output_dir}/gaps")
    ).drop("url", "payload")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document."""
    return scan_licenses(
        read_table(spark, data_dir, "documents"), build_default_catalogue(spark)
    )


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts, whether it fails a base rule, and whether it passes all rules."""
    docs = read_table(spark, data_dir, "documents")
    results = apply_quality_rules(docs, plan_cascade(docs), BASE_COUNTS)
    return results.select(
        "doc_id", *BASE_COUNTS, fails_base_rules(results).alias("base_failed"), "kept"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is to be toxic."""
    docs = read_table(spark, data_dir, "documents")
    return _to_predictions(
        score_toxicity(
            docs, learn_lexicon(docs, read_training_labels(spark, data_dir))
        ),
        TOXICITY_THRESHOLD,
    )


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen passages removed, and the number of lines removed."""
    return deduplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _to_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    held_out = is_held_out(col("doc_id"))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _round_trip_digests(round_trip: Column) -> Column:
    """Compute the token count and SHA-256 digests of the token ids (little-endian uint32) and decoded bytes."""

    @arrow_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digests_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids, decoded in (batch.flatten() for batch in batches):
            fields = {
                "n_tokens": ids.value_lengths().cast(pa.int64()),
                "ids_sha256": [
                    hashlib.sha256(
                        token_ids.values.to_numpy().astype("<u4")
                    ).hexdigest()
                    for token_ids in ids
                ],
                "decoded_sha256": [
                    hashlib.sha256(data.as_buffer()).hexdigest() for data in decoded
                ],
            }
            yield pa.record_batch(fields).to_struct_array()

    return digests_udf(round_trip)
