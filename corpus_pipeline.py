"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage reads the previous stage's output and is materialized as Parquet in shared storage, so
losing an executor recomputes at most one stage. Null texts are treated as empty and dropped in the
first stage. Extra columns are preserved until packing, and empty input produces empty output.
"""

from __future__ import annotations

import json
from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from clickloom.llm.line_dedup import deduplicate_lines
from clickloom.llm.near_duplicates import drop_near_duplicates
from clickloom.llm.packing import assemble_sequences
from clickloom.llm.quality_rules import drop_low_quality, plan_cascade
from clickloom.llm.queries import (
    TOXICITY_THRESHOLD,
    pack_for_training,
    read_table,
    read_training_labels,
)
from clickloom.llm.toxicity import drop_toxic, learn_lexicon
from clickloom.plans.lineage import ScratchSpace, new_temp_path
from clickloom.session import build_session
from clickloom.sources.storage import HadoopPath, check_no_path_overlap, write_table
from clickloom.sources.versions import VersionedTable


def keep_well_formed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs, plan_cascade(docs))


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents. The lexicon's training data includes labelled documents dropped by earlier stages."""
    lexicon = learn_lexicon(
        read_table(spark, sf_dir, "documents"), read_training_labels(spark, sf_dir)
    )
    return drop_toxic(docs, lexicon, TOXICITY_THRESHOLD)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate line spans, recompute ``n_chars``, and drop documents left blank by the removal."""
    deduped_df = deduplicate_lines(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("others"))
    )
    updated_columns = {"text": col("text"), "n_chars": length("text").cast("bigint")}
    filtered_df = deduped_df.filter(
        (col("removed_lines") == 0) | col("text").rlike(r"\S")
    )
    return filtered_df.select(
        *(
            updated_columns.get(name, col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact duplicates, near duplicates and repeated rows, keeping the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a training sequence."""
    return pack_for_training(docs)


def token_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training sequences with their token ids, using the same layout as ``pack``."""
    return assemble_sequences(pack_for_training(docs, with_ids=True))


STAGES = [
    ("quality_rules", keep_well_formed),
    ("toxicity", keep_civil),
    ("line_dedup", cut_repeated_passages),
    ("near_dedup", keep_one_of_each_class),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, releasing each intermediate table after use."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with ScratchSpace(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.advance(stage(spark, docs, sf_dir))
        return write_table(
            final_stage(spark, docs, sf_dir), new_temp_path(spark, "pieces")
        )


def build_corpus(spark: SparkSession, sf_dir: str, output: str) -> dict[str, DataFrame]:
    """Publish the result of each filter stage, then the token ``sequences``, as tables in ``output``.

    Each is a ``VersionedTable`` named after its stage. On restart, the job skips published tables
    and ignores partial writes. Raises ``ValueError`` if an existing table was built from an input
    with a different path or size.
    """
    input_paths = [
        HadoopPath(spark, f"{sf_dir}/{name}.parquet")
        for name in ("documents", "labels")
    ]
    check_no_path_overlap(spark, [output], [path.uri for path in input_paths])
    input_sizes = {path.uri: path.size() for path in input_paths}

    docs = read_table(spark, sf_dir, "documents")
    published = {}
    for name, stage in [*STAGES[:-1], ("sequences", token_sequences)]:
        table = VersionedTable(spark, f"{output}/{name}")
        version = table.latest() or table.publish(
            stage(spark, docs, sf_dir), inputs=input_sizes
        )
        if version.notes["inputs"] != input_sizes:
            raise ValueError(
                f"{table.root} was built from other input: {version.notes['inputs']}"
            )
        docs = published[name] = version.rows
    return published


if __name__ == "__main__":
    parser = ArgumentParser(description="Filter, deduplicate and pack a corpus.")
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="folder for the stages' tables; that of a stopped run resumes it"
    )
    options = parser.parse_args()
    corpus = build_corpus(build_session(), options.tables, options.output)
    print(json.dumps({name: df.count() for name, df in corpus.items()}))
