from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql.functions import length, lit, raise_error
from tokenizers import Tokenizer

import corpus_pipeline
from clickloom.llm.byte_pairs import get_tokenizer_path
from clickloom.plans.lineage import ScratchSpace
from clickloom.plans.shaping import create_local_df
from tests.llm.making import make_documents_df, make_text, replace_random_words

# Synthetic corpus with at least one document for each filter stage to remove.
PASSAGE = make_text("passage", 60)
ONE_LINE = make_text("one line", 300, 300)
TEXTS = {
    1: f"{make_text(1)}\n{PASSAGE}",
    2: None,
    3: "",
    4: make_text(4).upper(),
    5: make_text(5) + " you stup1d id10t",
    6: f"{make_text(1)}\n{PASSAGE}",
    7: f"{PASSAGE}\n{make_text(7)}",
    8: ONE_LINE,
    9: replace_random_words(ONE_LINE, 2, 0),
    10: make_text(10, 30_000),
    None: make_text("no id"),
}


@pytest.fixture
def folder(spark, tmp_path):
    docs_df = make_documents_df(spark, [*TEXTS.items(), (8, ONE_LINE)]).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    extra_columns = dict.fromkeys(
        ("lang", "removed_lines", "score", "class_id", "others"),
        lit(None).cast("string"),
    )
    docs_df.withColumns(extra_columns).write.parquet(f"{tmp_path}/documents.parquet")
    create_local_df(spark, [(1, None)], "doc_id bigint, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_expected_documents(spark, folder):
    docs_df = original_df = spark.read.parquet(f"{folder}/documents.parquet")
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    remaining_ids, removed_by_stage = set(TEXTS), []
    with ScratchSpace(spark) as scratch:
        for _, stage in filter_stages:
            docs_df = scratch.store(stage(spark, docs_df, folder))
            rows = docs_df.collect()
            assert docs_df.dtypes == original_df.dtypes and all(
                row.n_chars == len(row.text) for row in rows
            )
            removed_by_stage.append(remaining_ids - {row.doc_id for row in rows})
            remaining_ids -= removed_by_stage[-1]
        assert removed_by_stage == [{2, 3, 4}, {5}, {6}, {9}] and len(rows) == len(
            remaining_ids
        )
        assert {row.doc_id: row.text for row in rows} == {
            doc_id: TEXTS[doc_id] for doc_id in remaining_ids
        } | {7: make_text(7)}
        assert {
            row.doc_id for row in pack_stage(spark, docs_df, folder).collect()
        } == remaining_ids


def test_pipeline_handles_empty_input(spark, folder):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(
            f"{folder}/empty/{name}.parquet"
        )
    packed_df = corpus_pipeline.run(spark, f"{folder}/empty")
    assert packed_df.count() == 0 and packed_df.columns[-2:] == [
        "sequence_id",
        "offset",
    ]


def test_failed_build_resumes_and_packs_retained_documents(spark, folder, monkeypatch):
    def failing_stage(spark, docs_df, sf_dir):
        return docs_df.withColumn("text", raise_error(lit("stopped")).cast("string"))

    stages = list(corpus_pipeline.STAGES)
    output_dir = f"{folder}/corpus"
    failing_stages = [(name, failing_stage) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        corpus_pipeline.build_corpus(spark, folder, output_dir)

    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    corpus = corpus_pipeline.build_corpus(spark, folder, output_dir)
    expected_texts = {doc_id: TEXTS[doc_id] for doc_id in (1, 8, 10, None)} | {
        7: make_text(7)
    }
    assert {
        row.doc_id: row.text for row in corpus["near_dedup"].collect()
    } == expected_texts

    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    chunks_by_doc = defaultdict(list)
    for row in corpus["sequences"].collect():
        assert len(row.ids) <= 1024
        for doc_id, (start, end) in zip(
            row.doc_ids, pairwise([*row.offsets, len(row.ids)])
        ):
            chunks_by_doc[doc_id].append(row.ids[start:end])
    assert chunks_by_doc.keys() == expected_texts.keys()
    for doc_id, text in expected_texts.items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        assert sorted(chunks_by_doc[doc_id]) == sorted(
            ids[max(end - 1024, 0) : end] for end in range(len(ids), 0, -1024)
        )

    create_local_df(spark, [(5, 1)], "doc_id bigint, toxic int").write.parquet(
        f"{folder}/labels.parquet", mode="append"
    )
    with pytest.raises(ValueError, match="other input"):
        corpus_pipeline.build_corpus(spark, folder, output_dir)
    with pytest.raises(ValueError, match="overlaps"):
        corpus_pipeline.build_corpus(spark, folder, folder)
