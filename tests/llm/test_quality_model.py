import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from clickloom.llm import queries
from clickloom.llm.kernels.factorisation import margin_and_sums
from clickloom.llm.quality_model import (
    FactorisationMachineConfig,
    fit_quality_model,
    score_quality,
)
from clickloom.plans.shaping import create_local_df
from tests.llm.making import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    holdout_recall_by_class,
    make_text,
)


def test_sum_of_squares_margin_matches_pairwise_interactions():
    rng = np.random.default_rng(0)
    params = rng.normal(size=(5, 30))
    values = rng.normal(size=30)
    pairwise_sum = sum(
        params[1:, i] @ params[1:, j] * values[i] * values[j]
        for i, j in combinations(range(30), 2)
    )
    assert margin_and_sums(params, values)[0] == pytest.approx(
        params[0] @ values + pairwise_sum
    )


def test_learns_word_metadata_interaction_independent_of_partitioning(spark):
    rows = [
        (
            i,
            ("apple", "pear")[i % 2],
            ("shop", "farm")[i // 2 % 2],
            int(i % 4 in (0, 3)),
        )
        for i in range(800)
    ]
    docs_df = create_local_df(
        spark, rows, "doc_id bigint, text string, site string, quality int"
    )
    config = FactorisationMachineConfig(
        buckets=1024, shard_examples=400, learning_rate=0.3
    )
    model, repartitioned_model = (
        fit_quality_model(docs_df.repartition(n), docs_df, "quality", ["site"], config)
        for n in (1, 5)
    )
    assert all(
        abs(row.score - row.quality) < 0.2
        for row in score_quality(docs_df, model).collect()
    )
    assert np.array_equal(model.parameters, repartitioned_model.parameters)


def test_quality_model_handles_edge_cases(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, make_text(1, 200_000)]),
        (None, "x"),
        (4, "x"),
    ]
    size_col = lit([None, float("nan"), float("inf"), -5.0])[
        (col("doc_id") / 2).cast("int") % 4
    ]
    docs_df = make_documents_df(spark, rows).withColumns(
        {"size": size_col, "score": lit("mine"), "label": lit("mine")}
    )
    labels_df = create_local_df(
        spark,
        [(i, i % 3 or None) for i in range(9)] + [(0, 0)],
        "doc_id bigint, quality int",
    )
    model = fit_quality_model(
        docs_df,
        labels_df,
        metadata=["size"],
        settings=FactorisationMachineConfig(shard_examples=50, epochs=1),
    )
    scores = score_quality(docs_df, model).select("doc_id", "score").collect()
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[0] == dict(scores)[1]
    assert score_quality(docs_df.limit(0), model).collect() == []
    assert {
        row.score
        for row in score_quality(
            docs_df, fit_quality_model(docs_df.limit(0), labels_df)
        ).collect()
    } == {0.5}


def test_holdout_recall_and_no_label_leakage(spark, tables):
    rows = queries.quality_scores(spark, tables).collect()
    assert min(holdout_recall_by_class(rows, tables, "quality")) >= 0.95
    holdout_ids = {
        row.doc_id for row in rows if zlib.crc32(str(row.doc_id).encode()) % 4 == 2
    }
    assert holdout_ids == {row.doc_id for row in rows if row.held_out}
    assert not holdout_ids & {
        row.doc_id for row in queries.read_training_labels(spark, tables).collect()
    }
