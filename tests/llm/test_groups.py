import random

from pyspark.sql.functions import col, count, spark_partition_id, when

from clickloom.llm.corpus import sample_labelled_examples
from clickloom.llm.groups import connected_components, join_group_aggregates
from clickloom.plans.lineage import ScratchSpace
from clickloom.plans.shaping import create_local_df
from tests.llm.making import make_documents_df


def test_group_aggregate_join_spreads_skewed_key_across_partitions(
    spark, many_partitions
):
    skewed_df = spark.range(3000).withColumn(
        "key", when(col("id") < 2000, -1).otherwise(col("id") % 500)
    )
    joined_df = join_group_aggregates(
        skewed_df, "key", {"size": count("*")}, ["id"]
    ).withColumn("task", spark_partition_id())
    actual = joined_df.collect()
    assert sorted((row.id, row.size) for row in actual) == [
        (i, 2000 if i < 2000 else 2) for i in range(3000)
    ]
    assert len({row.task for row in actual if row.key == -1}) >= 4


def test_connected_components_handles_chain_star_and_cycles(spark):
    chain = random.Random(1).sample(range(100, 124), 24)
    edges = [
        *zip(chain, chain[1:]),
        *((50, leaf) for leaf in range(-3, 20)),
        (7, 50),
        (500, 500),
        (600, 601),
    ]
    with ScratchSpace(spark) as scratch:
        actual = connected_components(
            create_local_df(spark, edges, "a bigint, b bigint"), scratch
        ).collect()
    expected = (
        dict.fromkeys(range(101, 124), 100)
        | dict.fromkeys([*range(-2, 20), 50], -3)
        | {601: 600}
    )
    assert sorted(actual) == sorted(expected.items())


def test_labelled_examples_are_capped_and_deduplicated(spark):
    docs = make_documents_df(
        spark, [(i % 100, f"text {i}") for i in range(200)] + [(None, "no id")]
    )
    label_rows = [(i, i % 2) for i in range(90)] * 2 + [(95, None), (96, 7), (None, 1)]
    labels = create_local_df(spark, label_rows, "doc_id bigint, good int")
    assert sorted(
        row.doc_id
        for row in sample_labelled_examples(docs, labels, "good", 1000).collect()
    ) == list(range(90))
    assert 0 < sample_labelled_examples(docs, labels, "good", 20).count() <= 20
