"""Physical plan checks that catch performance regressions which would otherwise only show up at scale."""

import re

import pytest

from clickloom.operators.batches import store_batch
from clickloom.operators.samples import build_samples
from clickloom.operators.training import train_epoch
from clickloom.plans.lineage import ScratchSpace
from clickloom.queries import log, models, samples, scoring, served
from clickloom.settings import SHUFFLED_SHARDING, STANDARD_SETTINGS
from clickloom.sources.impression_log import scan_day
from clickloom.sources.tables import Tables
from tests.comparing import get_executed_plan


@pytest.fixture(autouse=True)
def whole_plans(set_conf):
    set_conf("spark.sql.maxMetadataStringLength", 10_000)
    set_conf("spark.sql.debug.maxToStringFields", 10_000)


def test_daily_samples_use_pruned_scan_without_shuffle_or_python_udfs(spark, tables):
    plan = get_executed_plan(
        build_samples(
            scan_day(Tables(spark, tables).read("impression_log"), "2025-03-08")
        ).accepted()
    )
    assert "EqualTo(dt,2025-03-08)" in plan and "loaded_at" not in plan
    assert not re.search("Exchange|Python|Arrow", plan)


@pytest.mark.parametrize(
    "query",
    [
        log.log_features_extract,
        log.feature_id_collisions,
        scoring.request_top_items,
        scoring.metrics_by_position,
    ],
)
def test_feature_lists_are_parsed_and_scored_once(spark, tables, query):
    plan = get_executed_plan(query(spark, tables))
    from_json_calls_per_list, num_lists = 2, 2
    assert plan.count("from_json(") == from_json_calls_per_list * num_lists
    assert plan.count("ArrowEvalPython") <= 1 and plan.count("ISO-8859-1") <= 1


@pytest.mark.parametrize(
    "query",
    [samples.feature_stats, samples.samples_block_slots, scoring.score_explanations],
)
def test_sample_lines_are_parsed_once(spark, tables, query):
    assert get_executed_plan(query(spark, tables)).count("split(rtrim(") == 1


def test_narrow_reports_prune_feature_list_columns(spark, tables):
    for query in (log.position_feature_ids, log.action_label_counts):
        assert "item_feat" not in get_executed_plan(query(spark, tables))


@pytest.mark.parametrize(
    "query",
    [
        served.roc_points,
        served.score_metrics,
        served.request_auc,
        scoring.slot_ablation,
    ],
)
def test_running_totals_split_groups_across_window_partitions(spark, tables, query):
    plan = get_executed_plan(query(spark, tables))
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows and all("stretch" in window for window in windows)
    assert not re.search("Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("query", [scoring.request_top_items, models.top_weights_named])
def test_top_n_limit_is_applied_before_shuffle(spark, tables, query):
    assert re.search(
        "WindowGroupLimit .* Partial", get_executed_plan(query(spark, tables))
    )


def test_epoch_has_no_forced_broadcast_and_one_map_in_arrow(
    spark, tables, many_partitions
):
    reader = Tables(spark, tables)
    with ScratchSpace(spark) as scratch:
        batch = store_batch(reader.train_samples(), scratch)
        plan = get_executed_plan(
            train_epoch(
                batch, reader.candidate_model(), STANDARD_SETTINGS, SHUFFLED_SHARDING
            )
        )
    assert not re.search("Broadcast|SinglePartition|SortAggregate", plan)
    assert plan.count("MapInArrow") == 1
