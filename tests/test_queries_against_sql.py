"""Compare every query that has a SQL equivalent against DuckDB, on standard and edge-case tables."""

import pytest

from clickloom.queries import (
    log,
    log_sql,
    models,
    models_sql,
    samples,
    samples_sql,
    scoring,
    scoring_sql,
    served,
    served_sql,
)
from tests.comparing import assert_matches_sql
from tests.odd_tables import make_edge_case_rows, write_tables

REFERENCE_SQL_BY_QUERY = {
    log.log_to_samples_job: log_sql.SAMPLES_OF_ONE_DAY,
    log.samples_backfill_job: log_sql.DAILY_SAMPLE_COUNTS,
    log.log_validate: log_sql.INVALID_LOG_ROWS,
    log.log_features_extract: log_sql.LOG_ENTRIES,
    log.feature_exclusion_report: log_sql.EXCLUSIONS_BY_FAMILY,
    log.position_feature_ids: log_sql.HASHED_POSITIONS,
    log.action_label_counts: log_sql.ACTION_SHARES,
    log.samples_replicate: log_sql.REPLICATED_SAMPLES,
    log.feature_id_collisions: log_sql.COLLIDING_IDS,
    log.feature_growth_by_day: log_sql.FEATURE_GROWTH,
    log.slot_presence_by_day: log_sql.SLOT_PRESENCE,
    log.label_arrival_delays: log_sql.ARRIVAL_DELAYS,
    samples.samples_read: samples_sql.TYPED_SAMPLES,
    samples.sample_lines_validate: samples_sql.INVALID_LINES,
    samples.samples_block_slots: samples_sql.SAMPLES_WITHOUT_BLOCKED_SLOTS,
    samples.feature_stats: samples_sql.FEATURE_SUPPORT,
    models.model_read: models_sql.SAVED_STATES,
    models.model_save: models_sql.VALID_CANDIDATE_STATES,
    models.model_upsert: models_sql.MERGED_STATES,
    models.serving_model_export: models_sql.SERVING_WEIGHTS,
    models.shard_states_average: models_sql.AVERAGED_STATES,
    models.model_reconcile: models_sql.RECONCILED_STATES,
    models.epoch_merge: models_sql.STATES_AFTER_EPOCH,
    models.model_diff: models_sql.DIFF_BY_SLOT,
    models.model_coverage_by_slot: models_sql.COVERAGE_BY_SLOT,
    models.top_weights_named: models_sql.NAMED_TOP_WEIGHTS,
    models.stale_feature_expiry: models_sql.FEATURE_EXPIRY_STATUS,
    models.shard_disagreement: models_sql.SHARD_DISAGREEMENT,
    models.warm_start_jumps: models_sql.WEIGHT_SHIFTS,
    scoring.score_samples: scoring_sql.HOLDOUT_SCORES,
    scoring.evaluate_folders_job: scoring_sql.METRICS_PER_WEEK,
    scoring.rerank_replay: scoring_sql.SHOWN_VS_MODEL_ORDER,
    scoring.score_log: scoring_sql.LOG_SCORES,
    scoring.request_top_items: scoring_sql.BEST_ITEMS_PER_REQUEST,
    scoring.score_explanations: scoring_sql.TOP_CONTRIBUTIONS,
    scoring.metrics_by_position: scoring_sql.METRICS_PER_POSITION,
    scoring.model_comparison: scoring_sql.SAVED_VS_CANDIDATE,
    scoring.slot_ablation: scoring_sql.SLOT_ABLATION_METRICS,
    scoring.blocked_weights_purge: scoring_sql.QUALITY_BEFORE_AND_AFTER_PURGE,
    scoring.l1_sparsity_path: scoring_sql.QUALITY_PER_L1_THRESHOLD,
    scoring.auc_gain_interval: scoring_sql.AUC_GAIN_INTERVAL,
    served.roc_points: served_sql.ROC_CURVE,
    served.score_metrics: served_sql.OVERALL_METRICS,
    served.metrics_by_day: served_sql.DAILY_METRICS,
    served.request_auc: served_sql.AUC_WITHIN_REQUESTS,
    served.calibration_deciles: served_sql.SCORE_BANDS,
    served.operating_points: served_sql.THRESHOLDS_PER_BUDGET,
}

# Reports whose edge-case handling is not covered by any operator test.
EDGE_CASE_QUERIES = [
    log.feature_exclusion_report,
    log.action_label_counts,
    log.feature_id_collisions,
    log.feature_growth_by_day,
    log.slot_presence_by_day,
    log.label_arrival_delays,
    samples.feature_stats,
    models.epoch_merge,
    models.model_diff,
    models.model_coverage_by_slot,
    models.top_weights_named,
    models.stale_feature_expiry,
    scoring.request_top_items,
    scoring.rerank_replay,
    scoring.auc_gain_interval,
    served.request_auc,
]

# Reports for which empty input is a special case.
EMPTY_INPUT_QUERIES = [
    scoring.model_comparison,
    scoring.auc_gain_interval,
    scoring.rerank_replay,
    scoring.evaluate_folders_job,
    served.request_auc,
    served.operating_points,
]


@pytest.fixture(scope="module")
def odd_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_rows())


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(spark, tables, query):
    assert_matches_sql(query(spark, tables), REFERENCE_SQL_BY_QUERY[query], tables)


@pytest.mark.parametrize("query", EDGE_CASE_QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql_on_edge_cases(
    spark, odd_tables, many_partitions, query
):
    assert_matches_sql(
        query(spark, odd_tables), REFERENCE_SQL_BY_QUERY[query], odd_tables
    )


@pytest.mark.parametrize("query", EMPTY_INPUT_QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql_on_empty_tables(spark, tmp_path, query):
    empty_tables = write_tables(tmp_path, {})
    assert_matches_sql(
        query(spark, empty_tables), REFERENCE_SQL_BY_QUERY[query], empty_tables
    )
