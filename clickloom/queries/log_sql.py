"""DuckDB reference queries for ``clickloom.queries.log``."""

from clickloom.queries.common_sql import (
    LOG_SAMPLES,
    POSITION_IDS,
    POSITIVE_ACTION,
    build_digests_cte,
    build_query,
)

SAMPLES_OF_ONE_DAY = build_query(
    LOG_SAMPLES,
    build_digests_cte("log"),
    "SELECT request_id, pos, label, feature_ids, value_sum FROM digests WHERE dt = '2025-03-08'",
)

REPLICATED_SAMPLES = build_query(
    LOG_SAMPLES,
    build_digests_cte("log"),
    """
SELECT request_id, pos, dt, action_type, unnest(if(action_type IN ('3', '7', '18'), [1, 2, 3], [1])) AS copy_no,
       label, feature_ids
FROM digests""",
)

DAILY_SAMPLE_COUNTS = build_query(
    LOG_SAMPLES,
    f"""
SELECT dt, log_rows, rejected_rows, samples, positives,
       coalesce(occurrences, 0) AS occurrences, coalesce(distinct_ids, 0) AS distinct_ids
FROM (
    SELECT dt, count(*) AS log_rows, count(*) FILTER (NOT valid) AS rejected_rows, count(*) FILTER (valid) AS samples,
           count(*) FILTER (valid AND {POSITIVE_ACTION} = 1) AS positives
    FROM log_checked WHERE dated GROUP BY dt
) LEFT JOIN (
    SELECT dt, count(*) AS occurrences, count(DISTINCT feature_id) AS distinct_ids FROM dated_features GROUP BY dt
) USING (dt)""",
)

INVALID_LOG_ROWS = build_query(
    LOG_SAMPLES,
    "SELECT request_id, pos, dt, item_status, user_status FROM log_checked WHERE NOT valid",
)

LOG_ENTRIES = build_query(
    LOG_SAMPLES,
    """
SELECT request_id, pos, dt, side, place, feature_key, feature_id, x AS feature_value, kept
FROM log_entries JOIN log_samples USING (line_id)""",
)

EXCLUSIONS_BY_FAMILY = build_query(
    LOG_SAMPLES,
    """
SELECT side, split_part(feature_key, '#', 1) AS family, count(*) AS entries,
       count(*) FILTER (NOT kept) AS dropped_entries, count(DISTINCT line_id) AS impressions,
       count(DISTINCT line_id) FILTER (NOT kept) AS affected_impressions, count(DISTINCT feature_id) AS distinct_ids,
       count(DISTINCT feature_id) FILTER (NOT survives) AS lost_ids
FROM (SELECT *, bool_or(kept) OVER (PARTITION BY feature_id) AS survives FROM log_entries)
GROUP BY side, family""",
)

HASHED_POSITIONS = build_query(
    POSITION_IDS,
    "SELECT pos, feature_id, count(*) AS impressions FROM impression_log JOIN position_ids USING (pos) GROUP BY ALL",
)

ACTION_SHARES = f"""
SELECT dt, action_type, {POSITIVE_ACTION} AS label, count(*) AS impressions,
       count(*) / sum(count(*)) OVER (PARTITION BY dt) AS day_share
FROM impression_log GROUP BY dt, action_type"""

COLLIDING_IDS = build_query(
    LOG_SAMPLES,
    """
SELECT feature_id, count(DISTINCT feature_key) AS distinct_keys, min(feature_key) AS first_key,
       max(feature_key) AS last_key, count(*) AS occurrences
FROM named_features GROUP BY feature_id HAVING distinct_keys > 1 OR feature_id = 0""",
)

FEATURE_GROWTH = build_query(
    LOG_SAMPLES,
    """
first_days AS (SELECT feature_id, min(dt) AS first_day FROM dated_features GROUP BY feature_id)""",
    """
SELECT dt,
       (SELECT count(DISTINCT feature_id) FROM dated_features WHERE dt = days.dt) AS active_ids,
       (SELECT count(*) FROM first_days WHERE first_day = days.dt) AS new_ids,
       (SELECT count(*) FROM first_days WHERE first_day <= days.dt) AS total_ids
FROM (SELECT DISTINCT dt FROM log_samples WHERE dated) AS days""",
)

SLOT_PRESENCE = build_query(
    LOG_SAMPLES,
    """
SELECT dt, slot, samples, samples / (SELECT count(*) FROM log_samples WHERE dt = present.dt) AS day_share
FROM (
    SELECT dt, feature_id >> 32 AS slot, count(DISTINCT line_id) AS samples
    FROM log_features JOIN log_samples USING (line_id) WHERE dated GROUP BY dt, slot
) AS present""",
)

ARRIVAL_DELAYS = build_query(
    LOG_SAMPLES,
    f"""
SELECT *, sum(impressions) OVER so_far / sum(impressions) OVER () AS impressions_landed,
       sum(positives) OVER so_far / nullif(sum(positives) OVER (), 0) AS positives_landed
FROM (
    SELECT (loaded_at::DATE - TRY_CAST(dt AS DATE))::INT AS days_late, count(*) AS impressions,
           sum({POSITIVE_ACTION})::BIGINT AS positives
    FROM log_rows WHERE dated AND loaded_at IS NOT NULL GROUP BY days_late
)
WINDOW so_far AS (ORDER BY days_late)""",
)
