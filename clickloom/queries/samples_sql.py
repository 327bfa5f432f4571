"""DuckDB SQL equivalents of the queries in ``clickloom.queries.samples``."""

from clickloom.queries.common_sql import (
    HOLDOUT_SAMPLES,
    TRAIN_SAMPLES,
    build_digests_cte,
    build_query,
)

TYPED_SAMPLES = build_query(
    TRAIN_SAMPLES, build_digests_cte("train"), "SELECT * FROM digests"
)

INVALID_LINES = build_query(
    TRAIN_SAMPLES,
    HOLDOUT_SAMPLES,
    """
SELECT source, line_id, file_name,
       CASE WHEN regexp_full_match(line, ' *') THEN 'blank' WHEN place = 1 THEN 'label' ELSE 'feature' END AS reason,
       CASE WHEN reason <> 'blank' THEN place END AS bad_token
FROM (
    SELECT 'train' AS source, line_id, file_name, line, bad_token AS place FROM train_checked
    UNION ALL SELECT 'holdout', * FROM holdout_checked
)
WHERE place IS NOT NULL""",
)

SAMPLES_WITHOUT_BLOCKED_SLOTS = build_query(
    TRAIN_SAMPLES,
    """
SELECT line_id, label, count(*) FILTER (blocked)::INT AS dropped,
       concat_ws(' ', '0', string_agg(feature_id, ' ' ORDER BY place) FILTER (NOT blocked)) AS feature_ids
FROM train_samples LEFT JOIN (
    SELECT *, (feature_id >> 32) IN (SELECT slot FROM blocked_slots) AS blocked FROM train_features
) USING (line_id)
GROUP BY line_id, label""",
)

FEATURE_SUPPORT = build_query(
    TRAIN_SAMPLES,
    """
SELECT feature_id, feature_id >> 32 AS slot, count(*) AS occurrences, count(DISTINCT line_id) AS samples,
       count(DISTINCT line_id) FILTER (label = 1) AS positives, min(x) AS min_value, max(x) AS max_value
FROM train_features JOIN train_samples USING (line_id) GROUP BY feature_id""",
)
