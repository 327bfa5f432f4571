"""DuckDB SQL equivalents of the queries in ``clickloom.queries.models``."""

from clickloom.queries.common_sql import (
    CANDIDATE_MODEL,
    HOLDOUT_SAMPLES,
    LOG_SAMPLES,
    SAVED_MODEL,
    VALID_STATE_PREDICATE,
    build_query,
)

_AVERAGED = f"""
averaged AS (
    SELECT feature_id, count(*) AS shards, avg(w::DOUBLE)::FLOAT AS w, avg(z) AS z, avg(n) AS n
    FROM (SELECT DISTINCT * FROM shard_states WHERE cnt > 0 AND {VALID_STATE_PREDICATE}) GROUP BY feature_id
)"""


def _build_reconciled_cte(states_table: str) -> str:
    return f"""
reconciled AS (
    SELECT * REPLACE (if(abs(z) <= 1, 0, w) AS w) FROM (
        SELECT * REPLACE (if(w = 0, z, -((1 + sqrt(n)) / 0.15::FLOAT + 1) * w - sign(w)) AS z) FROM {states_table}
    )
)"""


SAVED_STATES = build_query(SAVED_MODEL, "SELECT * FROM saved")

VALID_CANDIDATE_STATES = build_query(CANDIDATE_MODEL, "SELECT * FROM candidate")

MERGED_STATES = build_query(
    SAVED_MODEL,
    CANDIDATE_MODEL,
    """
SELECT *, if(feature_id IN (SELECT feature_id FROM saved), 'replaced', 'inserted') AS outcome FROM candidate
UNION ALL SELECT *, 'kept' FROM saved ANTI JOIN candidate USING (feature_id)""",
)

SERVING_WEIGHTS = build_query(
    SAVED_MODEL,
    "SELECT feature_id, feature_id >> 32 AS slot, w FROM saved WHERE w <> 0",
)

AVERAGED_STATES = build_query(_AVERAGED, "SELECT * FROM averaged")

RECONCILED_STATES = build_query(
    CANDIDATE_MODEL, _build_reconciled_cte("candidate"), "SELECT * FROM reconciled"
)

STATES_AFTER_EPOCH = build_query(
    SAVED_MODEL,
    _AVERAGED,
    _build_reconciled_cte("averaged"),
    """
SELECT * FROM reconciled
UNION ALL SELECT feature_id, 0, w, z, n FROM saved ANTI JOIN reconciled USING (feature_id)""",
)

DIFF_BY_SLOT = build_query(
    SAVED_MODEL,
    CANDIDATE_MODEL,
    """
SELECT feature_id >> 32 AS slot, count(*) FILTER (old_w IS NULL) AS added, count(*) FILTER (new_w IS NULL) AS removed,
       count(old_w + new_w) AS shared, count(*) FILTER (sign(old_w) * sign(new_w) < 0) AS sign_flips,
       max(abs(change)) AS max_change, sqrt(sum(change * change)) AS distance
FROM (
    SELECT feature_id, saved.w::DOUBLE AS old_w, candidate.w::DOUBLE AS new_w,
           coalesce(new_w, 0) - coalesce(old_w, 0) AS change
    FROM saved FULL JOIN candidate USING (feature_id)
)
GROUP BY slot""",
)

COVERAGE_BY_SLOT = build_query(
    SAVED_MODEL,
    HOLDOUT_SAMPLES,
    """
SELECT feature_id >> 32 AS slot, count(DISTINCT feature_id) FILTER (w IS NOT NULL) AS model_features,
       count(DISTINCT feature_id) FILTER (w <> 0) AS nonzero, count(line_id) AS occurrences,
       count(*) FILTER (w IS NULL) AS unknown_occurrences, count(DISTINCT feature_id) FILTER (w IS NULL) AS unknown_ids,
       count(*) FILTER (line_id IS NULL) AS unused_features
FROM saved FULL JOIN holdout_features USING (feature_id) GROUP BY slot""",
)

NAMED_TOP_WEIGHTS = build_query(
    SAVED_MODEL,
    LOG_SAMPLES,
    """
SELECT slot, place, feature_id, w, feature_key, coalesce(occurrences, 0)::BIGINT AS occurrences
FROM (
    SELECT feature_id >> 32 AS slot, feature_id, w,
           row_number() OVER (PARTITION BY slot ORDER BY abs(w) DESC, feature_id)::INT AS place
    FROM saved WHERE w <> 0 QUALIFY place <= 10
) LEFT JOIN (
    SELECT feature_id, first(feature_key ORDER BY uses DESC, feature_key) AS feature_key, sum(uses) AS occurrences
    FROM (SELECT feature_id, feature_key, count(*) AS uses FROM named_features GROUP BY ALL) GROUP BY feature_id
) USING (feature_id)""",
)

FEATURE_EXPIRY_STATUS = build_query(
    SAVED_MODEL,
    LOG_SAMPLES,
    """
SELECT feature_id, last_seen,
       coalesce(feature_id <> 0 AND coalesce(last_seen, '') < (
           SELECT (max(dt)::DATE - 6)::VARCHAR FROM log_samples WHERE dated
       ), false) AS expired
FROM saved
LEFT JOIN (SELECT feature_id, max(dt) AS last_seen FROM dated_features GROUP BY feature_id) USING (feature_id)""",
)

SHARD_DISAGREEMENT = f"""
SELECT feature_id >> 32 AS slot, count(*) AS features, count(*) FILTER (shards > 1) AS shared_features,
       count(*) FILTER (conflict) AS sign_conflicts, avg(spread) FILTER (shards > 1) AS mean_spread,
       max(spread) FILTER (shards > 1) AS max_spread
FROM (
    SELECT feature_id, count(DISTINCT shard) AS shards, bool_or(w < 0) AND bool_or(w > 0) AS conflict,
           max(w)::DOUBLE - min(w) AS spread
    FROM shard_states WHERE cnt > 0 AND {VALID_STATE_PREDICATE} GROUP BY feature_id
)
GROUP BY slot"""

WEIGHT_SHIFTS = build_query(
    SAVED_MODEL,
    """
SELECT feature_id >> 32 AS slot, count(*) AS features, count(*) FILTER (w <> 0 AND implied = 0) AS would_vanish,
       count(*) FILTER (w = 0 AND implied <> 0) AS would_appear,
       avg(abs(implied::DOUBLE - w)) AS mean_jump, max(abs(implied::DOUBLE - w)) AS max_jump
FROM (SELECT *, if(abs(z) <= 1, 0, (sign(z) - z) / ((1 + sqrt(n)) / 0.15::FLOAT + 1))::FLOAT AS implied FROM saved)
GROUP BY slot""",
)
