"""DuckDB SQL equivalents of the queries in ``clickloom.queries.scoring``."""

from clickloom.queries.common_sql import (
    CANDIDATE_MODEL,
    HOLDOUT_SAMPLES,
    LOG_SAMPLES,
    SAVED_MODEL,
    SAVED_WEIGHTS,
    build_metrics_cte,
    build_scores_cte,
    build_query,
)

_HOLDOUT_METRICS = ",".join(
    [build_scores_cte("holdout"), build_metrics_cte("scored", "variant")]
)

_BOTH_MODELS = f"""{SAVED_MODEL},{CANDIDATE_MODEL},
variants AS (SELECT unnest(['saved', 'candidate']) AS variant),
weights AS (
    SELECT 'saved' AS variant, feature_id, w FROM saved UNION ALL SELECT 'candidate', feature_id, w FROM candidate
)"""

_QUALITY_CTE = """
quality AS (
    SELECT variant, (SELECT count(*) FROM weights WHERE variant = variants.variant) AS model_features,
           (SELECT count(*) FROM weights WHERE variant = variants.variant AND w <> 0) AS nonzero,
           coalesce(samples, 0) AS samples, auc, oe, log_loss
    FROM variants LEFT JOIN metrics USING (variant)
)"""

HOLDOUT_SCORES = build_query(
    HOLDOUT_SAMPLES,
    SAVED_WEIGHTS,
    build_scores_cte("holdout"),
    "SELECT line_id, label, margin, p FROM scored",
)

LOG_SCORES = build_query(
    LOG_SAMPLES,
    SAVED_WEIGHTS,
    build_scores_cte("log"),
    "SELECT request_id, pos, dt, label, p FROM scored",
)

BEST_ITEMS_PER_REQUEST = build_query(
    LOG_SAMPLES,
    SAVED_WEIGHTS,
    """
shown_samples AS (
    SELECT line_id, request_id, item_key FROM log_samples JOIN (
        SELECT line_id, arg_min(feature_key, place) AS item_key
        FROM log_entries WHERE side = 'item' AND prefix(feature_key, 'ITEM#') GROUP BY line_id
    ) USING (line_id)
    WHERE request_id IS NOT NULL
),
shown_features AS (SELECT * FROM log_features WHERE place >> 32 < 3)""",
    build_scores_cte("shown"),
    """
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY p DESC, item_key)::INT AS place, item_key, p
FROM (SELECT request_id, item_key, max(p) AS p FROM scored GROUP BY ALL) QUALIFY place <= 3""",
)

SHOWN_VS_MODEL_ORDER = build_query(
    LOG_SAMPLES,
    SAVED_WEIGHTS,
    """
listed_samples AS (
    FROM log_samples WHERE request_id IS NOT NULL AND regexp_full_match(pos, '[0-9]{1,9}')
    QUALIFY count(DISTINCT label) OVER (PARTITION BY request_id) = 2
),
listed_features AS (SELECT * FROM log_features WHERE place >> 32 < 3)""",
    build_scores_cte("listed"),
    """
orderings AS (SELECT unnest(['shown', 'model']) AS ordering),
ranked AS (
    SELECT *, 1 / log2(1 + row_number() OVER (request ORDER BY sort_key)) AS worth,
           1 / log2(1 + row_number() OVER (request ORDER BY label DESC)) AS best_worth,
           sort_key = min(sort_key) OVER request AS on_top
    FROM (SELECT *, if(ordering = 'shown', pos::DOUBLE, -p) AS sort_key FROM scored, orderings)
    WINDOW request AS (PARTITION BY ordering, request_id)
),
requests AS (
    SELECT ordering, request_id, count(*) AS size, sum(label * shared_worth) / sum(label * best_worth) AS gain,
           avg(label) FILTER (on_top) AS top_share
    FROM (SELECT *, avg(worth) OVER (PARTITION BY ordering, request_id, sort_key) AS shared_worth FROM ranked)
    GROUP BY ALL
)""",
    """
SELECT ordering, count(request_id) AS requests, coalesce(sum(size), 0)::BIGINT AS samples, avg(gain) AS ndcg,
       avg(top_share) AS top_rate
FROM orderings LEFT JOIN requests USING (ordering) GROUP BY ordering""",
)

METRICS_PER_WEEK = build_query(
    LOG_SAMPLES,
    SAVED_WEIGHTS,
    build_scores_cte("log"),
    """
tested AS (
    SELECT unnest(['all', strftime(date_trunc('week', TRY_CAST(dt AS DATE)), '%Y-%m-%d')]) AS test_set, dt, p, label
    FROM scored WHERE dated
)""",
    build_metrics_cte("tested", "test_set"),
    """
SELECT * EXCLUDE (log_loss, mean_p)
FROM (SELECT test_set, count(DISTINCT dt) AS days FROM tested GROUP BY test_set) JOIN metrics USING (test_set)""",
)

TOP_CONTRIBUTIONS = build_query(
    HOLDOUT_SAMPLES,
    SAVED_MODEL,
    """
SELECT line_id, row_number() OVER (PARTITION BY line_id ORDER BY abs(contribution) DESC, feature_id)::INT AS place,
       feature_id, contribution
FROM (
    SELECT line_id, feature_id, sum((w * x)::DOUBLE) AS contribution
    FROM holdout_features JOIN saved USING (feature_id) WHERE feature_id <> 0 GROUP BY ALL
)
WHERE contribution <> 0 QUALIFY place <= 3""",
)

METRICS_PER_POSITION = build_query(
    LOG_SAMPLES,
    SAVED_WEIGHTS,
    build_scores_cte("log"),
    build_metrics_cte("scored", "pos"),
    "SELECT pos, samples, positives, mean_p, oe, auc FROM metrics",
)

SAVED_VS_CANDIDATE = build_query(
    HOLDOUT_SAMPLES,
    _BOTH_MODELS,
    _HOLDOUT_METRICS,
    _QUALITY_CTE,
    """
SELECT variant AS model, * EXCLUDE (variant), row_number() OVER (ORDER BY auc DESC, variant DESC) = 1 AS best
FROM quality""",
)

AUC_GAIN_INTERVAL = build_query(
    HOLDOUT_SAMPLES,
    _BOTH_MODELS,
    _HOLDOUT_METRICS,
    """
placements AS (
    SELECT variant, line_id, label, CASE label
        WHEN 1 THEN (sum(1 - label) OVER rising - sum(1 - label) OVER tied / 2) / nullif(sum(1 - label) OVER whole, 0)
        ELSE (sum(label) OVER falling - sum(label) OVER tied / 2) / nullif(sum(label) OVER whole, 0)
    END AS placement
    FROM scored
    WINDOW whole AS (PARTITION BY variant), tied AS (PARTITION BY variant, p),
           rising AS (PARTITION BY variant ORDER BY p), falling AS (PARTITION BY variant ORDER BY p DESC)
),
reach AS (
    SELECT CASE WHEN count(*) = 2 AND min(size) >= 50 THEN 1.96 * sqrt(sum(spread / size)) END AS width
    FROM (
        SELECT var_samp(d) AS spread, count(*) AS size
        FROM (SELECT label, sum(if(variant = 'saved', -1, 1) * placement) AS d FROM placements GROUP BY line_id, label)
        GROUP BY label
    )
)""",
    """
SELECT saved_auc, candidate_auc, candidate_auc - saved_auc - width AS low, candidate_auc - saved_auc + width AS high
FROM (
    SELECT (SELECT auc FROM metrics WHERE variant = 'saved') AS saved_auc,
           (SELECT auc FROM metrics WHERE variant = 'candidate') AS candidate_auc, width
    FROM reach
)""",
)

SLOT_ABLATION_METRICS = build_query(
    HOLDOUT_SAMPLES,
    SAVED_MODEL,
    """
slots AS (SELECT feature_id >> 32 AS slot, count(DISTINCT line_id) AS affected FROM holdout_features GROUP BY slot),
terms AS (
    SELECT line_id,
           list({'slot': if(place > 0, feature_id >> 32, NULL), 'term': (w * x)::DOUBLE} ORDER BY place) AS terms
    FROM (FROM holdout_features UNION ALL SELECT line_id, 0, 0, 1::FLOAT FROM holdout_samples)
    JOIN saved USING (feature_id) GROUP BY line_id
),
scored AS (
    SELECT slot, label,
           list_transform(terms, lambda t: if(t.slot = slot, 0, t.term)) AS remaining,
           coalesce(list_reduce(remaining, lambda total, term: total + term), 0) AS margin,
           1 / (1 + exp(-greatest(-50, least(50, margin)))) AS p
    FROM (
        SELECT label, terms, unnest(list_append((SELECT list(slot) FROM slots), NULL)) AS slot
        FROM holdout_samples LEFT JOIN terms USING (line_id)
    )
)""",
    build_metrics_cte("scored", "slot"),
    """
SELECT slot, affected AS affected_samples,
       (SELECT auc FROM metrics WHERE slot IS NULL) AS auc_full, auc AS auc_without,
       (SELECT log_loss FROM metrics WHERE slot IS NULL) AS log_loss_full, log_loss AS log_loss_without
FROM slots JOIN metrics USING (slot)""",
)

QUALITY_BEFORE_AND_AFTER_PURGE = build_query(
    HOLDOUT_SAMPLES,
    SAVED_MODEL,
    """
variants AS (SELECT unnest(['before', 'after']) AS variant),
weights AS (
    SELECT 'before' AS variant, feature_id, w FROM saved
    UNION ALL
    SELECT 'after', feature_id, w FROM saved
    WHERE feature_id = 0 OR (feature_id >> 32) NOT IN (SELECT slot FROM blocked_slots)
)""",
    _HOLDOUT_METRICS,
    _QUALITY_CTE,
    "SELECT variant AS stage, * EXCLUDE (variant) FROM quality",
)

QUALITY_PER_L1_THRESHOLD = build_query(
    HOLDOUT_SAMPLES,
    SAVED_MODEL,
    """
variants AS (SELECT unnest([0, 1, 2, 4, 8, 16]) AS variant),
weights AS (
    SELECT variant, feature_id,
           if(abs(z) <= variant, 0, (sign(z) * variant - z) / ((1 + sqrt(n)) / 0.15::FLOAT + 1))::FLOAT AS w
    FROM (SELECT feature_id, z, n, unnest((SELECT list(variant) FROM variants)) AS variant FROM saved)
)""",
    _HOLDOUT_METRICS,
    _QUALITY_CTE,
    "SELECT variant AS lambda1, nonzero, auc, oe, log_loss FROM quality",
)
