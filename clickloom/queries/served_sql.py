"""DuckDB SQL equivalents of the queries in ``clickloom.queries.served``."""

from clickloom.queries.common_sql import OUTCOMES, build_metrics_cte, build_query

_CURVE = f"""{OUTCOMES},
curve AS (
    SELECT *, (sum(negatives) OVER falling)::BIGINT AS fp, (sum(positives) OVER falling)::BIGINT AS tp
    FROM (
        SELECT p, count(*) FILTER (label = 0) AS negatives, count(*) FILTER (label = 1) AS positives
        FROM outcomes GROUP BY p
    )
    WINDOW falling AS (ORDER BY p DESC)
)"""

ROC_CURVE = build_query(_CURVE, "SELECT * FROM curve")

OVERALL_METRICS = build_query(
    OUTCOMES, build_metrics_cte("outcomes"), "SELECT * EXCLUDE (mean_p) FROM metrics"
)

DAILY_METRICS = build_query(
    OUTCOMES,
    build_metrics_cte("outcomes", "score_date"),
    "SELECT score_date, samples, positives, auc, oe, mae, log_loss FROM metrics WHERE score_date IS NOT NULL",
)

AUC_WITHIN_REQUESTS = build_query(
    OUTCOMES,
    build_metrics_cte("outcomes", "request_id"),
    """
SELECT count(*) AS requests, count(auc) AS mixed_requests,
       coalesce(sum(samples) FILTER (auc IS NOT NULL), 0)::BIGINT AS mixed_samples,
       avg(auc) AS mean_auc, sum(auc * samples) / mixed_samples AS weighted_auc
FROM metrics WHERE request_id IS NOT NULL""",
)

SCORE_BANDS = build_query(
    OUTCOMES,
    """
SELECT band, count(*) AS samples, sum(label)::BIGINT AS positives, min(p) AS min_p, max(p) AS max_p, avg(p) AS mean_p,
       avg(label) AS positive_rate,
       sum(sum(label)) OVER (ORDER BY band) / nullif(sum(sum(label)) OVER (), 0) AS captured
FROM (SELECT *, (1 + 10 * (rank() OVER (ORDER BY p DESC) - 1) // count(*) OVER ())::INT AS band FROM outcomes)
GROUP BY band""",
)

THRESHOLDS_PER_BUDGET = build_query(
    _CURVE,
    """
SELECT *, tp / nullif(tp + fp, 0) AS "precision", tp / nullif((SELECT max(tp) FROM curve), 0) AS recall
FROM (
    SELECT budget_percent, min(p) AS threshold, coalesce(arg_min(fp, p), 0) AS fp, coalesce(arg_min(tp, p), 0) AS tp
    FROM (SELECT unnest([1, 5, 10, 20]) AS budget_percent, (SELECT max(fp) FROM curve) AS all_negatives)
    LEFT JOIN curve ON 100 * fp <= budget_percent * all_negatives
    GROUP BY budget_percent
)""",
)
