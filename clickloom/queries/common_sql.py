"""Shared common table expressions (CTEs) used to build the DuckDB reference queries."""

from __future__ import annotations

_INTEGER = "[+-]?[0-9]+"
_DECIMAL = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_UINT32_MODULUS = 2**32


def build_query(*parts: str) -> str:
    """Build a query from CTEs followed by a final ``SELECT``."""
    return "WITH " + ",".join(parts[:-1]) + parts[-1]


def _parse_integer_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{_INTEGER}') THEN TRY_CAST({expr} AS BIGINT) END"


def _parse_decimal_sql(expr: str, sql_type: str) -> str:
    cast_expr = f"TRY_CAST({expr} AS {sql_type})"
    return f"CASE WHEN regexp_full_match({expr}, '{_DECIMAL}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def build_samples_ctes(source: str) -> str:
    """Build the ``<source>_checked``, ``<source>_samples`` and ``<source>_features`` CTEs from ``<source>_lines``."""
    return f"""
{source}_tokens AS (
    SELECT line_id, place, token,
           {_parse_integer_sql("split_part(token, ':', 1)")} AS feature_id,
           {_parse_decimal_sql("split_part(token, ':', 2)", "FLOAT")} AS x
    FROM (
        SELECT line_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
        FROM (SELECT line_id, string_split(regexp_replace(line, ' +$', ''), ' ') AS tokens FROM {source}_lines)
    )
),
{source}_checked AS (
    SELECT line_id, file_name, line, bad_token
    FROM {source}_lines JOIN (
        SELECT line_id,
               min(place) FILTER (
                   CASE WHEN place = 1 THEN token NOT IN ('0', '1') ELSE feature_id IS NULL OR x IS NULL END
               )::INT AS bad_token
        FROM {source}_tokens GROUP BY line_id
    ) USING (line_id)
    WHERE NOT contains(file_name, '/')
),
{source}_samples AS (
    SELECT line_id, file_name, (line[1] = '1')::INT AS label FROM {source}_checked WHERE bad_token IS NULL
),
{source}_features AS (
    SELECT line_id, place, feature_id, x FROM {source}_tokens SEMI JOIN {source}_samples USING (line_id) WHERE place > 1
)"""


def build_digests_cte(source: str) -> str:
    """Build the ``digests`` CTE, which summarizes each sample's features in scalar columns."""
    return f"""
digests AS (
    SELECT s.*, coalesce(n_features, 0)::INT AS n_features, coalesce(feature_ids, '') AS feature_ids,
           coalesce(value_sum, 0) AS value_sum
    FROM {source}_samples s LEFT JOIN (
        SELECT line_id, count(*) AS n_features, string_agg(feature_id, ' ' ORDER BY place) AS feature_ids,
               sum(x::DOUBLE) AS value_sum
        FROM {source}_features GROUP BY line_id
    ) USING (line_id)
)"""


def build_scores_cte(source: str) -> str:
    """Build the ``scored`` CTE, which scores each sample for every variant in ``variants`` using ``weights``."""
    return f"""
margins AS (
    SELECT variant, line_id, list_reduce(list((w * x)::DOUBLE ORDER BY place), lambda total, term: total + term) AS raw
    FROM (FROM {source}_features UNION ALL SELECT line_id, 0, 0, 1::FLOAT FROM {source}_samples)
    JOIN weights USING (feature_id)
    GROUP BY variant, line_id
),
scored AS (
    SELECT * EXCLUDE (raw), greatest(-50, least(50, coalesce(raw, 0))) AS margin, 1 / (1 + exp(-margin)) AS p
    FROM (SELECT *, unnest((SELECT list(variant) FROM variants)) AS variant FROM {source}_samples)
    LEFT JOIN margins USING (variant, line_id)
)"""


def build_metrics_cte(scores_table: str, group_column: str | None = None) -> str:
    """Build the ``metrics`` CTE from ``p`` and ``label``: one row per ``group_column`` value, or one row overall."""
    key, partition_clause, group_clause = (
        (
            f"{group_column}, ",
            f"PARTITION BY {group_column}",
            f"GROUP BY {group_column}",
        )
        if group_column
        else ("", "", "")
    )
    return f"""
metrics AS (
    SELECT {key}coalesce(sum(c), 0)::BIGINT AS samples, coalesce(sum(k), 0)::BIGINT AS positives,
           sum((tp - k / 2) * (c - k)) / nullif(sum(k) * sum(c - k), 0) AS auc,
           sum(k) / nullif(sum(p * c), 0) AS oe,
           sum(k) / nullif(sum(p), 0) AS oe_compat,
           sum(abs(p - k / c) * c) / sum(c) AS mae,
           sum(abs(p - k // c) * c) / sum(c) AS mae_compat,
           -sum(k * ln(greatest(p, 1e-15)) + (c - k) * ln(greatest(1 - p, 1e-15))) / sum(c) AS log_loss,
           sum(p * c) / sum(c) AS mean_p
    FROM (
        SELECT {key}p, count(*) AS c, sum(label) AS k, sum(sum(label)) OVER ({partition_clause} ORDER BY p DESC) AS tp
        FROM {scores_table} GROUP BY {key}p
    ) {group_clause}
)"""


POSITIVE_ACTION = "coalesce(action_type IN ('2', '21', '3', '7', '18'), false)::INT"
VALID_STATE_PREDICATE = "isfinite(w) AND isfinite(z) AND isfinite(n) AND n >= 0"

POSITION_IDS = f"""
position_words AS (
    SELECT pos, size, list_transform(range(size // 4 + 1), lambda word: list_sum(list_transform(range(4), lambda at_:
        ('0x' || substr(digits || '00000000', word * 8 + at_ * 2 + 1, 2))::INT::HUGEINT << (8 * at_)))) AS words
    FROM (
        SELECT DISTINCT pos, strlen('POS#' || pos) AS size, hex(encode('POS#' || pos)) AS digits
        FROM impression_log WHERE pos IS NOT NULL
    )
),
position_ids AS (
    SELECT pos,
           list_transform(words, lambda k: k * 3432918353 % {_UINT32_MODULUS}) AS multiplied,
           list_transform(multiplied, lambda k: ((k << 15) + (k >> 17)) * 461845907 % {_UINT32_MODULUS}) AS blocks,
           list_reduce(list_prepend(12345, blocks[:-2]),
                       lambda h, k: (((xor(h, k) << 13) + (xor(h, k) >> 19)) * 5 + 3864292196) % {_UINT32_MODULUS}) AS body,
           xor(xor(body, blocks[-1]), size) AS h0,
           xor(h0, h0 >> 16) * 2246822507 % {_UINT32_MODULUS} AS h1,
           xor(h1, h1 >> 13) * 3266489909 % {_UINT32_MODULUS} AS h2,
           (xor(h2, h2 >> 16) % 1000000000)::BIGINT AS feature_id
    FROM position_words
)"""

LOG_SAMPLES = f"""{POSITION_IDS},
log_rows AS MATERIALIZED (
    SELECT row_number() OVER () AS line_id, *,
           coalesce(strftime(TRY_CAST(dt AS DATE), '%Y-%m-%d') = dt AND length(dt) = 10, false) AS dated
    FROM impression_log
),
log_lists AS (
    SELECT *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'ARRAY' THEN text -> '$[*]' END END AS items
    FROM (
        SELECT line_id, 'item' AS side, item_feat AS text FROM log_rows
        UNION ALL SELECT line_id, 'user', user_feat FROM log_rows
    )
),
listed AS (
    SELECT line_id, side, place::INT AS place,
           CASE WHEN json_type(entry, '$.key') = 'VARCHAR' THEN entry ->> '$.key' END AS feature_key,
           {_parse_integer_sql("(entry ->> '$.id')")} AS feature_id,
           {_parse_decimal_sql("(entry ->> '$.value')", "FLOAT")} AS x
    FROM (SELECT line_id, side, unnest(items) AS entry, generate_subscripts(items, 1) AS place FROM log_lists)
),
list_statuses AS (
    SELECT line_id, side,
           CASE WHEN text IS NULL THEN 'missing' WHEN items IS NULL OR faulty THEN 'malformed' ELSE 'ok' END AS status
    FROM log_lists LEFT JOIN (
        SELECT line_id, side, bool_or(feature_key IS NULL OR feature_id IS NULL OR x IS NULL) AS faulty
        FROM listed GROUP BY ALL
    ) USING (line_id, side)
),
log_checked AS (
    SELECT *, item_status = 'ok' AND user_status = 'ok' AS valid
    FROM log_rows JOIN (
        SELECT line_id, max(status) FILTER (side = 'item') AS item_status,
               max(status) FILTER (side = 'user') AS user_status
        FROM list_statuses GROUP BY line_id
    ) USING (line_id)
),
log_samples AS (
    SELECT line_id, request_id, pos, dt, dated, loaded_at, action_type, {POSITIVE_ACTION} AS label
    FROM log_checked WHERE valid
),
log_entries AS (
    SELECT *, NOT CASE side
        WHEN 'item' THEN prefix(feature_key, 'CITY#') AND (suffix(feature_key, 'CTR') OR suffix(feature_key, 'CVR'))
        ELSE prefix(feature_key, 'PRICE#') OR prefix(feature_key, 'SHORT#') OR prefix(feature_key, 'LONG#')
    END AS kept
    FROM listed SEMI JOIN log_samples USING (line_id)
),
named_features AS (
    SELECT line_id, if(side = 'item', 1, 2) * {_UINT32_MODULUS} + place AS place, feature_id, x, feature_key
    FROM log_entries WHERE kept
    UNION ALL
    SELECT line_id, 3 * {_UINT32_MODULUS}, feature_id, 1::FLOAT, 'POS#' || pos FROM log_samples JOIN position_ids USING (pos)
),
log_features AS (SELECT * EXCLUDE (feature_key) FROM named_features),
dated_features AS (SELECT dt, feature_id FROM log_features JOIN log_samples USING (line_id) WHERE dated)"""

TRAIN_SAMPLES = build_samples_ctes("train")
HOLDOUT_SAMPLES = build_samples_ctes("holdout")

SAVED_MODEL = rf"""
saved AS (
    SELECT feature_id, w, z, n
    FROM (
        SELECT line_id, {_parse_integer_sql("tokens[1]")} AS feature_id, {_parse_decimal_sql("tokens[2]", "FLOAT")} AS w,
               {_parse_decimal_sql("tokens[3]", "DOUBLE")} AS z, {_parse_decimal_sql("tokens[4]", "DOUBLE")} AS n
        FROM (
            SELECT line_id, string_split(regexp_replace(line, '^[\x00- ]+|[\x00- ]+$', '', 'g'), ' ') AS tokens
            FROM model_lines
        )
    )
    WHERE feature_id IS NOT NULL AND {VALID_STATE_PREDICATE}
    QUALIFY row_number() OVER (PARTITION BY feature_id ORDER BY line_id DESC) = 1
)"""

SAVED_WEIGHTS = f"""{SAVED_MODEL},
variants AS (SELECT 0 AS variant),
weights AS (SELECT 0 AS variant, feature_id, w FROM saved)"""

CANDIDATE_MODEL = f"""
candidate AS (SELECT * FROM candidate_model WHERE {VALID_STATE_PREDICATE})"""

OUTCOMES = """
outcomes AS (
    SELECT request_id, scored_at, scored_at::DATE AS score_date, abs(p) AS p, label
    FROM served_scores WHERE p BETWEEN 0 AND 1 AND NOT isnan(p) AND label IN (0, 1)
)"""
