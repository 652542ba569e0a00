"""Reference SQL of the deterministic modelling jobs, over views named like the tables."""

from visitlens.plans.analysis_sql import LABELLED_SESSIONS_CTE

_CATEGORIES = ["device_category", "utm_medium", "utm_source", "geo_country", "geo_city"]

# Codes: 0-based rank of each distinct value (null read as 'unknown') in code-point order.
_CODES_CTE = ", codes AS (\n" + "\n  UNION ALL\n".join(
    f"  SELECT '{c}' AS column_name, value, (dense_rank() OVER (ORDER BY value) - 1)::INT AS code\n"
    f"  FROM (SELECT DISTINCT coalesce({c}, 'unknown') AS value FROM sessions)"
    for c in _CATEGORIES
) + "\n)\n"

LABEL_ENCODE_CATEGORIES_SQL = LABELLED_SESSIONS_CTE + _CODES_CTE + "SELECT column_name, value, code FROM codes"


def _scoring_codes_sql() -> str:
    parts = []
    for c in _CATEGORIES:
        parts.append(
            f"""SELECT '{c}' AS column_name, v.value,
  coalesce(
    (SELECT min(l.position) FROM segment_lists l
     WHERE l.list_name = 'score_{c}' AND v.value IS NOT NULL
       AND (contains(lower(v.value), lower(l.item)) OR contains(lower(l.item), lower(v.value)))),
    (SELECT count(*) FROM segment_lists l WHERE l.list_name = 'score_{c}')
  )::INT AS code
FROM (SELECT DISTINCT {c} AS value FROM ga_sessions) v"""
        )
    return "\nUNION ALL\n".join(parts)


ENCODE_SCORING_CATEGORIES_SQL = _scoring_codes_sql()

_TIME_CTE = """
, timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(coalesce(visit_time, ''), '(\\d{1,2}):(\\d{1,2}):(\\d{1,2})')
          AND TRY_CAST(regexp_extract(visit_time, '^(\\d{1,2}):', 1) AS INT) <= 23
          AND TRY_CAST(regexp_extract(visit_time, '^\\d{1,2}:(\\d{1,2}):', 1) AS INT) <= 59
          AND TRY_CAST(regexp_extract(visit_time, ':(\\d{1,2})$', 1) AS INT) <= 59
         THEN TRY_CAST(regexp_extract(visit_time, '^(\\d{1,2}):', 1) AS INT) ELSE 12 END AS visit_hour,
    isodow(visit_date) - 1 AS visit_dayofweek
  FROM flagged
)
"""


def _encoded(suffix: str) -> str:
    return ",\n".join(
        f"  (SELECT code FROM codes k WHERE k.column_name = '{c}' AND k.value = coalesce(t.{c}, 'unknown')) AS {c}{suffix}"
        for c in _CATEGORIES
    )


FEATURES_FULL_SQL = LABELLED_SESSIONS_CTE + _CODES_CTE + _TIME_CTE + f"""
SELECT session_id, converted::INT AS label, visit_number,
  ln(1 + visit_number) AS visit_number_log, visit_hour, visit_dayofweek,
  month(visit_date) AS visit_month, (visit_dayofweek >= 5)::INT AS is_weekend,
  is_organic::INT AS is_organic, is_social::INT AS is_social, is_presence_city::INT AS is_presence_city,
  is_mobile::INT AS is_mobile, is_desktop::INT AS is_desktop, has_campaign::INT AS has_campaign,
  has_keyword::INT AS has_keyword, is_first_visit::INT AS is_first_visit, total_events,
{_encoded('_encoded')}
FROM timed t
"""

FEATURES_FAST_SQL = LABELLED_SESSIONS_CTE + _CODES_CTE + _TIME_CTE + f"""
SELECT session_id,
  (session_id IN (SELECT session_id FROM ga_hits WHERE event_action IN (SELECT item FROM targets)))::INT AS label,
  visit_number, visit_hour, visit_dayofweek,
  is_organic::INT AS is_organic, is_mobile::INT AS is_mobile, is_desktop::INT AS is_desktop,
  is_first_visit::INT AS is_first_visit,
{_encoded('_enc')}
FROM timed t
"""

_FAST = ["visit_number", "visit_hour", "visit_dayofweek", "is_organic", "is_mobile", "is_desktop", "is_first_visit"] + [
    f"{c}_enc" for c in _CATEGORIES
]

# Per feature: P(positive > negative) + ½ P(tie) over all positive/negative pairs.
FEATURE_AUC_SQL = (
    "WITH f AS (\n" + FEATURES_FAST_SQL + "\n), long AS (\n"
    + "\n  UNION ALL\n".join(f"  SELECT '{x}' AS feature, {x}::DOUBLE AS value, label FROM f" for x in _FAST)
    + """
), c AS (
  SELECT feature, value, count(*) FILTER (WHERE label = 1)::DOUBLE AS pos, count(*) FILTER (WHERE label = 0)::DOUBLE AS neg
  FROM long GROUP BY feature, value
), w AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY feature ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM c
)
SELECT feature, sum(pos * (below + 0.5 * neg)) / nullif(sum(pos) * sum(neg), 0) AS auc FROM w GROUP BY feature
"""
)

# Training rows per class after the stratified 80/20 split: each class gives
# floor(t · n_c / n) test rows with t = ceil(0.2 · n); one leftover test row goes
# to the class with the larger fractional part (the converted class on a tie).
BALANCED_CLASS_WEIGHTS_SQL = LABELLED_SESSIONS_CTE + """
, classes AS (
  SELECT converted, count(*) AS n_c FROM labelled GROUP BY converted
), quota AS (
  SELECT converted, n_c, sum(n_c) OVER () AS n, ceil(0.2 * sum(n_c) OVER ()) AS t FROM classes
), parts AS (
  SELECT *, floor(t * n_c / n) AS base, t * n_c / n - floor(t * n_c / n) AS frac FROM quota
), ranked AS (
  SELECT *, t - sum(base) OVER () AS leftover,
         row_number() OVER (ORDER BY frac DESC, converted::INT DESC) AS pick FROM parts
), train AS (
  SELECT converted, (n_c - base - CASE WHEN pick <= leftover THEN 1 ELSE 0 END)::BIGINT AS train_rows FROM ranked
)
SELECT converted, train_rows, sum(train_rows) OVER () / (2.0 * train_rows) AS weight FROM train
"""


def _request_number(field: str, default: int) -> str:
    path = f"'$.{field}'"
    t = f"json_type(body, {path})"
    s = f"json_extract_string(body, {path})"
    return f"""CASE
      WHEN json_extract(body, {path}) IS NULL THEN {default}
      WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({s} AS INTEGER)
      WHEN {t} = 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST({s} AS DOUBLE)) AS INTEGER)
      WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(trim({s}, ' \\t\\n\\r') AS INTEGER)
      END"""


def _request_code(column: str) -> str:
    v = f"json_extract_string(body, '$.{column}')"
    return f"""coalesce(
      (SELECT min(l.position) FROM segment_lists l
       WHERE l.list_name = 'score_{column}' AND {v} IS NOT NULL
         AND (contains(lower({v}), lower(l.item)) OR contains(lower(l.item), lower({v})))),
      (SELECT count(*) FROM segment_lists l WHERE l.list_name = 'score_{column}'))::INT"""


# One row per request: JSON validity, numbers with defaults for absent keys,
# flags on exact values and vocabulary codes; invalid requests carry nulls.
REQUEST_FEATURES_SQL = f"""
WITH checked AS (
  SELECT request_id, body, coalesce(json_valid(body), false) AS parses FROM score_requests
), r AS (
  -- Bodies that are not one object are replaced before any extraction.
  SELECT request_id, CASE WHEN parses AND json_type(CASE WHEN parses THEN body END) = 'OBJECT' THEN body ELSE '{{}}' END AS body,
    coalesce(parses AND json_type(CASE WHEN parses THEN body END) = 'OBJECT', false) AS is_object
  FROM checked
), n AS (
  SELECT request_id, body, is_object,
    CASE WHEN is_object THEN {_request_number('visit_number', 1)} END AS visit_number,
    CASE WHEN is_object THEN {_request_number('visit_hour', 12)} END AS visit_hour,
    CASE WHEN is_object THEN {_request_number('visit_dayofweek', 0)} END AS visit_dayofweek
  FROM r
), v AS (
  SELECT *, is_object AND visit_number IS NOT NULL AND visit_hour IS NOT NULL AND visit_dayofweek IS NOT NULL AS valid
  FROM n
)
SELECT request_id, valid,
  CASE WHEN valid THEN visit_number END AS visit_number,
  CASE WHEN valid THEN visit_hour END AS visit_hour,
  CASE WHEN valid THEN visit_dayofweek END AS visit_dayofweek,
  CASE WHEN valid THEN coalesce(json_extract_string(body, '$.utm_medium') IN
    (SELECT item FROM segment_lists WHERE list_name = 'organic_medium'), false)::INT END AS is_organic,
  CASE WHEN valid THEN coalesce(json_extract_string(body, '$.device_category') = 'mobile', false)::INT END AS is_mobile,
  CASE WHEN valid THEN coalesce(json_extract_string(body, '$.device_category') = 'desktop', false)::INT END AS is_desktop,
  CASE WHEN valid THEN (visit_number = 1)::INT END AS is_first_visit,
  {", ".join(f"CASE WHEN valid THEN {_request_code(c)} END AS {c}_enc" for c in _CATEGORIES)}
FROM v
"""
