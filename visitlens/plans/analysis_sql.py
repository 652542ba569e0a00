"""Reference SQL of the analysis jobs, for checking them on a second engine.

Each constant states in plain SQL what the job of the same name returns, over
views named like the tables. Stored order of ga_sessions is the scan order of
its single file, which ``row_number() OVER ()`` numbers.
"""

# Deduplicated sessions (first stored row per session_id) and their labels.
LABELLED_SESSIONS_CTE = """
WITH stored AS (
  SELECT *, row_number() OVER () AS stored_pos FROM ga_sessions
), sessions AS (
  SELECT * EXCLUDE (stored_pos, key_pos) FROM (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY stored_pos) AS key_pos FROM stored
  ) WHERE key_pos = 1
), targets AS (
  SELECT item FROM segment_lists WHERE list_name = 'target_action'
), hit_totals AS (
  SELECT session_id,
         count(*) AS total_events,
         count(*) FILTER (WHERE event_action IN (SELECT item FROM targets)) AS target_events
  FROM ga_hits WHERE session_id IS NOT NULL GROUP BY session_id
), labelled AS (
  SELECT s.*, coalesce(h.target_events, 0) > 0 AS converted,
         coalesce(h.total_events, 0) AS total_events,
         coalesce(h.target_events, 0) AS target_events
  FROM sessions s LEFT JOIN hit_totals h ON s.session_id = h.session_id
), flagged AS (
  SELECT *,
    coalesce(utm_medium IN (SELECT item FROM segment_lists WHERE list_name = 'organic_medium'), false) AS is_organic,
    coalesce(utm_source IN (SELECT item FROM segment_lists WHERE list_name = 'social_source'), false) AS is_social,
    coalesce(geo_city IN (SELECT item FROM segment_lists WHERE list_name = 'presence_city'), false) AS is_presence_city,
    coalesce(device_category = 'mobile', false) AS is_mobile,
    coalesce(device_category = 'desktop', false) AS is_desktop,
    utm_campaign IS NOT NULL AS has_campaign,
    utm_keyword IS NOT NULL AS has_keyword,
    coalesce(visit_number = 1, false) AS is_first_visit
  FROM labelled
)
"""

VISITS_BY_MONTH_SQL = LABELLED_SESSIONS_CTE + """
SELECT strftime(visit_date, '%Y-%m') AS visit_month, count(*) AS visits
FROM labelled GROUP BY 1 ORDER BY 1
"""

DEVICE_DISTRIBUTION_SQL = LABELLED_SESSIONS_CTE + """
SELECT device_category, count(*) AS visits FROM labelled
WHERE device_category IS NOT NULL GROUP BY 1
"""

MEDIUM_DISTRIBUTION_SQL = LABELLED_SESSIONS_CTE + """
SELECT utm_medium, count(*) AS visits FROM labelled
WHERE utm_medium IS NOT NULL GROUP BY 1
"""

TOP_SOURCES_SQL = LABELLED_SESSIONS_CTE + """
SELECT utm_source, count(*) AS visits FROM labelled
WHERE utm_source IS NOT NULL GROUP BY 1 ORDER BY visits DESC, utm_source LIMIT 10
"""

TOP_CITIES_SQL = LABELLED_SESSIONS_CTE + """
SELECT geo_city, count(*) AS visits FROM labelled
WHERE geo_city IS NOT NULL GROUP BY 1 ORDER BY visits DESC, geo_city LIMIT 15
"""

TOP_MEDIUMS_SHARE_SQL = LABELLED_SESSIONS_CTE + """
, top6 AS (
  SELECT utm_medium, count(*) AS visits FROM labelled
  WHERE utm_medium IS NOT NULL GROUP BY 1 ORDER BY visits DESC, utm_medium LIMIT 6
)
SELECT utm_medium, visits, 100.0 * visits / sum(visits) OVER () AS share_pct FROM top6
"""

CR_BY_DEVICE_SQL = LABELLED_SESSIONS_CTE + """
SELECT device_category, count(*) AS visits,
       100.0 * count(*) FILTER (WHERE converted) / count(*) AS cr
FROM labelled WHERE device_category IS NOT NULL GROUP BY 1
"""

CR_ORGANIC_VS_PAID_SQL = LABELLED_SESSIONS_CTE + """
SELECT CASE WHEN is_organic THEN 'organic' ELSE 'paid' END AS segment, count(*) AS visits,
       100.0 * (count(*) FILTER (WHERE converted) / count(*)) AS cr
FROM flagged GROUP BY 1
"""

CR_PRESENCE_VS_OTHER_SQL = LABELLED_SESSIONS_CTE + """
SELECT CASE WHEN is_presence_city THEN 'presence_city' ELSE 'other_region' END AS segment,
       count(*) AS visits,
       100.0 * (count(*) FILTER (WHERE converted) / count(*)) AS cr
FROM flagged GROUP BY 1
"""


def _breakdown_sql(dim: str, limit: int | None) -> str:
    tail = f" ORDER BY visits DESC, {dim} LIMIT {limit}" if limit else ""
    return LABELLED_SESSIONS_CTE + f"""
SELECT {dim}, count(*) AS visits, count(*) FILTER (WHERE converted) AS conversions,
       100.0 * count(*) FILTER (WHERE converted) / count(*) AS cr
FROM labelled WHERE {dim} IS NOT NULL GROUP BY 1{tail}
"""


CONVERSION_BY_SOURCE_SQL = _breakdown_sql("utm_source", 10)
CONVERSION_BY_DEVICE_SQL = _breakdown_sql("device_category", None)
CONVERSION_BY_CITY_SQL = _breakdown_sql("geo_city", 10)
CONVERSION_BY_CAMPAIGN_SQL = _breakdown_sql("utm_campaign", 10)

CLASSIFY_PAGE_TYPES_SQL = """
WITH markers AS (SELECT item FROM segment_lists WHERE list_name = 'product_page_marker'),
typed AS (
  SELECT session_id,
         CASE WHEN EXISTS (SELECT 1 FROM markers m WHERE contains(h.hit_page_path, m.item))
              THEN 'car_card' ELSE 'other' END AS page_type
  FROM ga_hits h WHERE hit_page_path IS NOT NULL
)
SELECT page_type, count(*) AS hits, count(DISTINCT session_id) AS sessions FROM typed GROUP BY 1
"""

PRODUCT_VIEW_CAMPAIGNS_SQL = LABELLED_SESSIONS_CTE + """
, markers AS (SELECT item FROM segment_lists WHERE list_name = 'product_page_marker'),
viewers AS (
  SELECT DISTINCT session_id FROM ga_hits h
  WHERE hit_page_path IS NOT NULL
    AND EXISTS (SELECT 1 FROM markers m WHERE contains(h.hit_page_path, m.item))
)
SELECT utm_campaign, count(*) AS visits, count(*) FILTER (WHERE converted) AS conversions,
       100.0 * count(*) FILTER (WHERE converted) / count(*) AS cr
FROM labelled WHERE utm_campaign IS NOT NULL AND session_id IN (SELECT session_id FROM viewers)
GROUP BY 1 ORDER BY visits DESC, utm_campaign LIMIT 10
"""

SOCIAL_COMPARISON_SQL = LABELLED_SESSIONS_CTE + """
, seg AS (
  SELECT CASE WHEN is_social THEN 'social' ELSE 'other' END AS segment, count(*) AS visits,
         count(*) FILTER (WHERE converted) AS conversions,
         100.0 * count(*) FILTER (WHERE converted) / count(*) AS cr
  FROM flagged GROUP BY 1
)
SELECT segment, visits, conversions, cr,
       coalesce(max(cr) FILTER (WHERE segment = 'social') OVER ()
                > max(cr) FILTER (WHERE segment = 'other') OVER (), false) AS recommend_more_social
FROM seg
"""

CONTINGENCY_TABLES_SQL = LABELLED_SESSIONS_CTE + """
, cells AS (
  SELECT 'organic' AS hypothesis, is_organic AS g, converted FROM flagged
  UNION ALL SELECT 'mobile', is_mobile, converted FROM flagged
  UNION ALL SELECT 'presence_city', is_presence_city, converted FROM flagged
), t AS (
  SELECT h.hypothesis,
    (SELECT count(*) FROM cells x WHERE x.hypothesis = h.hypothesis AND x.g AND x.converted) AS a,
    (SELECT count(*) FROM cells x WHERE x.hypothesis = h.hypothesis AND x.g AND NOT x.converted) AS b,
    (SELECT count(*) FROM cells x WHERE x.hypothesis = h.hypothesis AND NOT x.g AND x.converted) AS c,
    (SELECT count(*) FROM cells x WHERE x.hypothesis = h.hypothesis AND NOT x.g AND NOT x.converted) AS d
  FROM (VALUES ('organic'), ('mobile'), ('presence_city')) h(hypothesis)
)
SELECT hypothesis, a, b, c, d, a + b AS n1, c + d AS n2,
       CASE WHEN a + b > 0 THEN a::DOUBLE / (a + b) END AS cr1,
       CASE WHEN c + d > 0 THEN c::DOUBLE / (c + d) END AS cr2
FROM t
"""

HYPOTHESIS_SUITE_SQL = CONTINGENCY_TABLES_SQL.replace(
    "SELECT hypothesis, a, b, c, d, a + b AS n1, c + d AS n2,",
    ", tt AS (SELECT hypothesis, a::DOUBLE a, b::DOUBLE b, c::DOUBLE c, d::DOUBLE d FROM t)\n"
    "SELECT hypothesis,",
).replace(
    "       CASE WHEN c + d > 0 THEN c::DOUBLE / (c + d) END AS cr2\nFROM t",
    "       CASE WHEN c + d > 0 THEN c::DOUBLE / (c + d) END AS cr2,\n"
    "       CASE WHEN (a+b)*(c+d)*(a+c)*(b+d) > 0 THEN (a+b+c+d) * pow(greatest(abs(a*d - b*c) - (a+b+c+d)/2, 0), 2)\n"
    "            / ((a+b)*(c+d)*(a+c)*(b+d)) END AS chi2,\n"
    "       CASE WHEN (a+b)*(c+d)*(a+c)*(b+d) > 0 THEN sqrt((a+b+c+d) * pow(greatest(abs(a*d - b*c) - (a+b+c+d)/2, 0), 2)\n"
    "            / ((a+b)*(c+d)*(a+c)*(b+d)) / (a+b+c+d)) END AS cramers_v,\n"
    "       coalesce((a+b+c+d) * pow(greatest(abs(a*d - b*c) - (a+b+c+d)/2, 0), 2)\n"
    "            / nullif((a+b)*(c+d)*(a+c)*(b+d), 0) > 3.841458820694124, false) AS significant\nFROM tt",
)

_CORRELATION_VARIABLES = ["visit_number", "device_code", "is_organic", "is_presence_city", "converted"]


def _correlation_sql() -> str:
    cells = []
    for a in _CORRELATION_VARIABLES:
        for b in _CORRELATION_VARIABLES:
            r = "1.0" if a == b else f"corr({b}, {a})"
            cells.append(
                f"SELECT '{a}' AS a, '{b}' AS b, CASE WHEN var_pop({a}) FILTER (WHERE {b} IS NOT NULL) > 0 "
                f"AND var_pop({b}) FILTER (WHERE {a} IS NOT NULL) > 0 THEN {r} END AS r FROM v"
            )
    return LABELLED_SESSIONS_CTE + """
, v AS (
  SELECT visit_number::DOUBLE AS visit_number,
         (CASE device_category WHEN 'desktop' THEN 0 WHEN 'mobile' THEN 1 WHEN 'tablet' THEN 2 END)::DOUBLE AS device_code,
         is_organic::INT::DOUBLE AS is_organic, is_presence_city::INT::DOUBLE AS is_presence_city,
         converted::INT::DOUBLE AS converted
  FROM flagged
)
""" + "\nUNION ALL\n".join(cells)


CORRELATION_MATRIX_SQL = _correlation_sql()

MISSING_VALUE_PROFILE_SQL = LABELLED_SESSIONS_CTE + """
, n AS (SELECT count(*)::DOUBLE AS n FROM sessions),
nulls AS (
  UNPIVOT (
    SELECT
      count(*) FILTER (WHERE session_id IS NULL) AS session_id,
      count(*) FILTER (WHERE client_id IS NULL) AS client_id,
      count(*) FILTER (WHERE visit_date IS NULL) AS visit_date,
      count(*) FILTER (WHERE visit_time IS NULL) AS visit_time,
      count(*) FILTER (WHERE visit_number IS NULL) AS visit_number,
      count(*) FILTER (WHERE utm_source IS NULL) AS utm_source,
      count(*) FILTER (WHERE utm_medium IS NULL) AS utm_medium,
      count(*) FILTER (WHERE utm_campaign IS NULL) AS utm_campaign,
      count(*) FILTER (WHERE utm_adcontent IS NULL) AS utm_adcontent,
      count(*) FILTER (WHERE utm_keyword IS NULL) AS utm_keyword,
      count(*) FILTER (WHERE device_category IS NULL) AS device_category,
      count(*) FILTER (WHERE device_os IS NULL) AS device_os,
      count(*) FILTER (WHERE device_brand IS NULL) AS device_brand,
      count(*) FILTER (WHERE device_model IS NULL) AS device_model,
      count(*) FILTER (WHERE device_screen_resolution IS NULL) AS device_screen_resolution,
      count(*) FILTER (WHERE device_browser IS NULL) AS device_browser,
      count(*) FILTER (WHERE geo_country IS NULL) AS geo_country,
      count(*) FILTER (WHERE geo_city IS NULL) AS geo_city
    FROM sessions
  ) ON COLUMNS(*) INTO NAME column_name VALUE nulls
)
SELECT column_name, round_even(nulls / n * 100 * 100, 0) / 100 AS missing_pct
FROM nulls, n WHERE round_even(nulls / n * 100 * 100, 0) / 100 > 0
"""

DUPLICATE_SESSION_COUNT_SQL = """
SELECT count(*) AS rows, count(DISTINCT session_id) AS distinct_sessions,
       count(*) - count(DISTINCT session_id) AS duplicate_rows
FROM ga_sessions
"""

TABLE_SHAPE_SQL = """
SELECT 'ga_sessions' AS table_name, count(*) AS rows, 18 AS columns FROM ga_sessions
UNION ALL SELECT 'ga_hits', count(*), 11 FROM ga_hits
"""

DEDUP_SESSIONS_KEEP_FIRST_SQL = LABELLED_SESSIONS_CTE + """
SELECT * FROM sessions
"""

PREVIEW_ROWS_SQL = LABELLED_SESSIONS_CTE + """
SELECT session_id, visit_date, utm_source, device_category FROM sessions
ORDER BY session_id LIMIT 3
"""

ORPHAN_HITS_SQL = """
SELECT session_id, count(*) AS hits, min(hit_date) AS first_hit_date, max(hit_date) AS last_hit_date
FROM ga_hits h
WHERE session_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ga_sessions s WHERE s.session_id = h.session_id)
GROUP BY session_id
"""

LABEL_SESSIONS_SQL = LABELLED_SESSIONS_CTE + """
SELECT session_id, converted FROM labelled
"""

SESSION_HIT_COUNTS_SQL = LABELLED_SESSIONS_CTE + """
SELECT session_id, total_events, target_events, total_events > 0 AS has_hits FROM labelled
"""

TARGET_SESSIONS_SQL = """
SELECT session_id, count(*) AS target_hits FROM ga_hits
WHERE session_id IS NOT NULL
  AND event_action IN (SELECT item FROM segment_lists WHERE list_name = 'target_action')
GROUP BY session_id
"""

SESSION_FLAGS_SQL = LABELLED_SESSIONS_CTE + """
SELECT session_id, is_organic, is_social, is_presence_city, is_mobile, is_desktop,
       has_campaign, has_keyword, is_first_visit
FROM flagged
"""

VISIT_TIME_FEATURES_SQL = LABELLED_SESSIONS_CTE + """
, parts AS (
  SELECT session_id, visit_date, visit_number,
         regexp_extract(visit_time, '^(\\d{1,2}):(\\d{1,2}):(\\d{1,2})$', ['h', 'm', 's']) AS p,
         regexp_full_match(coalesce(visit_time, ''), '(\\d{1,2}):(\\d{1,2}):(\\d{1,2})') AS ok
  FROM sessions
)
SELECT session_id,
       CASE WHEN ok AND TRY_CAST(p.h AS INT) <= 23 AND TRY_CAST(p.m AS INT) <= 59 AND TRY_CAST(p.s AS INT) <= 59
            THEN TRY_CAST(p.h AS INT) ELSE 12 END AS visit_hour,
       isodow(visit_date) - 1 AS visit_dayofweek,
       month(visit_date) AS visit_month,
       isodow(visit_date) - 1 >= 5 AS is_weekend,
       ln(1 + visit_number) AS visit_number_log
FROM parts
"""

TARGET_SESSION_COUNT_SQL = """
SELECT count(DISTINCT session_id)::DOUBLE AS approx_sessions FROM ga_hits
WHERE event_action IN (SELECT item FROM segment_lists WHERE list_name = 'target_action')
"""

PRODUCT_VIEWER_COUNT_SQL = """
SELECT count(DISTINCT session_id)::DOUBLE AS approx_sessions FROM ga_hits h
WHERE hit_page_path IS NOT NULL
  AND EXISTS (SELECT 1 FROM segment_lists m WHERE m.list_name = 'product_page_marker'
              AND contains(h.hit_page_path, m.item))
"""

CONVERSION_SUMMARY_SQL = HYPOTHESIS_SUITE_SQL.replace(
    "SELECT hypothesis,\n", ", suite AS (SELECT hypothesis,\n", 1
).replace("FROM tt", "FROM tt)", 1) + """
SELECT (SELECT count(*) FROM labelled) AS total_sessions,
       (SELECT count(*) FILTER (WHERE converted) FROM labelled) AS total_conversions,
       100.0 * (SELECT count(*) FILTER (WHERE converted) FROM labelled) / nullif((SELECT count(*) FROM labelled), 0) AS overall_CR,
       (SELECT significant FROM suite WHERE hypothesis = 'organic') AS hypothesis_1_significant,
       (SELECT significant FROM suite WHERE hypothesis = 'mobile') AS hypothesis_2_significant,
       (SELECT significant FROM suite WHERE hypothesis = 'presence_city') AS hypothesis_3_significant
"""

CONVERSION_BY_VISIT_HOUR_SQL = VISIT_TIME_FEATURES_SQL.replace(
    "SELECT session_id,\n       CASE WHEN ok", "SELECT session_id, converted,\n       CASE WHEN ok", 1
).replace("  SELECT session_id, visit_date, visit_number,", "  SELECT session_id, visit_date, visit_number, converted,", 1).replace(
    "  FROM sessions\n)", "  FROM labelled\n)", 1
)
CONVERSION_BY_VISIT_HOUR_SQL = (
    "SELECT visit_hour, count(*) AS visits, count(*) FILTER (WHERE converted) AS conversions,\n"
    "       100.0 * count(*) FILTER (WHERE converted) / count(*) AS cr\n"
    "FROM (\n" + CONVERSION_BY_VISIT_HOUR_SQL + "\n) GROUP BY visit_hour"
)

CAR_DEMAND_SQL = LABELLED_SESSIONS_CTE + """
, pages AS (
  SELECT session_id, split_part(split_part(hit_page_path, '?', 1), '#', 1) AS page FROM ga_hits
), cars AS (
  SELECT session_id, string_split(substr(page, strpos(page, '/cars/all/') + 10), '/') AS parts
  FROM pages WHERE contains(page, '/cars/all/')
), viewed AS (
  SELECT DISTINCT session_id, parts[1] AS brand, parts[2] AS model FROM cars WHERE parts[1] <> '' AND parts[2] <> ''
)
SELECT brand, model, count(*) AS visits, count(*) FILTER (WHERE converted) AS conversions,
       100.0 * count(*) FILTER (WHERE converted) / count(*) AS cr
FROM viewed JOIN labelled USING (session_id) GROUP BY brand, model
"""

CONVERSION_JOURNEYS_SQL = """
WITH steps AS (
  SELECT DISTINCT session_id, hit_number, hit_date, hit_page_path, event_action,
         event_action IN (SELECT item FROM segment_lists WHERE list_name = 'target_action') AS is_target
  FROM ga_hits WHERE session_id IS NOT NULL
), ordered AS (
  SELECT *, row_number() OVER w - 1 AS hits_before, first_value(hit_page_path) OVER w AS entry_page,
         lag(event_action) OVER w AS previous_action
  FROM steps WINDOW w AS (PARTITION BY session_id ORDER BY hit_number)
)
SELECT session_id, event_action AS target_action, hit_date AS conversion_date, hits_before, entry_page, previous_action
FROM ordered WHERE is_target
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY hit_number) = 1
"""
