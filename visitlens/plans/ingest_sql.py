"""Reference SQL of drop-file jobs, over DuckDB's JSON functions and views named like the tables."""

from visitlens.schemas import HIT_COLUMNS, SESSION_COLUMNS

# Every element of the 'sessions' and 'hits' arrays of read files whose body is one object.
_RECORDS_CTE = """
WITH files AS (
  SELECT file_name, CASE WHEN coalesce(json_valid(body), false) THEN body END AS body
  FROM drop_files WHERE suffix(file_name, '.json')
), objects AS (
  SELECT file_name, body FROM files WHERE body IS NOT NULL AND json_type(body) = 'OBJECT'
), arrays AS (
  SELECT file_name, 'session' AS kind, json_extract(body, '$.sessions') AS arr FROM objects
  UNION ALL
  SELECT file_name, 'hit', json_extract(body, '$.hits') FROM objects
), records AS (
  SELECT file_name, kind, i::INT AS position, json_extract(arr, '$[' || i || ']') AS el
  FROM arrays, range(CASE WHEN json_type(arr) = 'ARRAY' THEN json_array_length(arr)::BIGINT ELSE 0 END) t(i)
)
"""

SPLIT_DROP_FILES_SQL = _RECORDS_CTE + """
SELECT file_name, kind, position,
  CASE WHEN json_type(el) = 'OBJECT' THEN list_sort(json_keys(el)) ELSE []::VARCHAR[] END AS keys,
  CASE WHEN json_type(el) = 'OBJECT' THEN json_extract_string(el, '$.session_id') END AS session_id
FROM records
"""

_SESSION_KEYS = ", ".join(f"'{c}'" for c in SESSION_COLUMNS)
_HIT_KEYS = ", ".join(f"'{c}'" for c in HIT_COLUMNS)

DROP_UNKNOWN_KEYS_SQL = _RECORDS_CTE + f"""
, keyed AS (
  SELECT file_name, kind, position, unnest(json_keys(el)) AS key FROM records WHERE json_type(el) = 'OBJECT'
)
SELECT file_name, kind, position, key FROM keyed
WHERE (kind = 'session' AND key NOT IN ({_SESSION_KEYS})) OR (kind = 'hit' AND key NOT IN ({_HIT_KEYS}))
"""

_TYPES = {"client_id": "double", "visit_number": "int", "visit_date": "date", "hit_date": "date", "hit_time": "double",
          "hit_number": "int", "event_value": "double"}


def _fits(kind: str) -> str:
    t = "json_type(v)"
    number = f"{t} IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    if kind == "double":
        return number
    if kind == "int":
        d = "TRY_CAST(json_extract_string(v, '$') AS DOUBLE)"
        return f"({number} AND {d} = floor({d}) AND {d} BETWEEN -2147483648 AND 2147483647)"
    if kind == "date":
        s = "json_extract_string(v, '$')"
        return f"({t} = 'VARCHAR' AND regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_STRPTIME({s}, '%Y-%m-%d') IS NOT NULL)"
    return f"{t} = 'VARCHAR'"


_FIT_CASES = " ".join(f"WHEN '{k}' THEN {_fits(t)}" for k, t in _TYPES.items())

# Verdict per read file (reason null when valid), over all records.
_VERDICTS_CTE = f"""
WITH files AS (
  SELECT file_name, CASE WHEN coalesce(json_valid(body), false) THEN body END AS body
  FROM drop_files WHERE suffix(file_name, '.json')
), checked AS (
  SELECT file_name, CASE WHEN body IS NOT NULL AND json_type(body) = 'OBJECT' THEN body END AS body FROM files
), arrays AS (
  SELECT file_name, 'session' AS kind, json_extract(body, '$.sessions') AS arr FROM checked WHERE body IS NOT NULL
  UNION ALL
  SELECT file_name, 'hit', json_extract(body, '$.hits') FROM checked WHERE body IS NOT NULL
), records AS (
  SELECT file_name, kind, i AS position, json_extract(arr, '$[' || i || ']') AS el
  FROM arrays, range(CASE WHEN json_type(arr) = 'ARRAY' THEN json_array_length(arr)::BIGINT ELSE 0 END) t(i)
), bad_arrays AS (
  SELECT DISTINCT file_name FROM arrays
  WHERE arr IS NOT NULL AND json_type(arr) <> 'NULL' AND json_type(arr) <> 'ARRAY'
  UNION
  SELECT DISTINCT file_name FROM records WHERE json_type(el) <> 'OBJECT'
), objects AS (
  SELECT * FROM records WHERE json_type(el) = 'OBJECT'
), kv AS (
  SELECT file_name, kind, k.key, json_extract(el, '$."' || k.key || '"') AS v
  FROM objects, unnest(json_keys(el)) k(key)
), unknown AS (
  SELECT DISTINCT file_name FROM kv
  WHERE (kind = 'session' AND key NOT IN ({_SESSION_KEYS})) OR (kind = 'hit' AND key NOT IN ({_HIT_KEYS}))
), missing AS (
  SELECT DISTINCT file_name FROM objects
  WHERE json_extract(el, '$.session_id') IS NULL OR json_type(el, '$.session_id') = 'NULL'
), bad_values AS (
  SELECT DISTINCT file_name FROM kv
  WHERE json_type(v) <> 'NULL' AND NOT coalesce(CASE key {_FIT_CASES} ELSE json_type(v) = 'VARCHAR' END, false)
), verdicts AS (
  SELECT f.file_name,
    CASE WHEN c.body IS NULL THEN 'not_json_object'
         WHEN f.file_name IN (SELECT file_name FROM bad_arrays) THEN 'bad_array'
         WHEN f.file_name IN (SELECT file_name FROM unknown) THEN 'unknown_key'
         WHEN f.file_name IN (SELECT file_name FROM missing) THEN 'missing_key'
         WHEN f.file_name IN (SELECT file_name FROM bad_values) THEN 'bad_value' END AS reason
  FROM files f JOIN checked c USING (file_name)
)
"""

# Rejected read files with the first reason that applies.
QUARANTINE_DROP_FILES_SQL = _VERDICTS_CTE + """
SELECT file_name, reason FROM verdicts WHERE reason IS NOT NULL
"""


def _typed(name: str, dtype: str) -> str:
    s = f"json_extract_string(el, '$.{name}')"
    if dtype == "double":
        return f"TRY_CAST({s} AS DOUBLE) AS {name}"
    if dtype == "int":
        return f"CAST(TRY_CAST({s} AS DOUBLE) AS INTEGER) AS {name}"
    if dtype == "date":
        return f"CAST(TRY_STRPTIME({s}, '%Y-%m-%d') AS DATE) AS {name}"
    return f"{s} AS {name}"


def _aligned(kind: str, columns) -> str:
    typed = ",\n  ".join(_typed(c, _TYPES.get(c, "text")) for c in columns)
    return f"""SELECT r.file_name, r.position::INT AS position,
  {typed}
FROM records r JOIN verdicts v ON v.file_name = r.file_name AND v.reason IS NULL
WHERE r.kind = '{kind}'"""


ALIGN_DROP_SESSIONS_SQL = _VERDICTS_CTE + _aligned("session", SESSION_COLUMNS)
ALIGN_DROP_HITS_SQL = _VERDICTS_CTE + _aligned("hit", HIT_COLUMNS)

# First record of each new session_id in (arrived_at, file_name, position) order.
INSERT_IGNORE_SESSIONS_SQL = _VERDICTS_CTE + f"""
, aligned AS (
{_aligned("session", SESSION_COLUMNS)}
), ordered AS (
  SELECT a.*, row_number() OVER (PARTITION BY a.session_id ORDER BY d.arrived_at, a.file_name, a.position) AS k
  FROM aligned a JOIN drop_files d ON d.file_name = a.file_name
  WHERE a.session_id NOT IN (SELECT session_id FROM ga_sessions WHERE session_id IS NOT NULL)
)
SELECT {", ".join(SESSION_COLUMNS)}, file_name FROM ordered WHERE k = 1
"""

_NA = ", ".join("'" + t + "'" for t in [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
    "NULL", "NaN", "None", "n/a", "nan", "null",
])

_FIELD = r'(?:^|,)("(?:[^"]|"")*"|[^,]*)'


def _unquote(x: str) -> str:
    return (
        f"CASE WHEN length({x}) >= 2 AND starts_with({x}, '\"') AND ends_with({x}, '\"') "
        f"THEN replace({x}[2:length({x}) - 1], '\"\"', '\"') ELSE {x} END"
    )


def _text(name: str) -> str:
    raw = f"CASE WHEN list_position(header, '{name}') > 0 THEN fields[list_position(header, '{name}')] END"
    return f"CASE WHEN ({raw}) IN ({_NA}) THEN NULL ELSE ({raw}) END"


# Every non-blank data line: typed columns matched to its file's header by name, and a rejection reason.
_CLASSIFIED_CTE = f"""
WITH headers AS (
  SELECT file_name, list_transform(regexp_extract_all(line, '{_FIELD}', 1), lambda x: {_unquote('x')}) AS header
  FROM session_csv_lines WHERE line_number = 1
), data AS (
  SELECT l.file_name, l.line_number, h.header,
         list_transform(regexp_extract_all(l.line, '{_FIELD}', 1), lambda x: {_unquote('x')}) AS fields
  FROM session_csv_lines l JOIN headers h USING (file_name)
  WHERE l.line_number > 1 AND l.line <> ''
), texts AS (
  SELECT file_name, line_number, len(fields) <> len(header) AS bad_count,
    {", ".join(_text(c) + " AS " + c for c in SESSION_COLUMNS)}
  FROM data
), classified AS (
  SELECT *,
    CASE WHEN bad_count THEN 'field_count'
         WHEN (client_id IS NOT NULL AND TRY_CAST(client_id AS DOUBLE) IS NULL)
           OR (visit_number IS NOT NULL AND TRY_CAST(visit_number AS INTEGER) IS NULL)
           OR (visit_date IS NOT NULL AND (NOT regexp_full_match(visit_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                                           OR TRY_STRPTIME(visit_date, '%Y-%m-%d') IS NULL))
         THEN 'bad_value' END AS reason
  FROM texts
)
"""

PARSE_SESSION_CSV_SQL = _CLASSIFIED_CTE + f"""
SELECT file_name, line_number,
  {", ".join(
      f"TRY_CAST({c} AS DOUBLE) AS {c}" if c == "client_id" else
      f"TRY_CAST({c} AS INTEGER) AS {c}" if c == "visit_number" else
      f"CAST(TRY_STRPTIME({c}, '%Y-%m-%d') AS DATE) AS {c}" if c == "visit_date" else c
      for c in SESSION_COLUMNS)}
FROM classified WHERE reason IS NULL
"""

CSV_REJECT_LINES_SQL = _CLASSIFIED_CTE + """
SELECT file_name, line_number, reason FROM classified WHERE reason IS NOT NULL
"""

# Per read file: status, records offered (array lengths) and rows inserted, when
# stored sessions start as ga_sessions and files load in (arrived_at, file_name) order.
INCREMENTAL_INGEST_SQL = _VERDICTS_CTE + f"""
, aligned AS (
{_aligned("session", SESSION_COLUMNS)}
), first_new AS (
  SELECT a.file_name, row_number() OVER (PARTITION BY a.session_id ORDER BY d.arrived_at, a.file_name, a.position) AS k
  FROM aligned a JOIN drop_files d ON d.file_name = a.file_name
  WHERE a.session_id NOT IN (SELECT session_id FROM ga_sessions WHERE session_id IS NOT NULL)
), inserted AS (
  SELECT file_name, count(*) AS n FROM first_new WHERE k = 1 GROUP BY file_name
), offered AS (
  SELECT f.file_name,
    coalesce(max(CASE WHEN a.kind = 'session' AND json_type(a.arr) = 'ARRAY' THEN json_array_length(a.arr) END), 0) AS so,
    coalesce(max(CASE WHEN a.kind = 'hit' AND json_type(a.arr) = 'ARRAY' THEN json_array_length(a.arr) END), 0) AS ho
  FROM files f LEFT JOIN arrays a USING (file_name) GROUP BY f.file_name
)
SELECT v.file_name,
  CASE WHEN v.reason IS NULL THEN 'loaded' ELSE 'rejected' END AS status,
  o.so::INT AS sessions_offered, o.ho::INT AS hits_offered,
  (CASE WHEN v.reason IS NULL THEN coalesce(i.n, 0) ELSE 0 END)::INT AS sessions_inserted,
  (CASE WHEN v.reason IS NULL THEN o.ho ELSE 0 END)::INT AS hits_inserted
FROM verdicts v JOIN offered o USING (file_name) LEFT JOIN inserted i USING (file_name)
"""

WRITE_CLUSTERED_TABLES_SQL = """
SELECT 'ga_sessions' AS table_name, count(DISTINCT session_id) AS rows FROM ga_sessions
UNION ALL SELECT 'ga_hits', count(*) FROM ga_hits
"""

STREAM_TARGET_SESSIONS_SQL = """
SELECT session_id, count(*) AS hits,
  count(*) FILTER (WHERE event_action IN (SELECT item FROM segment_lists WHERE list_name = 'target_action')) AS target_hits,
  count(*) FILTER (WHERE event_action IN (SELECT item FROM segment_lists WHERE list_name = 'target_action')) > 0 AS converted
FROM ga_hits WHERE session_id IS NOT NULL GROUP BY session_id
"""

# Strict mode, decided one file at a time in (arrived_at, file_name) order: a
# file is accepted when none of its session keys is stored, in an earlier
# accepted file, or earlier in the same file.
INSERT_STRICT_SESSIONS_SQL = _VERDICTS_CTE + f"""
, aligned AS (
{_aligned("session", SESSION_COLUMNS)}
), valid AS (
  SELECT v.file_name, d.arrived_at,
    coalesce((SELECT list(a.session_id ORDER BY a.position) FROM aligned a WHERE a.file_name = v.file_name), []) AS keys
  FROM verdicts v JOIN drop_files d USING (file_name) WHERE v.reason IS NULL
), ordered AS (
  SELECT *, row_number() OVER (ORDER BY arrived_at, file_name) AS n FROM valid
), walk AS (
  SELECT * FROM (
    WITH RECURSIVE w(n, seen, file_name, conflicts) AS (
      SELECT 0::BIGINT, (SELECT list(DISTINCT session_id) FROM ga_sessions WHERE session_id IS NOT NULL), NULL::VARCHAR, 0::BIGINT
      UNION ALL
      SELECT o.n,
        CASE WHEN c.k = 0 THEN list_concat(w.seen, o.keys) ELSE w.seen END,
        o.file_name, c.k
      FROM w JOIN ordered o ON o.n = w.n + 1,
      LATERAL (SELECT len(list_filter(range(1, len(o.keys) + 1),
                 lambda i: list_contains(w.seen, o.keys[i]) OR list_contains(o.keys[1:i - 1], o.keys[i]))) AS k) c
    )
    SELECT file_name, conflicts FROM w WHERE n > 0
  )
)
SELECT file_name, conflicts = 0 AS accepted, conflicts::INT AS conflicts FROM walk
"""
