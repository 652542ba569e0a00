"""Loading jobs against their reference SQL (DuckDB's JSON and list functions)."""

from __future__ import annotations

import duckdb
import pytest

from tests.test_analysis import _norm
from visitlens.plans import ingest
from visitlens.plans import ingest_sql as sql

CASES = {
    "split_drop_files": sql.SPLIT_DROP_FILES_SQL,
    "drop_unknown_keys": sql.DROP_UNKNOWN_KEYS_SQL,
    "quarantine_drop_files": sql.QUARANTINE_DROP_FILES_SQL,
    "align_drop_sessions": sql.ALIGN_DROP_SESSIONS_SQL,
    "align_drop_hits": sql.ALIGN_DROP_HITS_SQL,
    "insert_ignore_sessions": sql.INSERT_IGNORE_SESSIONS_SQL,
    "insert_strict_sessions": sql.INSERT_STRICT_SESSIONS_SQL,
    "parse_session_csv": sql.PARSE_SESSION_CSV_SQL,
    "csv_reject_lines": sql.CSV_REJECT_LINES_SQL,
}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, sf001, odd, which, name):
    folder = sf001 if which == "sf0.01" else odd
    con = duckdb.connect()
    for t in ["drop_files", "ga_sessions", "session_csv_lines"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    df = getattr(ingest, name)(spark, folder)
    res = con.execute(CASES[name])
    assert df.columns == [d[0] for d in res.description]
    assert _norm(df.collect()) == _norm(res.fetchall())
