"""Deterministic modelling jobs against their reference SQL (DuckDB)."""

from __future__ import annotations

import duckdb
import pytest

from tests.test_analysis import _norm
from visitlens.plans import modeling
from visitlens.plans import modeling_sql as sql

CASES = {
    "label_encode_categories": sql.LABEL_ENCODE_CATEGORIES_SQL,
    "encode_scoring_categories": sql.ENCODE_SCORING_CATEGORIES_SQL,
    "features_full": sql.FEATURES_FULL_SQL,
    "features_fast": sql.FEATURES_FAST_SQL,
    "feature_auc": sql.FEATURE_AUC_SQL,
    "balanced_class_weights": sql.BALANCED_CLASS_WEIGHTS_SQL,
    "request_features": sql.REQUEST_FEATURES_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, sf001, name):
    con = duckdb.connect()
    for t in ["ga_sessions", "ga_hits", "segment_lists", "score_requests"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    df = getattr(modeling, name)(spark, sf001)
    res = con.execute(CASES[name])
    assert df.columns == [d[0] for d in res.description]
    assert _norm(df.collect()) == _norm(res.fetchall())
