"""Analysis jobs against their reference SQL (DuckDB) and hand-made cases."""

from __future__ import annotations

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from visitlens.config import SegmentLists
from visitlens.operators.dedup import dedup_sessions_keep_first
from visitlens.operators.labels import label_sessions
from visitlens.plans import analysis
from visitlens.plans import analysis_sql as sql

TABLES = ["ga_sessions", "ga_hits", "segment_lists"]

CASES = {
    "visits_by_month": sql.VISITS_BY_MONTH_SQL,
    "device_distribution": sql.DEVICE_DISTRIBUTION_SQL,
    "medium_distribution": sql.MEDIUM_DISTRIBUTION_SQL,
    "top_sources": sql.TOP_SOURCES_SQL,
    "top_cities": sql.TOP_CITIES_SQL,
    "top_mediums_share": sql.TOP_MEDIUMS_SHARE_SQL,
    "cr_by_device": sql.CR_BY_DEVICE_SQL,
    "cr_organic_vs_paid": sql.CR_ORGANIC_VS_PAID_SQL,
    "cr_presence_vs_other": sql.CR_PRESENCE_VS_OTHER_SQL,
    "correlation_matrix": sql.CORRELATION_MATRIX_SQL,
    "conversion_by_source": sql.CONVERSION_BY_SOURCE_SQL,
    "conversion_by_device": sql.CONVERSION_BY_DEVICE_SQL,
    "conversion_by_city": sql.CONVERSION_BY_CITY_SQL,
    "conversion_by_campaign": sql.CONVERSION_BY_CAMPAIGN_SQL,
    "classify_page_types": sql.CLASSIFY_PAGE_TYPES_SQL,
    "product_view_campaigns": sql.PRODUCT_VIEW_CAMPAIGNS_SQL,
    "social_comparison": sql.SOCIAL_COMPARISON_SQL,
    "contingency_tables": sql.CONTINGENCY_TABLES_SQL,
    "visit_time_features": sql.VISIT_TIME_FEATURES_SQL,
    "table_shape": sql.TABLE_SHAPE_SQL,
    "duplicate_session_count": sql.DUPLICATE_SESSION_COUNT_SQL,
    "dedup_sessions_keep_first": sql.DEDUP_SESSIONS_KEEP_FIRST_SQL,
    "missing_value_profile": sql.MISSING_VALUE_PROFILE_SQL,
    "orphan_hits": sql.ORPHAN_HITS_SQL,
    "preview_rows": sql.PREVIEW_ROWS_SQL,
    "label_sessions": sql.LABEL_SESSIONS_SQL,
    "session_hit_counts": sql.SESSION_HIT_COUNTS_SQL,
    "target_sessions": sql.TARGET_SESSIONS_SQL,
    "session_flags": sql.SESSION_FLAGS_SQL,
    "car_demand": sql.CAR_DEMAND_SQL,
    "conversion_journeys": sql.CONVERSION_JOURNEYS_SQL,
    "conversion_summary": sql.CONVERSION_SUMMARY_SQL,
}


def _norm(rows):
    def cell(v):
        if isinstance(v, float):
            return "nan" if math.isnan(v) else round(v, 6)
        return v

    return sorted((tuple(cell(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, duck, name):
    df = getattr(analysis, name)(spark, folder)
    res = duck.execute(CASES[name])
    assert df.columns == [d[0] for d in res.description]
    assert _norm(df.collect()) == _norm(res.fetchall())


def test_hypothesis_suite_p_values(spark, sf001):
    rows = analysis.hypothesis_suite(spark, sf001).collect()
    assert [r.hypothesis for r in rows] == ["organic", "mobile", "presence_city"]
    for r in rows:
        if r.chi2 is None:
            assert r.significant is False
            continue
        assert r.p_value == pytest.approx(math.erfc(math.sqrt(r.chi2 / 2)), rel=1e-9)
        assert r.significant == (r.p_value < 0.05)


def test_approximate_counts_within_five_percent(spark, sf001, duck):
    exact = duck.execute(sql.TARGET_SESSION_COUNT_SQL).fetchone()[0]
    got = analysis.approx_target_session_count(spark, sf001).first()[0]
    assert abs(got - exact) <= 0.05 * exact
    exact = duck.execute(sql.PRODUCT_VIEWER_COUNT_SQL).fetchone()[0]
    got = analysis.approx_product_viewer_count(spark, sf001).first()[0]
    assert abs(got - exact) <= 0.05 * exact


def test_labels_on_hand_made_sessions(spark):
    sessions = spark.createDataFrame(
        [("s1", "mobile"), ("s2", "desktop"), ("s3", None), ("s1", "tablet")], "session_id string, device_category string"
    )
    hits = spark.createDataFrame(
        [
            ("s2", None),
            ("s2", None),
            ("s3", "sub_submit_success"),
            ("s3", "sub_call_number_click"),
            ("s3", "SUB_SUBMIT_SUCCESS"),
            ("orphan", "sub_submit_success"),
            (None, "sub_submit_success"),
        ],
        "session_id string, event_action string",
    )
    lists = SegmentLists.defaults()
    got = {r.session_id: r.converted for r in label_sessions(sessions.dropDuplicates(["session_id"]), hits, lists.target_action).collect()}
    assert got == {"s1": False, "s2": False, "s3": True}


def test_dedup_keeps_first_stored_row(spark, scratch):
    # Later re-exports of a key differ and must be dropped; order is file, then row.
    rows = [("k1", "first"), ("k2", "only"), ("k1", "second"), ("k1", "third")]
    spark.createDataFrame(rows, "session_id string, utm_source string").coalesce(1).write.parquet(f"{scratch}/t")
    scan = spark.read.parquet(f"{scratch}/t")
    out = dedup_sessions_keep_first(scan, ["session_id", "utm_source"])
    assert sorted(map(tuple, out.collect())) == [("k1", "first"), ("k2", "only")]
    twice = dedup_sessions_keep_first(spark.read.parquet(f"{scratch}/t"), ["session_id", "utm_source"])
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, out.collect()))


def test_null_medium_is_paid_and_left_out_of_breakdowns(spark, scratch):
    spark.createDataFrame(
        [("a", None, "mobile"), ("b", "organic", "mobile")], "session_id string, utm_medium string, device_category string"
    ).coalesce(1).write.parquet(f"{scratch}/ga_sessions.parquet")
    spark.createDataFrame([("a", "sub_submit_success")], "session_id string, event_action string").write.parquet(
        f"{scratch}/ga_hits.parquet"
    )
    from visitlens.config import lists_as_table

    lists_as_table(spark, SegmentLists.defaults()).write.parquet(f"{scratch}/segment_lists.parquet")
    seg = {r.segment: (r.visits, r.cr) for r in analysis.cr_organic_vs_paid(spark, scratch).collect()}
    assert seg == {"organic": (1, 0.0), "paid": (1, 100.0)}
    mediums = [tuple(r) for r in analysis.medium_distribution(spark, scratch).collect()]
    assert mediums == [("organic", 1)]


def test_plans_read_only_needed_columns_and_use_no_python(spark, sf001):
    plan = analysis.cr_by_device(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "utm_keyword" not in plan and "geo_city" not in plan
    assert "ReadSchema: struct<session_id:string,device_category:string,_tmp_metadata_row_index:bigint>" in plan
    assert "ReadSchema: struct<session_id:string,event_action:string>" in plan


def test_new_vs_returning_matches_its_table(spark, sf001):
    rows = {r.segment: r for r in analysis.new_vs_returning(spark, sf001).collect()}
    s = spark.read.parquet(f"{sf001}/ga_sessions.parquet")
    labels = {r.session_id: r.converted for r in analysis.label_sessions(spark, sf001).collect()}
    firsts = {r.session_id: r.is_first_visit for r in analysis.session_flags(spark, sf001).collect()}
    new = [labels[k] for k, f in firsts.items() if f]
    ret = [labels[k] for k, f in firsts.items() if not f]
    assert (rows["new"].visits, rows["new"].conversions) == (len(new), sum(new))
    assert (rows["returning"].visits, rows["returning"].conversions) == (len(ret), sum(ret))
    assert rows["new"].chi2 == rows["returning"].chi2
    assert s.count() >= len(firsts)


@pytest.mark.parametrize("name", ["conversion_by_visit_hour"])
def test_added_breakdowns_match_reference_sql(spark, sf001, name):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    df = getattr(analysis, name)(spark, sf001)
    res = con.execute(getattr(sql, name.upper() + "_SQL"))
    assert df.columns == [d[0] for d in res.description]
    assert _norm(df.collect()) == _norm(res.fetchall())


def test_hot_keys_give_whole_results(spark, scratch):
    # One session holds a third of all hits, and one key repeats across a third of the session rows.
    n = 3000
    sessions = [(f"s{i}", "mobile" if i % 2 else "desktop") for i in range(n)] + [("s0", "tablet")] * (n // 2)
    spark.createDataFrame(sessions, "session_id string, device_category string").coalesce(1).write.parquet(
        f"{scratch}/ga_sessions.parquet"
    )
    hits = [(f"s{i}", "sub_submit_success" if i % 10 == 0 else "view") for i in range(n)] + [("s1", "view")] * (2 * n)
    spark.createDataFrame(hits, "session_id string, event_action string").repartition(6).write.parquet(
        f"{scratch}/ga_hits.parquet"
    )
    from visitlens.config import lists_as_table

    lists_as_table(spark, SegmentLists.defaults()).write.parquet(f"{scratch}/segment_lists.parquet")
    rows = {r.device_category: (r.visits, r.conversions) for r in analysis.conversion_by_device(spark, scratch).collect()}
    conv = {i for i in range(n) if i % 10 == 0}
    assert rows["desktop"] == (n // 2, len([i for i in conv if i % 2 == 0]))
    assert rows["mobile"] == (n // 2, 0)
    counts = {r.session_id: r.total_events for r in analysis.session_hit_counts(spark, scratch).collect()}
    assert counts["s1"] == 2 * n + 1 and counts["s0"] == 1 and len(counts) == n
