"""Physical plans: no Python evaluation, and no single-partition step over raw rows."""

from __future__ import annotations

import re

import pytest

from visitlens.plans import analysis, ingest, modeling

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]

JOBS = {
    **{n: getattr(analysis, n) for n in [
        "visits_by_month", "device_distribution", "top_sources", "top_mediums_share", "cr_by_device",
        "cr_organic_vs_paid", "correlation_matrix", "conversion_by_campaign", "classify_page_types",
        "product_view_campaigns", "social_comparison", "contingency_tables", "hypothesis_suite",
        "approx_target_session_count", "visit_time_features", "table_shape", "duplicate_session_count",
        "dedup_sessions_keep_first", "missing_value_profile", "orphan_hits", "preview_rows", "label_sessions",
        "session_hit_counts", "target_sessions", "session_flags", "conversion_by_visit_hour", "new_vs_returning",
    ]},
    **{n: getattr(ingest, n) for n in [
        "parse_session_csv", "csv_reject_lines", "split_drop_files", "drop_unknown_keys", "quarantine_drop_files",
        "align_drop_sessions", "align_drop_hits", "insert_ignore_sessions",
    ]},
    **{n: getattr(modeling, n) for n in [
        "label_encode_categories", "encode_scoring_categories", "request_features", "sample_sessions_exact",
        "stratified_split", "feature_auc", "balanced_class_weights",
    ]},
}

# Single-partition steps allowed: after a limit, or over a table with a known small bound
# (one row per class, per file, per hash bucket, per feature value or per category value).
ALLOWED_SINGLE = {"top_mediums_share", "social_comparison", "sample_sessions_exact", "stratified_split",
                  "balanced_class_weights"}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_python_and_no_global_step_over_rows(spark, sf0001, name):
    plan = JOBS[name](spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for node in PYTHON_NODES:
        assert node not in plan
    if name not in ALLOWED_SINGLE:
        lines = plan.splitlines()
        for i, line in enumerate(lines):
            if re.search(r"Exchange SinglePartition", line):
                # A global aggregate gathers one partial row per task: allowed.
                assert "partial_" in lines[i + 1], plan
