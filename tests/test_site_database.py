"""One database filled by all loads, the rejects they keep, and the check of the quick model."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F
from visitlens.plans import ingest, modeling


def test_new_visits_are_scored_month_by_month(spark, sf001):
    rows = modeling.check_model_on_new_visits(spark, sf001).collect()
    new = ingest.insert_ignore_sessions(spark, sf001).where(F.col("visit_date").isNotNull())
    months = {r.m: r["count"] for r in new.groupBy(F.date_format("visit_date", "yyyy-MM").alias("m")).count().collect()}
    assert {r.visit_month: r.visits for r in rows} == months
    for r in rows:
        assert 0 <= r.predicted <= r.visits
        assert (r.auc is None) == (r.conversions in (0, r.visits))
