"""Scoring requests: defaults for absent fields, errors for unusable ones."""

from __future__ import annotations

from visitlens.config import SegmentLists
from visitlens.ml.requests import request_features

# Made-up requests for the test.
BODIES = {
    1: "{}",
    2: '{"visit_number": null}',
    3: '{"visit_number": "abc"}',
    4: '{"visit_number": 2.7}',
    5: '{"visit_number": "3", "visit_hour": " 4 ", "utm_medium": "cp"}',
    6: '{"visit_hour": "2.5"}',
    7: "[1, 2]",
    8: '{"visit_number": 1',
    9: '{"visit_dayofweek": true}',
    10: '{"device_category": "Mobile", "utm_medium": "CPC", "other": 5, "geo_city": "Moscow"}',
    11: '{"device_category": "mobile", "utm_medium": "organic", "visit_number": -2}',
    12: '{"visit_number": 2} x',
    13: '{"visit_number": 2}{"visit_number": 3}',
    14: '{"visit_number": 2},',
}


def test_request_features(spark):
    df = spark.createDataFrame([(k, v) for k, v in BODIES.items()], "request_id long, body string")
    rows = {r.request_id: r for r in request_features(df, SegmentLists.defaults()).collect()}
    assert [k for k, r in rows.items() if not r.valid] == [2, 3, 6, 7, 8, 9, 12, 13, 14]
    assert all(rows[k].visit_number is None and rows[k].geo_city_enc is None for k in [2, 3, 6, 7, 8, 9, 12, 13, 14])
    r = rows[1]
    assert (r.visit_number, r.visit_hour, r.visit_dayofweek, r.is_first_visit) == (1, 12, 0, 1)
    assert (r.device_category_enc, r.utm_medium_enc, r.utm_source_enc, r.geo_country_enc, r.geo_city_enc) == (3, 8, 3, 2, 3)
    assert rows[4].visit_number == 2 and rows[4].is_first_visit == 0
    assert (rows[5].visit_number, rows[5].visit_hour, rows[5].utm_medium_enc) == (3, 4, 1)
    r = rows[10]
    assert (r.is_mobile, r.device_category_enc, r.utm_medium_enc, r.geo_city_enc) == (0, 0, 1, 0)
    r = rows[11]
    assert (r.visit_number, r.is_mobile, r.is_organic, r.utm_medium_enc) == (-2, 1, 1, 5)
