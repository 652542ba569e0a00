"""Scoring requests: flat JSON objects describing one visit each.

A request may leave any field out; absent numbers take defaults (visit 1, hour
12, Monday), while a field that is present but unusable makes the request
invalid. Everything is parsed with native JSON-variant expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.config import SegmentLists
from visitlens.functions.columns import encode_by_vocabulary, equals, in_list
from visitlens.functions.json_text import object_map
from visitlens.ml.features import CATEGORY_COLUMNS

# Numeric request fields and the value an absent field takes.
NUMERIC_DEFAULTS = {"visit_number": 1, "visit_hour": 12, "visit_dayofweek": 0}

INTEGRAL_TYPES = "('TINYINT', 'SMALLINT', 'INT', 'BIGINT')"


def _field(name: str) -> str:
    return f"try_element_at(_obj, '{name}')"


def _as_int(name: str) -> Column:
    """A request number: integers kept, fractions truncated toward zero, integer text converted."""
    v = _field(name)
    t = f"schema_of_variant({v})"
    text = f"try_variant_get({v}, '$', 'string')"
    return F.expr(
        f"""CASE
          WHEN {v} IS NULL THEN NULL
          WHEN {t} IN {INTEGRAL_TYPES} THEN try_cast(try_variant_get({v}, '$', 'bigint') AS INT)
          WHEN {t} LIKE 'DECIMAL%' OR {t} IN ('FLOAT', 'DOUBLE')
            THEN try_cast(try_variant_get({v}, '$', 'double') AS INT)
          WHEN {t} = 'STRING'
            THEN try_cast(regexp_extract({text}, '^\\\\s*([+-]?[0-9]+)\\\\s*$', 1) AS INT)
          ELSE NULL END"""
    )


def _as_text(name: str) -> Column:
    return F.expr(f"try_variant_get({_field(name)}, '$', 'string')")


def request_base(requests: DataFrame, lists: SegmentLists) -> DataFrame:
    """(request_id, valid, 7 numeric features, 5 raw category values) per request.

    Invalid requests carry null features.
    """
    parsed = requests.select("request_id", object_map(F.col("body")).alias("_obj"))
    present = {n: F.expr(f"coalesce(map_contains_key(_obj, '{n}'), false)") for n in NUMERIC_DEFAULTS}
    nums = {n: _as_int(n) for n in NUMERIC_DEFAULTS}
    valid = F.col("_obj").isNotNull()
    for n in NUMERIC_DEFAULTS:
        valid = valid & ~(present[n] & nums[n].isNull())
    values = {n: F.when(present[n], nums[n]).otherwise(F.lit(d)) for n, d in NUMERIC_DEFAULTS.items()}
    texts = {c: _as_text(c) for c in CATEGORY_COLUMNS}
    feats = {
        "visit_number": values["visit_number"],
        "visit_hour": values["visit_hour"],
        "visit_dayofweek": values["visit_dayofweek"],
        "is_organic": in_list(texts["utm_medium"], lists.organic_medium).cast("int"),
        "is_mobile": equals(texts["device_category"], "mobile").cast("int"),
        "is_desktop": equals(texts["device_category"], "desktop").cast("int"),
        "is_first_visit": equals(values["visit_number"], 1).cast("int"),
    }
    step = parsed.select("request_id", valid.alias("valid"), *[c.alias(n) for n, c in feats.items()], *[c.alias(n) for n, c in texts.items()])
    nulled = [F.when(F.col("valid"), F.col(n)).alias(n) for n in list(feats) + CATEGORY_COLUMNS]
    return step.select("request_id", "valid", *nulled)


def request_features(requests: DataFrame, lists: SegmentLists) -> DataFrame:
    """The 12 quick-model features of each request, categories coded by the fixed vocabularies."""
    base = request_base(requests, lists)
    codes = [
        F.when(F.col("valid"), encode_by_vocabulary(F.col(c), lists.vocabulary(c))).cast("int").alias(f"{c}_enc")
        for c in CATEGORY_COLUMNS
    ]
    numeric = ["visit_number", "visit_hour", "visit_dayofweek", "is_organic", "is_mobile", "is_desktop", "is_first_visit"]
    return base.select("request_id", "valid", *[F.col(n).cast("int").alias(n) for n in numeric], *codes)
