"""Feature matrices of the conversion models, and category codes.

Two feature sets exist: the full set (20 features, needs hit counts) and the
quick set (12 session-only features, also computable from a scoring request).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlens.config import SCORING_COLUMNS, SegmentLists
from visitlens.functions.columns import encode_by_vocabulary
from visitlens.operators.segments import flag_columns, time_columns
from visitlens.workspace import materialise

CATEGORY_COLUMNS = ["device_category", "utm_medium", "utm_source", "geo_country", "geo_city"]

FULL_NUMERIC = [
    "visit_number",
    "visit_number_log",
    "visit_hour",
    "visit_dayofweek",
    "visit_month",
    "is_weekend",
    "is_organic",
    "is_social",
    "is_presence_city",
    "is_mobile",
    "is_desktop",
    "has_campaign",
    "has_keyword",
    "is_first_visit",
    "total_events",
]
FULL_FEATURES = FULL_NUMERIC + [f"{c}_encoded" for c in CATEGORY_COLUMNS]

FAST_NUMERIC = ["visit_number", "visit_hour", "visit_dayofweek", "is_organic", "is_mobile", "is_desktop", "is_first_visit"]
FAST_FEATURES = FAST_NUMERIC + [f"{c}_enc" for c in CATEGORY_COLUMNS]

UNKNOWN = "unknown"

# Session columns the features read.
FEATURE_INPUTS = [
    "session_id",
    "visit_date",
    "visit_time",
    "visit_number",
    "utm_source",
    "utm_medium",
    "utm_campaign",
    "utm_keyword",
    "device_category",
    "geo_country",
    "geo_city",
]


def category_filled(c: str) -> Column:
    """The category with null read as 'unknown'."""
    return F.coalesce(F.col(c), F.lit(UNKNOWN))


def full_base(sessions: DataFrame, lists: SegmentLists) -> DataFrame:
    """Session features of the full model before category encoding.

    ``sessions`` carries FEATURE_INPUTS plus total_events and converted.
    Booleans become 1 or 0; the five categories stay as text (null → 'unknown').
    """
    flags = flag_columns(lists)
    t = time_columns()
    cols = {
        "visit_number": F.coalesce(F.col("visit_number"), F.lit(0)).cast("int"),
        "visit_number_log": F.coalesce(t["visit_number_log"], F.lit(0.0)),
        "visit_hour": t["visit_hour"],
        "visit_dayofweek": F.coalesce(t["visit_dayofweek"], F.lit(0)).cast("int"),
        "visit_month": F.coalesce(t["visit_month"], F.lit(0)).cast("int"),
        "is_weekend": F.coalesce(t["is_weekend"], F.lit(False)).cast("int"),
    }
    for name in ["is_organic", "is_social", "is_presence_city", "is_mobile", "is_desktop", "has_campaign", "has_keyword", "is_first_visit"]:
        cols[name] = flags[name].cast("int")
    cols["total_events"] = F.col("total_events").cast("long")
    return sessions.select(
        "session_id",
        F.col("converted").cast("int").alias("label"),
        *[c.alias(n) for n, c in cols.items()],
        *[category_filled(c).alias(c) for c in CATEGORY_COLUMNS],
    )


def fast_base(sessions: DataFrame, lists: SegmentLists, keep: Sequence[str] = ()) -> DataFrame:
    """Session features of the quick model before category encoding; needs a 0/1 ``label``.

    ``keep`` names further columns of ``sessions`` to hand through.
    """
    flags = flag_columns(lists)
    t = time_columns()
    return sessions.select(
        "session_id",
        F.col("label").cast("int").alias("label"),
        F.coalesce(F.col("visit_number"), F.lit(0)).cast("int").alias("visit_number"),
        t["visit_hour"].alias("visit_hour"),
        F.coalesce(t["visit_dayofweek"], F.lit(0)).cast("int").alias("visit_dayofweek"),
        *[flags[n].cast("int").alias(n) for n in ["is_organic", "is_mobile", "is_desktop", "is_first_visit"]],
        *[category_filled(c).alias(c) for c in CATEGORY_COLUMNS],
        *keep,
    )


def label_codes(sessions: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """(column_name, value, code): 0-based rank of each distinct value in code-point order.

    Null is read as 'unknown'. Only the distinct values of each column are
    ranked, never the rows.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), category_filled(c).alias("value")) for c in columns])
    )
    distinct = sessions.select(pairs.alias("p")).select("p.column_name", "p.value").distinct()
    w = Window.partitionBy("column_name").orderBy("value")
    return distinct.select("column_name", "value", (F.row_number().over(w) - 1).cast("int").alias("code"))


def encode_with_codes(df: DataFrame, codes: DataFrame, suffix: str, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Replace each category column by ``<column><suffix>`` from a (column_name, value, code) table.

    A value missing from the table gets the column's number of codes. Code
    tables have one row per distinct value; adaptive execution broadcasts them
    when their measured size is small and shuffles otherwise.
    """
    # The code table is small (one row per distinct value) but costly to derive;
    # write it once to the shared folder so the five joins read it, not its lineage.
    codes = materialise(codes)
    out = df
    # One row per category column: a fixed, tiny bound, broadcast as is.
    sizes = codes.groupBy("column_name").agg(F.count(F.lit(1)).cast("int").alias("_k"))
    for c in columns:
        table = codes.where(F.col("column_name") == c).select(F.col("value").alias(c), F.col("code").alias("_code"))
        out = out.join(table, c, "left")
        size = F.broadcast(sizes.select(F.col("column_name").alias("_cn"), "_k"))
        out = out.withColumn("_cn", F.lit(c)).join(size, "_cn", "left")
        out = out.withColumn(f"{c}{suffix}", F.coalesce(F.col("_code"), F.col("_k")).cast("int")).drop("_code", "_k", "_cn", c)
    return out


def scoring_codes_column(value: Column | str, column: str, lists: SegmentLists) -> Column:
    """The scoring code of a value by the column's fixed vocabulary."""
    return encode_by_vocabulary(value, lists.vocabulary(column))


def scoring_codes(sessions: DataFrame, lists: SegmentLists, columns: list[str] = SCORING_COLUMNS) -> DataFrame:
    """(column_name, value, code) for the distinct values, null included, of each column.

    One scan: each session row is unpivoted to (column, value) pairs, reduced to
    distinct pairs, and coded by its column's vocabulary.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    distinct = sessions.select(pairs.alias("p")).select("p.column_name", "p.value").distinct()
    code = None
    for c in columns:
        this = scoring_codes_column(F.col("value"), c, lists)
        code = F.when(F.col("column_name") == c, this) if code is None else code.when(F.col("column_name") == c, this)
    return distinct.select("column_name", "value", code.cast("int").alias("code"))
