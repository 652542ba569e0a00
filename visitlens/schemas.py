"""Declared schemas of the two clickstream tables.

One schema per table, matched by column name everywhere (CSV headers, JSON
records and Parquet files alike).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the visits table, in table order, with their Spark types.
SESSION_FIELDS: list[tuple[str, T.DataType]] = [
    ("session_id", T.StringType()),
    ("client_id", T.DoubleType()),
    ("visit_date", T.DateType()),
    ("visit_time", T.StringType()),
    ("visit_number", T.IntegerType()),
    ("utm_source", T.StringType()),
    ("utm_medium", T.StringType()),
    ("utm_campaign", T.StringType()),
    ("utm_adcontent", T.StringType()),
    ("utm_keyword", T.StringType()),
    ("device_category", T.StringType()),
    ("device_os", T.StringType()),
    ("device_brand", T.StringType()),
    ("device_model", T.StringType()),
    ("device_screen_resolution", T.StringType()),
    ("device_browser", T.StringType()),
    ("geo_country", T.StringType()),
    ("geo_city", T.StringType()),
]

# Columns of the events table, in table order, with their Spark types.
HIT_FIELDS: list[tuple[str, T.DataType]] = [
    ("session_id", T.StringType()),
    ("hit_date", T.DateType()),
    ("hit_time", T.DoubleType()),
    ("hit_number", T.IntegerType()),
    ("hit_type", T.StringType()),
    ("hit_referer", T.StringType()),
    ("hit_page_path", T.StringType()),
    ("event_category", T.StringType()),
    ("event_action", T.StringType()),
    ("event_label", T.StringType()),
    ("event_value", T.DoubleType()),
]

SESSION_COLUMNS: list[str] = [name for name, _ in SESSION_FIELDS]
HIT_COLUMNS: list[str] = [name for name, _ in HIT_FIELDS]

SESSION_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SESSION_FIELDS])
HIT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in HIT_FIELDS])

# Stored tables add a load timestamp, and hits an identity column.
STORED_SESSION_SCHEMA = T.StructType(
    list(SESSION_SCHEMA.fields) + [T.StructField("created_at", T.TimestampType(), True)]
)
STORED_HIT_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType(), True)]
    + list(HIT_SCHEMA.fields)
    + [T.StructField("created_at", T.TimestampType(), True)]
)


def spark_type_name(dtype: T.DataType) -> str:
    """Kind of JSON value a column accepts: 'string', 'double', 'int' or 'date'."""
    if isinstance(dtype, T.DoubleType):
        return "double"
    if isinstance(dtype, T.IntegerType):
        return "int"
    if isinstance(dtype, T.DateType):
        return "date"
    return "string"
