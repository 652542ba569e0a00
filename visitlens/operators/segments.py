"""Never-null traffic, location, device and visit flags, and calendar features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitlens.config import SegmentLists
from visitlens.functions.columns import equals, in_list, visit_hour, weekday_monday0

FLAG_NAMES = [
    "is_organic",
    "is_social",
    "is_presence_city",
    "is_mobile",
    "is_desktop",
    "has_campaign",
    "has_keyword",
    "is_first_visit",
]


def flag_columns(lists: SegmentLists) -> dict[str, Column]:
    """Flag name → boolean expression over session columns; no flag is ever null.

    A null medium is paid, a null city is another region, a tablet is neither
    mobile nor desktop, and an empty keyword counts as present.
    """
    return {
        "is_organic": in_list("utm_medium", lists.organic_medium),
        "is_social": in_list("utm_source", lists.social_source),
        "is_presence_city": in_list("geo_city", lists.presence_city),
        "is_mobile": equals("device_category", "mobile"),
        "is_desktop": equals("device_category", "desktop"),
        "has_campaign": F.col("utm_campaign").isNotNull(),
        "has_keyword": F.col("utm_keyword").isNotNull(),
        "is_first_visit": equals("visit_number", 1),
    }


FLAG_INPUTS = {
    "is_organic": "utm_medium",
    "is_social": "utm_source",
    "is_presence_city": "geo_city",
    "is_mobile": "device_category",
    "is_desktop": "device_category",
    "has_campaign": "utm_campaign",
    "has_keyword": "utm_keyword",
    "is_first_visit": "visit_number",
}


def time_columns() -> dict[str, Column]:
    """Calendar features of a visit; unreadable times fall back to hour 12."""
    dow = weekday_monday0("visit_date")
    return {
        "visit_hour": visit_hour("visit_time"),
        "visit_dayofweek": dow,
        "visit_month": F.month("visit_date"),
        "is_weekend": dow >= 5,
        "visit_number_log": F.log1p(F.col("visit_number").cast("double")),
    }
