"""What visits did on the site: the cars they viewed, and their way to a conversion.

One visit may hold a large share of all hits, so hits are reduced by keys that
spread such a visit over many tasks before anything is grouped by visit alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.functions.columns import in_list
from visitlens.operators.joins import join_small
from visitlens.workspace import materialise

# Car cards lie below this folder, as <brand>/<model>/<offer>.
CAR_FOLDER = "/cars/all/"

# Most converting sessions that are broadcast to the hits.
MAX_BROADCAST_SESSIONS = 1_000_000


def car_parts(path: Column) -> Column:
    """Folders of a page path below the first car folder, without query and fragment; null outside it."""
    page = F.substring_index(F.substring_index(path, "?", 1), "#", 1)
    at = F.locate(CAR_FOLDER, page)
    return F.when(at > 0, F.split(F.substr(page, at + len(CAR_FOLDER)), "/"))


def viewed_cars(hits: DataFrame) -> DataFrame:
    """Distinct (session_id, brand, model) of the hits that show a car."""
    parts = hits.where(F.col("session_id").isNotNull() & F.col("hit_page_path").contains(CAR_FOLDER)).select(
        "session_id", car_parts(F.col("hit_page_path")).alias("_parts")
    )
    cars = parts.select("session_id", F.get("_parts", F.lit(0)).alias("brand"), F.get("_parts", F.lit(1)).alias("model"))
    return cars.where("brand != '' AND model != ''").distinct()


def conversion_journeys(hits: DataFrame, actions: Sequence[str]) -> DataFrame:
    """One row per session with a target hit: its first one, and the hits ahead of it.

    Hits are ordered by ``hit_number``; rows that repeat one are copies and
    count once.
    """
    hits = hits.where(F.col("session_id").isNotNull()).select("session_id", "hit_number", "hit_date", "hit_page_path", "event_action")
    first = F.min(F.struct("hit_number", "hit_date", "hit_page_path", "event_action")).alias("to")
    # Few sessions convert: written once, they pick out their hits before any hit is shuffled.
    conversions = materialise(hits.where(in_list("event_action", actions)).groupBy("session_id").agg(first))
    ends = conversions.select("session_id", F.col("to.hit_number").alias("_end"))
    ahead = join_small(hits, ends, "session_id", "inner", MAX_BROADCAST_SESSIONS).where(F.col("hit_number") < F.col("_end"))
    step = F.struct("hit_number", "hit_page_path", "event_action")
    ahead = ahead.groupBy("session_id", "hit_number").agg(F.min(step).alias("step"))
    ahead = ahead.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("hits_before"), F.min("step").alias("entry"), F.max("step").alias("previous")
    )
    entry = F.when(F.col("entry").isNull(), F.col("to.hit_page_path")).otherwise(F.col("entry.hit_page_path"))
    return conversions.join(ahead, "session_id", "left").select(
        "session_id",
        F.col("to.event_action").alias("target_action"),
        F.col("to.hit_date").alias("conversion_date"),
        F.coalesce("hits_before", F.lit(0)).cast("long").alias("hits_before"),
        entry.alias("entry_page"),
        F.col("previous.event_action").alias("previous_action"),
    )
