"""Conversion labels: which visits reached a target action.

Hits are reduced to one row per session before any join, so the large table is
shuffled once, already combined map-side, and a session holding a large share
of all hits costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.functions.columns import contains_any, in_list


def target_flag(hits: DataFrame, actions: Sequence[str]) -> DataFrame:
    """(session_id, is_target): event_action equals a target action exactly."""
    return hits.select("session_id", in_list("event_action", actions).alias("is_target"))


def session_hit_totals(hits: DataFrame, actions: Sequence[str]) -> DataFrame:
    """Per non-null session_id: total_events and target_events, in one pass."""
    return (
        target_flag(hits, actions)
        .where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            F.count_if(F.col("is_target")).alias("target_events"),
        )
    )


def target_sessions(hits: DataFrame, actions: Sequence[str]) -> DataFrame:
    """Distinct sessions with at least one target hit, and how many they have."""
    return (
        hits.select("session_id", "event_action")
        .where(F.col("session_id").isNotNull() & in_list("event_action", actions))
        .groupBy("session_id")
        .agg(F.count(F.lit(1)).alias("target_hits"))
    )


def attach_hit_totals(sessions: DataFrame, hits: DataFrame, actions: Sequence[str]) -> DataFrame:
    """Sessions plus total_events, target_events, has_hits and converted (never null).

    Sessions without hits get 0, 0, false, false; hits of unknown sessions vanish.
    """
    totals = session_hit_totals(hits, actions)
    joined = sessions.join(totals, "session_id", "left")
    total = F.coalesce(F.col("total_events"), F.lit(0)).cast("long")
    target = F.coalesce(F.col("target_events"), F.lit(0)).cast("long")
    return joined.select(
        *[F.col(c) for c in sessions.columns],
        total.alias("total_events"),
        target.alias("target_events"),
        (total > 0).alias("has_hits"),
        (target > 0).alias("converted"),
    )


def label_sessions(sessions: DataFrame, hits: DataFrame, actions: Sequence[str]) -> DataFrame:
    """Sessions plus ``converted``: some hit of the session is a target action."""
    labelled = attach_hit_totals(sessions, hits, actions)
    return labelled.select(*[F.col(c) for c in sessions.columns], "converted")


def product_viewer_ids(hits: DataFrame, markers: Sequence[str]) -> DataFrame:
    """Distinct session_id values with a hit on a product page."""
    return (
        hits.select("session_id", "hit_page_path")
        .where(F.col("session_id").isNotNull() & contains_any("hit_page_path", markers))
        .select("session_id")
        .distinct()
    )
