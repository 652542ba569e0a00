"""Shared inputs of the jobs: deduplicated, labelled sessions over a data folder."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from visitlens.config import SegmentLists, load_segment_lists
from visitlens.operators.dedup import dedup_sessions_keep_first
from visitlens.operators.labels import attach_hit_totals, label_sessions
from visitlens.schemas import SESSION_COLUMNS
from visitlens.sources.tables import read_hits, read_sessions


class Inputs:
    """Lazy access to the tables of one data folder.

    Every accessor returns a fresh lazy plan restricted to the columns asked
    for, so each job reads only what it uses.
    """

    def __init__(self, spark: SparkSession, data_dir: str, lists: SegmentLists | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._lists = lists

    @cached_property
    def lists(self) -> SegmentLists:
        return self._lists if self._lists is not None else load_segment_lists(self.spark, self.data_dir)

    def raw_sessions(self) -> DataFrame:
        return read_sessions(self.spark, self.data_dir)

    def hits(self) -> DataFrame:
        return read_hits(self.spark, self.data_dir)

    def sessions(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Sessions deduplicated to the first stored row of each session_id."""
        return dedup_sessions_keep_first(self.raw_sessions(), columns)

    def labelled(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Deduplicated sessions plus ``converted``."""
        return label_sessions(self.sessions(columns), self.hits(), self.lists.target_action)

    def with_hit_totals(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Deduplicated sessions plus total_events, target_events, has_hits, converted."""
        return attach_hit_totals(self.sessions(columns), self.hits(), self.lists.target_action)


class MaterialisedInputs(Inputs):
    """Inputs served from one written table of labelled sessions.

    A run that asks many questions of the same labelled sessions writes them
    once (deduplicated, with hit totals and label) and answers every question
    from that table, instead of deduplicating and joining the hits again each
    time. The written table also cuts the lineage of the run.
    """

    def __init__(self, spark: SparkSession, data_dir: str, table: DataFrame, lists: SegmentLists):
        super().__init__(spark, data_dir, lists)
        self._table = table

    def sessions(self, columns: Sequence[str] | None = None) -> DataFrame:
        return self._table.select(*(list(columns) if columns is not None else SESSION_COLUMNS))

    def labelled(self, columns: Sequence[str] | None = None) -> DataFrame:
        cols = list(columns) if columns is not None else SESSION_COLUMNS
        return self._table.select(*cols, "converted")

    def with_hit_totals(self, columns: Sequence[str] | None = None) -> DataFrame:
        cols = list(columns) if columns is not None else SESSION_COLUMNS
        return self._table.select(*cols, "total_events", "target_events", "has_hits", "converted")


class LoadedInputs(Inputs):
    """Inputs served from the tables that the loads fill, where each session is stored once.

    Every analysis job takes them in place of a data folder's tables.
    """

    def __init__(self, spark: SparkSession, sessions_table: str, hits_table: str, lists: SegmentLists):
        super().__init__(spark, "", lists)
        self._sessions_table = sessions_table
        self._hits_table = hits_table

    def raw_sessions(self) -> DataFrame:
        return self.spark.table(self._sessions_table)

    def hits(self) -> DataFrame:
        return self.spark.table(self._hits_table)

    def sessions(self, columns: Sequence[str] | None = None) -> DataFrame:
        return self.raw_sessions().select(*(list(columns) if columns is not None else SESSION_COLUMNS))
