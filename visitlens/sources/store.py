"""The stored sessions and hits tables, and the side tables of loading.

Tables are Parquet folders under one root. Loads from a stream write one
partition per micro-batch (``batch_id``) with dynamic partition overwrite, so a
replayed batch replaces its own rows instead of adding them again; readers see
only batches whose commit marker has been written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitlens.schemas import STORED_HIT_SCHEMA, STORED_SESSION_SCHEMA

BATCH_COLUMN = "batch_id"

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("sessions_offered", T.IntegerType()),
        T.StructField("hits_offered", T.IntegerType()),
        T.StructField("sessions_inserted", T.IntegerType()),
        T.StructField("hits_inserted", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

#: Where a stored session came from; null for the initial sessions, which always stay.
ORIGIN = ["arrived_at", "file_name", "position"]
SESSION_SCHEMA = T.StructType(
    [
        *STORED_SESSION_SCHEMA.fields,
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("position", T.IntegerType()),
    ]
)

#: Stored sessions whose place a record of an earlier file took when it was loaded later.
DISPLACED_KEY = ["session_id", "file_name", "position"]
DISPLACED_SCHEMA = T.StructType([f for f in SESSION_SCHEMA.fields if f.name in DISPLACED_KEY])

COMMIT_SCHEMA = T.StructType(
    [T.StructField("committed_at", T.TimestampType()), T.StructField("max_hit_id", T.LongType())]
)


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])


@dataclass(frozen=True)
class TableStore:
    """Locations of the stored tables below ``root``."""

    root: str

    @property
    def sessions(self) -> str:
        return f"{self.root}/ga_sessions"

    @property
    def hits(self) -> str:
        return f"{self.root}/ga_hits"

    @property
    def reports(self) -> str:
        return f"{self.root}/load_reports"

    @property
    def displaced(self) -> str:
        return f"{self.root}/displaced_sessions"

    @property
    def commits(self) -> str:
        return f"{self.root}/commits"

    def create_if_absent(self, spark: SparkSession) -> None:
        """Create the empty tables; existing tables are left untouched."""
        for path, schema in [
            (self.sessions, _with_batch(SESSION_SCHEMA)),
            (self.displaced, _with_batch(DISPLACED_SCHEMA)),
            (self.hits, _with_batch(STORED_HIT_SCHEMA)),
            (self.reports, _with_batch(REPORT_SCHEMA)),
            (self.commits, _with_batch(COMMIT_SCHEMA)),
        ]:
            spark.createDataFrame([], schema).write.mode("ignore").partitionBy(BATCH_COLUMN).parquet(path)

    def _read(self, spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
        return spark.read.schema(_with_batch(schema)).parquet(path)

    def committed_batches(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, self.commits, COMMIT_SCHEMA).select(BATCH_COLUMN).distinct()

    def read(self, spark: SparkSession, which: str, before_batch: int | None = None) -> DataFrame:
        """A stored table restricted to committed batches (and to those before a batch).

        Of sessions loaded under one key, only the one that comes first is read.
        """
        path, schema = {
            "sessions": (self.sessions, SESSION_SCHEMA),
            "displaced": (self.displaced, DISPLACED_SCHEMA),
            "hits": (self.hits, STORED_HIT_SCHEMA),
            "reports": (self.reports, REPORT_SCHEMA),
        }[which]
        df = self._read(spark, path, schema)
        committed = self.committed_batches(spark)
        if before_batch is not None:
            df = df.where(F.col(BATCH_COLUMN) < before_batch)
            committed = committed.where(F.col(BATCH_COLUMN) < before_batch)
        df = df.join(committed, BATCH_COLUMN, "left_semi")
        if which == "sessions":
            df = df.join(self.read(spark, "displaced", before_batch), DISPLACED_KEY, "left_anti").select(*SESSION_SCHEMA.names, BATCH_COLUMN)
        return df

    def write_batch(self, df: DataFrame, which: str) -> None:
        """Replace the rows of the batches present in ``df`` (idempotent on replay)."""
        path = {"sessions": self.sessions, "displaced": self.displaced, "hits": self.hits, "reports": self.reports}[which]
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(path)
        )

    def commit(self, spark: SparkSession, batch_id: int, max_hit_id: int) -> None:
        """Mark a batch as complete: its rows become visible to readers."""
        marker = spark.range(1).select(
            F.current_timestamp().alias("committed_at"),
            F.lit(max_hit_id).cast("long").alias("max_hit_id"),
            F.lit(batch_id).cast("long").alias(BATCH_COLUMN),
        )
        marker.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COLUMN).parquet(
            self.commits
        )

    def max_hit_id(self, spark: SparkSession, before_batch: int) -> int:
        """Largest hit id of the committed batches before ``before_batch`` (0 if none)."""
        row = (
            self._read(spark, self.commits, COMMIT_SCHEMA)
            .where(F.col(BATCH_COLUMN) < before_batch)
            .agg(F.max("max_hit_id").alias("m"))
            .first()
        )
        return int(row["m"]) if row and row["m"] is not None else 0
