"""Per-session hit and target-hit counts, kept up to date while hits stream in.

A streaming aggregation keyed by session_id keeps running counts in Spark's
state store. Nothing expires (a late hit of any date still counts), so there is
no watermark. Each micro-batch writes the rows it changed under its batch id;
a replayed batch overwrites its own partition. The current count of a session
is its row from the latest batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from visitlens.functions.columns import in_list

BATCH = "batch_id"


def running_counts(hits: DataFrame, actions: Sequence[str]) -> DataFrame:
    """Streaming (session_id, hits, target_hits) over a stream of hits."""
    return (
        hits.where(F.col("session_id").isNotNull())
        .select("session_id", in_list("event_action", actions).alias("_target"))
        .groupBy("session_id")
        .agg(F.count(F.lit(1)).alias("hits"), F.count_if(F.col("_target")).alias("target_hits"))
    )


def run_hit_counts(
    spark: SparkSession, hits: DataFrame, actions: Sequence[str], table: str, checkpoint: str, every: str | None = None
) -> StreamingQuery | None:
    """Process all available hits, writing changed counts per micro-batch, then stop.

    With ``every`` (such as '30 seconds') the query keeps running and is returned.
    """

    def write_changes(changed: DataFrame, epoch_id: int) -> None:
        (
            changed.withColumn(BATCH, F.lit(epoch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(table)
        )

    writer = (
        running_counts(hits, actions)
        .writeStream.outputMode("update")
        .foreachBatch(write_changes)
        .option("checkpointLocation", checkpoint)
    )
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return None


def current_labels(spark: SparkSession, table: str) -> DataFrame:
    """(session_id, hits, target_hits, converted) from each session's latest written row."""
    rows = spark.read.parquet(table)
    latest = rows.groupBy("session_id").agg(F.max_by(F.struct("hits", "target_hits"), F.col(BATCH)).alias("r"))
    return latest.select(
        "session_id",
        F.col("r.hits").cast("long").alias("hits"),
        F.col("r.target_hits").cast("long").alias("target_hits"),
        (F.col("r.target_hits") > 0).alias("converted"),
    )
