"""Scoring visit requests as they arrive.

Scoring is a stateless, row-wise model transform, so the stream writes through
Spark's file sink, whose commit log gives each request exactly one result
across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from visitlens.config import SegmentLists
from visitlens.ml.models import Bundle
from visitlens.ml.scoring import score_requests


def run_request_scoring(
    spark: SparkSession,
    requests: DataFrame,
    bundle: Bundle,
    lists: SegmentLists,
    out: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery | None:
    """Score all available requests of the stream into the ``out`` table, then stop.

    With ``every`` (such as '10 seconds') the query keeps running and is returned.
    """
    scored = score_requests(requests, bundle, lists)
    writer = (
        scored.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return None
