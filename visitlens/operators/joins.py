"""Joins whose small side is broadcast only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_small(big: DataFrame, small: DataFrame, on, how: str, max_rows: int) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only if it has at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows of the small side. Beyond the
    bound the join is left to a shuffle join, where adaptive execution splits
    skewed partitions.
    """
    n = small.limit(max_rows + 1).count()
    if n <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
