"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shuffled_apart(df: DataFrame) -> DataFrame:
    """``df``, an aggregate by the key of a following join, in a layout of its own.

    Rows fresh from an aggregation already lie by key, so the join would take
    them as they are, and adaptive execution could not split a hot key of the
    other side. Moving the (reduced) rows once more makes both sides shuffles.
    """
    return df.hint("rebalance")


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it holds at most ``max_rows`` rows.

    Meant for dimension tables (a handful of source systems, say): the count
    is one cheap job, and a dimension that unexpectedly grows falls back to a
    shuffled join instead of exhausting executor memory.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
