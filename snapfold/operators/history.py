"""Ordered computations per key that stay balanced when one key is huge.

A window partitioned by the key alone sends every row of a key to one task; a
record that changes a billion times would stall the job. Here each key's rows
are cut into time chunks (a bucket of a time column that is non-decreasing in
the row order), the window runs per (key, chunk), and the few facts that cross
a chunk border come from a per-chunk summary table. That table has one row
per key and chunk, so even a hot key contributes only as many rows as it has
chunks, and the window over it is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapfold.functions.text import col

HOUR_MICROS = 3_600_000_000
CHUNK = "__snapfold_chunk"


def time_chunk(value: Column, chunk_micros: int = HOUR_MICROS) -> Column:
    """The chunk number of an instant: whole ``chunk_micros`` periods since the epoch."""
    return F.floor(F.unix_micros(value) / F.lit(chunk_micros))


def with_next_in_order(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    out: str,
    chunk_micros: int = HOUR_MICROS,
    distinct_on: str | None = None,
) -> DataFrame:
    """Add ``out``: the ``value`` of the next row of the same key in ``order`` (NULL for the last).

    ``order[0]`` must be an instant column; it defines the chunks. With
    ``distinct_on``, rows repeating that column's value (whole copies, which
    share key and order) are collapsed first, inside the (key, chunk)
    partitioning, so deduplication costs no shuffle of its own.
    """
    chunked = df.withColumn(CHUNK, time_chunk(col(order[0]), chunk_micros))
    order_struct = F.struct(*[col(c) for c in order])
    # First row of every (key, chunk), then the next chunk's first row per key.
    heads = chunked.groupBy(col(key), col(CHUNK)).agg(
        F.min_by(col(value), order_struct).alias("__snapfold_head")
    )
    by_chunk = Window.partitionBy(col(key)).orderBy(col(CHUNK))
    next_heads = heads.select(
        col(key), col(CHUNK), F.lead("__snapfold_head").over(by_chunk).alias("__snapfold_next_head")
    )
    joined = chunked.join(next_heads, [key, CHUNK], "left")
    if distinct_on is not None:
        joined = joined.dropDuplicates([key, CHUNK, distinct_on])
    in_chunk = Window.partitionBy(col(key), col(CHUNK)).orderBy(*[col(c) for c in order])
    result = joined.withColumn(
        out, F.coalesce(F.lead(col(value)).over(in_chunk), F.col("__snapfold_next_head"))
    )
    return result.drop(CHUNK, "__snapfold_next_head")


def with_max_before(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    out: str,
    chunk_micros: int = HOUR_MICROS,
    distinct_on: str | None = None,
) -> DataFrame:
    """Add ``out``: the greatest ``value`` among earlier rows of the same key in ``order``.

    ``order[0]`` must be an instant column; it defines the chunks. NULL for a
    key's first row. ``distinct_on`` collapses whole copies as in
    :func:`with_next_in_order`.
    """
    chunked = df.withColumn(CHUNK, time_chunk(col(order[0]), chunk_micros))
    chunk_max = chunked.groupBy(col(key), col(CHUNK)).agg(F.max(col(value)).alias("__snapfold_chunk_max"))
    earlier_chunks = Window.partitionBy(col(key)).orderBy(col(CHUNK)).rowsBetween(Window.unboundedPreceding, -1)
    carried = chunk_max.select(
        col(key), col(CHUNK), F.max("__snapfold_chunk_max").over(earlier_chunks).alias("__snapfold_carry")
    )
    joined = chunked.join(carried, [key, CHUNK], "left")
    if distinct_on is not None:
        joined = joined.dropDuplicates([key, CHUNK, distinct_on])
    in_chunk = (
        Window.partitionBy(col(key), col(CHUNK))
        .orderBy(*[col(c) for c in order])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within = F.max(col(value)).over(in_chunk)
    result = joined.withColumn(out, F.greatest(within, F.col("__snapfold_carry")))
    return result.drop(CHUNK, "__snapfold_carry")
