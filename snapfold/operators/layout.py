"""Physical layout: hash partitioning on the key, and scoped persistence."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from snapfold.functions.text import col


def repartition_by_key(df: DataFrame, keys: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Hash-partition ``df`` on ``keys``.

    Without ``partitions`` the shuffle uses the session's partition count and
    adaptive execution may coalesce it; an explicit count is kept as given.
    """
    if partitions is None:
        return df.repartition(*[col(k) for k in keys])
    return df.repartition(partitions, *[col(k) for k in keys])


@contextmanager
def persisted(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Keep ``df`` in executor storage for the block, then release it.

    Lost blocks are recomputed from lineage, so losing an executor only costs
    time. Used to feed several sinks from one read of the increment.
    """
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()


cache_increment = persisted
