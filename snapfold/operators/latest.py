"""One row per key: the latest version, and verbatim-duplicate removal.

``latest_per_key`` is an aggregation (``max_by`` over a struct of the row), not
a window: Spark combines rows map-side before the shuffle, so a key that holds
a third of all rows still leaves every map task as a single row instead of
landing whole in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfold.functions.text import col

ROW = "__snapfold_row"


def latest_per_key(df: DataFrame, keys: Sequence[str], ordering: Sequence[Column]) -> DataFrame:
    """Keep, for every key, the row whose ``ordering`` struct is greatest.

    Struct fields compare left to right with NULL lowest, so a NULL version
    counts as earliest. Rows equal in the ordering are interchangeable; one is
    kept whole. Columns, order and types are those of ``df``.
    """
    row = F.struct(*[col(c) for c in df.columns])
    best = df.groupBy(*[col(k) for k in keys]).agg(F.max_by(row, F.struct(*ordering)).alias(ROW))
    return best.select(*[F.col(f"{ROW}.`{c}`").alias(c) for c in df.columns])


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Keep one copy of every distinct whole row (NULL equals NULL, nested values by value)."""
    return df.dropDuplicates()


def distinct_changes(changes: DataFrame, change_id: str = "change_seq") -> DataFrame:
    """Collapse redelivered copies of a change, which share their change id and all values."""
    return changes.dropDuplicates([change_id])
