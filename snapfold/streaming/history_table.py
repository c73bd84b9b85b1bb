"""Type-2 history kept in a stored table and updated batch by batch as operations arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfold.functions.text import col
from snapfold.operators.history import with_next_in_order
from snapfold.operators.layout import persisted
from snapfold.plans import tables as T
from snapfold.plans.operations import DELETE
from snapfold.settings import new_database, new_work_dir
from snapfold.streaming.feed_streams import BucketedCurrentState

# Reference SQL (DuckDB): every operation's period, from all operations at once.
SCD2_HISTORY_UPDATE_SQL = """
SELECT op_seq, hash_key, cdc_ts AS valid_from, next_ts AS valid_to, next_ts IS NULL AS is_current,
       * EXCLUDE (op_seq, op_cd, hash_key, cdc_ts, next_ts)
FROM (SELECT *, lead(cdc_ts) OVER (PARTITION BY hash_key ORDER BY cdc_ts, op_seq) AS next_ts
      FROM (SELECT DISTINCT ON (op_seq) * FROM consumer_ops))
WHERE op_cd IS DISTINCT FROM 'D'
"""


def with_periods(history: DataFrame, operations: DataFrame) -> DataFrame:
    """``history`` with more operations: each one's ``valid_to`` is the version of its record's next operation.

    Deletes stay in the table, as a change that arrives late may come before one.
    An operation that the history already has changes nothing.
    """
    rows = history.drop("valid_to").unionByName(operations)
    return with_next_in_order(rows, T.HASH_KEY, [T.VERSION, "op_seq"], T.VERSION, "valid_to", distinct_on="op_seq")


def history_table(spark: SparkSession, table: str, location: str, operations: DataFrame, buckets: int = 64) -> BucketedCurrentState:
    """The stored history of operations laid out like ``operations``, empty at first; ``fold`` adds a batch.

    A batch rewrites only the buckets that its records belong to.
    """
    empty = operations.limit(0).withColumn("valid_to", col(T.VERSION))
    return BucketedCurrentState(spark, table, location, empty, buckets, merge=with_periods, columns=empty.columns)


def periods(history: DataFrame) -> DataFrame:
    """The stored history as reported: a row per insert or update, with the time it was its record's state."""
    rest = [c for c in history.columns if c not in ("op_seq", "op_cd", T.HASH_KEY, T.VERSION, "valid_to")]
    return history.filter(~col("op_cd").eqNullSafe(DELETE)).select(
        "op_seq", T.HASH_KEY, col(T.VERSION).alias("valid_from"), "valid_to", col("valid_to").isNull().alias("is_current"),
        *[col(c) for c in rest],
    )


def scd2_history_update(spark: SparkSession, data_dir: str, batches: int = 3, buckets: int = 8) -> DataFrame:
    """Type-2 history after all operations arrived in ``batches``; late changes split periods, deletes end them."""
    operations = T.operations(spark, data_dir)
    work, db = new_work_dir(spark, "history"), new_database(spark, "history")
    state = history_table(spark, f"{db}.consumer_history", f"{work}/table", operations, buckets)
    first, last = operations.agg(F.min("op_seq"), F.max("op_seq")).first()
    if first is None:
        return periods(state.latest())
    width = (last - first) // batches + 1
    for start in range(first, last + 1, width):
        with persisted(operations.filter(col("op_seq").between(start, start + width - 1))) as batch:
            state.fold(batch)
    return periods(state.latest())
