"""Snapshots and feeds with operation codes: apply inserts, updates and deletes, and derive them from two snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfold.functions.text import col
from snapfold.operators.digests import differing_rows
from snapfold.operators.latest import latest_per_key
from snapfold.operators.merge import merge_latest
from snapfold.plans import tables as T
from snapfold.plans.compaction_sql import SNAPSHOT_COLUMNS
from snapfold.settings import ensure_checkpoint_dir, new_work_dir
from snapfold.sources.runs import sink_parquet_snapshot

DELETE = "D"

_OPERATION_COLUMNS = ", ".join(f"o.{c}" for c in SNAPSHOT_COLUMNS)
_LAST_OPERATIONS = """last AS (
  SELECT * FROM consumer_ops
  QUALIFY row_number() OVER (PARTITION BY hash_key ORDER BY cdc_ts DESC NULLS LAST, op_seq DESC) = 1)"""
_APPLIED = f"""
SELECT b.* FROM consumer_base b
WHERE NOT EXISTS (SELECT 1 FROM last o WHERE o.hash_key = b.hash_key AND (b.cdc_ts IS NULL OR b.cdc_ts < o.cdc_ts))
UNION ALL
SELECT {_OPERATION_COLUMNS} FROM consumer_base b
JOIN last o ON o.hash_key = b.hash_key AND (b.cdc_ts IS NULL OR b.cdc_ts < o.cdc_ts) WHERE o.op_cd IS DISTINCT FROM 'D'
UNION ALL
SELECT {_OPERATION_COLUMNS} FROM last o
WHERE o.op_cd IS DISTINCT FROM 'D' AND NOT EXISTS (SELECT 1 FROM consumer_base b WHERE b.hash_key = o.hash_key)
"""

# Reference SQL (DuckDB): the snapshot after the last operation of every record.
SNAPSHOT_DELETE_MARKERS_SQL = f"WITH {_LAST_OPERATIONS} {_APPLIED}"

# Reference SQL (DuckDB): what turns the snapshot into the one after the operations.
INCREMENT_FROM_SNAPSHOTS_SQL = f"""
WITH {_LAST_OPERATIONS}, after AS ({_APPLIED})
SELECT CASE WHEN hash_key IN (SELECT hash_key FROM consumer_base WHERE hash_key IS NOT NULL) THEN 'U' ELSE 'I' END AS op_cd, n.*
FROM (SELECT * FROM after EXCEPT SELECT * FROM consumer_base) n
UNION ALL
SELECT DISTINCT 'D', hash_key, {", ".join("NULL" for _ in SNAPSHOT_COLUMNS[1:])} FROM consumer_base
WHERE hash_key NOT IN (SELECT hash_key FROM after WHERE hash_key IS NOT NULL)
"""


def apply_operations(base: DataFrame, operations: DataFrame) -> DataFrame:
    """The snapshot after each record's latest operation; equal versions keep the snapshot's row.

    An operation with code D removes the rows it is newer than; any other
    replaces them, or adds the record. Applying the same feed again changes nothing.
    """
    last = latest_per_key(operations, [T.HASH_KEY], [col(T.VERSION), F.col("op_seq")])
    coded = base.withColumn("op_cd", F.lit(None).cast("string"))
    merged = merge_latest(coded, last.select(*[col(c) for c in coded.columns]))
    return merged.filter(~F.col("op_cd").eqNullSafe(DELETE)).drop("op_cd")


def changes_between(old: DataFrame, new: DataFrame) -> DataFrame:
    """op_cd and the snapshot columns: rows only ``new`` has (I or U) and keys only ``old`` has (D, the rest NULL).

    Whole rows are compared only where digests tell that a record's rows differ.
    """
    ensure_checkpoint_dir(old.sparkSession)
    old, new = differing_rows(old, new, T.HASH_KEY)
    key = col(T.HASH_KEY)
    keys = lambda df: df.select(key).filter(key.isNotNull()).distinct()
    known = keys(old).withColumnRenamed(T.HASH_KEY, "known")
    code = F.when(F.col("known").isNotNull(), F.lit("U")).otherwise(F.lit("I")).alias("op_cd")
    changed = new.subtract(old).join(known, key == F.col("known"), "left").select(code, *[col(c) for c in new.columns])
    gone = keys(old).join(keys(new), T.HASH_KEY, "left_anti").select(F.lit(DELETE).alias("op_cd"), T.HASH_KEY)
    return changed.unionByName(gone, allowMissingColumns=True)


def snapshot_delete_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next full snapshot from a feed with operation codes, written to a new run folder and read back."""
    base, operations = T.snapshot(spark, data_dir), T.operations(spark, data_dir)
    path = sink_parquet_snapshot(
        apply_operations(base, operations), new_work_dir(spark, "delete_markers"), None, inputs=[base, operations]
    )
    return spark.read.schema(base.schema).parquet(path)


def increment_from_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The increment between the snapshot and its successor, for sources that deliver only full extracts."""
    return changes_between(T.snapshot(spark, data_dir), snapshot_delete_markers(spark, data_dir))
