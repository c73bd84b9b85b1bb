"""Periods in which records and sources said the same thing, from the change feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfold.functions.text import col
from snapfold.operators.history import with_next_in_order
from snapfold.operators.periods import merged_periods, overlapping_periods
from snapfold.plans import tables as T

_HELD = """
WITH c AS (SELECT DISTINCT ON (change_seq) * FROM consumer_changes),
held AS (SELECT *, cdc_ts AS valid_from, lead(cdc_ts) OVER (PARTITION BY {keys} ORDER BY cdc_ts, change_seq) AS valid_to FROM c),
marked AS (
  SELECT *, coalesce(lag(valid_to) OVER w = valid_from, false) AS goes_on
  FROM held WHERE valid_to IS DISTINCT FROM valid_from AND {condition}
  WINDOW w AS (PARTITION BY {same} ORDER BY valid_from)),
numbered AS (SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY {same} ORDER BY valid_from) AS island FROM marked),
islands AS (
  SELECT {same}, min(valid_from) AS valid_from, CASE WHEN count(valid_to) = count(*) THEN max(valid_to) END AS valid_to
  FROM numbered GROUP BY {same}, island)
"""

# Reference SQL (DuckDB): each record's longest periods with one payload.
CONDENSED_HISTORY_SQL = _HELD.format(keys="hash_key", condition="true", same=", ".join(["hash_key", *T.CHANGE_PAYLOAD])) + f"""
SELECT hash_key, valid_from, valid_to, {", ".join(T.CHANGE_PAYLOAD)} FROM islands
"""

# Reference SQL (DuckDB): overlaps of the active periods of two sources.
DOUBLE_COVERAGE_PERIODS_SQL = _HELD.format(keys="cnsm_id, src_cd", condition="mbr_sts_cd = 'A'", same="cnsm_id, src_cd") + """
SELECT a.cnsm_id, a.src_cd AS src_cd_a, b.src_cd AS src_cd_b,
       greatest(a.valid_from, b.valid_from) AS overlap_from, least(a.valid_to, b.valid_to) AS overlap_to
FROM islands a JOIN islands b ON a.cnsm_id = b.cnsm_id AND a.src_cd < b.src_cd
 AND (b.valid_to IS NULL OR a.valid_from < b.valid_to) AND (a.valid_to IS NULL OR b.valid_from < a.valid_to)
"""


def held_periods(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``changes`` with valid_from and valid_to: each holds until the next one of its ``keys``, by version and change_seq."""
    keyed = changes.withColumn("__snapfold_of", F.struct(*[col(k) for k in keys]))
    held = with_next_in_order(keyed, "__snapfold_of", [T.VERSION, T.CHANGE_ID], T.VERSION, "valid_to", distinct_on=T.CHANGE_ID)
    return held.withColumn("valid_from", col(T.VERSION)).drop("__snapfold_of")


def condensed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history in which a change that repeats its record's state doesn't begin a new period."""
    changes = T.changes(spark, data_dir).select(T.CHANGE_ID, T.HASH_KEY, T.VERSION, *T.CHANGE_PAYLOAD)
    merged = merged_periods(held_periods(changes, [T.HASH_KEY]), [T.HASH_KEY, *T.CHANGE_PAYLOAD])
    return merged.select(T.HASH_KEY, "valid_from", "valid_to", *T.CHANGE_PAYLOAD)


def double_coverage_periods(spark: SparkSession, data_dir: str, active: str = "A") -> DataFrame:
    """Periods in which two source systems both carried the same consumer as an active member."""
    changes = T.changes(spark, data_dir).select(T.CHANGE_ID, T.VERSION, "cnsm_id", "src_cd", "mbr_sts_cd")
    carried = merged_periods(held_periods(changes, ["cnsm_id", "src_cd"]).filter(col("mbr_sts_cd") == active), ["cnsm_id", "src_cd"])
    return overlapping_periods(carried, "cnsm_id", "src_cd").withColumnsRenamed({"valid_from": "overlap_from", "valid_to": "overlap_to"})
