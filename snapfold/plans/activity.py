"""Distinct consumers over any period, from one stored summary per day instead of the change feed.

A summary is a HyperLogLog sketch of a day's consumer ids (Apache DataSketches).
Sketches of several days unite into the sketch of all their ids, so consumers
who changed on several days count once. With 2**14 registers the standard error is
0.8 %. Sketches hold at most 16 kB a day, however many changes there were.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfold.functions.timestamps import utc_date
from snapfold.plans import tables as T
from snapfold.settings import new_work_dir
from snapfold.sources.runs import sink_parquet_snapshot

REGISTERS = 14  # as a power of two

# Reference SQL (DuckDB): the exact numbers that the sketches estimate.
ROLLING_DISTINCT_CONSUMERS_SQL = """
WITH d AS (SELECT DISTINCT CAST(cdc_ts AT TIME ZONE 'UTC' AS date) AS day, cnsm_id FROM consumer_changes)
SELECT e.day AS period_end, p AS period_days, count(DISTINCT d.cnsm_id) AS consumers
FROM (SELECT DISTINCT day FROM d) e CROSS JOIN unnest([7, 30, 90]) AS t(p)
JOIN d ON d.day <= e.day AND d.day > e.day - CAST(p AS integer) GROUP BY ALL
"""


def daily_summaries(changes: DataFrame) -> DataFrame:
    """day and sketch of the consumers with a change on each UTC day of version time."""
    return changes.groupBy(utc_date(T.VERSION).alias("day")).agg(F.hll_sketch_agg("cnsm_id", REGISTERS).alias("sketch"))


def united(summaries: DataFrame) -> DataFrame:
    """One summary per day from several, such as those of two loads that both touch a day."""
    return summaries.groupBy("day").agg(F.hll_union_agg("sketch").alias("sketch"))


def distinct_over(summaries: DataFrame, days: Sequence[int]) -> DataFrame:
    """period_end, period_days and approx_consumers, for each day that has a summary and each number of days up to it."""
    ends = summaries.select(F.col("day").alias("period_end")).distinct()
    spread = summaries.select("day", "sketch", F.explode(F.array(*[F.lit(n) for n in days])).alias("period_days"))
    spread = spread.withColumn("period_end", F.explode(F.expr("transform(sequence(0, period_days - 1), n -> date_add(day, n))")))
    held = spread.join(ends, "period_end").groupBy("period_end", "period_days")
    return held.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("approx_consumers"))


def rolling_distinct_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct consumers changed in the last 7, 30 and 90 days, from stored daily summaries."""
    changes = T.changes(spark, data_dir)
    path = sink_parquet_snapshot(daily_summaries(changes), new_work_dir(spark, "daily_consumers"), None, inputs=[changes])
    return distinct_over(spark.read.parquet(path), [7, 30, 90])
