"""Physical layout: hash partitioning, persistence, and splitting of a hot increment key."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from snapfold.operators.joins import shuffled_apart
from snapfold.operators.latest import latest_per_key
from snapfold.operators.layout import persisted, repartition_by_key
from snapfold.operators.merge import merge_latest
from snapfold.plans import compaction
from snapfold.plans import tables as T


def test_repartition_by_key_colocates_keys(spark, sf_dir):
    df = repartition_by_key(T.snapshot(spark, sf_dir), ["hash_key"], 100)
    assert df.rdd.getNumPartitions() == 100
    placed = df.select("hash_key", F.spark_partition_id().alias("p")).distinct()
    assert placed.groupBy("hash_key").count().filter("count > 1").count() == 0


def test_persisted_keeps_and_releases(spark, sf_dir):
    inc = T.increment(spark, sf_dir)
    with persisted(inc) as kept:
        kept.count()
        assert kept.storageLevel.useMemory and kept.storageLevel.useDisk
    assert not inc.storageLevel.useMemory


def _skewed(spark):
    start = datetime(2017, 1, 1)
    schema = "hash_key string, cdc_ts timestamp_ntz, payload string"
    base = spark.createDataFrame([(f"k{i}", start, "b") for i in range(2000)] + [("hot", start, "b")], schema)
    hot = [("hot", start + timedelta(seconds=i % 7), f"i{i}") for i in range(40000)]
    rest = [(f"k{i}", start + timedelta(days=1), "i") for i in range(0, 2000, 2)]
    return base, spark.createDataFrame(hot + rest, schema)


@pytest.mark.parametrize("bound", [1_000_000, 0])
def test_hot_increment_key_is_split_across_tasks(spark, bound):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        base, inc = _skewed(spark)
        merged = merge_latest(base, inc, broadcast_keys_up_to=bound)
        rows = merged.collect()
        plan = merged._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        for k in settings:
            spark.conf.unset(k)
    assert "skew=true" in plan
    assert len(rows) == 40000 + 2000
    assert sum(1 for r in rows if r["hash_key"] == "hot" and r["payload"] != "b") == 40000 - 40000 // 7 - 1


@pytest.mark.parametrize("how", ["inner", "left_anti"])
def test_hot_key_is_split_when_joined_with_an_aggregate(spark, how):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        base, inc = _skewed(spark)
        joined = inc.join(shuffled_apart(base.select("hash_key").distinct()), "hash_key", how)
        rows = len(joined.collect())
        plan = joined._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        for k in settings:
            spark.conf.unset(k)
    assert "skew=true" in plan
    assert rows == (41000 if how == "inner" else 0)


def test_latest_per_key_combines_map_side(spark):
    base, inc = _skewed(spark)
    latest = latest_per_key(inc, ["hash_key"], [F.col("cdc_ts"), F.col("payload")])
    latest.collect()
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "partial_max_by" in plan
    hot = [(i % 7, f"i{i}") for i in range(40000)]
    assert latest.filter("hash_key = 'hot'").collect()[0]["payload"] == max(hot)[1]


def test_outcome_counts_equal_row_pair_counts_for_keys_repeated_on_both_sides(spark):
    from collections import Counter

    from snapfold.operators.merge import outcome_counts, pair_outcomes, winner_counts

    start = datetime(2017, 1, 1)
    schema = "hash_key string, cdc_ts timestamp_ntz, src_cd string"
    # Made-up rows for the test: one key repeated 300 times on each side, versions overlapping.
    base = spark.createDataFrame(
        [("dup", start + timedelta(seconds=i % 5), "A") for i in range(300)] + [("solo", None, "B"), (None, start, "C")],
        schema,
    )
    inc = spark.createDataFrame(
        [("dup", start + timedelta(seconds=i % 7), "D") for i in range(300)] + [("new", start, "E"), ("solo", start, "B")],
        schema,
    )
    rows = Counter((r["src_cd"], r["outcome"]) for r in pair_outcomes(base, inc, extra=["src_cd"]).collect())
    grouped = {(r["src_cd"], r["outcome"]): r["row_count"] for r in outcome_counts(base, inc, extra=["src_cd"]).collect()}
    assert grouped == dict(rows)
    assert sum(grouped.values()) == 300 * 300 + 1 + 1 + 1
    merged = Counter(r["src_cd"] for r in merge_latest(base, inc).collect())
    winners = {r["src_cd"]: r["row_count"] for r in winner_counts(base, inc, extra=["src_cd"]).collect()}
    assert winners == dict(merged)


def test_kept_increment_is_released(spark, tiny_dir):
    kept = spark.sparkContext._jsc.getPersistentRDDs
    before = kept().size()
    assert compaction.cache_increment_query(spark, tiny_dir).count() > 0
    assert kept().size() == before
