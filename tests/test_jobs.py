"""Job-level behaviour: plan shape, merge properties, upserts, bucketing, reconciliation output."""

from __future__ import annotations

import os
import random
import tempfile
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from snapfold.operators.merge import merge_latest
from snapfold.plans import compaction
from snapfold.plans import tables as T
from snapfold.sources.runs import InputOverwriteError, RunExistsError
from tests.compare import norm


def final_plan(df) -> str:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


@pytest.mark.parametrize("bound", [1_000_000, 0])
def test_merge_plan_shuffles_the_snapshot_at_most_once_and_runs_no_python(spark, sf_dir, bound):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        base, inc = T.snapshot_and_increment(spark, sf_dir)
        plan = final_plan(merge_latest(base, inc, broadcast_keys_up_to=bound))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    for slow in ("BatchEvalPython", "ArrowEvalPython", "ExistingRDD", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert slow not in plan
    assert "ReusedExchange" in plan
    if bound:
        # The counted key set is broadcast; the snapshot scan feeds both joins unshuffled.
        assert plan.count("BroadcastHashJoin") == 2
        assert plan.count("Exchange hashpartitioning") == 3
    else:
        assert plan.count("Exchange hashpartitioning") - plan.count("ReusedExchange") <= 3


def test_scans_prune_columns_and_push_filters(spark, sf_dir):
    from snapfold.plans import feed

    plan = final_plan(feed.daily_increment_from_feed(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(load_id), EqualTo(load_id,20170315)]" in plan


def _random_tables(spark, seed: int):
    """Made-up snapshot and increment rows for the test."""
    rnd = random.Random(seed)
    start = datetime(2017, 1, 1)
    keys = [f"k{i}" for i in range(60)]
    base_keys = rnd.sample(keys, 40)
    inc_keys = rnd.sample(keys, 30)

    def ts():
        return None if rnd.random() < 0.1 else start + timedelta(seconds=rnd.randint(0, 5))

    schema = "hash_key string, cdc_ts timestamp_ntz, payload string"
    base = spark.createDataFrame([(k, ts(), f"b{rnd.randint(0, 3)}") for k in base_keys], schema)
    inc = spark.createDataFrame([(k, ts(), f"i{rnd.randint(0, 3)}") for k in inc_keys], schema)
    return base, inc


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_merge_properties_for_unique_keys(spark, seed):
    base, inc = _random_tables(spark, seed)
    merged = merge_latest(base, inc)
    rows = merged.collect()
    keys = {r["hash_key"] for r in rows}
    assert keys == {r["hash_key"] for r in base.collect()} | {r["hash_key"] for r in inc.collect()}
    assert len(rows) == len(keys)
    inputs = {tuple(r) for r in base.collect()} | {tuple(r) for r in inc.collect()}
    assert all(tuple(r) in inputs for r in rows)
    again = merge_latest(merged, inc)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, rows), key=repr)
    assert sorted(map(tuple, merge_latest(base, inc.limit(0)).collect()), key=repr) == sorted(
        map(tuple, base.collect()), key=repr
    )
    assert sorted(map(tuple, merge_latest(base.limit(0), inc).collect()), key=repr) == sorted(
        map(tuple, inc.collect()), key=repr
    )


def test_compaction_refuses_bad_inputs_and_existing_runs(spark, sf_dir):
    base, inc = T.snapshot_and_increment(spark, sf_dir)
    root = tempfile.mkdtemp(prefix="snapfold-compact-")
    from snapfold.operators.columns import SchemaMismatchError

    with pytest.raises(SchemaMismatchError):
        compaction.compact_snapshot(spark, base.drop("cdc_ts"), inc.drop("cdc_ts"), root)
    with pytest.raises(SchemaMismatchError):
        compaction.compact_snapshot(spark, base, inc.withColumn("prem_amt", F.col("prem_amt").cast("double")), root)
    path = compaction.compact_snapshot(spark, base, inc, root, "r1")
    with pytest.raises(RunExistsError):
        compaction.compact_snapshot(spark, base, inc, root, "r1")
    nested_root = tempfile.mkdtemp(prefix="snapfold-compact-")
    spark.read.parquet(path).write.parquet(os.path.join(nested_root, "r2", "data"))
    inside = spark.read.parquet(os.path.join(nested_root, "r2", "data"))
    with pytest.raises(InputOverwriteError):
        compaction.compact_snapshot(spark, inside, inside, nested_root, "r2")
    assert spark.read.parquet(os.path.join(nested_root, "r2", "data")).count() == inside.count()


def test_reconcile_writes_both_folders(spark, sf_dir):
    base, inc = T.snapshot_and_increment(spark, sf_dir)
    root = tempfile.mkdtemp(prefix="snapfold-reconcile-")
    path, joined = compaction.reconcile_snapshot(spark, base, inc, root, "r1")
    assert spark.read.text(f"{path}/joined").count() == joined.count()
    assert spark.read.text(f"{path}/increment").count() == inc.count()
    line = spark.read.text(f"{path}/increment").first()[0]
    assert line.startswith("[") and line.endswith("]")
    assert joined.columns[:2] == ["df1_hash_key", "df1_partn_nbr"] and joined.columns[17] == "df2_hash_key"


def test_upsert_matches_a_python_rebuild(spark, sf_dir):
    base, inc = T.snapshot_and_increment(spark, sf_dir)
    result = compaction.upsert_into_table(spark, sf_dir)

    def key(ts):
        return (ts is not None, ts or datetime.min)

    latest = {}
    for r in inc.collect():
        if r["hash_key"] not in latest or key(r["cdc_ts"]) > key(latest[r["hash_key"]]["cdc_ts"]):
            latest[r["hash_key"]] = r
    expected = []
    seen = set()
    for r in base.collect():
        new = latest.get(r["hash_key"]) if r["hash_key"] is not None else None
        if new is not None:
            seen.add(r["hash_key"])
            later = (new["cdc_ts"] is not None and r["cdc_ts"] is not None and new["cdc_ts"] > r["cdc_ts"]) or (
                r["cdc_ts"] is None and new["cdc_ts"] is not None
            )
            expected.append(new if later else r)
        else:
            expected.append(r)
    expected += [v for k, v in latest.items() if k not in seen]
    rows = result.collect()
    got = sorted((r["hash_key"] or "", str(r["cdc_ts"])) for r in rows)
    want = sorted((r["hash_key"] or "", str(r["cdc_ts"])) for r in expected)
    assert got == want

    # Whole rows, but for keys with different increment rows of one version: any of those may win.
    versions = Counter((r["hash_key"], r["cdc_ts"]) for r in inc.distinct().collect())
    tied = {key for (key, _), n in versions.items() if n > 1}
    whole = lambda found: Counter(tuple(norm(r[c]) for c in base.columns) for r in found if r["hash_key"] not in tied)
    assert whole(rows) == whole(expected)


def test_bucketed_snapshot_lets_the_next_merge_shuffle_only_the_increment(spark, sf_dir):
    table = compaction.bucketed_snapshot_table(spark, sf_dir)
    assert table.count() > 0
    db = [t[0] for t in spark.sql("SHOW DATABASES").collect() if t[0].startswith("snapshots_")][-1]
    detail = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {db}.consumer_snapshot").collect()}
    assert detail.get("Num Buckets") == "100" and "hash_key" in detail.get("Bucket Columns", "")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        snapshot = spark.table(f"{db}.consumer_snapshot")
        plan = final_plan(merge_latest(snapshot, T.increment(spark, sf_dir)))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    scans_with_exchange = [line for line in plan.splitlines() if "Exchange hashpartitioning(hash_key" in line]
    assert not scans_with_exchange


def test_partitioned_write_has_one_folder_per_partition(spark, sf_dir):
    df = compaction.partitioned_snapshot_write(spark, sf_dir)
    files = df.inputFiles()
    parts = {f.split("partn_nbr=")[1].split("/")[0] for f in files}
    assert parts == {str(r[0]) for r in df.select("partn_nbr").distinct().collect()}


def test_day_and_hour_cuts_do_not_depend_on_the_session_zone(spark, sf_dir):
    from snapfold.plans import feed

    def snapshot_of(df):
        return sorted(tuple(str(v) for v in r) for r in df.collect())

    spark.conf.set("spark.sql.session.timeZone", "UTC")
    days_utc = snapshot_of(feed.daily_change_counts(spark, sf_dir).select("change_date", "src_cd", "change_count"))
    micros_utc = snapshot_of(feed.as_of_snapshot(spark, sf_dir).select("hash_key", F.unix_micros("cdc_ts")))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        days_ist = snapshot_of(feed.daily_change_counts(spark, sf_dir).select("change_date", "src_cd", "change_count"))
        micros_ist = snapshot_of(feed.as_of_snapshot(spark, sf_dir).select("hash_key", F.unix_micros("cdc_ts")))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert days_ist == days_utc and micros_ist == micros_utc
