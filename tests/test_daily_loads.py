"""Daily loads applied with a stop in between, and backed out again."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from snapfold.plans import daily_loads, feed
from snapfold.plans import tables as T
from tests.compare import assert_same, spark_rows
from tests.conftest import duck_for


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("query,sql", [(daily_loads.apply_daily_loads, daily_loads.APPLY_DAILY_LOADS_SQL), (daily_loads.back_out_load, daily_loads.BACK_OUT_LOAD_SQL)])
def test_matches_reference_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    result = query(spark, path)
    if folder == "odd_dir" and query is daily_loads.back_out_load:  # snapshot rows that tie may differ in the other columns
        decided = "op_cd, hash_key, cdc_ts, change_seq, backed_out_seq"
        result, sql = result.selectExpr(*decided.split(", ")), f"SELECT {decided} FROM ({sql})"
    assert_same(result, duck_for(path), sql)


def test_goes_on_after_a_stop(spark, tiny_dir):
    base, changes = T.snapshot(spark, tiny_dir), T.changes(spark, tiny_dir)
    root, steps = tempfile.mkdtemp(prefix="snapfold-loads-") + "/runs", []

    def stop_in_third_run(step):
        steps.append(step)
        if steps.count("wrote:report") == 3:
            raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        daily_loads.catch_up(base, changes, root, 50, stop_in_third_run)
    before = daily_loads.applied_loads(spark, root)
    assert len(before) == 2
    report = daily_loads.catch_up(base, changes, root, 50)
    assert_same(report, duck_for(tiny_dir), daily_loads.APPLY_DAILY_LOADS_SQL)
    done = daily_loads.applied_loads(spark, root)
    assert done[:2] == before and len(done) == 4
    state = spark.read.parquet(f"{root}/{done[-1]}/state")
    assert spark_rows(state) == spark_rows(feed.apply_feed(base, changes))
    daily_loads.catch_up(base, changes, root, 50)
    assert daily_loads.applied_loads(spark, root) == done  # nothing left to apply


def test_no_loads(spark, tiny_dir):
    none = T.changes(spark, tiny_dir).filter(F.lit(False))
    assert daily_loads.catch_up(T.snapshot(spark, tiny_dir), none, tempfile.mkdtemp(prefix="snapfold-loads-")).count() == 0
    assert daily_loads.restored_states(T.snapshot(spark, tiny_dir), none, 20170615).count() == 0
