"""Masked extracts join and compact like the originals and hold no original value."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from snapfold.operators.masking import masked_id
from snapfold.operators.merge import merge_latest
from snapfold.plans import masked_extracts as M
from snapfold.plans import tables as T
from tests.compare import spark_rows

SECRET = "made up for this test"


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_compacting_and_masking_commute(spark, request, folder):
    base, inc = T.snapshot_and_increment(spark, request.getfixturevalue(folder))
    assert spark_rows(merge_latest(M.masked(base, SECRET), M.masked(inc, SECRET))) == spark_rows(M.masked(merge_latest(base, inc), SECRET))


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_stand_ins_are_one_to_one_and_new(spark, request, folder):
    base, inc = T.snapshot_and_increment(spark, request.getfixturevalue(folder))
    both = base.unionAll(inc)
    values = {c: F.col(c) for c in [*M.MASKED_TEXT, "cnsm_id"]} | {f"addr.{c}": F.col(f"addr.{c}") for c in ("line_1", "line_2", "city_nm", "zip_cd")}
    for name, value in values.items():
        seen = {r[0] for r in both.select(value).distinct().collect()}
        new = {r[0] for r in M.masked(both, SECRET).select(value).distinct().collect()}
        blank = {v for v in seen if v is None or isinstance(v, str) and not v.strip("".join(map(chr, range(33))))}
        assert len(new) == len(seen) and new & seen == blank, name


def test_written_extracts(spark, odd_dir):
    base, inc = T.snapshot_and_increment(spark, odd_dir)
    found = M.masked_test_extracts(spark, odd_dir, SECRET)
    assert found.columns == ["extract", *base.columns]
    assert spark_rows(found.filter("extract = 'full'").drop("extract")) == spark_rows(M.masked(base, SECRET))
    assert found.filter("extract = 'inc'").count() == inc.count()
    assert found.filter("rmk_txt IS NOT NULL OR brth_dt <> trunc(brth_dt, 'year')").count() == 0
    again = M.masked_test_extracts(spark, odd_dir)  # another secret
    assert again.select("cnsm_id").intersect(found.select("cnsm_id")).count() == 0


def test_ids_out_of_range_are_an_error(spark):
    edge = spark.createDataFrame([(0,), (2**60 - 1,), (None,)], "id long")
    found = [r[0] for r in edge.select(masked_id(F.col("id"), "id", SECRET)).collect()]
    assert found[2] is None and all(2**60 <= v < 2**61 for v in found[:2])
    with pytest.raises(Exception, match="outside 0 to"):
        spark.createDataFrame([(-1,)], "id long").select(masked_id(F.col("id"), "id", SECRET)).collect()
