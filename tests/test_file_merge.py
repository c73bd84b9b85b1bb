"""A merge that writes only changed files gives what a full merge gives, and leaves the others alone."""

from __future__ import annotations

import glob
import hashlib
from datetime import datetime

import pytest

from snapfold.operators.merge import merge_latest
from snapfold.plans import compaction_sql, file_merge
from snapfold.plans import tables as T
from snapfold.settings import new_work_dir
from snapfold.sources.file_table import FileTable
from tests.compare import assert_same, spark_rows
from tests.conftest import duck_for

KIND = "hash_key string, cdc_ts timestamp, amount long"


def at(day):
    return None if day is None else datetime(2017, 1, day)


@pytest.fixture
def table(spark):
    """Twenty records in five files, some with repeated keys, no key or no version."""
    rows = [(f"k{i:02}", at(10), i) for i in range(20)]
    rows += [("k03", at(20), 100), ("k07", None, 101), (None, at(5), 102), ("k12", at(10), 12)]
    found = FileTable(spark, new_work_dir(spark, "file-table"), spark.createDataFrame(rows, KIND).schema)
    found.publish(found.write_files(spark.createDataFrame(rows, KIND), 5))
    return found


def digests(table):
    """The bytes of every data file."""
    paths = glob.glob(table.root.removeprefix("file:") + "/data/*/*.parquet")
    return {path.rsplit("/", 1)[1]: hashlib.sha256(open(path, "rb").read()).hexdigest() for path in paths}


def apply(spark, table, rows):
    """Apply made-up changes, and check the result against a merge of all rows."""
    inc, before, old = spark.createDataFrame(rows, KIND), digests(table), table.latest_version()
    expected, held = spark_rows(merge_latest(table.read(), inc)), spark_rows(table.read())
    applied = file_merge.apply_increment(table, inc)
    assert spark_rows(table.read()) == expected
    assert spark_rows(table.read(old)) == held  # the version before is still there
    assert before.items() <= digests(table).items()
    assert {f.name for f in table.files()} == {*applied.kept, *applied.added}
    return applied


def test_empty_increment_writes_nothing(spark, table):
    applied = apply(spark, table, [])
    assert (len(applied.kept), applied.replaced, applied.added) == (5, [], [])


def test_changes_in_one_file_leave_the_others(spark, table):
    applied = apply(spark, table, [("k00", at(11), 1), ("k01", at(12), 2)])
    assert (len(applied.kept), len(applied.replaced)) == (4, 1)


def test_older_rows_change_no_file(spark, table):
    applied = apply(spark, table, [("k05", at(9), 1), ("k15", at(10), 2), ("k16", None, 3)])
    assert (len(applied.kept), applied.replaced, applied.added) == (5, [], [])


def test_new_records_go_to_new_files(spark, table):
    applied = apply(spark, table, [("k055", at(1), 1), ("new", None, 2), (None, at(30), 3), (None, None, 4)])
    assert (len(applied.kept), applied.replaced) == (5, [])
    assert applied.added


def test_repeated_keys_multiply(spark, table):
    apply(spark, table, [("k03", at(15), 1), ("k12", at(1), 2), ("k12", at(2), 3), ("k07", at(3), 4), ("x", at(1), 5), ("x", at(1), 5)])


def test_one_increment_after_another(spark, table):
    for day in (12, 13, 14):
        apply(spark, table, [(f"k{day}", at(day), day), ("k00", at(day), day), (f"n{day}", at(day), day)])
    assert table.latest_version() == 4


def test_many_keys_are_compared_by_their_ends_only(spark, table, monkeypatch):
    monkeypatch.setattr("snapfold.sources.file_table.LOOKED_UP", 1)
    applied = apply(spark, table, [("k00", at(11), 1), ("k01", at(12), 2)])
    assert len(applied.replaced) == 1


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_equals_the_full_merge(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(file_merge.merge_affected_files(spark, path), duck_for(path), compaction_sql.COMPACT_JOB_SQL)


def test_hot_record_is_cut_into_several_files(spark):
    rows = spark.range(20_000).selectExpr("'hot' AS hash_key", "timestamp_seconds(id) AS cdc_ts", "id AS amount")
    table = FileTable(spark, new_work_dir(spark, "hot"), rows.schema, T.HASH_KEY)
    files = table.write_files(rows, 8)
    assert len(files) == 8
    assert max(f.rows for f in files) < 5_000
