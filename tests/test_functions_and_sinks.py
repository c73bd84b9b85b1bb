"""Version parsing, composite keys, column shaping, text dumps, run folders and catalog appends."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from snapfold.functions.timestamps import utc_date, utc_hour_start
from snapfold.functions.keys import composite_key
from snapfold.functions.timestamps import parse_month_first_timestamp
from snapfold.operators.columns import SchemaMismatchError, conform_schema, prefix_columns, slice_columns
from snapfold.sources import catalog
from snapfold.sources.runs import RunExistsError, write_run
from snapfold.sources.text import sink_text_rows

# Version texts made up for the test, valid and deliberately malformed.
PARSED = [
    ("05-10-2017 12:02:13.123", datetime(2017, 5, 10, 12, 2, 13, 123000)),
    ("  05-10-2017 12:02:13.123 \t", datetime(2017, 5, 10, 12, 2, 13, 123000)),
    ("05-10-2017 12:02:13.5", datetime(2017, 5, 10, 12, 2, 13, 500000)),
    ("05-10-2017 12:02:13.123456", datetime(2017, 5, 10, 12, 2, 13, 123456)),
    ("05-10-2017 12:02:13.123456789", datetime(2017, 5, 10, 12, 2, 13, 123456)),
    ("05-10-2017 12:02:13", datetime(2017, 5, 10, 12, 2, 13)),
    ("5-1-2017 2:02:13.123", datetime(2017, 5, 1, 2, 2, 13, 123000)),
    ("", None),
    (None, None),
    ("13-01-2017 00:00:00.000", None),
    ("02-30-2017 00:00:00.000", None),
    ("02-29-2016 00:00:00", datetime(2016, 2, 29)),
    ("2017-05-10 12:02:13.0", None),
    ("05-10-2017 12:02:13.123x", None),
    ("05-10-2017 24:00:00", None),
    ("05-10-2017 12:60:00", None),
    ("05-10-2017 12:00:60", None),
    ("junk", None),
]


def test_month_first_timestamps(spark):
    df = spark.createDataFrame([(t,) for t, _ in PARSED], "t string")
    got = [r[0] for r in df.select(parse_month_first_timestamp("t")).collect()]
    assert got == [want for _, want in PARSED]


def test_parsing_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("05-10-2017 12:02:13",)], "t string")
    before = df.select(F.unix_micros(parse_month_first_timestamp("t"))).collect()[0][0]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = df.select(F.unix_micros(parse_month_first_timestamp("t"))).collect()[0][0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after == 1494417733 * 1_000_000


def test_composite_keys(spark):
    df = spark.createDataFrame([("1", "23"), ("12", "3"), ("a", None), ('q"u', "é\t")], "a string, b string")
    got = df.select(composite_key(["a", "b"], "concat").alias("c"), composite_key(["a", "b"]).alias("j")).collect()
    assert [r["c"] for r in got] == ["123", "123", None, 'q"ué\t']
    assert [r["j"] for r in got] == ['["1","23"]', '["12","3"]', '["a",null]', '["q\\"u","é\\t"]']
    with pytest.raises(ValueError):
        composite_key([])


def test_slice_and_prefix(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "a int, b int, c int, d int")
    assert slice_columns(df, 1, 2).columns == ["b", "c"]
    with pytest.raises(IndexError):
        slice_columns(df, 3, 2)
    assert prefix_columns(df, "df1_").schema.simpleString() == "struct<df1_a:int,df1_b:int,df1_c:int,df1_d:int>"


def test_conform_schema(spark):
    target = spark.createDataFrame([], "id bigint, name string").schema
    reordered = spark.createDataFrame([("x", 1)], "name string, id int")
    assert conform_schema(reordered, target).schema.simpleString() == "struct<id:bigint,name:string>"
    with pytest.raises(SchemaMismatchError):
        conform_schema(reordered.drop("name"), target)
    with pytest.raises(SchemaMismatchError):
        conform_schema(reordered.withColumn("extra", F.lit(1)), target)


def test_text_rows(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="snapfold-text-"), "out")
    sink_text_rows(spark.createDataFrame([(1, "a,b", None)], "id int, name string, note string"), path)
    assert [r[0] for r in spark.read.text(path).collect()] == ["[1,a,b,null]"]


def test_run_folder_refuses_complete_and_replaces_incomplete(spark):
    root = tempfile.mkdtemp(prefix="snapfold-runs-")
    df = spark.range(5)
    # A foreign, incomplete folder at the run path: data files but no success marker.
    spark.range(2).write.parquet(os.path.join(root, "r1", "partial"))
    path = write_run(spark, root, "r1", {"": lambda p: df.write.parquet(p)})
    assert spark.read.parquet(path).count() == 5
    with pytest.raises(RunExistsError):
        write_run(spark, root, "r1", {"": lambda p: df.write.parquet(p)})
    assert spark.read.parquet(path).count() == 5
    assert os.listdir(os.path.join(root, "_incomplete"))


def test_stopped_run_leaves_no_run_folder(spark):
    root = tempfile.mkdtemp(prefix="snapfold-runs-")

    def stop(step):
        if step == "before-publish":
            raise InterruptedError(step)

    with pytest.raises(InterruptedError):
        write_run(spark, root, "r1", {"": lambda p: spark.range(3).write.parquet(p)}, interrupt=stop)
    assert not os.path.exists(os.path.join(root, "r1"))
    write_run(spark, root, "r1", {"": lambda p: spark.range(3).write.parquet(p)})
    assert spark.read.parquet(os.path.join(root, "r1")).count() == 3


def test_two_place_append_rounds_and_rejects_overflow(spark):
    db = f"t_{os.getpid()}_{int(datetime.now().timestamp() * 1e6)}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tempfile.mkdtemp(prefix='snapfold-db-')}'")
    table = f"{db}.target"
    catalog.create_table_if_absent(spark, table, spark.createDataFrame([], "id bigint, amount decimal(10,2)").schema)
    ok = spark.createDataFrame([(1, Decimal("1.005")), (2, Decimal("-1.005"))], "id bigint, amount decimal(20,6)")
    catalog.insert_into_table(ok, table)
    assert sorted(r["amount"] for r in spark.table(table).collect()) == [Decimal("-1.01"), Decimal("1.01")]
    too_big = spark.createDataFrame([(3, Decimal("123456789012.00"))], "id bigint, amount decimal(20,6)")
    with pytest.raises(Exception, match="does not fit"):
        catalog.insert_into_table(too_big, table)
    assert spark.table(table).count() == 2
    swapped = spark.createDataFrame([(Decimal("1"), 4)], "amount decimal(20,6), id bigint")
    with pytest.raises(SchemaMismatchError):
        catalog.insert_into_table(swapped, table)


def test_utc_days_and_hours_stay_whole_at_the_ends_of_time(spark):
    rows = spark.sql("SELECT timestamp_micros(253402300799999999) AS t UNION ALL SELECT timestamp_micros(-1)")
    got = rows.select(utc_date("t").cast("string").alias("d"), F.unix_micros(utc_hour_start("t")).alias("h")).collect()
    assert {(r.d, r.h) for r in got} == {("9999-12-31", 253402297200000000), ("1969-12-31", -3600000000)}


@pytest.mark.parametrize("stop_at", [None, "started", "staged", "moved", "appended"])
def test_append_once_survives_a_stop_anywhere(spark, stop_at):
    db = f"t_{os.getpid()}_{int(datetime.now().timestamp() * 1e6)}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tempfile.mkdtemp(prefix='snapfold-db-')}'")
    table = f"{db}.target"
    catalog.create_table_if_absent(spark, table, spark.createDataFrame([], "id bigint").schema)
    rows = spark.range(10).withColumnRenamed("id", "id")

    def stop(step):
        if step == stop_at:
            raise InterruptedError(step)

    try:
        catalog.append_once(rows, table, "run-1", interrupt=stop)
    except InterruptedError:
        pass
    catalog.append_once(rows, table, "run-1")
    assert catalog.append_once(rows, table, "run-1") is False
    spark.catalog.refreshTable(table)
    assert spark.table(table).count() == 10
    catalog.append_once(rows, table, "run-2")
    spark.catalog.refreshTable(table)
    assert spark.table(table).count() == 20


def test_dataframe_level_key_and_version_helpers(spark):
    from snapfold.operators.columns import normalize_cdc_timestamp, with_composite_key

    df = spark.createDataFrame([("1", "23", "05-10-2017 12:02:13"), ("12", "3", " ")], "a string, b string, t string")
    keyed = with_composite_key(df, ["a", "b"], "k", "concat")
    assert [r["k"] for r in keyed.collect()] == ["123", "123"]
    parsed = normalize_cdc_timestamp(df, "t").collect()
    assert parsed[0]["t"] == datetime(2017, 5, 10, 12, 2, 13) and parsed[1]["t"] is None
    # Deliberately malformed version text, made up for the test.
    bad = spark.createDataFrame([("2017-05-10 12:02:13",)], "t string")
    with pytest.raises(Exception, match="unparsable version text"):
        normalize_cdc_timestamp(bad, "t").collect()
    assert normalize_cdc_timestamp(bad, "t", on_error="null").collect()[0]["t"] is None


def test_sink_parquet_snapshot_stamps_the_run(spark):
    from snapfold.sources.runs import sink_parquet_snapshot

    root = tempfile.mkdtemp(prefix="snapfold-sink-")
    path = sink_parquet_snapshot(spark.range(4), root)
    assert len(os.path.basename(path)) == 12 and os.path.basename(path).isdigit()
    assert spark.read.parquet(path).count() == 4


def test_command_line_jobs(spark, sf_dir):
    from snapfold.__main__ import main

    root = tempfile.mkdtemp(prefix="snapfold-cli-")
    base, inc = os.path.join(sf_dir, "consumer_base.parquet"), os.path.join(sf_dir, "consumer_delta.parquet")
    assert main(["compact", "--base", base, "--increment", inc, "--root", root, "--run-id", "r1"]) == 0
    from snapfold.plans import compaction

    expected = compaction.next_snapshot(spark.read.parquet(base), spark.read.parquet(inc)).count()
    assert spark.read.parquet(os.path.join(root, "r1")).count() == expected
    assert main(["reconcile", "--base", base, "--increment", inc, "--root", root, "--run-id", "r2"]) == 0
    assert spark.read.text(os.path.join(root, "r2", "increment")).count() == spark.read.parquet(inc).count()
    out = os.path.join(root, "summary")
    assert main(["run", "plans.reports.change_summary", "--data-dir", sf_dir, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 5
