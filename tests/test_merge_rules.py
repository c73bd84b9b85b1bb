"""The merge rules on small hand-built rows, including blank markers, NULL versions and duplicates."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from snapfold.operators.columns import SchemaMismatchError
from snapfold.operators.merge import merge_latest, pair_outcomes
from snapfold.operators.pairing import classify_presence, full_outer_join

SCHEMA = "hash_key string, marker string, cdc_ts timestamp_ntz, payload string"
T1, T2 = datetime(2017, 5, 10, 12, 0, 0), datetime(2017, 5, 11, 12, 0, 0)

# Made-up rows for the test.
# (key, base rows, increment rows, winners with snapshot winning ties, winners with increment winning ties)
CASES = [
    ("base_only", [("x", T1, "b")], [], ["b"], ["b"]),
    ("inc_only", [], [("x", T1, "i")], ["i"], ["i"]),
    ("newer", [("x", T1, "b")], [("x", T2, "i")], ["i"], ["i"]),
    ("stale", [("x", T2, "b")], [("x", T1, "i")], ["b"], ["b"]),
    ("tie", [("x", T1, "b")], [("x", T1, "i")], ["b"], ["i"]),
    ("null_payload", [("x", T1, "b")], [("x", T2, None)], [None], [None]),
    ("null_base_ts", [("x", None, "b")], [("x", T1, "i")], ["i"], ["i"]),
    ("null_inc_ts", [("x", T1, "b")], [("x", None, "i")], ["b"], ["b"]),
    ("null_both_ts", [("x", None, "b")], [("x", None, "i")], ["b"], ["i"]),
    ("blank_inc", [("x", T1, "b")], [("BLANK", T2, "i")], ["b"], ["b"]),
    ("blank_base", [("BLANK", T2, "b")], [("x", T1, "i")], ["i"], ["i"]),
    ("blank_both", [("BLANK", T1, "b")], [("BLANK", T2, "i")], ["i"], ["i"]),
    ("blank_alone", [("BLANK", T1, "b")], [], ["b"], ["b"]),
    ("duplicate", [("x", T1, "b")], [("x", T2, "i"), ("x", T2, "j")], ["i", "j"], ["i", "j"]),
    (None, [("x", T1, "b")], [("x", T2, "i")], ["b", "i"], ["b", "i"]),
]


def _tables(spark, blank: str):
    def rows(side: int):
        out = []
        for key, base, inc, _, _ in CASES:
            for marker, ts, payload in (base, inc)[side]:
                out.append((key, blank if marker == "BLANK" else marker, ts, payload))
        return spark.createDataFrame(out, SCHEMA)

    return rows(0), rows(1)


def _winners(df) -> dict:
    got: dict = {}
    for r in df.collect():
        got.setdefault(r["hash_key"], []).append(r["payload"])
    return {k: sorted(v, key=lambda x: (x is None, x)) for k, v in got.items()}


@pytest.mark.parametrize("blank", ["", "   ", "\t"])
@pytest.mark.parametrize("on_tie", ["base", "increment"])
def test_winners_with_presence_marker(spark, blank, on_tie):
    base, inc = _tables(spark, blank)
    merged = merge_latest(base, inc, ["hash_key"], "cdc_ts", on_tie=on_tie, presence_col="marker")
    got = _winners(merged)
    for key, _, _, m1, m2 in CASES:
        assert got[key] == sorted(m1 if on_tie == "base" else m2, key=lambda x: (x is None, x)), key


def test_without_marker_blank_rows_compare_by_version(spark):
    base, inc = _tables(spark, "")
    got = _winners(merge_latest(base, inc, ["hash_key"], "cdc_ts"))
    assert got["blank_inc"] == ["i"]
    assert got["blank_base"] == ["b"]


def test_merge_keeps_snapshot_layout_and_whole_rows(spark):
    base, inc = _tables(spark, "")
    merged = merge_latest(base, inc, ["hash_key"], "cdc_ts")
    assert merged.schema.simpleString() == base.schema.simpleString()
    rows = {(r["hash_key"], r["payload"]): r for r in merged.collect()}
    assert rows[("null_payload", None)]["cdc_ts"] == T2


def test_presence_classification(spark):
    base, inc = _tables(spark, "")
    labels = {(r["hash_key"], r["presence"]) for r in classify_presence(base, inc, ["hash_key"]).collect()}
    assert ("base_only", "base_only") in labels
    assert ("inc_only", "increment_only") in labels
    assert ("newer", "both") in labels
    assert (None, "base_only") in labels and (None, "increment_only") in labels
    marked = {(r["hash_key"], r["presence"]) for r in classify_presence(base, inc, ["hash_key"], "marker").collect()}
    assert ("blank_inc", "base_only") in marked and ("blank_base", "increment_only") in marked


def test_outcomes(spark):
    base, inc = _tables(spark, "")
    got = {(r["payload"], r["outcome"]) for r in pair_outcomes(base, inc, extra=["payload"]).collect()}
    assert ("i", "inserted") in got
    assert ("b", "untouched") in got
    assert ("i", "stale") in got
    assert ("i", "tie") in got
    assert (None, "updated") in got


def test_null_keys_never_pair_and_duplicates_multiply(spark):
    base, inc = _tables(spark, "")
    joined = full_outer_join(base, inc, ["hash_key"])
    null_keyed = joined.filter(F.col("df1_hash_key").isNull() & F.col("df2_hash_key").isNull())
    assert sorted((r["df1_payload"] or "", r["df2_payload"] or "") for r in null_keyed.collect()) == [("", "i"), ("b", "")]
    assert joined.filter(F.col("df1_hash_key") == "duplicate").count() == 2
    assert joined.count() == 17


def test_text_versions_are_parsed_only_to_compare(spark):
    schema = "hash_key string, cdc_ts string, payload string"
    base = spark.createDataFrame([("a", "05-10-2017 12:02:13.123", "b"), ("c", " 5-1-2017 2:02:13", "b")], schema)
    inc = spark.createDataFrame([("a", "05-10-2017 12:02:13.5", "i"), ("c", "", "i")], schema)
    got = {r["hash_key"]: (r["payload"], r["cdc_ts"]) for r in merge_latest(base, inc).collect()}
    assert got["a"] == ("i", "05-10-2017 12:02:13.5")
    assert got["c"] == ("b", " 5-1-2017 2:02:13")


def test_unparsable_text_version_fails_unless_asked_for_null(spark):
    schema = "hash_key string, cdc_ts string, payload string"
    base = spark.createDataFrame([("a", "05-10-2017 12:02:13", "b")], schema)
    inc = spark.createDataFrame([("a", "13-01-2017 00:00:00.000", "i")], schema)
    with pytest.raises(Exception, match="unparsable version"):
        merge_latest(base, inc).collect()
    assert merge_latest(base, inc, on_error="null").collect()[0]["payload"] == "b"


def test_second_precision_keeps_snapshot_within_a_second(spark):
    schema = "hash_key string, cdc_ts timestamp_ntz, payload string"
    base = spark.createDataFrame([("a", datetime(2017, 1, 1, 0, 0, 0, 100000), "b")], schema)
    inc = spark.createDataFrame([("a", datetime(2017, 1, 1, 0, 0, 0, 600000), "i")], schema)
    assert merge_latest(base, inc).collect()[0]["payload"] == "i"
    row = merge_latest(base, inc, precision="second").collect()[0]
    assert row["payload"] == "b" and row["cdc_ts"] == datetime(2017, 1, 1, 0, 0, 0, 100000)


def test_layout_mismatch_and_missing_columns_fail(spark):
    base = spark.createDataFrame([("a", T1, "x")], "hash_key string, cdc_ts timestamp_ntz, payload string")
    other = spark.createDataFrame([("a", T1, 1)], "hash_key string, cdc_ts timestamp_ntz, payload int")
    with pytest.raises(SchemaMismatchError):
        merge_latest(base, other)
    with pytest.raises(SchemaMismatchError):
        merge_latest(base.drop("cdc_ts"), other.drop("cdc_ts"))


def test_wide_rows_keep_names_types_and_values(spark):
    from pyspark.sql.types import (ArrayType, DecimalType, IntegerType, MapType, StringType, StructField,
                                   StructType, TimestampNTZType)
    from decimal import Decimal

    fields = [StructField("hash_key", StringType()), StructField("cdc_ts", TimestampNTZType()),
              StructField("nested", StructType([StructField("a", IntegerType()), StructField("b", StringType())])),
              StructField("tags", ArrayType(StringType())), StructField("props", MapType(StringType(), StringType())),
              StructField("amount", DecimalType(38, 10)), StructField("dotted.name", StringType())]
    fields += [StructField(f"c{i}", StringType()) for i in range(66 - len(fields))]
    schema = StructType(fields)

    def row(ts, v):
        return ("k", ts, (1, v), [v, v], {"k": v}, Decimal("12345678901234567890.0123456789"), v,
                *[f"{v}{i}" for i in range(66 - 7)])

    base = spark.createDataFrame([row(T1, "old")], schema)
    inc = spark.createDataFrame([row(T2, "new")], schema)
    merged = merge_latest(base, inc)
    assert merged.schema == base.schema or merged.schema.simpleString() == base.schema.simpleString()
    assert merged.collect()[0] == inc.collect()[0]
