"""Merge properties over generated tables with unique keys (NULL versions included)."""

from __future__ import annotations

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from snapfold.operators.merge import merge_latest
from snapfold.operators.pairing import full_outer_join

SCHEMA = "hash_key string, cdc_ts timestamp_ntz, payload string"
START = datetime(2017, 1, 1)

# Made-up tables for the test: unique keys per side, small version range so ties happen.
side = st.dictionaries(
    keys=st.sampled_from([f"k{i}" for i in range(12)] + [" ", "", "K0"]),
    values=st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.sampled_from(["a", "b", None])),
    max_size=10,
)


def _df(spark, rows: dict, tag: str):
    data = [(k, None if v is None else START + timedelta(seconds=v), f"{tag}{p}" if p else None) for k, (v, p) in rows.items()]
    return spark.createDataFrame(data, SCHEMA)


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(base_rows=side, inc_rows=side)
def test_merge_properties(spark, base_rows, inc_rows):
    base, inc = _df(spark, base_rows, "b"), _df(spark, inc_rows, "i")
    merged = merge_latest(base, inc)
    rows = merged.collect()
    assert sorted(r["hash_key"] for r in rows) == sorted(set(base_rows) | set(inc_rows))
    inputs = set(map(tuple, base.collect())) | set(map(tuple, inc.collect()))
    assert all(tuple(r) in inputs for r in rows)
    for r in rows:
        k = r["hash_key"]
        if k in base_rows and k in inc_rows:
            bv, iv = base_rows[k][0], inc_rows[k][0]
            inc_later = (iv is not None and (bv is None or iv > bv))
            assert (r["payload"] or "").startswith("i") == inc_later or r["payload"] is None
    assert _bag(merge_latest(merged, inc)) == _bag(merged)
    joined = full_outer_join(base, inc, ["hash_key"])
    assert joined.count() == len(set(base_rows) | set(inc_rows))
