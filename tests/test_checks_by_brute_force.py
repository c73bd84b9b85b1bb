"""Queries without a fixed SQL statement, checked against plain Python or exact statistics."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from snapfold.plans import feed, identity, quality
from snapfold.plans import tables as T

CTRL = "".join(chr(i) for i in range(0x21))
TS = re.compile(r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(?:\.([0-9]{1,9}))?$")


def _clean(v):
    if v is None:
        return None
    v = v.strip(CTRL)
    return v or None


def _int(v, bits):
    if v is None:
        return None, True
    if not re.fullmatch(r"[+-]?[0-9]+", v):
        return None, False
    n = int(v)
    return (n, True) if -(2 ** (bits - 1)) <= n < 2 ** (bits - 1) else (None, False)


def _ts(v):
    if v is None:
        return None, True
    m = TS.match(v)
    if not m:
        return None, False
    mo, d, y, h, mi, s, f = m.groups()
    try:
        us = int((f or "0").ljust(6, "0")[:6])
        return datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), us, tzinfo=timezone.utc), True
    except ValueError:
        return None, False


def _date(v):
    if v is None:
        return None, True
    for pattern, order in ((r"([0-9]{4})-([0-9]{2})-([0-9]{2})", (0, 1, 2)), (r"([0-9]{2})/([0-9]{2})/([0-9]{4})", (2, 0, 1))):
        m = re.fullmatch(pattern, v)
        if m:
            g = m.groups()
            try:
                return date(int(g[order[0]]), int(g[order[1]]), int(g[order[2]])), True
            except ValueError:
                return None, False
    return None, False


def _amount(v):
    if v is None:
        return None, True
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", v):
        return None, False
    try:
        d = Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None, False
    return (d, True) if abs(d) < Decimal(10) ** 16 else (None, False)


def python_validation(rows):
    """Per unique line: (valid, first failing column, raw value, typed values)."""
    out = {}
    for r in rows:
        key = (r["src_file_nm"], r["src_line_nbr"])
        if key in out:
            continue
        c = {k: _clean(r[k]) for k in r.asDict() if k != "src_line_nbr"}
        typed = {"partn_nbr": _int(c["partn_nbr"], 32), "cnsm_id": _int(c["cnsm_id"], 64), "cdc_ts": _ts(c["cdc_ts"]),
                 "brth_dt": _date(c["brth_dt"]), "prem_amt": _amount(c["prem_amt"])}
        reject = "hash_key" if c["hash_key"] is None else None
        for col in ("partn_nbr", "cnsm_id", "cdc_ts", "brth_dt", "prem_amt"):
            if reject is None and not typed[col][1]:
                reject = col
        out[key] = (reject, r[reject] if reject else None, {k: v[0] for k, v in typed.items()}, c)
    return out


def test_components_match_union_find(spark, sf_dir):
    base = T.snapshot(spark, sf_dir).select("hash_key", "cnsm_id").collect()
    reviews = T.read_table(spark, sf_dir, T.MATCH_REVIEWS).collect()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    nodes = {r["hash_key"] for r in base if r["hash_key"] is not None and r["hash_key"].strip(CTRL)}
    nodes |= {r["hash_key_a"] for r in reviews} | {r["hash_key_b"] for r in reviews}
    for n in nodes:
        parent[n] = n
    by_consumer = defaultdict(list)
    for r in base:
        if r["hash_key"] in nodes:
            by_consumer[r["cnsm_id"]].append(r["hash_key"])
    for ks in by_consumer.values():
        for k in ks[1:]:
            union(ks[0], k)
    latest = {}
    for r in reviews:
        pair = tuple(sorted((r["hash_key_a"], r["hash_key_b"])))
        order = (r["reviewed_ts"], r["review_id"])
        if pair not in latest or order > latest[pair][0]:
            latest[pair] = (order, r["match_flg"])
    for (a, b), (_, flg) in latest.items():
        if flg == 1:
            union(a, b)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    expected = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r["hash_key"]: (r["cluster_key"], r["cluster_size"]) for r in identity.identity_components(spark, sf_dir).collect()}
    assert got == expected


def test_long_chains_converge(spark):
    from snapfold.operators.graph import connected_components

    n = 300
    nodes = spark.createDataFrame([(f"n{i:04d}",) for i in range(n)], "node string")
    edges = spark.createDataFrame([(f"n{i:04d}", f"n{i + 1:04d}") for i in range(n - 1) if i != 149], "a string, b string")
    got = {r["node"]: r["component"] for r in connected_components(nodes, edges).collect()}
    assert all(got[f"n{i:04d}"] == "n0000" for i in range(150))
    assert all(got[f"n{i:04d}"] == "n0150" for i in range(150, n))


def auc(rows) -> float:
    pos = [r["match_prob"] for r in rows if r["label"] == 1]
    neg = [r["match_prob"] for r in rows if r["label"] == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_match_classifier_holds_out_and_ranks_well(spark, request):
    data_dir = request.getfixturevalue("sf_dir").replace("sf0.01", "sf0.1")
    scored = identity.match_classifier(spark, data_dir).collect()
    assert all(0.0 <= r["match_prob"] <= 1.0 for r in scored)
    assert all(r["hash_key_a"] < r["hash_key_b"] for r in scored)
    assert len({(r["hash_key_a"], r["hash_key_b"]) for r in scored}) == len(scored)
    held = [r for r in scored if r["held_out"]]
    assert held and auc(held) >= 0.90


def test_percentiles_are_within_five_percent(spark, sf_dir):
    changes = {r["change_seq"]: r for r in T.changes(spark, sf_dir).collect()}
    lags = defaultdict(list)
    for r in changes.values():
        lags[r["src_cd"]].append((r["load_ts"] - r["cdc_ts"]).total_seconds())
    for row in feed.update_lag_percentiles(spark, sf_dir).collect():
        values = sorted(lags[row["src_cd"]])
        assert row["change_count"] == len(values)
        for p, name in ((0.5, "p50_lag_s"), (0.95, "p95_lag_s"), (0.99, "p99_lag_s")):
            exact = values[max(0, math.ceil(p * len(values)) - 1)]
            assert abs(row[name] - exact) <= 0.05 * abs(exact) + 1e-9


def test_approximate_distinct_consumers_within_five_percent(spark, sf_dir):
    exact = defaultdict(set)
    rows = Counter()
    for r in T.changes(spark, sf_dir).collect():
        d = r["cdc_ts"].date()
        exact[d].add(r["cnsm_id"])
        rows[d] += 1
    for row in feed.approx_distinct_changed_consumers(spark, sf_dir).collect():
        n = len(exact[row["change_date"]])
        assert abs(row["approx_consumers"] - n) <= 0.05 * n
        assert row["change_rows"] == rows[row["change_date"]]


def test_sample_is_a_bounded_subset(spark, request):
    data_dir = request.getfixturevalue("sf_dir").replace("sf0.01", "sf0.1")
    base = T.snapshot(spark, data_dir)
    counts = Counter(r["src_cd"] for r in base.select("src_cd").collect())
    sample = quality.stratified_snapshot_sample(spark, data_dir)
    again = quality.stratified_snapshot_sample(spark, data_dir)
    got = Counter(r["src_cd"] for r in sample.select("src_cd").collect())
    for src, n in counts.items():
        assert abs(got[src] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
    assert sample.subtract(base).count() == 0
    assert sorted(map(str, sample.collect())) == sorted(map(str, again.collect()))


def test_dedupe_keeps_one_latest_row_per_key(spark, odd_dir):
    inc = T.increment(spark, odd_dir)
    rows = inc.collect()
    best = {}
    for r in rows:
        v = (r["cdc_ts"] is not None, r["cdc_ts"] or datetime.min)
        best[r["hash_key"]] = max(best.get(r["hash_key"], v), v)
    got = quality.dedupe_increment_latest(spark, odd_dir).collect()
    assert sorted(r["hash_key"] for r in got) == sorted(best)
    inputs = {tuple(map(str, r)) for r in rows}
    for r in got:
        assert tuple(map(str, r)) in inputs
        assert (r["cdc_ts"] is not None, r["cdc_ts"] or datetime.min) == best[r["hash_key"]]


def test_schema_drift_report(spark, sf_dir):
    got = {r["column_name"]: r for r in quality.schema_drift_report(spark, sf_dir).collect()}
    assert got["hash_key"]["status"] == "both" and got["hash_key"]["type_matches"]
    assert got["partn_nbr"]["base_type"] == "int" and got["partn_nbr"]["landing_type"] == "string"
    assert not got["partn_nbr"]["type_matches"]
    assert got["addr"]["status"] == "base_only" and got["addr"]["base_type"].startswith("struct<line_1:string")
    assert got["addr_line_1"]["status"] == "landing_only" and got["addr_line_1"]["base_type"] is None


@pytest.mark.parametrize("threshold", [0.5, 0.6, 0.8])
def test_similarity_join_finds_every_qualifying_pair(spark, threshold):
    import random

    from snapfold.operators.similarity import similar_pairs

    rnd = random.Random(7)
    # Made-up names with random typos, for the test.
    stems = ["anna", "maria", "jose", "zoë", "li", "mohammed", "ann marie", "åsa"]
    names = []
    for i in range(400):
        name = rnd.choice(stems) + " " + rnd.choice(stems)
        chars = list(name)
        for _ in range(rnd.randint(0, 2)):
            chars[rnd.randrange(len(chars))] = rnd.choice("abcdeé ")
        names.append((i, rnd.randint(0, 3), "".join(chars)))
    df = spark.createDataFrame(names, "rid int, blk int, txt string")
    got = {(r["rid_a"], r["rid_b"]): r["similarity"] for r in similar_pairs(df, "blk", "txt", "rid", threshold).collect()}

    def grams(s):
        return {s[i:i + 3] for i in range(len(s) - 2)}

    want = {}
    for a in names:
        for b in names:
            if a[0] < b[0] and a[1] == b[1]:
                ga, gb = grams(a[2]), grams(b[2])
                if ga and gb and len(ga & gb) / len(ga | gb) >= threshold - 1e-12:
                    if len(ga & gb) * 10 >= round(threshold * 10) * len(ga | gb):
                        want[(a[0], b[0])] = len(ga & gb) / len(ga | gb)
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)
