"""Differing keys found by digests are those whose rows differ, compared one by one."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from snapfold.operators.digests import differing_rows

KIND = "key string, a long, b string, tags array<string>"


@pytest.fixture
def snapshots():
    """Two made-up versions of a table: changed, new, missing, repeated and swapped values."""
    r = random.Random(6)
    old = [(f"k{r.randint(0, 400)}", r.randint(0, 3), r.choice(["x", "", None]), r.choice([None, [], ["t"]])) for _ in range(600)]
    new = [row for row in old if r.random() > 0.05] + [(f"k{r.randint(0, 500)}", None, "new", None) for _ in range(20)]
    old += [(None, 1, "x", None), ("twice", 1, "x", None), ("twice", 1, "x", None), ("moved", None, "m", None), ("pair", 1, "p", None), ("pair", 2, "q", None)]
    new += [(None, 2, "x", None), ("twice", 1, "x", None), ("moved", 1, None, None), ("pair", 2, "q", None), ("pair", 1, "p", None)]
    r.shuffle(new)
    return old, new


@pytest.mark.parametrize("ranges", [1, 7, 65_536])
def test_differing_rows(spark, snapshots, ranges):
    def hashable(rows):
        return Counter((k, a, b, tuple(t) if t is not None else None) for k, a, b, t in rows)

    old, new = map(hashable, snapshots)
    keys = {row[0] for row in (old - new) + (new - old)}
    found = differing_rows(*(spark.createDataFrame(rows, KIND) for rows in snapshots), "key", ranges)
    for rows, got in zip((old, new), found, strict=True):
        assert hashable(got.collect()) == Counter({row: n for row, n in rows.items() if row[0] in keys})


def test_equal_tables_have_none(spark, snapshots):
    table = spark.createDataFrame(snapshots[0], KIND)
    assert [df.count() for df in differing_rows(table, table.repartition(5), "key")] == [0, 0]
