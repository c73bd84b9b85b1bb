"""What was known at any load time about any version time, against a look at all changes loaded by then."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from snapfold.operators.bitemporal import known_history
from snapfold.plans import audit
from tests.compare import assert_same
from tests.conftest import duck_for

START = datetime(2017, 1, 1)


@pytest.mark.parametrize("minutes_in_chunk", [1, 7, 100_000])
def test_every_moment_is_known_as_it_was(spark, minutes_in_chunk):
    r, rows = random.Random(minutes_in_chunk), []
    for key in "abcdef":  # made-up changes in order, mostly in order, at random and in reverse
        for n in range(r.randint(1, 25)):
            late = {"a": 0, "b": 0, "c": r.choice([0, 0, 0, 9]), "d": r.randint(0, 30), "e": 60 - 2 * n, "f": r.randint(0, 3)}[key]
            rows.append((len(rows), key, n // 2 if key == "f" else n, n + late))
    moment = lambda minutes: START + timedelta(minutes=minutes)
    table = spark.createDataFrame([(i, k, moment(v), moment(t)) for i, k, v, t in rows * 2], "id long, key string, version timestamp, loaded timestamp")
    found = known_history(table, "key", "version", "id", "loaded", minutes_in_chunk * 60_000_000).collect()
    assert len(found) <= 2 * len(rows)
    for seen_at in range(0, 65, 3):
        for held_at in range(0, 30):
            now, then = moment(seen_at), moment(held_at)
            expected = {}
            for i, key, version, loaded in sorted(rows, key=lambda row: (row[2], row[0])):
                if loaded <= seen_at and version <= held_at:
                    expected[key] = i
            got = [(f.key, f.id) for f in found if f.known_from <= now and (f.known_to is None or now < f.known_to) and f.valid_from <= then and (f.valid_to is None or then < f.valid_to)]
            assert sorted(got) == sorted(expected.items())
    assert all(f.valid_from != f.valid_to and f.known_from != f.known_to for f in found)
    assert len({(f.id, f.valid_to) for f in found}) == len(found)  # a span is as long as it can be


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir", "sf_dir"])
def test_matches_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(audit.bitemporal_history(spark, path), duck_for(path), audit.BITEMPORAL_HISTORY_SQL)
