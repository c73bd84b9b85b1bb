"""Merged and overlapping periods against a look at every hour."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from snapfold.operators.periods import merged_periods, overlapping_periods
from snapfold.plans import coverage
from tests.compare import assert_same
from tests.conftest import duck_for

HOURS = 60


def moment(hour):
    return None if hour is None else datetime(2017, 1, 1) + timedelta(hours=hour)


def hours(start, end):
    """The hours that a period covers; an open one goes on to the last."""
    first = (start - moment(0)) // timedelta(hours=1)
    return set(range(first, HOURS if end is None else (end - moment(0)) // timedelta(hours=1)))


@pytest.fixture
def periods(spark):
    """Made-up periods of three sides of some keys, which touch but never overlap on one side; some are empty."""
    r, rows = random.Random(8), []
    for key in range(12):
        for side in r.sample(["a", "b", None], r.randint(1, 3)):
            cuts = sorted(r.choices(range(HOURS), k=r.randint(1, 12)))
            rows += [(key, side, moment(f), moment(t)) for f, t in zip(cuts, [*cuts[1:], None], strict=True) if r.random() < 0.6]
    return rows, spark.createDataFrame(rows, "key long, side string, valid_from timestamp, valid_to timestamp")


def test_merged_periods_cover_the_same_hours(periods):
    rows, table = periods
    found = merged_periods(table, ["key", "side"]).collect()
    for of in {row[:2] for row in rows}:
        merged = sorted((f.valid_from, f.valid_to or datetime.max) for f in found if (f.key, f.side) == of)
        assert set().union(*(hours(f, None if t == datetime.max else t) for f, t in merged)) == set().union(*(hours(*row[2:]) for row in rows if row[:2] == of))
        assert all(end < start for (_, end), (start, _) in zip(merged, merged[1:], strict=False))


def test_overlaps_cover_the_hours_of_both_sides(periods):
    rows, table = periods
    found = overlapping_periods(merged_periods(table.filter("side IS NOT NULL"), ["key", "side"]), "key", "side").collect()
    for key in range(12):
        of = {side: set().union(*(hours(*row[2:]) for row in rows if row[:2] == (key, side))) for side in "ab"}
        got = [hours(f.valid_from, f.valid_to) for f in found if f.key == key]
        assert set().union(*got) == of["a"] & of["b"]
        assert sum(map(len, got)) == len(of["a"] & of["b"])
    assert all((f.side_a, f.side_b) == ("a", "b") for f in found)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("name", ["condensed_history", "double_coverage_periods"])
def test_matches_reference_sql(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    result = getattr(coverage, name)(spark, path)
    assert result.count() > 0
    assert_same(result, duck_for(path), getattr(coverage, f"{name.upper()}_SQL"))
