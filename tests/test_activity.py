"""Distinct consumers from daily sketches stay close to exact counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from snapfold.plans import activity
from snapfold.plans import tables as T
from tests.conftest import duck_for


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_within_five_percent(spark, request, folder):
    path = request.getfixturevalue(folder)
    exact = {row[:2]: row[2] for row in duck_for(path).execute(activity.ROLLING_DISTINCT_CONSUMERS_SQL).fetchall()}
    found = {(r.period_end, r.period_days): r.approx_consumers for r in activity.rolling_distinct_consumers(spark, path).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())


def test_summaries_of_two_loads_unite(spark, tiny_dir):
    changes = T.changes(spark, tiny_dir)
    parts = [activity.daily_summaries(changes.filter(F.col(T.CHANGE_ID) % 2 == n)) for n in (0, 1)]
    whole, both = (activity.distinct_over(s, [3, 400]).collect() for s in (activity.daily_summaries(changes), activity.united(parts[0].unionAll(parts[1]))))
    expected = {row[:2]: row[2] for row in whole}
    assert len(both) == len(expected)
    assert all(abs(row[2] - expected[row[:2]]) <= 0.01 * row[2] for row in both)
