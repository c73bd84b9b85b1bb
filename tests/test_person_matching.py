"""Match weights learned without labels, judged by steward verdicts that the model never saw."""

from __future__ import annotations

import os

import pytest

from snapfold.plans import person_matching as P
from snapfold.plans import tables as T
from snapfold.plans.identity import latest_verdicts
from tests.conftest import data_root


def area_under_curve(scores):
    good, bad = ([s for s, flag in scores if flag == f] for f in (1, 0))
    return sum((g > b) + 0.5 * (g == b) for g in good for b in bad) / (len(good) * len(bad))


def test_agrees_with_stewards(spark):
    folder = os.path.join(data_root(), "sf0.1")
    consumer = {r[0]: r[1] for r in T.snapshot(spark, folder).select("hash_key", "cnsm_id").collect()}
    found = {(r.cnsm_id_a, r.cnsm_id_b): r.match_prob for r in P.unlabelled_person_matches(spark, folder).collect()}
    assert all(a < b and 0 <= p <= 1 for (a, b), p in found.items())
    scores = []
    for r in latest_verdicts(T.read_table(spark, folder, T.MATCH_REVIEWS)).collect():
        a, b = consumer.get(r.hash_key_a), consumer.get(r.hash_key_b)
        if a is not None and b is not None and a != b:
            scores.append((found.get((min(a, b), max(a, b)), 0.0), r.match_flg))
    assert len(scores) >= 100 and area_under_curve(scores) >= 0.9


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_each_pair_once(spark, request, folder):
    found = P.unlabelled_person_matches(spark, request.getfixturevalue(folder))
    assert found.count() == found.select("cnsm_id_a", "cnsm_id_b").distinct().count()


def test_no_records(spark, tiny_dir):
    assert P.match_persons(T.snapshot(spark, tiny_dir).limit(0), P.new_work_dir(spark, "none")).count() == 0
