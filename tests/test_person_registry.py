"""Persons updated in batches equal a rebuild by brute force after every batch."""

from __future__ import annotations

import random
import tempfile
from datetime import datetime, timezone

import pytest

from snapfold.plans import person_registry as R
from snapfold.plans import tables as T

RECORDS = "hash_key string, cnsm_id long"
REVIEWS = "hash_key_a string, hash_key_b string, match_flg int, reviewed_ts timestamp, review_id long"


def rebuilt(records, reviews):
    """hash_key -> (person_key, person_size) from all records and reviews."""
    named = lambda k: k is not None and k.strip("".join(map(chr, range(33)))) != ""
    root = {k: k for k in [r[0] for r in records] + [k for r in reviews for k in r[:2]] if named(k)}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    def link(a, b):
        a, b = sorted((find(a), find(b)))
        root[b] = a

    first, last = {}, {}
    for key, consumer in records:
        if named(key) and consumer is not None:
            link(key, first.setdefault(consumer, key))
    for a, b, flag, *when in reviews:
        if named(a) and named(b):
            pair = tuple(sorted((a, b)))
            last[pair] = max(last.get(pair, (when, flag)), (when, flag))
    for (a, b), (_, flag) in last.items():
        if flag == 1:
            link(a, b)
    of = {k: find(k) for k in root}
    size = {p: list(of.values()).count(p) for p in set(of.values())}
    return {k: (p, size[p]) for k, p in of.items()}


def test_every_batch_equals_a_rebuild(spark):
    r = random.Random(5)
    keys = [f"k{i:02}" for i in range(40)] + [" ", "", None]
    registry, records, reviews, before = R.PersonRegistry(spark, tempfile.mkdtemp(prefix="snapfold-persons-")), [], [], {}
    for batch in range(4):
        new = [(r.choice(keys), r.choice([*range(30), None])) for _ in range(9)]
        when = lambda: datetime(2017, 1, r.randint(1, 28), tzinfo=timezone.utc)  # verdicts also arrive out of order
        pairs = [(x[1], x[0]) for x in r.sample(reviews, min(6, len(reviews)))] + [(r.choice(keys[:41]), r.choice(keys[:41])) for _ in range(8)]
        judged = [(a, b, int(r.random() < 0.6), when(), 100 * batch + i) for i, (a, b) in enumerate(pairs)]
        records, reviews = records + new, reviews + judged
        found = {x.hash_key: x for x in registry.update(spark.createDataFrame(new, RECORDS), spark.createDataFrame(judged, REVIEWS)).collect()}
        want = rebuilt(records, reviews)
        assert {k: (x.person_key, x.person_size) for k, x in found.items()} == want
        assert {k: x.previous_person_key for k, x in found.items()} == {k: before.get(k, (None,))[0] for k in want}
        before = want


def test_a_withdrawn_match_splits_a_person(spark):
    registry = R.PersonRegistry(spark, tempfile.mkdtemp(prefix="snapfold-persons-"))
    day = lambda n: datetime(2017, 1, n, tzinfo=timezone.utc)
    registry.update(spark.createDataFrame([("a", 1), ("b", 1), ("c", 2), ("d", 2)], RECORDS), spark.createDataFrame([("b", "c", 1, day(1), 1)], REVIEWS))
    found = registry.update(spark.createDataFrame([], RECORDS), spark.createDataFrame([("c", "b", 0, day(2), 2)], REVIEWS)).collect()
    assert sorted(map(tuple, found)) == [("a", "a", 2, "a"), ("b", "a", 2, "a"), ("c", "c", 2, "a"), ("d", "c", 2, "a")]


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_whole_tables(spark, request, folder):
    path = request.getfixturevalue(folder)
    found = {x.hash_key: (x.person_key, x.person_size) for x in R.person_registry_update(spark, path).collect()}
    records = [tuple(x) for df in T.snapshot_and_increment(spark, path) for x in df.select("hash_key", "cnsm_id").collect()]
    reviews = T.read_table(spark, path, T.MATCH_REVIEWS).select("hash_key_a", "hash_key_b", "match_flg", "reviewed_ts", "review_id")
    assert found == rebuilt(records, [tuple(x) for x in reviews.collect()])
