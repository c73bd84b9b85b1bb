"""Ranked search against scores worked out for every text."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from snapfold.llm.ranked_search import build_index, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")))


def search_by_force(rows, queries, top):
    counted = [(i, terms(t)) for i, t in rows if terms(t)]
    n_texts, n_terms = len(counted), sum(sum(c.values()) for _, c in counted)
    texts_with = Counter(t for _, c in counted for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_texts + 2) / (2 * n + 1))) for t, n in texts_with.items()}
    found = []
    for item, query in queries:
        scores = []
        for i, c in counted:
            m = 75 + 25 * sum(c.values()) * n_texts // n_terms
            score = sum(k * weight[t] * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t, k in terms(query).items() if t in c)
            scores += [(-score, i is not None, i)] * (score > 0)
        found += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found, key=repr)


@pytest.fixture
def corpus(prose):
    """Texts with common and rare words, copies that tie, and odd rows."""
    r = random.Random(3)
    rare = [f"rare{k}" for k in range(40)]
    rows = [(i, f"{prose(r.randint(0, 60), i)} {' '.join(r.choices(rare, k=r.randint(0, 3)))}.") for i in range(400)]
    return [*rows, *((500 + i, rows[i % 7][1]) for i in range(40)), (600, None), (601, ""), (602, "?! "), (603, "ÄH äh Ox-ant_9"), (None, "rare1 ox"), (604, "ox " * 3000)]


@pytest.mark.parametrize(("block_bytes", "top", "query_bytes"), [(16 << 20, 20, 4 << 20), (3000, 5, 40)])
def test_ranks_match_brute_force(spark, documents, corpus, block_bytes, top, query_bytes):
    queries = [(1, "ox ant rare1 rare2"), (2, "Rare3 the ox, the ox; OX"), (3, "nothing-here"), (4, None), (5, ""), (6, "äh ÄH 9"), (7, " ".join(f"rare{k} bee" for k in range(40)))]
    index = build_index(documents(corpus).repartition(3), block_bytes)
    got = search(index, spark.createDataFrame(queries, "item_id long, text string"), top, query_bytes)
    assert sorted(map(tuple, got.collect()), key=repr) == search_by_force(corpus, queries, top)


def test_nothing_to_search(spark, documents):
    queries = spark.createDataFrame([("a", "ox")], "item_id string, text string")
    assert search(build_index(documents([])), queries).count() == 0
    assert search(build_index(documents([None, "?"])), queries).count() == 0
    assert search(build_index(documents(["ox"])), queries.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]
    assert [tuple(r) for r in search(build_index(documents(["ox", "ox"])), queries.unionAll(queries)).select("item_id", "rank", "doc_id").collect()].count(("a", 2, 1)) == 2
