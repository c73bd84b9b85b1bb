"""Components of near duplicates against brute force on small made-up texts."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pytest

from snapfold.llm import shingle_groups as sg


def by_force(rows, size=5):
    sets = []
    for _, t in rows:
        w = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i : i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                root[find(i)] = find(j)
    ids = {}
    for i, (doc_id, _) in enumerate(rows):
        ids.setdefault(find(i), []).append(doc_id)
    return sorted(((d, len(s), min(x for x in ids[find(i)] if x is not None) if s else d) for i, ((d, _), s) in enumerate(zip(rows, sets, strict=True))), key=repr)


def edited(text, changes, r):
    words = text.split()
    for _ in range(changes):
        words[r.randrange(len(words))] = f"new{r.randrange(10**6)}"
    return " ".join(words)


def test_components_match_brute_force(documents, prose):
    r = random.Random(3)
    rows = [(i, prose(r.choice([3, 8, 20, 60, 150, 400]), i)) for i in range(60)]
    shared = prose(40, 900)  # a passage that many different texts have
    rows += [(100 + i, f"{prose(r.randint(5, 60), 500 + i)} {shared} {prose(r.randint(5, 60), 700 + i)}") for i in range(40)]
    for k, (start, base) in enumerate([(200, prose(150, 1000)), (300, prose(400, 1001)), (400, prose(30, 1002))]):
        rows += [(start + i, edited(base, r.randint(0, 4 + 8 * (k == 1)), r)) for i in range(50)]
    chain = prose(120, 1003).split()
    rows += [(500 + i, " ".join(chain[3 * i : 3 * i + 60])) for i in range(15)]  # each links with its neighbours only
    rows += [(600, None), (601, ""), (602, " \n"), (603, "One two"), (604, "one\ttwo"), (605, "one"), (0, rows[0][1]), (None, rows[210][1]), (606, "na " * 90), (607, "na " * 9)]
    want = by_force(rows)
    for pairs_listed in (5_000, 0):  # with and without comparing in blocks
        got = sg.near_duplicate_groups(documents(rows), pairs_listed=pairs_listed, block_rows=40).collect()
        assert sorted(((x.doc_id, x.n_shingles, x.component_id) for x in got), key=repr) == want


def test_a_common_footer_makes_no_crowd(documents, prose, monkeypatch):
    left, compare = [], sg._links_in_crowds
    monkeypatch.setattr(sg, "_links_in_crowds", lambda members, *rest: left.append(members.select("node").distinct().count()) or compare(members, *rest))
    footer = prose(60, 900)
    rows = [(i, f"{prose(40, i)} {footer}") for i in range(300)] + [(300 + i, f"{prose(40, i)} {footer} end") for i in range(0, 300, 50)]
    got = {r.doc_id: r.component_id for r in sg.near_duplicate_groups(documents(rows)).collect()}
    assert got == {i: i if i < 300 else i - 300 for i, _ in rows} and left == [0]


def test_a_family_is_compared_with_the_text_in_its_middle(documents, prose, monkeypatch):
    compared, compare = [], sg._links
    monkeypatch.setattr(sg, "_links", lambda pairs, *rest: compared.append(pairs.count()) or compare(pairs, *rest))
    r, base = random.Random(5), prose(150, 1000)
    rows = [(0, base)] + [(i, edited(base, 3, r)) for i in range(1, 60)]
    got = sg.near_duplicate_groups(documents(rows)).collect()
    assert {x.component_id for x in got} == {0} and compared[0] <= 2 * len(rows)


def test_comparing_blocks_needs_little_more_memory_than_its_result():
    rows, r = 1500, np.random.default_rng(1)
    sets = np.tile(r.integers(0, 2**63, 50).astype(np.uint64), (rows, 1))
    changed = r.random(sets.shape) < 0.1
    sets[changed] = r.integers(0, 2**63, changed.sum()).astype(np.uint64)
    tracemalloc.start()
    try:
        shared = sg._shared_counts(sets.ravel(), np.repeat(np.arange(rows), 50), rows)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert shared[3, 5] == len(np.intersect1d(sets[3], sets[5])) and (shared == shared.T).all()
    assert most < 2.5 * shared.nbytes


def test_no_rows(documents):
    assert sg.near_duplicate_groups(documents([])).count() == 0


@pytest.mark.parametrize("n", [1, 10, 36, 37, 48, 1000])
def test_shared_part_of_sketches(n):
    assert 1 <= sg.least_shared(n, 75) <= 0.75 * min(n, sg.SKETCH) + 1
