"""Repeated passages and byte strings against brute force on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

from snapfold.llm.repeated_bytes import remove_repeated_bytes
from snapfold.llm.repeated_passages import remove_repeated_passages

SPLIT = re.compile("[^\x20\x09-\x0d]+")


def passages_by_force(rows, size):
    words = [(i, SPLIT.findall(t or "")) for i, t in rows]
    first = {}
    for i, w in words:
        for s in range(len(w) - size + 1):
            if i is not None:
                first[tuple(w[s : s + size])] = min(i, first.get(tuple(w[s : s + size]), i))
    out = []
    for i, w in words:
        gone = {s + k for s in range(len(w) - size + 1) if i is not None and first[tuple(w[s : s + size])] < i for k in range(size)}
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out, key=repr)


def bytes_by_force(rows, size):
    texts = [(i, (t or "").encode()) for i, t in rows]
    places = {}
    for n, (_, b) in enumerate(texts):
        for s in range(len(b) - size + 1):
            places.setdefault(b[s : s + size], set()).add((n, s))
    out = []
    for i, b in texts:
        gone = [False] * len(b)
        for s in range(len(b) - size + 1):
            if len(places[b[s : s + size]]) > 1:
                gone[s : s + size] = [True] * size
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, len(b), sum(gone), spans, bytes(x for x, g in zip(b, gone, strict=True) if not g)))
    return sorted(out, key=repr)


def rows_with_repeats(prose):
    """Copies, shared passages in different surroundings, self-repeats, odd rows."""
    r = random.Random(5)
    shared = [prose(n, seed=100 + n) for n in (9, 12, 15, 30)]
    rows = [(i, prose(r.randint(0, 20), i) + "\n " + r.choice(shared) + "\t" + prose(r.randint(0, 20), -i)) for i in range(60)]
    rows += [(100 + i, rows[3][1]) for i in range(5)] + [(200, "na " * 70), (201, "na " * 40), (202, None), (203, ""), (204, " \n "), (205, "é" * 90), (7, shared[3])]
    return [*rows, (None, rows[3][1]), (300, rows[4][1]), (300, rows[4][1])]


def test_passages_match_brute_force(documents, prose):
    rows = rows_with_repeats(prose)
    for size, gram in ((10, 3), (6, 6)):
        got = [(r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(documents(rows), size, gram).collect()]
        assert sorted(got, key=repr) == passages_by_force(rows, size)


def test_bytes_match_brute_force(documents, prose):
    rows = rows_with_repeats(prose)
    for in_one_task in (1000, 3):  # both ways of comparing an anchor's surroundings
        cut = remove_repeated_bytes(documents(rows), 40, 5, in_one_task)
        got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in cut.collect()]
        assert sorted(got, key=repr) == bytes_by_force(rows, 40)


def test_no_rows(documents):
    assert remove_repeated_passages(documents([])).count() == 0
    assert remove_repeated_bytes(documents([])).count() == 0


def test_digest_of_the_kept_text_is_that_of_its_words(documents):
    row = remove_repeated_passages(documents(["  Zwei\n\nWörter "])).selectExpr("sha2(kept_text, 256) AS digest").first()
    assert row.digest == hashlib.sha256("Zwei Wörter".encode()).hexdigest()
