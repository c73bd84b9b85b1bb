"""The word-pair model: counts against brute force, probabilities that sum to one, better scores for likelier text."""

from __future__ import annotations

import math
import re
from collections import Counter
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest

from snapfold.llm import kneser_ney as kn


def words(text):
    return [*re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


@pytest.mark.parametrize("shard_rows", [4_000_000, 50])
def test_scores(documents, prose, shard_rows):
    texts = [prose(30 + i % 50, i % 90) for i in range(120)] + [None, "", "OX Ant unseen É", "owl"]
    model = kn.train(documents(texts), shard_rows)
    count = Counter(w for t in texts for w in words(t))
    assert (model.train_tokens, model.types) == (sum(count.values()), len(count))
    new = [(500, "ox zebra Ox"), (501, None), (None, "ox"), (502, prose(60, 3)), (503, " ".join(sorted(prose(60, 3).split())))]
    got = {r.doc_id: r for r in kn.with_scores(documents(new), model).collect()}
    for i, text in new:
        base = sum(math.log10((count[w] + 1) / (model.train_tokens + model.types + 1)) for w in words(text))
        assert got[i].base_score == pytest.approx(base) and got[i].n_tokens == len(words(text)) and got[i].n_known == sum(w in count for w in words(text))
    assert got[502].score > got[503].score and got[502].score > got[502].base_score


def test_probabilities_sum_to_one(documents, prose):
    texts = [prose(40, i) for i in range(30)] + ["solo"]
    model = kn.train(documents(texts))
    h, first = kn.tokens(pa.array([" ".join({w for t in texts for w in words(t) if w} | {"neverseen"})]))
    for before in (*h[:: len(h) // 6], kn.START):
        _, p = kn.probabilities(model, urlparse(model.folder).path, np.full(len(h), before), h)
        assert (p > 0).all() and p.sum() == pytest.approx(1)


@pytest.mark.parametrize("shard_rows", [4_000_000, 50])
def test_pairs_seen_once_count(documents, prose, shard_rows):
    texts = [prose(12, i) for i in range(25)] + ["solo ox", "solo ant"]
    pairs = Counter(p for t in texts for p in zip(["<s>", *words(t)], words(t), strict=False))
    follows, out, count = Counter(w for _, w in pairs), Counter(), Counter()
    for (before, w), n in pairs.items():
        out[before] += n
        count[w] += n
    discounts = lambda counts: (0, *kn._discounts(Counter(counts)))
    d1, d2 = discounts(follows.values()), discounts(pairs.values())
    own = {w: (n - d1[min(n, 3)]) / len(pairs) for w, n in follows.items()}
    spare = 1 - sum(own.values())
    unknown = min(max(sum(n == 1 for n in count.values()), 1) / sum(count.values()), spare)

    def p(before, w):
        n, lower = pairs[before, w], own[w] + (spare - unknown) / len(count) if w in own else unknown
        rest = sum(d2[min(k, 3)] for (b, _), k in pairs.items() if b == before) / out[before] if out[before] else 1
        return (n - d2[min(n, 3)]) / max(out[before], 1) + rest * lower

    assert sum(n == 1 for n in pairs.values()) > 30
    new = ["solo ox", "solo seal unseen owl", prose(12, 3), prose(12, 99)]
    for row in kn.with_scores(documents(new), kn.train(documents(texts), shard_rows)).collect():
        w = words(new[row.doc_id])
        assert row.score == pytest.approx(sum(math.log10(p(*x)) for x in zip(["<s>", *w], w, strict=False)))


def test_without_training_text(documents):
    got = kn.with_scores(documents(["a b"]), kn.train(documents([]))).first()
    assert (got.n_tokens, got.n_known, got.score) == (3, 0, 0.0)
    assert kn.with_scores(documents([]), kn.train(documents(["a b"]))).count() == 0
