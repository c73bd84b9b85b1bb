"""Fingerprints agree as often as the texts' weighted terms do."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from snapfold.llm.fingerprints import gamma_quantiles, likeness, with_fingerprints


def similarity(a, b):
    """Generalised Jaccard similarity of two texts' words, each with the word before it."""
    a, b = (Counter(zip([None, *t.lower().split()], t.lower().split(), strict=False)) for t in (a, b))
    return sum(min(a[k], b[k]) for k in a | b) / sum(max(a[k], b[k]) for k in a | b)


def test_estimates_the_similarity(spark, prose):
    r = random.Random(4)
    pairs = []
    for i in range(300):
        words = prose(r.choice((5, 50, 300)), i).split()
        pairs.append((i, " ".join(words), " ".join(words[: r.randint(0, len(words))] * r.randint(1, 2) + prose(r.randint(1, 200), -i - 1).split())))
    table = with_fingerprints(with_fingerprints(spark.createDataFrame(pairs, "i long, a string, b string"), "a", "fa", 1024), "b", "fb", 1024)
    got = {row.i: row.near for row in table.select("i", likeness("fa", "fb").alias("near")).collect()}
    errors = [got[i] - similarity(a, b) for i, a, b in pairs]
    assert max(map(abs, errors)) < 0.08  # five standard errors
    assert abs(sum(errors) / len(errors)) < 0.004


def test_equal_texts_and_odd_rows(documents, prose):
    rows = [(1, prose(50)), (2, prose(50).upper().replace(" ", "\n")), (None, prose(50)), (4, None), (5, ""), (6, " \t"), (7, "x"), (8, "na " * 20_000)]
    found = with_fingerprints(documents(rows)).collect()
    by_id = {r.doc_id: r.fingerprint for r in found}
    assert by_id[1] == by_id[2] == by_id[None]
    assert by_id[4] == by_id[5] == by_id[6] == ""
    assert len(by_id[7]) == len(by_id[8]) == 4 * 128
    assert with_fingerprints(documents([])).count() == 0


def test_likeness_of_empty_fingerprints(spark):
    rows = spark.createDataFrame([("", "", 1.0), ("", "00ff", 0.0), ("00ff", "00ff", 1.0), ("00ff0000", "00ff0001", 0.5)], "a string, b string, expected double")
    assert rows.filter(F.abs(likeness("a", "b") - F.col("expected")) > 1e-9).count() == 0


def test_other_columns_stay(documents):
    assert with_fingerprints(documents(["a b"])).columns == ["doc_id", "text", "lang", "source", "n_chars", "fingerprint"]
    with pytest.raises(ValueError, match="already"):
        with_fingerprints(documents(["a b"]), name="lang")


def test_quantiles_have_the_moments_of_the_gamma_distribution():
    x = gamma_quantiles()
    assert abs(x.mean() - 2) < 1e-3
    assert abs(x.var() - 2) < 1e-2
