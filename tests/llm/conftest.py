"""Small document tables, built by each test."""

from __future__ import annotations

import random

import pytest

WORDS = "ox ant bee cow dog elk fox gnu hen ibis jay koi lynx mole newt owl pig quail ram seal".split()


@pytest.fixture
def documents(spark):
    """A function that makes a documents table of texts or (doc_id, text) pairs."""

    def make(rows):
        rows = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        return spark.createDataFrame([(i, t, "en", "made-up", None) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")

    return make


@pytest.fixture
def prose():
    """A function that makes up a text of n words, the same for the same seed."""
    return lambda n, seed=0: " ".join(random.Random(seed).choices(WORDS, k=n))
