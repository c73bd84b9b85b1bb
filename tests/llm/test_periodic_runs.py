"""Runs of repeated words against brute force on small made-up texts."""

from __future__ import annotations

import random

import pytest

from snapfold.llm.periodic_runs import with_runs


def runs_by_force(words, least_words, least_repeats):
    found = []
    for q in range(1, len(words) // least_repeats + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end + q - at
            if length >= max(least_words, least_repeats * q) and not any(words[at : at + length - p] == words[at + p : at + length] for p in range(1, q)):
                found.append((at, length, q))
            at = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up_texts():
    """Random words between repeated phrases of every length, some cut off or nested."""
    r = random.Random(2)
    for _ in range(250):
        words = []
        while len(words) < r.randint(5, 120):
            phrase = r.choices("abc", k=r.randint(1, 9))
            words += (phrase * r.randint(1, 15))[: r.randint(1, 70)] if r.random() < 0.6 else r.choices("abcd", k=r.randint(1, 5))
        yield r.choice((" ", "\n ", "\t")).join(words)


@pytest.mark.parametrize(("least_words", "least_repeats"), [(24, 3), (6, 2), (9, 4)])
def test_runs_match_brute_force(documents, least_words, least_repeats):
    texts = [*made_up_texts(), None, "", " \n", "one", "na " * 5000, "Na na " * 30, "é ü " * 20]
    got = {r.doc_id: r for r in with_runs(documents(texts), least_words, least_repeats).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = runs_by_force(words, least_words, least_repeats) if len(words) < 1000 else [(0, 5000, 1)]
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert (got[i].n_words, [tuple(run) for run in got[i].runs]) == (len(words), runs)
        assert got[i].collapsed_text == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_repeated_rows_extra_columns_and_no_rows(documents):
    rows = documents([(1, "go on " * 20), (1, "go on " * 20), (None, "go on " * 20)]).selectExpr("*", "1 AS runs", "2 AS n_words")
    assert [(r.n_words, len(r.runs), r.collapsed_text) for r in with_runs(rows).collect()] == [(40, 1, "go on")] * 3
    assert with_runs(documents([])).count() == 0


def test_impossible_settings_are_refused(documents):
    with pytest.raises(ValueError, match="at least"):
        with_runs(documents([]), 24, 1)
