"""Text measures, adaptive rules and the additive quality model on small made-up texts."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from snapfold.llm import adaptive_rules, quality_model
from snapfold.llm.text_measures import counts

WORD = re.compile("[^\x20\x09-\x0d]+")


def counts_by_force(text):
    words = WORD.findall(text or "")
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall("[#*$%&|<>]", text or "")), "n_lines": len(lines),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated), "n_distinct_words": len(set(words))}


def test_counts_match_brute_force(prose):
    texts = ["", None, "\n", "\n\na\n a\na\n", "a b c a b c a", "é#\r\n é#\n", "x\n", "x", "\nx", "\nfoo\nfoo", prose(80).replace(" fox ", "\n"), "<𝒳> & 100% $"]
    found = counts(pa.array(texts))
    for i, text in enumerate(texts):
        want = counts_by_force(text)
        assert {k: int(found[k][i]) for k in want} == want


def test_rules_follow_their_own_group(spark, prose):
    rows = [(i, prose(60 + i % 40, i), "en", "plain") for i in range(80)]
    rows += [(100 + i, prose(60 + i % 40, i).replace(" ", "## "), None, "code") for i in range(80)]  # symbols are normal here
    rows += [(200, prose(90, 7).replace(" ", "## "), "en", "plain"), (201, "", "en", "plain"), (202, None, None, None), (203, prose(9), "en", "plain"), (204, "na " * 90, "en", "plain")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr("*", "1 AS kept", "2 AS n_words")
    got = {r.doc_id: r for r in adaptive_rules.adaptive_verdicts(docs).collect()}
    assert len(got) == len(rows)
    assert all(got[i].kept for i in [*range(80), *range(100, 180)])
    assert got[200].failed_rules == ["symbols", "word_length"] and not got[200].base_failed
    assert all(got[i].base_failed and not got[i].kept for i in (201, 202, 203, 204))


def test_cutoffs_come_from_the_group(spark):
    r = random.Random(6)
    text = lambda least, most: " ".join("".join(r.choices("abcdefghij", k=r.randint(least, most))) for _ in range(r.randint(60, 90)))
    rows = [(i, text(3, 5), "short") for i in range(100)] + [(100 + i, text(3, 5 + i // 5), "mixed") for i in range(100)]
    rows += [(200, text(9, 11), "short"), (201, text(9, 11), "mixed")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("source", F.lit(None).cast("string"))
    got = {x.doc_id: x.failed_rules for x in adaptive_rules.adaptive_verdicts(docs).collect()}
    assert got.pop(200) == ["word_length"] and not any(got.values())


def test_the_model_learns_single_measures_and_pairs():
    x = np.random.default_rng(0).random((6000, 4))
    y = (((x[:, 0] > 0.5) ^ (x[:, 1] > 0.4)) | (x[:, 2] > 0.9)).astype(float)
    model = quality_model.fit(x[:4000], y[:4000])
    assert (0, 1) in model.pairs
    assert ((model.score(x[4000:]) > 0.5) == y[4000:]).mean() > 0.97


def test_held_out_texts_are_told_apart(spark, prose):
    text = lambda i: prose(40 + i, i) if i % 2 else " ".join(w.upper() + "!!" for w in prose(40 + i, i).split())
    docs = spark.createDataFrame([(i, text(i), "x") for i in range(400)] + [(None, None, "x"), (400, "", None), (400, "", None)], "doc_id long, text string, quality_score string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)] + [(400, None), (None, 1)], "doc_id long, quality int")
    model = quality_model.train(docs, labels)
    got = quality_model.with_scores(docs, model, "p").withColumn("held_out", quality_model.held_out()).collect()
    assert len(got) == 403 and all(0 <= r.p <= 1 for r in got)
    assert all((r.p > 0.5) == bool(r.doc_id % 2) for r in got if r.held_out and r.doc_id < 400)


def test_without_labels_or_rows(documents, spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    model = quality_model.train(documents(["a"]), none)
    assert quality_model.with_scores(documents(["a"]), model).first().quality_score == 0.5
    assert quality_model.with_scores(documents([]), model).count() == 0
    assert adaptive_rules.adaptive_verdicts(documents([])).count() == 0


def test_measuring_many_texts_takes_little_memory():
    texts = pa.array([f"word{i} and some more of it, line {i}.\n" * 50 for i in range(1100)])  # made up, 2 MB
    apart = np.concatenate([quality_model.features(texts[i : i + 1]) for i in range(0, 1100, 100)])
    tracemalloc.start()
    together = quality_model.features(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 64 << 20
    assert np.array_equal(together[::100], apart)
