"""The stages' decisions take effect on a small made-up corpus."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages(spark, documents, prose, tmp_path):
    junk = lambda i: " ".join(w.upper() + "$$$" for w in prose(60, i).split())
    rows = [(i, prose(60, i) if i % 2 else junk(i)) for i in range(300)]
    rows += [(400, rows[1][1] + " extra"), (401, f"{prose(50, 401)} {prose(30, 999)}"), (402, prose(60, 402) + " token=0123456789abcdef0 more"), (403, None)]  # a made-up token
    clashing = ["quality_score", "Row", "overlaps", "_secrets"]
    docs = documents(rows).select("*", *(F.lit("kept").alias(c) for c in clashing))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, prose(30, 999))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == documents([]).columns + clashing
        assert docs.filter(" OR ".join(f"{c} <> 'kept'" for c in clashing)).isEmpty()
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    odd = {i for i in range(300) if i % 2}
    assert odd <= set(kept["quality classifier"]) <= odd | {400, 401, 402, 403}
    assert 400 not in kept["near duplicates"] and odd <= set(kept["near duplicates"])
    assert 401 not in kept["benchmark decontamination"] and odd <= set(kept["benchmark decontamination"])
    assert "[SECRET]" in kept["secret scan"][402] and kept["secret scan"][1] == rows[1][1]
    folder = f"{tmp_path}/run"
    docs.write.parquet(f"{folder}/3-0")  # as if an earlier run had stopped after the last stage but one
    packed = corpus_pipeline.run(spark, str(tmp_path), folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(kept["secret scan"])


def test_one_row_of_each_group_stays(spark, documents, prose):
    a, b, c, d = (prose(60, i) for i in range(4))
    rows = [(7, a), (7, a), (3, a + " extra"), (3, a + " extra"), (5, b), (5, b), (None, b), (None, c), (None, c), (None, ""), (None, None), (8, ""), (8, ""), (9, d), (9, c + " extra")]
    kept = corpus_pipeline.keep_one_of_each_group(spark, documents(rows), "")
    assert kept.columns == documents([]).columns
    want = [(3, a + " extra"), (5, b), (9, c + " extra"), (9, d), (None, ""), (None, None), (8, "")]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(want, key=str)
