"""Planted benchmark passages, exact and edited, are found; other texts are left alone."""

from __future__ import annotations

import random

from snapfold.llm import benchmark_overlap as bo


def distance(a, b):
    """Fewest edits that turn ``a`` into a part of ``b``."""
    row = [0] * (len(b) + 1)
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j - 1] + (x != y), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def plain(text):
    return bytes(bo.ta.LOWER[b] for b in text.encode() if bo.COMPARED[b])


def test_finds_what_brute_force_finds(documents, prose, spark):
    r = random.Random(2)
    items = [(i, prose(r.randint(12, 40), 50 + i)) for i in range(12)] + [(90, None), (91, ""), (92, "ox"), (93, items_text := "Über Größe " * 6)]
    rows = []
    for k in range(90):
        text = items[k % 12][1]
        for _ in range(r.randint(0, 12)):
            at = r.randrange(len(text))
            text = text[:at] + r.choice(["", "z", "zz"]) + text[at + 1 :]
        rows.append((k, prose(20, k) + "\n" + text.upper() + " -- " + prose(30, -k)))
    rows += [(200, None), (201, ""), (202, items[0][1]), (203, items_text), (None, items[1][1]), (204, prose(500, 77)), (205, "Ox!"), (206, "ox ox")]
    docs = documents(rows).withColumn("item_id", bo.F.lit(5))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (1 << 20, 500):
        got = {(x.doc_id, o.item_id) for x in bo.with_overlaps(docs, benchmark, block_bytes=block_bytes).collect() for o in x.overlaps}
        passages = bo.Passages(items, 12, 0.05)
        want = {(d, i) for d, t in rows for i, p, e in zip(passages.ids, passages.texts, passages.edits, strict=True) if distance(bytes(p), plain(t or "")) <= e}
        want.add((205, 92))  # too short to be looked for within a text
        assert got == want and (202, 0) in want and (203, 93) in want and 30 < len(want) < 100


def test_place_of_an_exact_copy(documents, prose, spark):
    text = prose(30, 1)
    found = bo.with_overlaps(documents([f"é {text}. end"]), spark.createDataFrame([(1, text)], "item_id long, text string")).first().overlaps
    assert [tuple(o) for o in found] == [(1, 3, 3 + len(text), 0)]
    assert bo.with_overlaps(documents([]), spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_most_of_a_passage_and_a_replaced_word(documents, prose, spark):
    words = prose(80, 3).split()
    short = prose(30, 4).split()
    texts = [" ".join(words[:62]), " ".join(words[20:]), " ".join(words[:15]), " ".join([*short[:14], "tigers", *short[15:]]), prose(400, 5)]
    benchmark = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(short))], "item_id long, text string")
    rows = bo.with_overlaps(documents([f"{prose(9, 10 + i)} {t} {prose(9, 20 + i)}" for i, t in enumerate(texts)]), benchmark).orderBy("doc_id").collect()
    assert [[o.item_id for o in r.overlaps] for r in rows] == [[1], [1], [], [2], []]


def test_a_million_equal_signs(prose):
    p = bo.Passages([(1, "0" * 2000), (2, "0" * 1000 + "1" + "0" * 999), (3, "0" * 15)], 12, 0.05)
    assert max(len(at) for at, _ in p.hits(bo.ta.window_hashes(bo.ta.hash_bytes(bo.np.full(1_000_000, 48, bo.np.uint8)), 12))) < 3 << 20
    found = bo.find_passages(bo.ta.text_bytes(bo.pa.array([prose(30), "0" * 1_000_000])), p)
    assert {row for row, *_ in found} == {1} and {item for _, item, *_ in found} == {1, 2, 3}
    assert [x[2:4] for x in found if x[1] == 1][:2] == [(0, 2000), (2000, 4000)]
