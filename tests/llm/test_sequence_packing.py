"""Packing: every token placed once, capacities kept, few sequences; ids equal to the tokenizers library's."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from snapfold.llm import sequence_packing as sp


def placed(rows, capacity):
    by = defaultdict(list)
    for r in rows:
        by[r.sequence_id].append((r.offset, r.length))
    for parts in by.values():
        parts.sort()
        assert [a for a, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= capacity
    return by


def test_documents_are_packed_whole(documents, prose):
    texts = [prose(n % 90, n) for n in range(150)] + [None, "", "", "<|endoftext|> it's  \n\n 12 été\t", prose(500), " " * 50, "𝒳" * 40]
    rows = sp.pack_documents(documents([*enumerate(texts), (None, "x"), (3, texts[3])]), 64).collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_doc = defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = sorted(by_doc[i], key=lambda r: r.piece)[:: 2 if i == 3 else 1]
        assert sum(r.length for r in own) == len(ids) and len(own) == -(-len(ids) // 64)
        assert all(r.length == 64 for r in own[1:]) and [r.start for r in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        assert [r.ids_crc32 for r in own] == [zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own]
    sequences = placed(rows, 64)
    assert len(sequences) <= 1.03 * sum(r.length for r in rows) / 64 + 1


def test_every_capacity_is_kept(spark):
    lengths = random.Random(1).choices(range(1, 101), k=3000)
    pieces = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "item long, length long")
    rows = sp.pack(pieces, 100, max_docs=3, max_cost=6000 + 4000, rows_in_block=700).collect()
    assert sorted(r.item for r in rows) == list(range(3000))
    for parts in placed(rows, 100).values():
        assert len(parts) <= 3 and sum(n * n for _, n in parts) <= 10_000


def test_no_documents(documents):
    assert sp.pack_documents(documents([])).count() == 0
