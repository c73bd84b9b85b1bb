"""Find benchmark passages in documents, whole, in large part or with a few edits.

Texts are compared by their letters, digits and other signs without white
space and ASCII punctuation, A-Z in lower case, so that layout doesn't hide a
copy. A passage of m such bytes may differ by e = ``edit_rate`` * m edits, or by
``word`` edits if that is more, so that a replaced word doesn't hide a short one.
By the q-gram lemma, a copy keeps at least m - q + 1 - q * e of the passage's
q-grams, and they lie on diagonals (place in the document less place in the
passage) at most e apart. So the places with a common q-gram are counted in
overlapping bands of diagonals, and only bands that reach the bound are verified,
by an alignment within the band.

Longer passages are also looked for in overlapping parts of half their length,
``part_bytes`` at least, so whoever copies three quarters of one is found.
Passages of fewer than ``q`` bytes count only where they are the whole text.

Places with equal q-grams are never listed pair by pair: places of a passage that
fall into touching bands are one entry of the index, and counts are summed up in
slices. So a text that repeats one sign a million times needs no more memory than
any other. The benchmark is held in memory in blocks of ``block_bytes``; documents
pass by once for each block and are never shuffled. Null and empty texts contain
nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfold.llm import text_arrays as ta
from snapfold.sources.parquet import read_table

_PUNCTUATION = np.isin(np.arange(256), list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"))
COMPARED = ~ta.SPACE & ~_PUNCTUATION
OVERLAPS = "array<struct<item_id:long,start:int,end:int,edits:int>>"


class Passages:
    """Benchmark passages and their parts, and a sorted index of their q-grams.

    An entry of the index says that the q-gram occurs in piece ``item`` from place ``low`` to ``high``, in every band between.
    """

    def __init__(self, items: list[tuple[int, str | None]], q: int, edit_rate: float, word: int = 8, part_bytes: int = 60):
        self.q, self.ids, self.texts, self.whole, edits = q, [], [], [], []
        self.short: dict[bytes, list[int]] = {}
        for item_id, text in items:
            raw = np.frombuffer((text or "").encode(), np.uint8)
            raw = ta.LOWER[raw[COMPARED[raw]]]
            if 0 < len(raw) < q:
                self.short.setdefault(raw.tobytes(), []).append(item_id)
            elif len(raw):
                part = max(len(raw) // 2, part_bytes)
                starts = [*range(0, len(raw) - part, part // 2), len(raw) - part] if part < len(raw) else []
                pieces = [raw, *(raw[a : a + part] for a in starts)]
                self.ids += [item_id] * len(pieces)
                self.texts += pieces
                self.whole += [True] + [False] * len(starts)
                edits += [max(int(len(raw) * edit_rate), word)] + [int(part * edit_rate)] * len(starts)
        sizes = np.array([len(t) for t in self.texts], np.int64)
        self.edits = np.minimum(np.array(edits, np.int64), (sizes - q) // q)
        self.least = sizes - q + 1 - q * self.edits
        gram = np.concatenate([np.zeros(0, np.uint64), *(ta.window_hashes(ta.hash_bytes(t), q) for t in self.texts)])
        item, at = np.repeat(np.arange(len(sizes)), sizes - q + 1), np.concatenate([np.zeros(0, np.int64), *(np.arange(n - q + 1) for n in sizes)])
        order = np.lexsort((at, item, gram))
        gram, item, at = gram[order], item[order], at[order]
        goes_on = (gram[1:] == gram[:-1]) & (item[1:] == item[:-1]) & (at[1:] - at[:-1] <= self.edits[item[1:]] + 1)
        begins = np.flatnonzero(np.concatenate(([True], ~goes_on))) if len(gram) else np.zeros(0, np.int64)
        self.gram, self.item, self.low, self.high = gram[begins], item[begins], at[begins], at[np.append(begins[1:], len(at)) - 1] if len(gram) else at
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.gram >> np.uint64(44)] = True

    def hits(self, gram: np.ndarray, most: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a place in ``gram`` and an entry of the index with the same q-gram, in slices of about ``most``."""
        at = np.flatnonzero(self.maybe[gram >> np.uint64(44)])
        lo, hi = (np.searchsorted(self.gram, gram[at], side=s) for s in ("left", "right"))
        at, lo, n = at[hi > lo], lo[hi > lo], (hi - lo)[hi > lo]
        slices = np.cumsum(n) // most
        cuts = np.flatnonzero(np.diff(slices, prepend=-1, append=-1)) if len(n) else []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            m = n[a:b]
            yield np.repeat(at[a:b], m), np.arange(m.sum()) - np.repeat(np.cumsum(m) - m, m) + np.repeat(lo[a:b], m)


def _summed(group: np.ndarray, band: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The changes of each group and band added up, in order and without those that cancel out."""
    order = np.lexsort((band, group))
    group, band, change = group[order], band[order], change[order]
    new = np.flatnonzero((np.diff(group, prepend=-1) != 0) | (np.diff(band, prepend=band[:1] - 1) != 0))
    change = np.add.reduceat(change, new) if len(new) else change
    return group[new][change != 0], band[new][change != 0], change[change != 0]


def promising_bands(gram: np.ndarray, first: np.ndarray, p: Passages) -> Iterator[tuple[int, int, int, int]]:
    """(row, piece, from, until): bands with enough places that share a q-gram with the piece, in order.

    Band k holds the diagonals from k * width on, twice as many as the piece's width of edits + 1.
    """
    parts = [(np.zeros(0, np.int64),) * 3]
    for at, entry in p.hits(gram):
        row = np.searchsorted(first, at, side="right") - 1
        inside = at + p.q <= first[row + 1]
        at, entry, row = at[inside], entry[inside], row[inside]
        item = p.item[entry]
        width, group, one = p.edits[item] + 1, row * len(p.ids) + item, np.ones(len(at), np.int64)
        begin, end = (at - p.high[entry]) // width - 1, (at - p.low[entry]) // width + 1  # one more at first, one less at the end
        parts.append(_summed(np.concatenate((group, group)), np.concatenate((begin, end)), np.concatenate((one, -one))))
    group, band, change = _summed(*(np.concatenate(x) for x in zip(*parts, strict=True)))
    count = np.cumsum(change)  # every group's changes add up to 0
    for k in np.flatnonzero(count >= p.least[group % max(len(p.ids), 1)]).tolist() if len(group) else []:
        yield int(group[k]) // len(p.ids), int(group[k]) % len(p.ids), int(band[k]), int(band[k + 1])


def align(passage: np.ndarray, text: np.ndarray, width: int) -> tuple[int, int]:
    """Fewest edits that turn the passage into a part of ``text``, and where it ends; it starts at one of the first ``width`` places."""
    steps, text = np.arange(width), np.concatenate((text, np.zeros(width, np.uint8)))
    cost = np.zeros(width, np.int64)
    for i, byte in enumerate(passage):
        row = text[i : i + width]
        changed = cost[: len(row)] + (row != byte) if len(row) == width else cost + 1
        changed[:-1] = np.minimum(changed[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(changed - steps) + steps
    best = int(np.argmin(cost))
    return int(cost[best]), best + len(passage)


def _copies(text: np.ndarray, row: tuple[int, int], passage: np.ndarray, edits: int, bands: list[tuple[int, int]]) -> Iterator[tuple[int, int, int]]:
    """(start, end, edits) of the passage's copies in ``text[row[0]:row[1]]``, from left to right; a copy isn't looked for inside the last one."""
    width, whole = edits + 1, passage.tobytes()
    best, done, settled = None, row[0], 0  # bands up to ``settled`` may see the same copy better
    for band, until in bands:
        while band < until:
            if best and band > settled:
                if band < best[1] // width:
                    band = best[1] // width
                    continue
                yield best
                best, done = None, best[1]
            begin = max(band * width, done)
            part = text[begin : min(band * width + 2 * width + len(passage), row[1])]
            exact = part.tobytes().find(whole)
            cost, end = (0, exact + len(passage)) if exact >= 0 else align(passage, part, 2 * width)
            end = min(begin + end, row[1])
            if cost <= edits and (best is None or cost < best[2]):
                settled = band if cost == 0 else settled if best else band + 2
                best = (max(end - len(passage), done), end, cost)
            band += 1
    if best:
        yield best


def find_passages(texts: ta.Texts, p: Passages) -> list[tuple[int, int, int, int, int]]:
    """(row, item_id, start, end, edits) of every passage found; start and end count the text's bytes.

    Parts of a passage that touch are one find, with the edits of the worst part.
    """
    data, offsets = texts
    place = np.flatnonzero(COMPARED[data])
    text, first = ta.LOWER[data[place]], np.searchsorted(place, offsets)
    bands: dict[tuple[int, int], list[tuple[int, int]]] = {}
    for row, piece, band, until in promising_bands(ta.window_hashes(ta.hash_bytes(text), p.q), first, p):
        bands.setdefault((row, piece), []).append((band, until))
    found: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
    for whole in (True, False):
        parts: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
        for (row, piece), where in bands.items():
            if p.whole[piece] == whole:
                parts.setdefault((row, p.ids[piece]), []).extend(_copies(text, (int(first[row]), int(first[row + 1])), p.texts[piece], int(p.edits[piece]), where))
        for key, spans in parts.items():
            known, joined = found.get(key, []), []
            for start, end, edits in sorted(spans):
                if not whole and any(a < end and start < b for a, b, _ in known):
                    continue
                if not whole and joined and start <= joined[-1][1]:
                    joined[-1] = (joined[-1][0], max(end, joined[-1][1]), max(edits, joined[-1][2]))
                else:
                    joined.append((start, end, edits))
            found[key] = known + joined
    for row in np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < p.q)).tolist() if p.short else []:
        for item_id in p.short.get(text[first[row] : first[row + 1]].tobytes(), []):
            found.setdefault((row, item_id), []).append((int(first[row]), int(first[row + 1]), 0))
    return [(row, item_id, int(place[a] - offsets[row]), int(place[b - 1] + 1 - offsets[row]), e) for (row, item_id), spans in sorted(found.items()) for a, b, e in sorted(spans)]


def with_overlaps(docs: DataFrame, benchmark: DataFrame, name: str = "overlaps", q: int = 12, edit_rate: float = 0.05, block_bytes: int = 8 << 20) -> DataFrame:
    """``docs`` and, in column ``name``, the passages of ``benchmark`` (item_id, text) that each text contains.

    An overlap gives the passage's item_id, its place in the text's bytes (the start to within its edits) and the edits.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").filter("text IS NOT NULL")
    blocks = int(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    docs = docs.withColumn(name, F.expr(f"CAST(array() AS {OVERLAPS})"))
    schema = ", ".join(f"`{c}` {kind}" for c, kind in docs.dtypes)
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()  # about block_bytes
        docs = docs.mapInArrow(_search(Passages([tuple(r) for r in rows], q, edit_rate), name), schema)
    return docs


def _search(passages: Passages, name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, 1 << 20):
            overlaps = batch.column(name).to_pylist()
            for row, item, start, end, edits in find_passages(ta.text_bytes(batch.column("text")), passages):
                overlaps[row].append({"item_id": item, "start": start, "end": end, "edits": edits})
            index = batch.schema.get_field_index(name)
            yield batch.set_column(index, name, pa.array(overlaps, batch.schema.field(index).type))

    return run


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark passage found in a document; documents without any don't appear."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = with_overlaps(docs, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.explode("overlaps").alias("o")).select("doc_id", "o.item_id", "o.start", "o.end", "o.edits")
