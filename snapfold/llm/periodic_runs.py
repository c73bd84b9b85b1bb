"""Find stretches of text that repeat the same words over and over, and cut them down to one copy.

A *run* is a stretch of consecutive words with a smallest period q: words q
apart are equal. It is as long as it can be, has at least ``least_words``
words and repeats its period at least ``least_repeats`` times. Generated text
that got stuck, menus and padded tables look like this.

The suffixes of a text are sorted by their words, and the common prefixes of
neighbours measured. Suffixes are then united into classes by decreasing common
prefix, with a union-find that keeps each class's positions in order. When a
union at prefix length l brings two positions next to each other that are at
most l apart, what lies between them repeats: they seed a run with their
distance as its period, which ends where the common prefix does. The first
position of a run is among its seeds, so the smallest one is its start.
Suffixes with fewer words in common than the shortest run needs are never
united, which leaves out nearly all of ordinary text.

A text is one unit of work: memory grows with the longest text, by some hundred
bytes for each word that lies in a repeat. Documents don't move between
machines. Null and empty texts have no runs and no words. Repeated rows give
equal results. Only the columns doc_id and text are read.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from snapfold.llm import text_arrays as ta

RUNS = "array<struct<start:int,length:int,period:int>>"
Run = tuple[int, int, int]  # start, length, period


def rows_with_repeats(h: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """The rows in which some ``size`` words in a row occur twice."""
    start, row = ta.whole_windows(first, size)
    if not len(start):
        return row
    window = ta.mix(ta.window_hashes(h, size)[start] + row.astype(np.uint64))
    order = np.argsort(window)
    return np.unique(row[order[1:][np.diff(window[order]) == 0]])


def repeated_suffixes(ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes that share their first ``size`` words (a power of two) with another, in order, and their class by these words.

    Prefix doubling: ranks by 2 * k words follow from those by k words. A rank
    counts the smaller suffixes, so those already told apart keep theirs.
    """
    n, width = len(ids), 1
    rank = np.searchsorted(np.sort(ids), ids)
    tied = np.arange(n)
    shared, classes = tied[:0], tied[:0]
    while len(tied):
        after = tied + width
        key = rank[tied] * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        order = np.argsort(key)
        tied, key = tied[order], key[order]
        begin = np.flatnonzero(np.diff(key, prepend=-1))
        count = np.diff(begin, append=len(key))
        old = rank[tied]
        rank[tied] = old + np.repeat(begin, count) - np.searchsorted(old, old)
        tied = tied[np.repeat(count > 1, count)]
        width *= 2
        if width == size:
            shared, classes = tied, rank[tied]
    order = np.argsort(rank[shared])
    return shared[order], classes[order]


def common_prefixes(ids: np.ndarray, shared: np.ndarray, classes: np.ndarray, size: int) -> np.ndarray:
    """How many words each suffix has in common with the one before it in its class (0 for the first of a class)."""
    follows = np.flatnonzero(np.diff(classes, prepend=-1) == 0)
    by_place = follows[np.argsort(shared[follows])]
    word, last, length = ids.tolist(), -2, size
    found = []
    for at, before in zip(shared[by_place].tolist(), shared[by_place - 1].tolist(), strict=True):
        length = max(length - 1, size) if at == last + 1 else size  # a suffix one word on shares at most one word less
        while word[at + length] == word[before + length]:
            length += 1
        found.append(length)
        last = at
    out = np.zeros(len(shared), np.int64)
    out[by_place] = found
    return out


def seeds(shared: np.ndarray, prefix: np.ndarray, least_words: int, least_repeats: int) -> dict[int, dict[int, int]]:
    """For each end of a run, its periods and for each of them the smallest position that seeds it."""
    found: dict[int, dict[int, int]] = defaultdict(dict)

    def note(at: int, period: int, length: int) -> None:
        if length >= (least_repeats - 1) * period and length + period >= least_words:
            starts = found[at + period + length]
            starts[period] = min(at, starts.get(period, at))

    owner = {at: at for at in shared.tolist()}
    members = {at: [at] for at in owner}
    joins = np.flatnonzero(prefix)
    joins = joins[np.argsort(-prefix[joins], kind="stable")]
    for one, other, length in zip(shared[joins - 1].tolist(), shared[joins].tolist(), prefix[joins].tolist(), strict=True):
        into, taken = owner[one], owner[other]
        if len(members[into]) < len(members[taken]):
            into, taken = taken, into
        kept, moved = members[into], members.pop(taken)
        for at in moved:
            place = bisect_left(kept, at)
            if place < len(kept) and kept[place] - at <= length:
                note(at, kept[place] - at, length)
            if place and at - kept[place - 1] <= length:
                note(kept[place - 1], at - kept[place - 1], length)
            owner[at] = into
        if len(moved) > 16:
            kept += moved
            kept.sort()
        else:
            for at in moved:
                insort(kept, at)
    return found


def find_runs(ids: np.ndarray, least_words: int, least_repeats: int) -> list[Run]:
    """All runs, by start and period. ``ids`` are numbers of words; texts in it end with a number found nowhere else."""
    size = 1 << (least_prefix(least_words, least_repeats).bit_length() - 1)
    shared, classes = repeated_suffixes(ids, size)
    runs = []
    for end, starts in seeds(shared, common_prefixes(ids, shared, classes, size), least_words, least_repeats).items():
        for period, start in starts.items():  # a multiple of a run's period isn't a run of its own
            if not any(period % q == 0 and starts[q] <= start for q in starts if q < period):
                runs.append((start, end - start, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def least_prefix(least_words: int, least_repeats: int) -> int:
    """The fewest words that the first two copies of a run's period have in common, counted on to the end of the run."""
    return -(-least_words * (least_repeats - 1) // least_repeats)


def with_runs(docs: DataFrame, least_words: int = 24, least_repeats: int = 3) -> DataFrame:
    """doc_id, n_words, runs and collapsed_text of every row of ``docs``.

    ``runs`` lists start (the number of its first word, from 0), length and
    period, by start and period. In ``collapsed_text`` only the first period of
    every run is left; a word that any run repeats goes. Words are joined by one space.
    """
    if least_repeats < 2 or least_words < 4:
        raise ValueError("a run has at least four words and repeats at least twice")
    size = least_prefix(least_words, least_repeats)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, 1 << 20):
            texts = ta.text_bytes(batch.column("text"))
            words = ta.split_words(texts)
            h, first = ta.hash_words(words), words.first
            rows = rows_with_repeats(h, first, size)
            count = np.diff(first)[rows]
            at = np.repeat(first[rows] - np.cumsum(count) + count, count) + np.arange(count.sum())
            ids = np.unique(h[at], return_inverse=True)[1]
            ends = np.cumsum(count)  # every text is followed by a number of its own
            ids = np.insert(ids, ends, len(ids) + np.arange(len(rows)))
            found = find_runs(ids, least_words, least_repeats)
            start, length, period = np.array(found, np.int64).reshape(-1, 3).T
            which = np.searchsorted(ends + np.arange(len(rows)), start)
            start = start - (np.cumsum(count) - count + np.arange(len(rows)))[which]
            per_row = np.concatenate(([0], np.cumsum(np.bincount(rows[which], minlength=batch.num_rows)))).astype(np.int32)
            spans = lambda **fields: pa.ListArray.from_arrays(per_row, pa.StructArray.from_arrays([pa.array(v.astype(np.int32)) for v in fields.values()], list(fields)))
            kept = ~ta.covered(first, spans(start=start + period, end=start + length))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(first)), spans(start=start, length=length, period=period), ta.join_words(words, kept, texts.offsets)],
                ["doc_id", "n_words", "runs", "collapsed_text"],
            )

    rows = docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text")
    return rows.mapInArrow(run, f"doc_id long, n_words long, runs {RUNS}, collapsed_text string")
