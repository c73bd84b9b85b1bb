"""Rank a corpus of texts for each of many queries by the words they share.

A term is a run of ASCII letters and digits and of any signs beyond ASCII, A-Z
in lower case. A query's score for a text sums, over the query's terms with
repeats, w * ((1000000000 * tf) div (1000 * tf + 12 * m)): w grows as fewer
texts have the term, tf is how often this one does, and m is its length against
the average. This is the BM25 formula with k = 1.2 and b = 0.25 in whole
numbers, so that scores tie exactly and on every machine alike.

``build_index`` writes the postings of every text in blocks of some thousand
texts: sorted fingerprints of terms, and for each the texts that have it. Texts
don't move between machines, and however common a term is, no task holds more
of its postings than one block's. An index serves any number of searches.

``search`` passes the queries by the blocks. In a block, a query's short lists
are added up first, a term at a time, into *accumulators*. These then count as
one more list, bounded by their greatest sum, and all lists are read a range of
texts at a time. Lists that can't lift a text to the last rank in reach, all of
them together, open no text; they are only searched for texts that could still
get there, which skips most of the long lists. Bounds never drop a text that
belongs in the result.

Null and empty texts, and those without terms, are not counted and never found.
Each query row stands for itself, also if rows repeat. A text without doc_id is
found like others and comes first among equals.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapfold.llm import text_arrays as ta
from snapfold.llm.repeats import stored
from snapfold.sources.parquet import read_table

TERM_BYTE = ta.LOWER.copy()  # all bytes that part terms become a space
TERM_BYTE[[b for b in range(128) if not chr(b).isalnum()]] = 0x20
NO_ID = np.iinfo(np.int64).min


class Block(NamedTuple):
    """Postings of some texts. Term i is in the texts ``text[begin[i]:begin[i + 1]]``, ``often`` times in each."""

    doc_id: np.ndarray
    length: np.ndarray  # of each text, in terms
    term: np.ndarray
    begin: np.ndarray
    text: np.ndarray
    often: np.ndarray
    most: np.ndarray  # the greatest ``often`` of each term
    shortest: np.ndarray  # the least length of its texts


KINDS = dict(zip(Block._fields, ("i8", "i4", "u8", "i4", "i4", "i4", "i4", "i4"), strict=True))


def terms(column: pa.Array) -> ta.Words:
    texts = ta.text_bytes(column)
    return ta.split_words(ta.Texts(TERM_BYTE[texts.data], texts.offsets))


def make_block(doc_id: np.ndarray, length: np.ndarray, h: np.ndarray) -> Block:
    """The block of texts whose terms' fingerprints are ``h``, text by text."""
    order = np.argsort(h, kind="stable")
    h, text = h[order], np.repeat(np.arange(len(length), dtype=np.int32), length)[order]
    new_term = np.diff(h, prepend=~h[:1]) != 0
    posting = np.flatnonzero(new_term | (np.diff(text, prepend=-1) != 0))
    begin = np.flatnonzero(new_term[posting])
    text, often = text[posting], np.diff(posting, append=len(h)).astype(np.int32)
    per_term = lambda ufunc, values: ufunc.reduceat(values, begin) if len(begin) else values[:0]
    length = length.astype(np.int32)
    return Block(doc_id, length, h[posting[begin]], np.append(begin, len(posting)).astype(np.int32), text, often, per_term(np.maximum, often), per_term(np.minimum, length[text]))


def build_index(docs: DataFrame, block_bytes: int = 16 << 20) -> DataFrame:
    """The stored index of ``docs`` (doc_id, text): a row for each block of about ``block_bytes`` of text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0

        def block() -> pa.RecordBatch:
            made = make_block(*(np.concatenate(part) for part in zip(*parts, strict=True)))
            packed = [pa.array([values.astype(kind).tobytes()], pa.binary()) for values, kind in zip(made, KINDS.values(), strict=True)]
            return pa.RecordBatch.from_arrays([pa.array([len(made.length)]), pa.array([int(made.length.sum())]), *packed], ["n_texts", "n_terms", *KINDS])

        for batch in ta.slices(batches):
            words = terms(batch.column("text"))
            length = np.diff(words.first)
            doc_id = batch.column("doc_id").fill_null(NO_ID).to_numpy()
            parts.append((doc_id[length > 0], length[length > 0], ta.hash_words(words)))
            held += len(words.data)
            if held >= block_bytes:
                yield block()
                parts, held = [], 0
        if parts:
            yield block()

    ta.hand_over_small_batches(docs.sparkSession)
    rows = docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text")
    return stored(rows.mapInArrow(run, "n_texts long, n_terms long, " + ", ".join(f"{name} binary" for name in KINDS)))


class Corpus(NamedTuple):
    texts: int
    terms: int

    def weight(self, texts_with_term: int) -> int:
        return floor(1000 * log((2 * self.texts + 2) / (2 * texts_with_term + 1)))

    def share(self, often: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What a term adds to the score of a text, before its weight."""
        often = often.astype(np.int64)
        return 1_000_000_000 * often // (1000 * often + 12 * (75 + 25 * length.astype(np.int64) * self.texts // self.terms))


class Found(NamedTuple):
    """The best texts so far, best first."""

    score: np.ndarray
    doc_id: np.ndarray

    def with_more(self, score: np.ndarray, doc_id: np.ndarray, top: int) -> Found:
        score, doc_id = np.concatenate((self.score, score)), np.concatenate((self.doc_id, doc_id))
        order = np.lexsort((doc_id, -score))[:top]
        return Found(score[order], doc_id[order])


NOTHING = Found(np.zeros(0, np.int64), np.zeros(0, np.int64))


def _added_up(text: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(text, kind="stable")
    text = text[order]
    begin = np.flatnonzero(np.diff(text, prepend=-1))
    return text[begin], np.add.reduceat(score[order], begin) if len(begin) else score[:0]


def search_block(block: Block, wanted: np.ndarray, weight: np.ndarray, corpus: Corpus, found: Found, top: int, in_range: int = 4096) -> Found:
    """``found`` and the texts of ``block`` that are better, for the query with terms ``wanted``, ascending, of ``weight``."""
    at = np.minimum(np.searchsorted(block.term, wanted), len(block.term) - 1)
    has = block.term[at] == wanted
    at, weight = at[has], weight[has]
    size = block.begin[at + 1] - block.begin[at]
    order = np.argsort(size)
    at, weight, size = at[order], weight[order], size[order]
    short = int(np.searchsorted(np.cumsum(size), len(block.length) // 4, side="right"))

    def scored(i: int, places: np.ndarray | slice) -> np.ndarray:
        return weight[i] * corpus.share(block.often[places], block.length[block.text[places]])

    lists = [slice(int(block.begin[a]), int(block.begin[a + 1])) for a in at]
    none = np.zeros(0, np.int64)
    sums = _added_up(np.concatenate([none, *(block.text[p] for p in lists[:short])]), np.concatenate([none, *(scored(i, p) for i, p in enumerate(lists[:short]))]))
    bound = np.append(weight[short:] * corpus.share(block.most[at[short:]], block.shortest[at[short:]]), sums[1].max(initial=0))
    by_bound = np.argsort(bound)
    reach = np.cumsum(bound[by_bound])  # what a list and all those with smaller bounds can add up to
    for begin in range(0, len(block.length), in_range):
        least = int(found.score[-1]) if len(found.score) == top else 1
        parts, cuts = [], (begin, begin + in_range)
        for i in by_bound:
            of = sums[0] if i == len(bound) - 1 else block.text[lists[short + i]]
            a, b = np.searchsorted(of, cuts)
            parts.append((int(i), of[a:b], int(a)))
        matters = int(np.searchsorted(reach, least))
        text = np.unique(np.concatenate([none, *(of for _, of, _ in parts[matters:])]))
        score = np.zeros(len(text), np.int64)
        for rank in range(len(parts) - 1, -1, -1):
            hopeful = score + reach[rank] >= least
            text, score = text[hopeful], score[hopeful]
            i, of, a = parts[rank]
            if not len(text) or not len(of):
                continue
            place = np.minimum(np.searchsorted(of, text), len(of) - 1)
            hit = np.flatnonzero(of[place] == text)
            place = place[hit] + a
            score[hit] += sums[1][place] if i == len(bound) - 1 else scored(short + i, place + lists[short + i].start)
        better = score >= least
        found = found.with_more(score[better], block.doc_id[text[better]], top)
    return found


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for row in range(batch.num_rows):
            yield Block(*(np.frombuffer(batch.column(name)[row].as_buffer(), kind) for name, kind in KINDS.items()))


def _texts_with(index: DataFrame, wanted: np.ndarray) -> dict[int, int]:
    """How many texts have each of the terms ``wanted``, which are in ascending order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                term, begin = (np.frombuffer(batch.column(name)[row].as_buffer(), KINDS[name]) for name in ("term", "begin"))
                if len(term):
                    at = np.minimum(np.searchsorted(term, wanted), len(term) - 1)
                    total += np.where(term[at] == wanted, begin[at + 1] - begin[at], 0)
        yield pa.RecordBatch.from_arrays([ta.signed(wanted[total > 0]), pa.array(total[total > 0])], ["term", "texts"])

    counts = index.select("term", "begin").mapInArrow(run, "term long, texts long").groupBy("term").agg(F.sum("texts").alias("texts"))
    return {r.term & 0xFFFF_FFFF_FFFF_FFFF: r.texts for r in counts.collect()}  # at most one row for each term of the queries in memory


def search(index: DataFrame, queries: DataFrame, top: int = 20, block_bytes: int = 4 << 20) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the ``top`` best texts with a score above 0 for each row of ``queries`` (item_id, text).

    Equal scores rank by doc_id. Queries are held in memory in blocks of about ``block_bytes``, one after another.
    """
    queries = queries.select("item_id", "text").filter("text IS NOT NULL")
    corpus = Corpus(*(int(v or 0) for v in index.agg(F.sum("n_texts"), F.sum("n_terms")).first()))
    blocks = int(queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    found = None
    for number in range(blocks):
        rows = queries.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).collect()
        part = stored(_search(index, rows, queries.schema["item_id"].dataType.simpleString(), corpus, top))
        found = part if found is None else found.unionAll(part)
    return found.withColumn("doc_id", F.when(F.col("doc_id") != F.lit(NO_ID), F.col("doc_id")))


def _search(index: DataFrame, rows: list, kind: str, corpus: Corpus, top: int) -> DataFrame:
    spark = index.sparkSession
    words = terms(pa.array([r.text for r in rows], pa.string()))
    h = ta.hash_words(words)
    with_term = _texts_with(index, np.unique(h))
    wanted = []
    for a, b in zip(words.first[:-1], words.first[1:], strict=True):
        term, repeats = np.unique(h[a:b], return_counts=True)
        wanted.append((term, repeats * np.array([corpus.weight(with_term.get(int(t), 0)) for t in term], np.int64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [NOTHING] * len(wanted)
        for block in _blocks(batches):
            if len(block.term):
                found = [search_block(block, *query, corpus, best, top) for query, best in zip(wanted, found, strict=True)]
        number = np.repeat(np.arange(len(found)), [len(best.score) for best in found])
        values = (np.concatenate([NOTHING[i], *(best[i] for best in found)]) for i in (1, 0))
        yield pa.RecordBatch.from_arrays([pa.array(number), *map(pa.array, values)], ["query", "doc_id", "score"])

    best = index.mapInArrow(run, "query long, doc_id long, score long")
    order = [F.col("score").desc(), "doc_id"]
    for group in (["query", F.pmod(F.xxhash64("doc_id"), F.lit(64))], ["query"]):  # tasks may be many: their finds meet in two steps
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).filter(F.col("rank") <= top)
    items = spark.createDataFrame([(n, r.item_id) for n, r in enumerate(rows)], f"query long, item_id {kind}")
    return best.join(items, "query").select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that have most in common with each benchmark item."""
    return search(build_index(read_table(spark, data_dir, "documents")), read_table(spark, data_dir, "benchmark"))
