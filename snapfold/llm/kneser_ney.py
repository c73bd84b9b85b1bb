"""An interpolated, modified Kneser-Ney model of word pairs, counted in Spark and looked up in memory-mapped arrays.

Tokens are the words of a text, A-Z in lower case, and one end token per text;
a text's first token follows a start mark. The probability of a token after
another mixes the discounted count of the pair with the number of different
words that the token follows, and that with a share for unknown tokens, which
count as one type. Discounts depend on whether a count is 1, 2 or more (Chen
and Goodman, 1999).

Every pair is stored, also those seen once, which are most of them. Spark deals
out the pairs by the leading bits of their fingerprints, and a task counts one
such shard and writes it to the shared folder as arrays: sorted fingerprints
with their counts, and sorted fingerprints alone for pairs seen once. A pair's
probability follows from its count, the discounts and how often its history
occurs, so it isn't stored. Workers map the files into memory, so that those on
one machine share their pages and read only those they need.

Null and empty texts consist of the end token. Without any training text every
token is unknown and has probability 1.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfold.llm import text_arrays as ta
from snapfold.llm.repeats import stored
from snapfold.settings import new_work_dir
from snapfold.sources.parquet import read_table
from snapfold.sources.storage import make_dirs

END, START = np.uint64(0x5E17_0000_0000_0001), np.uint64(0x5E17_0000_0000_0002)


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of every text's tokens, end tokens included, and where each row's begin."""
    words = ta.split_words(ta.text_bytes(column), lower=True)
    return np.insert(ta.hash_words(words), words.first[1:], END), words.first + np.arange(len(words.first))


def earlier(h: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The token before every token, or the start mark."""
    before = np.roll(h, 1)
    before[first[:-1]] = START
    return before


def pair_keys(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    return ta.mix(before * ta.factor_of(5) + token)


@dataclass(frozen=True)
class Model:
    """Totals and discounts, and the folder with the arrays; ``bits`` leading bits of a fingerprint name its shard."""

    folder: str
    bits: int
    train_tokens: int
    types: int
    unknown: float  # probability of an unknown token when the history tells nothing
    discounts: tuple[float, float, float]  # of pairs seen once, twice and more often


SEEN = ("seen_1", "seen_2", "seen_3", "seen_4", "seen_more")  # how many pairs a history begins that occur so often
OF_WORD = ("n", "follows", "out", *SEEN)


def _pairs(docs: DataFrame, bits: int) -> DataFrame:
    """The pairs of ``docs`` with their counts, packed as one row for each shard and slice of text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, 8 << 20):
            h, first = tokens(batch.column("text"))
            before = earlier(h, first)
            key, at, n = np.unique(pair_keys(before, h), return_index=True, return_counts=True)
            shard, before, token = _shard(key, bits), before[at], h[at]
            order = np.lexsort((before, shard))  # equal histories side by side compress well
            shard, before, token, n = shard[order], before[order], token[order], n[order].astype(np.uint32)
            cuts = np.flatnonzero(np.diff(shard, prepend=-1, append=-1))
            packed = ([values[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)] for values in (before, token, n))
            yield pa.RecordBatch.from_arrays([pa.array(shard[cuts[:-1]].astype(np.int32)), *(pa.array(p, pa.binary()) for p in packed)], ["shard", "before", "token", "n"])

    return docs.select("text").mapInArrow(run, "shard int, before binary, token binary, n binary")


def _count(pairs: DataFrame, folder: str, bits: int) -> DataFrame:
    """Write every shard's pairs to ``folder``; returns what each shard adds to the counts of its words (``OF_WORD``)."""
    for part in ("often", "once"):
        make_dirs(pairs.sparkSession, f"{folder}/{part}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, shard = [[], [], []], TaskContext.get().partitionId()
        for batch in batches:
            for part, name, kind in zip(parts, ("before", "token", "n"), ("u8", "u8", "u4"), strict=True):
                part += [np.frombuffer(x, kind) for x in batch.column(name).to_pylist()]
        if parts[0]:
            before, token, n = (np.concatenate(part) for part in parts)
            key, at, which = np.unique(pair_keys(before, token), return_index=True, return_inverse=True)
            n, before, token = np.bincount(which, n).astype(np.int64), before[at], token[at]
            _put(f"{folder}/often", shard, {"key": key[n > 1], "n": n[n > 1].astype(np.float64)})
            _put(f"{folder}/once", shard, {"key": key[n == 1]})
            word, which = np.unique(np.concatenate((token, before)), return_inverse=True)
            ends, begins = which[: len(n)], which[len(n) :]
            total = lambda of, weights=None: pa.array(np.bincount(of, weights, len(word)).astype(np.int64))
            seen = [total(begins[np.minimum(n, len(SEEN)) == k]) for k in range(1, len(SEEN) + 1)]
            yield pa.RecordBatch.from_arrays([ta.signed(word), total(ends, n), total(ends), total(begins, n), *seen], ["token", *OF_WORD])
        else:
            _put(f"{folder}/often", shard, dict.fromkeys(("key", "n"), np.zeros(0)))
            _put(f"{folder}/once", shard, {"key": np.zeros(0)})

    return pairs.repartitionById(1 << bits, F.col("shard")).mapInArrow(run, "token long, " + ", ".join(f"{c} long" for c in OF_WORD))


def _discounts(counts: dict[int, int]) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts for counts of 1, 2 and more, from how many there are of 1 to 4."""
    n = [max(counts.get(k, 0), 1) for k in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1])
    return tuple(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k - 0.05) for k in (1, 2, 3))


def _discounted(n: str, d: tuple[float, float, float]) -> Column:
    return F.col(n) - F.when(F.col(n) == 0, 0.0).when(F.col(n) == 1, d[0]).when(F.col(n) == 2, d[1]).otherwise(d[2])


def train(docs: DataFrame, shard_rows: int = 4_000_000) -> Model:
    """Count ``docs`` and write the model; a shard has at most about ``shard_rows`` entries."""
    spark = docs.sparkSession
    folder = new_work_dir(spark, "word-pairs")
    size = docs.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    bits = max(0, int(np.ceil(np.log2(max((size[0] or 0) / 6 + size[1], 1) / shard_rows))))  # a word and its space have about six bytes
    words = stored(_count(_pairs(docs, bits), folder, bits))
    words = stored(words.groupBy("token").agg(*(F.sum(c).alias(c) for c in OF_WORD)))
    total = words.agg(F.sum("n"), F.sum((F.col("n") > 0).cast("long")), F.sum("follows"), F.sum((F.col("n") == 1).cast("long")), *(F.sum(c) for c in SEEN[:4])).first()
    train_tokens, types, distinct, once, *seen = (int(v or 0) for v in total)
    few = {r.follows: r["count"] for r in words.filter("follows BETWEEN 1 AND 4").groupBy("follows").count().collect()}  # four rows at most
    d1, d2 = _discounts(few), _discounts(dict(enumerate(seen, 1)))
    own = _discounted("follows", d1) / F.lit(float(max(distinct, 1)))
    spare = 1 - float(words.agg(F.sum(own)).first()[0] or 0.0)
    unknown = min(max(once, 1) / train_tokens, spare) if train_tokens else 1.0  # as often as tokens seen once
    p = F.when(F.col("n") > 0, own + F.lit((spare - unknown) / max(types, 1))).otherwise(0.0)
    given = F.col(SEEN[0]) * d2[0] + F.col(SEEN[1]) * d2[1] + (F.col(SEEN[2]) + F.col(SEEN[3]) + F.col(SEEN[4])) * d2[2]  # what the discounts leave to the shorter history
    rest = F.when(F.col("out") > 0, given / F.col("out")).otherwise(1.0)
    _write(words.select(F.col("token").alias("key"), "n", p.alias("p"), "out", rest.alias("rest")), f"{folder}/words", bits)
    return Model(folder, bits, train_tokens, types, unknown, d2)


def _put(folder: str, shard: int, arrays: dict[str, np.ndarray]) -> None:
    """Write a shard's arrays, a file each, also where they are empty; a task that is run again writes the same files anew."""
    from pyarrow import fs

    store, path = fs.FileSystem.from_uri(folder if urlparse(folder).scheme else f"file://{os.path.abspath(folder)}")
    for name, values in arrays.items():
        attempt = f"{path}/.{name}-{shard}-{os.getpid()}"
        with store.open_output_stream(attempt) as out:
            out.write(values.tobytes())
        store.move(attempt, f"{path}/{name}-{shard}")


def _write(table: DataFrame, folder: str, bits: int) -> None:
    """Write one sorted array file for each shard and column."""
    names = [c for c in table.columns if c != "key"]
    make_dirs(table.sparkSession, folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, shard = [batch for batch in batches if batch.num_rows], TaskContext.get().partitionId()
        if parts:
            rows = pa.Table.from_batches(parts)
            key = rows.column("key").to_numpy().view(np.uint64)
            order = np.argsort(key)
            _put(folder, shard, {"key": key[order]} | {n: rows.column(n).to_numpy().astype(np.float64)[order] for n in names})
        else:
            _put(folder, shard, dict.fromkeys(("key", *names), np.zeros(0)))
        yield from ()

    shard = F.shiftrightunsigned("key", 64 - bits).cast("int") if bits else F.lit(0)
    table.repartitionById(1 << bits, shard).mapInArrow(run, "done long").count()


def _shard(key: np.ndarray, bits: int) -> np.ndarray:
    return (key >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(key), np.int64)


@lru_cache(maxsize=4096)
def _mapped(path: str, kind: str) -> np.ndarray:
    """A file's array. Every shard has its files, so a missing one means that this machine can't see the folder, and raises."""
    return np.memmap(path, kind, "r") if os.path.getsize(path) else np.zeros(0, kind)


def _hits(folder: str, bits: int, key: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each shard, which entries of ``key`` it has, and where. ``key`` must be sorted."""
    shard = _shard(key, bits)
    cuts = np.flatnonzero(np.diff(shard, prepend=-1, append=-1)) if len(key) else []
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        stored_keys = _mapped(f"{folder}/key-{shard[a]}", "u8")
        if len(stored_keys):
            at = np.minimum(np.searchsorted(stored_keys, key[a:b]), len(stored_keys) - 1)
            hit = np.flatnonzero(stored_keys[at] == key[a:b])
            yield int(shard[a]), a + hit, at[hit]


def look_up(folder: str, bits: int, key: np.ndarray, names: tuple[str, ...]) -> list[np.ndarray]:
    """The values of every key in the mapped arrays, or 0. ``key`` must be sorted."""
    found = [np.zeros(len(key)) for _ in names]
    for shard, hit, at in _hits(folder, bits, key):
        for out, name in zip(found, names, strict=True):
            out[hit] = _mapped(f"{folder}/{name}-{shard}", "f8")[at]
    return found


def probabilities(model: Model, folder: str, before: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's count in training, and its probability after the token before it; ``folder`` is where the arrays can be mapped."""
    word, which = np.unique(np.concatenate((token, before)), return_inverse=True)
    n, p, out, rest = look_up(f"{folder}/words", model.bits, word, ("n", "p", "out", "rest"))
    rest[out == 0] = 1.0  # a history never seen tells nothing
    ends, begins = which[: len(token)], which[len(token) :]
    pair, which = np.unique(pair_keys(before, token), return_inverse=True)
    seen = look_up(f"{folder}/often", model.bits, pair, ("n",))[0]
    for _, hit, _ in _hits(f"{folder}/once", model.bits, pair):
        seen[hit] = 1.0
    own = seen - np.array([0.0, *model.discounts])[np.minimum(seen, 3).astype(np.int64)]
    return n[ends], own[which] / np.maximum(out[begins], 1.0) + rest[begins] * np.where(n[ends] > 0, p[ends], model.unknown)


def with_scores(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score (one add-one unigram estimate per token) and score, both log10, of every text."""
    spark = docs.sparkSession
    local = urlparse(model.folder).scheme in ("", "file")
    if not local:  # a store that can't be mapped: Spark brings the files to every machine first
        spark.sparkContext.addFile(model.folder, recursive=True)
    name, shared = os.path.basename(model.folder), urlparse(model.folder).path

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = shared if local else SparkFiles.get(name)
        for batch in ta.slices(batches):
            h, first = tokens(batch.column("text"))
            before = earlier(h, first)
            count, p = probabilities(model, folder, before, h)
            score = np.log10(p)
            base = np.log10((count + 1) / (model.train_tokens + model.types + 1))
            sums = lambda v: pa.array(np.add.reduceat(v, first[:-1]).astype(np.float64) if batch.num_rows else np.zeros(0))
            known = pa.array(np.add.reduceat((count > 0).astype(np.int64), first[:-1]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(first)), known, sums(base), sums(score)], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def held_out() -> Column:
    """True for the seventh of documents that the model never learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document, from a model of six sevenths of them; perplexity is 10 ** (-score / n_tokens)."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train(docs.filter(~held_out()))
    scores = with_scores(docs, model)
    return scores.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score")
