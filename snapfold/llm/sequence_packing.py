"""Pack tokenized documents into as few training sequences as possible.

A sequence has three capacities: tokens, documents, and attention cost (the sum
of squared lengths). All pieces of one length are alike, so the packing is
planned for counts of lengths, not for pieces: from the longest length down,
the pieces go to the group of open sequences that they fill best under every
constraint. The plan's size depends on the sequence length alone, however many
documents there are; Spark counts the lengths, numbers the pieces of each
length in parallel, and looks each number up in the plan.

Null and empty texts give one piece with the end token. Repeated rows are packed
like others. Only documents longer than a sequence are cut, at its length
counted from their end, so that only their first piece can be shorter.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapfold.llm import text_arrays as ta
from snapfold.settings import ensure_checkpoint_dir
from snapfold.sources.parquet import read_table

# How byte_bpe_50k splits a text before merging; the same matches as its published pattern, without backtracking.
_SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


@cache
def _encoding(folder: str):
    """The vocabulary of byte_bpe_50k.json, run by the library that is several times faster with it."""
    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": len(ranks)})


def token_ids(text: str, folder: str, end: int = 2) -> np.ndarray:
    """The text's token ids and the end token."""
    return np.append(_encoding(folder).encode_to_numpy(text, allowed_special="all"), end).astype("<u4")


def cut_into_pieces(docs: DataFrame, capacity: int = 1024, tokenizers: str | None = None) -> DataFrame:
    """Tokenize every text and cut it into pieces of at most ``capacity`` tokens: where each starts, its length and its ids' CRC-32."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = token_ids(text or "", folder)
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                rows += [(doc_id, n, a, b - a, zlib.crc32(ids[a:b])) for n, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))]
            columns = zip(*rows, strict=True)
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text").mapInArrow(run, PIECES)


def plan_packing(counts: dict[int, int], capacity: int, max_docs: int, max_cost: int, weights: tuple[float, float, float] = (1.0, 0.05, 0.05)) -> list[tuple[int, int, int, int, int, int]]:
    """Place all pieces, given how many there are of each length.

    Returns rows (length, first, count, sequence, in_each, offset): of the pieces
    of that length, those numbered from ``first`` on fill ``count // in_each``
    sequences from ``sequence`` on, ``in_each`` one after another from ``offset``.
    Of the sequences that a piece fits, those with the least weighted norm of
    what would be left of the capacities are filled first.
    """
    full = np.array([capacity, max_docs, max_cost], float)
    scale = np.array(weights) / full
    left, sequences, starts = np.zeros((0, 3)), np.zeros(0, np.int64), np.zeros(0, np.int64)  # groups of equally filled sequences
    placed, used = [], 0
    for length in sorted(counts, reverse=True):
        need, n, first = np.array([length, 1, length * length], float), counts[length], 0
        if (need > full).any():
            raise ValueError(f"a piece of {length} tokens exceeds a sequence's capacities")
        while n:
            fits = np.flatnonzero((left >= need).all(1))
            if len(fits):
                best = fits[np.argmin((((left[fits] - need) * scale) ** 2).sum(1))]
                in_each, take = 1, min(n, int(sequences[best]))
                if take < sequences[best]:  # the rest of the group stays as it is
                    left, sequences, starts = np.vstack([left, left[best]]), np.append(sequences, sequences[best] - take), np.append(starts, starts[best] + take)
                    sequences[best] = take
            else:
                in_each = min(int((full // need).min()), n)
                take = n // in_each
                left, sequences, starts = np.vstack([left, full]), np.append(sequences, take), np.append(starts, used)
                used, best = used + take, len(left) - 1
            placed.append((length, first, take * in_each, int(starts[best]), in_each, int(capacity - left[best, 0])))
            left[best] -= need * in_each
            first, n = first + take * in_each, n - take * in_each
        open_ = (left[:, :2] > 0).all(1)
        left, sequences, starts = left[open_], sequences[open_], starts[open_]
    return placed


def pack(pieces: DataFrame, capacity: int = 1024, max_docs: int | None = None, max_cost: int | None = None, rows_in_block: int = 200_000) -> DataFrame:
    """``pieces`` with the sequence_id and offset of each; its column ``length`` says how long they are.

    ``max_docs`` and ``max_cost`` (the sum of squared lengths) limit a sequence
    further; unset, they don't bind. Pieces are numbered in blocks of about
    ``rows_in_block``, so a very common length isn't numbered by one task.
    """
    spark = pieces.sparkSession
    ensure_checkpoint_dir(spark)
    key = F.xxhash64(*pieces.columns)
    blocks = pieces.count() // rows_in_block + 1
    pieces = pieces.withColumn("_block", F.pmod(key, F.lit(blocks)))
    counted = pieces.groupBy("length", "_block").agg(F.count("*").alias("_n")).checkpoint()
    counts = {r.length: r.n for r in counted.groupBy("length").agg(F.sum("_n").alias("n")).collect()}  # at most one row per length
    plan = plan_packing(counts, capacity, max_docs or capacity, max_cost or capacity**2)
    before = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    counted = counted.select("length", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    in_block = F.row_number().over(Window.partitionBy("length", "_block").orderBy(*pieces.columns))
    numbered = pieces.withColumn("_number", in_block - 1).join(counted, ["length", "_block"]).withColumn("_number", F.col("_number") + F.col("_before"))
    table = spark.createDataFrame(plan, "length long, _first long, _count long, _sequence long, _in_each long, _offset long")
    nth = F.col("_number") - F.col("_first")
    placed = numbered.join(F.broadcast(table), "length").filter((nth >= 0) & (nth < F.col("_count")))  # the plan's size is bounded by capacity
    return placed.select(
        *(c for c in pieces.columns if c != "_block"), (F.col("_sequence") + F.floor(nth / F.col("_in_each"))).alias("sequence_id"),
        (F.col("_offset") + nth % F.col("_in_each") * F.col("length")).alias("offset"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, tokenized and packed into sequences of 1024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def pack_documents(docs: DataFrame, capacity: int = 1024, tokenizers: str | None = None) -> DataFrame:
    """Tokenize ``docs``, cut long ones and pack all pieces; the pieces are kept once made, as tokenizing is the costly part."""
    ensure_checkpoint_dir(docs.sparkSession)
    return pack(cut_into_pieces(docs, capacity, tokenizers).checkpoint(), capacity)
