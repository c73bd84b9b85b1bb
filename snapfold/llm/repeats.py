"""Find strings of a fixed length that occur more than once in a corpus, without comparing documents in pairs.

Every window of ``size`` units (words or bytes) has one *anchor*: among the
shorter grams within it, the one with the smallest fingerprint, the leftmost
of equal ones. The choice depends on the window's content alone, so equal
windows have equal anchors, wherever they stand. Consecutive windows mostly
share their anchor, so a document is described by few *runs* of windows: an
anchor, the run's place, and a fingerprint of all the text it spans (its
context). This is winnowing (Schleimer et al., SIGMOD 2003).

Only runs whose anchor occurs twice can hold a repeated window. Runs with equal
contexts are equal throughout; one of them stands for all, so that thousands
of copies cost no more than one. Where contexts differ, their texts are read
again and the anchor is extended both ways, window by window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfold.llm import text_arrays as ta
from snapfold.settings import new_work_dir

ROW = "row_key"
SPANS = "array<struct<start:int,end:int>>"
_LOW = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class Windows:
    """What a window is: ``size`` units, anchored by grams of ``gram`` units; ``max_bytes`` of text are handled at once."""

    size: int
    gram: int
    units: Callable[[ta.Texts], tuple[np.ndarray, np.ndarray]]
    max_bytes: int = 2 << 20


def word_units(texts: ta.Texts) -> tuple[np.ndarray, np.ndarray]:
    words = ta.split_words(texts)
    return ta.hash_words(words), words.first


def byte_units(texts: ta.Texts) -> tuple[np.ndarray, np.ndarray]:
    return ta.hash_bytes(texts.data), texts.offsets


def with_row_key(docs: DataFrame) -> DataFrame:
    """``row_key``, doc_id and text of every row. Rows with equal id and text share a key, and so a result."""
    return docs.select(F.xxhash64("doc_id", "text").alias(ROW), F.col("doc_id").cast("long").alias("doc_id"), "text")


def anchored_runs(h: np.ndarray, first: np.ndarray, w: Windows) -> tuple[np.ndarray, ...]:
    """Row, first and last window start, anchor and context of every run; places count from the start of all rows."""
    start, row = ta.whole_windows(first, w.size)
    if not len(start):
        none = np.zeros(0, np.int64)
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    grams = ta.window_hashes(h, w.gram)
    order = (grams & ~_LOW) | np.arange(len(grams), dtype=np.uint64)
    anchor = (ta.sliding_min(order, w.size - w.gram + 1)[start] & _LOW).astype(np.int64)
    new = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
    lo, hi = start[new], start[np.append(new[1:], len(start)) - 1]
    return row[new], lo, hi, grams[anchor[new]], ta.span_hashes(h, lo, hi + w.size)


def list_runs(keyed: DataFrame, w: Windows) -> DataFrame:
    """One row for each run: row_key, doc_id, anchor, context, lo, hi (first and last window start in its document)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, w.max_bytes):
            h, first = w.units(ta.text_bytes(batch.column("text")))
            row, lo, hi, anchor, context = anchored_runs(h, first, w)
            at = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [batch.column(ROW).take(at), batch.column("doc_id").take(at), ta.signed(anchor), ta.signed(context),
                 pa.array((lo - first[row]).astype(np.int32)), pa.array((hi - first[row]).astype(np.int32))],
                [ROW, "doc_id", "anchor", "context", "lo", "hi"],
            )

    return keyed.mapInArrow(run, f"{ROW} long, doc_id long, anchor long, context long, lo int, hi int")


def stored(table: DataFrame) -> DataFrame:
    """``table``, written to the shared folder and read again: it cuts lineage as a checkpoint does, in a fraction of the space."""
    path = new_work_dir(table.sparkSession, "repeats")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def repeated_runs(keyed: DataFrame, w: Windows) -> DataFrame:
    """The runs whose anchor occurs at least twice in the corpus.

    The repeated anchors are a table of their own, so that the join shuffles
    both of its sides and adaptive execution can split a very frequent anchor.
    """
    runs = list_runs(keyed, w)
    anchors = runs.groupBy("anchor").count().filter("count > 1").select("anchor").checkpoint()
    return stored(runs.join(anchors, "anchor"))


def extend_runs(keyed: DataFrame, runs: DataFrame, w: Windows) -> DataFrame:
    """Every window of the given runs: its fingerprint, row_key, doc_id and place ``at``."""
    wanted = runs.groupBy(ROW).agg(F.collect_list(F.struct(F.col("lo").alias("start"), (F.col("hi") + 1).alias("end"))).alias("runs"))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.unpack(batches, w.max_bytes):
            h, first = w.units(ta.text_bytes(batch.column("text")))
            at = np.flatnonzero(ta.covered(first, batch.column("runs")))
            row = np.searchsorted(first, at, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [ta.signed(ta.window_hashes(h, w.size)[at] if len(at) else np.zeros(0, np.uint64)), batch.column(ROW).take(pa.array(row)),
                 batch.column("doc_id").take(pa.array(row)), pa.array((at - first[row]).astype(np.int32))],
                ["window", ROW, "doc_id", "at"],
            )

    return stored(ta.pack(keyed).join(wanted, ROW).mapInArrow(extend, f"window long, {ROW} long, doc_id long, at int"))


def spans_of(removed: DataFrame) -> DataFrame:
    """Each document's distinct spans (``start``, ``end``) in one list; a document has fewer runs than units."""
    return removed.groupBy(ROW).agg(F.collect_set(F.struct("start", "end")).alias("spans"))
