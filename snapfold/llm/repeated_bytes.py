"""Remove strings of bytes that occur more than once in a corpus, every occurrence of them.

A byte goes if a string of ``size`` bytes covers it that also starts anywhere
else, in the same document or another; occurrences may overlap, and matches
never cross documents. Texts are read as UTF-8.

Moving every byte's suffix between machines would take many times the corpus.
Sorted are only suffixes that can matter: those at anchors (see ``repeats``)
that occur twice. Spark samples splitters and deals the suffixes out in ranges
of their leading bytes' fingerprint, each with the text around its anchor; each
range sorts the strings of ``size`` bytes in its texts locally and compares
neighbours. Equal strings have equal anchors, so none are parted by a range's
boundary. An anchor with very many different surroundings doesn't go to one
task: its strings are dealt out one by one.

Null and empty texts have no bytes; a repeated row counts as another document,
with or without doc_id. Only the columns doc_id and text are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfold.llm import repeats
from snapfold.llm import text_arrays as ta
from snapfold.operators.joins import shuffled_apart
from snapfold.settings import ensure_checkpoint_dir
from snapfold.sources.parquet import read_table


def remove_repeated_bytes(docs: DataFrame, size: int = 400, gram: int = 32, in_one_task: int = 4_000) -> DataFrame:
    """doc_id, kept (the bytes left), n_bytes, n_removed and n_spans (maximal removed runs) of every row of ``docs``.

    ``gram`` is the length of an anchor in bytes, and ``in_one_task`` the most
    surroundings of an anchor that one task compares; both change the cost,
    never the result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    ta.hand_over_small_batches(docs.sparkSession)
    w = repeats.Windows(size, gram, repeats.byte_units, max_bytes=1 << 19)
    keyed = repeats.with_row_key(docs)
    runs = repeats.repeated_runs(keyed, w)
    spans = repeats.spans_of(_repeated_anywhere(keyed, runs, w, in_one_task))
    return ta.pack(keyed).join(spans, repeats.ROW, "left").mapInArrow(_cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def _repeated_anywhere(keyed: DataFrame, runs: DataFrame, w: repeats.Windows, in_one_task: int) -> DataFrame:
    """Spans of bytes whose windows start at two or more places."""
    contexts = runs.groupBy("anchor", "context").agg(F.count("*").alias("copies"), F.min(repeats.ROW).alias("stands_for"))
    surroundings = contexts.groupBy("anchor").agg(F.count("*").alias("contexts"))
    contexts = contexts.join(shuffled_apart(surroundings), "anchor").checkpoint()
    runs = runs.join(contexts, ["anchor", "context"]).filter("copies > 1 OR contexts > 1")
    stands = F.expr(f"contexts > 1 AND stands_for = {repeats.ROW}").alias("stands")
    runs = repeats.stored(runs.select(repeats.ROW, "doc_id", "anchor", "lo", "hi", "copies", "contexts", stands))
    whole = runs.filter("copies > 1").select(repeats.ROW, F.col("lo").alias("start"), (F.col("hi") + w.size).alias("end"))
    # one document with each context stands for it: do other contexts share some of its windows?
    near = _compare_surroundings(keyed, runs.filter(f"stands AND contexts <= {in_one_task}"), w)
    windows = repeats.extend_runs(keyed, runs.filter(f"stands AND contexts > {in_one_task}"), w)
    twice = windows.groupBy("window").count().filter("count > 1").select("window").checkpoint()
    far = windows.join(twice, "window").select(repeats.ROW, F.col("at").alias("start"), (F.col("at") + w.size).alias("end"))
    return whole.unionAll(near).unionAll(far)


def _compare_surroundings(keyed: DataFrame, runs: DataFrame, w: repeats.Windows) -> DataFrame:
    """For each run, the span of its windows that another run of the same anchor has too.

    All windows of a run hold its anchor, so those repeated cover one span.
    """
    wanted = runs.groupBy(repeats.ROW).agg(F.collect_list(F.struct("anchor", "lo", "hi")).alias("runs"))

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.unpack(batches, 1 << 19):
            data, offsets = ta.text_bytes(batch.column("text"))
            flat, row = batch.column("runs").flatten(), batch.column("runs").value_parent_indices().to_numpy()
            start, end = (offsets[row] + flat.field(name).to_numpy() for name in ("lo", "hi"))
            whole = data.tobytes()  # of memory views, Arrow would never let go
            around = pa.array([whole[a:b] for a, b in zip(start, end + w.size, strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [flat.field("anchor"), batch.column(repeats.ROW).take(pa.array(row)), flat.field("lo"), around], ["anchor", repeats.ROW, "lo", "around"]
            )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[_Windows] = []  # the last anchor's windows so far; others may follow
        for batch in batches:
            for part in (batch.slice(at, 250) for at in range(0, batch.num_rows, 250)):
                anchors = part.column("anchor").to_numpy()
                begun = int(np.searchsorted(anchors, anchors[-1])) if not held or anchors[-1] != held[-1].anchor else 0
                if begun or held and anchors[-1] != held[-1].anchor:
                    yield _shared_windows([*held, _windows(part.slice(0, begun), w)])
                    held = []
                held.append(_windows(part.slice(begun), w))
        if held:
            yield _shared_windows(held)

    around = ta.pack(keyed).join(wanted, repeats.ROW).mapInArrow(cut_out, f"anchor long, {repeats.ROW} long, lo int, around binary")
    return around.repartitionByRange("anchor").sortWithinPartitions("anchor").mapInArrow(compare, f"{repeats.ROW} long, start int, end int")


class _Windows(NamedTuple):
    """The windows of some runs: ``window`` fingerprints, each with its run's number and place in its document."""

    anchor: int
    row_key: np.ndarray
    window: np.ndarray
    run: np.ndarray
    at: np.ndarray
    size: int


def _windows(rows: pa.RecordBatch, w: repeats.Windows) -> _Windows:
    around = rows.column("around").cast(pa.large_binary())
    offsets = np.frombuffer(around.buffers()[1], np.int64)[around.offset : around.offset + len(around) + 1] if len(around) else np.zeros(1, np.int64)
    data = np.frombuffer(around.buffers()[2], np.uint8)[offsets[0] : offsets[-1]] if len(around) else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    start, run = ta.whole_windows(offsets, w.size)
    window = ta.window_hashes(ta.hash_bytes(data), w.size)[start] if len(start) else np.zeros(0, np.uint64)
    at = (start - offsets[run] + rows.column("lo").to_numpy()[run]).astype(np.int32)
    return _Windows(rows.column("anchor")[-1].as_py() if len(around) else 0, rows.column(repeats.ROW).to_numpy(), window, run.astype(np.int32), at, w.size)


def _shared_windows(parts: list[_Windows]) -> pa.RecordBatch:
    """Sort all windows, compare neighbours, and give the span of each run's windows that have an equal one."""
    window = np.concatenate([p.window for p in parts])
    order = np.argsort(window, kind="stable")
    equal = np.diff(window[order]) == 0
    twice = np.zeros(len(window), bool)
    twice[order[1:][equal]] = twice[order[:-1][equal]] = True
    before = np.cumsum([0, *(len(p.row_key) for p in parts)])
    run = np.concatenate([p.run + b for p, b in zip(parts, before, strict=False)])[twice]
    at = np.concatenate([p.at for p in parts])[twice]
    first, last = np.flatnonzero(np.diff(run, prepend=-1)), np.flatnonzero(np.diff(run, append=-1))
    keys = np.concatenate([p.row_key for p in parts])[run[first]]
    return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(at[first]), pa.array(at[last] + np.int32(parts[0].size))], [repeats.ROW, "start", "end"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in ta.unpack(batches, 1 << 19):
        data, offsets = ta.text_bytes(batch.column("text"))
        gone = ta.covered(offsets, batch.column("spans"))
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        inner = offsets[1:-1][offsets[1:-1] < len(data)]
        begins[inner] = gone[inner]
        per_row = lambda flags: pa.array(np.diff(np.concatenate(([0], np.cumsum(flags)))[offsets]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), ta.pick_bytes(data, offsets, ~gone, pa.binary()), pa.array(np.diff(offsets)), per_row(gone), per_row(begins)],
            ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"],
        )


def bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur anywhere else."""
    cut = remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
