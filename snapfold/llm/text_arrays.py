"""Words, bytes and window fingerprints of many texts at once, as numpy arrays.

Spark hands texts to Python as Arrow batches, whose strings lie back to back in
one buffer. The functions here split and hash that buffer with a few array
operations, so no Python code runs per word. A word is a run of characters
other than space, tab, line feed, vertical tab, form feed and carriage return.

All fingerprints have 64 bits; two different strings of a corpus of n share one
with a probability of about n / 2**64 for each string.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def hand_over_small_batches(spark: SparkSession, max_bytes: int = 4 << 20) -> None:
    """Let Spark hand ``max_bytes`` of text to Python at once, unless the session has a limit of its own.

    Spark's default of 64 MB is held several times over, by the executor and by each of its Python workers.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, str(max_bytes))


class Texts(NamedTuple):
    """Row i's text is ``data[offsets[i]:offsets[i + 1]]`` (UTF-8; a null text is empty)."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Word j is ``data[start[j]:end[j]]``; row i has the words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def slices(batches: Iterator[pa.RecordBatch], max_bytes: int = 2 << 20, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``max_bytes`` of text, so that working arrays stay small; no text is cut."""
    for batch in batches:
        offsets = text_bytes(batch.column(column)).offsets
        at = 0
        while at < batch.num_rows:
            until = int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1
            until = min(max(until, at + 1), batch.num_rows)
            yield batch.slice(at, until - at)
            at = until


def compressed(column: pa.Array) -> pa.Array:
    """Each text as ``pack`` stores it, for functions that have the texts at hand anyway."""
    codec = zstandard.ZstdCompressor(level=1)
    data, offsets = text_bytes(column)
    view = memoryview(data)
    return pa.array([codec.compress(view[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.binary())


def pack(docs: DataFrame) -> DataFrame:
    """``docs`` with its text compressed: text halves in size where a join must move it, which the shuffle's codec can't do."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.set_column(batch.schema.get_field_index("text"), "text", compressed(batch.column("text")))

    schema = ", ".join(f"`{name}` {'binary' if name == 'text' else kind}" for name, kind in docs.dtypes)
    return docs.mapInArrow(run, schema)


def unpack(batches: Iterator[pa.RecordBatch], max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Rows of a packed table with their texts, in batches of about ``max_bytes`` of text."""
    codec = zstandard.ZstdDecompressor()
    for batch in batches:
        packed = batch.column("text").to_pylist()
        total = np.cumsum([0, *(zstandard.frame_content_size(p) for p in packed)])
        at = 0
        while at < len(packed):
            until = max(at + 1, int(np.searchsorted(total, total[at] + max_bytes, side="right")) - 1)
            texts = pa.array([codec.decompress(p) if len(p) else b"" for p in packed[at:until]], pa.large_binary()).cast(pa.large_string())
            yield batch.slice(at, until - at).set_column(batch.schema.get_field_index("text"), "text", texts)
            at = until


def text_bytes(column: pa.Array) -> Texts:
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if len(offsets) == 0:
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    return Texts(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def split_words(texts: Texts, lower: bool = False) -> Words:
    data, offsets = texts
    if lower:
        data = LOWER[data]
    inside = ~SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    start = np.flatnonzero(begins)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> _HALF)) * _MIX
    h = (h ^ (h >> _HALF)) * _MIX
    return h ^ (h >> _HALF)


def hash_words(words: Words) -> np.ndarray:
    """A fingerprint of every word, read eight bytes at a time."""
    padded = np.zeros(len(words.data) + 8, np.uint8)
    padded[: len(words.data)] = words.data
    eight = np.ndarray((len(words.data) + 1,), "<u8", padded, 0, (1,))
    length = words.end - words.start
    h = length.astype(np.uint64) * _ODD
    left, at, which = length, words.start, slice(None)
    while left.size:
        chunk = eight[at]
        short = left < 8
        chunk[short] &= (np.uint64(1) << (left[short] * 8).astype(np.uint64)) - np.uint64(1)
        h[which] = mix(h[which] ^ chunk)
        more = np.flatnonzero(left > 8)
        which = more if isinstance(which, slice) else which[more]
        left, at = left[more] - 8, at[more] + 8
    return h


def hash_bytes(data: np.ndarray) -> np.ndarray:
    """A 64-bit value for every byte, to be combined over windows."""
    return mix(np.arange(1, 257, dtype=np.uint64) * _ODD)[data]


def window_hashes(h: np.ndarray, size: int) -> np.ndarray:
    """A fingerprint of every ``size`` consecutive entries (windows may cross rows; see ``whole_windows``)."""
    if len(h) < size:
        return np.zeros(0, np.uint64)
    out, covered, block, width, rest = None, 0, h, 1, size
    while rest:  # put together from blocks of 1, 2, 4, ... entries
        if rest & 1:
            out = block if out is None else _join(out, covered, block)
            covered += width
        rest >>= 1
        if rest:
            block = _join(block, width, block)
            width *= 2
    return mix(out[: len(h) - size + 1])


def _join(a: np.ndarray, width: int, b: np.ndarray) -> np.ndarray:
    n = min(len(a), len(b) - width)
    return a[:n] + b[width : width + n] * factor_of(width)


def factor_of(n: int) -> np.uint64:
    return np.uint64(pow(int(_ODD), n, 1 << 64))


def whole_windows(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and row of every window of ``size`` entries that lies within one row."""
    count = np.maximum(np.diff(first) - size + 1, 0)
    row = np.repeat(np.arange(len(count)), count)
    return np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + first[row], row


def span_hashes(h: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A fingerprint of the entries of every span, whatever its length."""
    powers = np.full(len(h), _ODD)
    inverses = np.full(len(h) + 1, factor_of((1 << 62) - 1))  # odd numbers have an order that divides 2**62
    if len(h):
        powers[0] = inverses[0] = 1
    sums = np.zeros(len(h) + 1, np.uint64)
    np.cumsum(h * np.cumprod(powers), out=sums[1:])
    return mix((sums[end] - sums[start]) * np.cumprod(inverses)[start] + (end - start).astype(np.uint64))


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive entries."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = np.minimum(x[:-step], x[step:])
        done += step
    return x


def signed(h: np.ndarray) -> pa.Array:
    """Fingerprints as Spark's ``long``."""
    return pa.array(h.view(np.int64))


def covered(first: np.ndarray, spans: pa.ListArray) -> np.ndarray:
    """Which entries the rows' lists of (start, end) spans cover; ``first`` as in ``Words``, spans count within a row."""
    depth = np.zeros(first[-1] + 1, np.int32)
    sizes = np.diff(spans.offsets.to_numpy()) if len(spans) else np.zeros(0, int)
    flat = spans.flatten()
    base = first[:-1][np.repeat(np.arange(len(spans)), sizes)] if len(flat) else np.zeros(0, int)
    np.add.at(depth, base + flat.field("start").to_numpy(), 1)
    np.add.at(depth, base + flat.field("end").to_numpy(), -1)
    return np.cumsum(depth[:-1]) > 0


def pick_bytes(data: np.ndarray, offsets: np.ndarray, kept: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Every row's kept bytes, as strings or binary values."""
    ends = np.concatenate(([0], np.cumsum(kept)))[offsets].astype(np.int32)
    return pa.Array.from_buffers(kind, len(offsets) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data[kept])])


def join_words(words: Words, kept: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Every row's kept words, joined by one space."""
    row = np.searchsorted(words.first, np.flatnonzero(kept), side="right")
    followed = np.concatenate((row[1:] == row[:-1], [False])) if len(row) else np.zeros(0, bool)
    start, end = words.start[kept], words.end[kept]
    edge = np.zeros(len(words.data) + 2, np.int32)
    edge[start] += 1
    edge[end + followed] -= 1
    data = words.data.copy()
    data[end[followed]] = 0x20
    return pick_bytes(data, offsets, np.cumsum(edge[:-2]) > 0, pa.string())
