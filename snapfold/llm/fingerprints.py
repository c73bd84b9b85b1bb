"""Fingerprints of texts that tell how alike two texts are, without the texts.

A text's terms are its words, A-Z in lower case, each together with the word
before it; a term weighs as much as it occurs. A fingerprint has one entry per
*sample*, and two texts agree in an entry with a probability of their
generalised Jaccard similarity: the sum over all terms of the smaller weight,
divided by the sum of the larger weight. So the share of equal entries
estimates it, with a standard error of at most 0.5 / sqrt(samples).

This is consistent weighted sampling (Ioffe, ICDM 2010). For a term of weight S,
r and c are drawn from the gamma distribution with shape 2 and b evenly from 0 to
1, all by hashing the term and the sample's number. With the level
t = floor(ln S / r + b), the sample is the term whose c * exp(-r * (t + 1 - b)) is
smallest. S enters by the level only, so that smallest value names the term and
its level, and a hash of it is the fingerprint's entry.

The drawn values come from tables of 65,536 quantiles, so that a text takes a
few array operations and no logarithm per term. Documents don't move between
machines. Equal texts have equal fingerprints. Null and empty texts, and those
without words, have the empty fingerprint, which is like itself (1.0) and
unlike all others (0.0).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import exp, log, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from snapfold.llm import text_arrays as ta

START = np.uint64(0x5E17_0000_0000_0002)
_TERM = np.uint64(40)  # bits of a term's hash that tell it apart within its text


@lru_cache
def gamma_quantiles(n: int = 1 << 16) -> np.ndarray:
    """The middles of n equally likely parts of the gamma distribution with shape 2 and scale 1, in ascending order."""
    found, x = [], sqrt(1 / n)
    for i in range(n):
        p = 1 - (i + 0.5) / n
        for _ in range(30):  # Newton's method, from the last quantile on
            step = ((1 + x) * exp(-x) - p) / (x * exp(-x))
            x += step
            if abs(step) < 1e-12 * x:
                break
        found.append(x)
    return np.array(found)


@lru_cache
def _draws() -> tuple[np.ndarray, np.ndarray]:
    """Tables of r and of ln c."""
    r = gamma_quantiles()
    return r.astype(np.float32), np.array([log(c) for c in r], np.float32)


def weighted_terms(texts: ta.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, weight and row of each text's distinct terms, row by row."""
    words = ta.split_words(texts, lower=True)
    h = ta.hash_words(words)
    before = np.roll(h, 1)
    count = np.diff(words.first)
    before[words.first[:-1][count > 0]] = START
    term = ta.mix(before * ta.factor_of(3) + h) >> (np.uint64(64) - _TERM)
    key = np.sort(np.repeat(np.arange(len(count), dtype=np.uint64) << _TERM, count) | term)
    begin = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))) if len(key) else np.zeros(0, int)
    key, weight = key[begin], np.diff(begin, append=len(key))
    return ta.mix(key & ((np.uint64(1) << _TERM) - np.uint64(1))), weight, (key >> _TERM).astype(np.int64)


def fingerprint_entries(texts: ta.Texts, samples: int) -> tuple[np.ndarray, np.ndarray]:
    """One row of ``samples`` entries for each text with a term, and the numbers of these texts."""
    term, weight, row = weighted_terms(texts)
    begin = np.flatnonzero(np.diff(row, prepend=-1))
    smallest = np.empty((samples, len(begin)), np.float32)
    of_r, of_c = _draws()
    several = np.flatnonzero(weight > 1)
    kinds, which = np.unique(weight[several], return_inverse=True)
    ln_weight = np.array([log(w) for w in kinds], np.float32)[which] if len(several) else np.zeros(0, np.float32)
    for k in range(samples if len(begin) else 0):
        drawn = term * ta.factor_of(2 * k + 7)
        r = of_r.take((drawn >> np.uint64(48)).view(np.int64), mode="clip")
        c = of_c.take(((drawn >> np.uint64(32)) & np.uint64(0xFFFF)).view(np.int64), mode="clip")
        b = drawn.view(np.int32)[::2].astype(np.float32) * np.float32(2**-32)  # from -0.5 to 0.5
        level = np.float32(0.5) - b
        level[several] += np.floor(ln_weight / r[several] + np.float32(0.5) + b[several])
        np.minimum.reduceat(c - r * level, begin, out=smallest[k])
    entries = ta.mix(smallest.T.copy().view(np.uint32).astype(np.uint64)) >> np.uint64(48)
    return entries.astype(np.uint16), row[begin]


def with_fingerprints(docs: DataFrame, text: str = "text", name: str = "fingerprint", samples: int = 128) -> DataFrame:
    """``docs`` and, in column ``name``, the fingerprint of column ``text``: four hexadecimal digits per sample."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, 1 << 19, text):
            entries, rows = fingerprint_entries(ta.text_bytes(batch.column(text)), samples)
            found = [""] * batch.num_rows
            for row, entry in zip(rows.tolist(), entries, strict=True):
                found[row] = entry.tobytes().hex()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], [*batch.schema.names, name])

    if name in docs.columns:
        raise ValueError(f"there is a column {name} already")
    return docs.mapInArrow(run, ", ".join(f"`{c}` {kind}" for c, kind in [*docs.dtypes, (name, "string")]))


@F.pandas_udf(DoubleType())
def _likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    out = (a == b).to_numpy(np.float64)
    both = np.flatnonzero((a.str.len() == b.str.len()) & (a.str.len() > 0))
    if len(both):
        entries = [np.frombuffer(bytes.fromhex("".join(side.iloc[both])), np.uint16).reshape(len(both), -1) for side in (a, b)]
        out[both] = (entries[0] == entries[1]).mean(1)
    return pd.Series(out)


def likeness(a: Column | str, b: Column | str) -> Column:
    """How alike two texts are by their fingerprints, from 0 to 1; fingerprints must have the same number of samples."""
    return _likeness(a, b)
