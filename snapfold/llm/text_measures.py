"""Counts that describe whole texts: words, symbols, repeated lines and word windows, character classes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from snapfold.llm import text_arrays as ta

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
UPPER = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
DIGIT = np.isin(np.arange(256), np.arange(ord("0"), ord("9") + 1))
STOP = np.isin(np.arange(256), list(b".!?"))
BEGINS_CHARACTER = (np.arange(256) & 0xC0) != 0x80


def per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags each row has."""
    return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[offsets])


def _groups_in_row(h: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number the distinct (row, value) pairs: each entry's number, each pair's count, and its first entry."""
    key = ta.mix(h + row.astype(np.uint64) * ta.factor_of(3))
    _, first, which, count = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
    return which, count, first


def counts(column: pa.Array) -> dict[str, np.ndarray]:
    """Counts of every text; a null or empty one has none of anything.

    ``n_words``; ``n_chars``; ``word_chars``, characters in words; ``n_symbols``,
    characters of ``#*$%&|<>``; ``n_lines``, lines with a word; ``n_dup_lines``,
    those equal to an earlier one; ``n_repeat_words``, words in windows of
    three that the text has twice or more; ``n_distinct_words``; ``n_stutters``,
    words equal to the one before; ``n_upper``, ``n_digits`` and ``n_stops`` (``.!?``).
    """
    texts = ta.text_bytes(column)
    data, offsets = texts
    words = ta.split_words(texts)
    h = ta.hash_words(words)
    first, rows = words.first, len(column)
    row = np.repeat(np.arange(rows), np.diff(first))
    characters = np.concatenate(([0], np.cumsum(BEGINS_CHARACTER[data])))
    word_chars = np.concatenate(([0], np.cumsum(characters[words.end] - characters[words.start])))

    which, count, _ = _groups_in_row(ta.window_hashes(h, 3)[(at := ta.whole_windows(first, 3))[0]], at[1])
    repeated = at[0][count[which] > 1]
    in_repeat = np.zeros(len(h), bool)
    for step in range(3):
        in_repeat[repeated + step] = True

    newlines = np.flatnonzero(data == 0x0A)
    line_starts = np.sort(np.concatenate((offsets[:-1], newlines + 1)))
    line_ends = np.sort(np.concatenate((newlines, offsets[1:])))
    with_word = np.searchsorted(words.start, line_ends) > np.searchsorted(words.start, line_starts)
    line_starts, line_ends = line_starts[with_word], line_ends[with_word]
    line_row = np.searchsorted(offsets, line_starts, side="right") - 1
    _, _, first_lines = _groups_in_row(ta.span_hashes(ta.hash_bytes(data), line_starts, line_ends), line_row)
    lines = np.bincount(line_row, minlength=rows)

    _, _, first_words = _groups_in_row(h, row)
    same = np.zeros(len(h), bool)
    same[1:] = (h[1:] == h[:-1]) & (row[1:] == row[:-1])
    return {
        "n_words": np.diff(first),
        "n_chars": np.diff(characters[offsets]),
        "word_chars": np.diff(word_chars[first]),
        "n_symbols": per_row(SYMBOLS[data], offsets),
        "n_lines": lines,
        "n_dup_lines": lines - np.bincount(line_row[first_lines], minlength=rows),
        "n_repeat_words": per_row(in_repeat, first),
        "n_distinct_words": np.bincount(row[first_words], minlength=rows),
        "n_stutters": per_row(same, first),
        "n_upper": per_row(UPPER[data], offsets),
        "n_digits": per_row(DIGIT[data], offsets),
        "n_stops": per_row(STOP[data], offsets),
    }
