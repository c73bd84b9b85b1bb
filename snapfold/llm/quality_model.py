"""Score texts for quality with a generalised additive model that people can read.

The model is a sum of lookup tables: one for each measure of a text, and one
for each of a few pairs of measures. Boosting builds them in turns: measure
after measure, a shallow tree is fitted to what is left to explain, and its
leaf values are added to the measure's table; then the pairs that explain most
of the rest get the same treatment. A text's score is the sum of its bins'
entries, turned into a probability.

Fitting uses at most ``max_rows`` labelled documents, chosen by a hash of their
id, so the driver's work is bounded; scoring runs over all texts in Spark.
Labels, language, source and id are never inputs. Null and empty texts are
scored like any other text with all counts at zero. Without labels of both
kinds the score is the share of good ones (0.5 if there are none).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfold.llm import text_arrays as ta
from snapfold.llm.text_measures import counts
from snapfold.sources.parquet import read_table


def features(column: pa.Array, max_bytes: int = 1 << 19) -> np.ndarray:
    """A row of measures for every text; all but the first two don't depend on its length.

    ``max_bytes`` of text are measured at once: working arrays take many times
    the text, and a Python worker keeps the most memory it ever had.
    """
    batch = pa.RecordBatch.from_arrays([column], ["text"])
    return np.concatenate([_measures(part.column("text")) for part in ta.slices(iter([batch]), max_bytes)] or [_measures(column)])


def _measures(column: pa.Array) -> np.ndarray:
    c = {k: v.astype(float) for k, v in counts(column).items()}
    words, chars = np.maximum(c["n_words"], 1), np.maximum(c["n_chars"], 1)
    return np.column_stack([
        np.log1p(c["n_words"]), np.log1p(c["n_lines"]), c["word_chars"] / words, c["n_symbols"] / words, c["n_upper"] / chars, c["n_digits"] / chars,
        c["n_stops"] / words, c["n_distinct_words"] / words, c["n_stutters"] / words, c["n_repeat_words"] / words, c["n_dup_lines"] / np.maximum(c["n_lines"], 1),
    ])


@dataclass
class AdditiveModel:
    """``tables[j][b]`` is what bin b of measure j adds to the log-odds; ``pairs[i, j][a, b]`` likewise for two measures."""

    edges: list[np.ndarray]
    intercept: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, j], side="left") for j, e in enumerate(self.edges)])

    def score(self, x: np.ndarray) -> np.ndarray:
        b = self.bins(x)
        total = np.full(len(x), self.intercept)
        for j, table in enumerate(self.tables):
            total += table[b[:, j]]
        for (i, j), table in self.pairs.items():
            total += table[b[:, i], b[:, j]]
        return 1 / (1 + np.exp(-total))


def _gain(g: np.ndarray, h: np.ndarray, l2: float) -> np.ndarray:
    return g * g / (h + l2)


def _tree(g: np.ndarray, h: np.ndarray, depth: int, l2: float, least: float) -> np.ndarray:
    """Leaf values over the bins of a tree fitted to sums of gradients and curvatures; ``least``: curvature in a leaf."""
    out = np.full(len(g), g.sum() / (h.sum() + l2))
    if depth and len(g) > 1:
        left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        gain = _gain(left_g, left_h, l2) + _gain(g.sum() - left_g, h.sum() - left_h, l2)
        gain[(left_h < least) | (h.sum() - left_h < least)] = -1
        cut = int(np.argmax(gain)) + 1
        if gain[cut - 1] > _gain(g.sum(), h.sum(), l2) + 1e-9:
            out[:cut], out[cut:] = _tree(g[:cut], h[:cut], depth - 1, l2, least), _tree(g[cut:], h[cut:], depth - 1, l2, least)
    return out


def _pair_tree(g: np.ndarray, h: np.ndarray, l2: float, least: float) -> tuple[np.ndarray, float]:
    """The best tree that cuts the first measure once and then the second one on either side, and its gain."""
    best, table = _gain(g.sum(), h.sum(), l2), np.full(g.shape, g.sum() / (h.sum() + l2))
    for cut in range(1, g.shape[0]):
        sides = [_tree(g[s].sum(0), h[s].sum(0), 1, l2, least) for s in (slice(0, cut), slice(cut, None))]
        gain = sum(2 * (v * g[s].sum(0)).sum() - (v * v * (h[s].sum(0))).sum() for v, s in zip(sides, (slice(0, cut), slice(cut, None)), strict=True))
        if gain > best:
            best, table = gain, np.vstack([np.tile(sides[0], (cut, 1)), np.tile(sides[1], (g.shape[0] - cut, 1))])
    return table, best


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 150, pair_rounds: int = 20, n_pairs: int = 4, rate: float = 0.15, n_bins: int = 32, l2: float = 1.0) -> AdditiveModel:
    """Fit by cyclic boosting; ``y`` is 0 or 1."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, n_bins + 1)[1:-1])) if len(y) else np.zeros(0) for j in range(x.shape[1])]
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges])
    if not 0 < y.sum() < len(y):
        return model
    b, total = model.bins(x), np.full(len(y), model.intercept)
    sums = lambda at, size: (np.bincount(at, y - p, size), np.bincount(at, p * (1 - p), size))
    for _ in range(rounds):
        for j, table in enumerate(model.tables):
            p = 1 / (1 + np.exp(-total))
            step = rate * _tree(*sums(b[:, j], len(table)), 2, l2, 2.0)
            table += step
            total += step[b[:, j]]
    p = 1 / (1 + np.exp(-total))
    shape = lambda i, j: (len(model.tables[i]), len(model.tables[j]))
    flat = lambda i, j: b[:, i] * shape(i, j)[1] + b[:, j]
    grid = lambda i, j: [s.reshape(shape(i, j)) for s in sums(flat(i, j), int(np.prod(shape(i, j))))]
    ranked = sorted(combinations(range(len(edges)), 2), key=lambda ij: -_pair_tree(*grid(*ij), l2, 2.0)[1])
    model.pairs = {ij: np.zeros(shape(*ij)) for ij in ranked[:n_pairs]}
    for _ in range(pair_rounds):
        for (i, j), table in model.pairs.items():
            p = 1 / (1 + np.exp(-total))
            step = rate * _pair_tree(*grid(i, j), l2, 2.0)[0]
            table += step
            total += step[b[:, i], b[:, j]]
    return model


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> AdditiveModel:
    """Fit on at most ``max_rows`` labelled documents, none of them held out."""
    ta.hand_over_small_batches(docs.sparkSession)
    chosen = labels.filter(~held_out()).filter("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("quality").cast("double").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches):
            x = features(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array(list(x), pa.list_(pa.float64()))], ["quality", "x"])

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")  # at most max_rows ids
    got = rows.mapInArrow(run, "quality double, x array<double>").limit(max_rows).toArrow()
    if not got.num_rows:
        return fit(np.zeros((0, features(pa.array([""])).shape[1])), np.zeros(0))
    order = np.lexsort(np.array(got.column("x").to_pylist()).T)  # the same model whatever order the rows came in
    return fit(np.array(got.column("x").to_pylist())[order], got.column("quality").to_numpy()[order])


def with_scores(docs: DataFrame, model: AdditiveModel, name: str = "quality_score") -> DataFrame:
    """``docs`` and, in column ``name``, the probability that each text is good."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.score(features(batch.column("text"))))], [*batch.schema.names, name])

    return docs.mapInArrow(run, ", ".join(f"`{c}` {kind}" for c, kind in docs.dtypes) + f", `{name}` double")


def quality_scores(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Every document's quality score, from a model learnt on the labels of three quarters of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = with_scores(docs, train(docs, read_table(spark, data_dir, "labels")), "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
