"""Link documents that share most of their word shingles, through a token-group matrix.

A document's set holds its distinct shingles of five words. Two documents link
when their sets' intersection is at least 75 % of their union; the result names
each document's component, so links inside a large family of near copies need
not all be listed.

1. Equal sets become one *node*. Of each set only a sketch is compared at
   first: its 48 shingles with the smallest fingerprints. The sketches of two
   linked sets share a known number of shingles (for larger sets, but for
   one pair in 10**9), so both have one among the rarest of their sketch.
2. Nodes that share a rare shingle are compared with one of them, their
   leader. Families of near copies collapse into *groups* this way.
3. The token-group matrix lists each group's union of rare shingles and its
   range of set sizes. A node opens another group only if they share a shingle
   there and the sizes allow a link; it is then compared with that group's
   members that have the shingle.
4. Where a shingle lies in so many groups that this would list all pairs of a
   crowd, as a common footer does, overlap is bounded first: a node drops out if
   the part of its group's whole union that other groups have too is smaller than
   75 % of the node's set. What is left is dealt out in blocks, and a task compares
   two blocks by multiplying their matrix of shingles, returning only links that
   connect.

Comparisons read the whole texts and are exact. Null and empty texts, and those
without words, link with nothing. A text of fewer words is one shingle. Rows
with equal texts share their component; a row without doc_id can't name one.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapfold.llm import text_arrays as ta
from snapfold.llm.repeats import stored
from snapfold.operators.graph import connected_components
from snapfold.operators.joins import shuffled_apart
from snapfold.settings import ensure_checkpoint_dir
from snapfold.sources.parquet import read_table

SKETCH = 48


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles in ascending order, and where each row's begin."""
    words = ta.split_words(ta.text_bytes(column), lower=True)
    h = ta.hash_words(words)
    at, row = ta.whole_windows(words.first, size)
    short = np.flatnonzero((np.diff(words.first) > 0) & (np.diff(words.first) < size))
    whole = ta.span_hashes(h, words.first[short], words.first[short + 1])
    shingle = np.concatenate((ta.window_hashes(h, size)[at] if len(at) else np.zeros(0, np.uint64), whole))
    row = np.concatenate((row, short))
    order = np.lexsort((shingle, row))
    shingle, row = shingle[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (row[1:] != row[:-1])
    return shingle[new], np.searchsorted(row[new], np.arange(len(column) + 1))


def least_shared(n: int, percent: int) -> int:
    """How many shingles of its sketch a set of n shares with the sketch of any set that it links with."""
    if n <= SKETCH * percent // 100:  # then the other set has no more than SKETCH either, and sketches are whole sets
        return max(1, ceil(n * percent / 100))
    p, tail = percent / 100, 0.0
    for shared in range(SKETCH + 1):
        tail += comb(SKETCH, shared) * p**shared * (1 - p) ** (SKETCH - shared)
        if tail > 1e-9:
            return max(1, shared)
    return SKETCH


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, 1 << 19):
            shingle, first = shingle_sets(batch.column("text"), size)
            n = np.diff(first)
            total = np.concatenate(([0], np.cumsum(ta.mix(shingle), dtype=np.uint64))).astype(np.uint64)
            node = ta.mix((total[first[1:]] - total[first[:-1]]) + n.astype(np.uint64))
            sketch = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(np.minimum(n, SKETCH)))).astype(np.int32), ta.signed(shingle[np.arange(len(shingle)) - np.repeat(first[:-1], n) < SKETCH]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ta.signed(node), pa.array(n), sketch], ["doc_id", "node", "n", "sketch"])

    return docs.mapInArrow(run, "doc_id long, node long, n long, sketch array<long>")


def _sizes_allow(a: Column, b: Column, percent: int) -> Column:
    return (a * 100 >= b * percent) & (b * 100 >= a * percent)


def _rare_shingles(sketches: DataFrame, percent: int) -> DataFrame:
    """token, node, n and common: the shingles of each sketch of which two linked sets share one, the rarest first.

    ``common`` adds up how many sketches have each shingle of the node's. It is largest for the text in the middle of a family.
    """
    tokens = sketches.groupBy("node", "n").agg(F.first("sketch").alias("sketch")).select("node", "n", F.explode("sketch").alias("token"))
    often = tokens.groupBy("token").agg(F.count("*").alias("often")).filter("often > 1").checkpoint()
    shared = tokens.join(often, "token")
    length = F.least("n", F.lit(SKETCH))
    least = F.when(F.col("n") <= SKETCH * percent // 100, F.greatest(F.lit(1), F.ceil(F.col("n") * percent / 100))).otherwise(least_shared(SKETCH, percent))
    of_node = Window.partitionBy("node")  # at most SKETCH rows each
    alone = length - F.count("*").over(of_node)  # shingles that no other sketch has come first
    rank = alone + F.row_number().over(of_node.orderBy("often", "token"))
    ranked = shared.withColumn("rank", rank).withColumn("common", F.sum("often").over(of_node))
    return stored(ranked.filter(F.col("rank") <= length - least + 1).select("token", "node", "n", "common"))


def _texts(docs: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """node and packed text, one for each of the given nodes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, 1 << 19):
            shingle, first = shingle_sets(batch.column("text"), size)
            total = np.concatenate(([0], np.cumsum(ta.mix(shingle), dtype=np.uint64))).astype(np.uint64)
            node = ta.mix((total[first[1:]] - total[first[:-1]]) + np.diff(first).astype(np.uint64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ta.signed(node), ta.compressed(batch.column("text"))], ["doc_id", "node", "text"])

    keyed = docs.mapInArrow(run, "doc_id long, node long, text binary")  # packed in the same pass: a second one would need Python workers of its own
    nodes = nodes.select(F.col("node").alias("of"), F.col("doc_id").alias("first"))
    return stored(keyed.join(nodes, (F.col("node") == F.col("of")) & F.col("doc_id").eqNullSafe(F.col("first"))).dropDuplicates(["node"]).select("node", "text"))


def _links(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose sets link, compared whole."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.unpack(batches, 1 << 19):
            other = pa.RecordBatch.from_arrays([pa.array(np.arange(batch.num_rows)), batch.column("text_b")], ["row", "text"])
            a, first_a = shingle_sets(batch.column("text"), size)
            sizes = np.diff(first_a)
            linked = np.zeros(batch.num_rows, bool)
            for part in ta.unpack(iter([other]), 1 << 19):
                rows = part.column("row").to_numpy()
                b, first_b = shingle_sets(part.column("text"), size)
                own = a[first_a[rows[0]] : first_a[rows[-1] + 1]]
                row = np.concatenate((np.repeat(np.arange(len(rows)), sizes[rows]), np.repeat(np.arange(len(rows)), np.diff(first_b))))
                both = np.concatenate((own, b))
                order = np.lexsort((both, row))
                both, row = both[order], row[order]
                common = np.bincount(row[1:][(both[1:] == both[:-1]) & (row[1:] == row[:-1])], minlength=len(rows))
                linked[rows] = 100 * common >= percent * (sizes[rows] + np.diff(first_b) - common)
            keep = pa.array(linked)
            yield pa.RecordBatch.from_arrays([batch.column("a").filter(keep), batch.column("b").filter(keep)], ["a", "b"])

    joined = pairs.join(texts.withColumnRenamed("node", "a"), "a").join(texts.selectExpr("node AS b", "text AS text_b"), "b")
    return joined.select("a", "b", "text", "text_b").mapInArrow(run, "a long, b long").checkpoint()


def _strips(rows: int, height: int = 256) -> list[slice]:
    return [slice(begin, begin + height) for begin in range(0, rows, height)]


def _shared_counts(shingle: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """How many shingles each two of the rows share.

    Only the result has a place for every two rows. It is filled strip by strip, as a Python worker keeps the most memory it ever had.
    """
    order = np.argsort(shingle, kind="stable")
    new = np.diff(shingle[order], prepend=shingle[order[:1]] + np.uint64(1)) != 0
    column, often = np.cumsum(new) - 1, np.bincount(np.cumsum(new) - 1)
    row, often = row[order], often[column]
    shared = np.zeros((rows, rows), np.float32)
    few = np.flatnonzero((often > 1) & (often < 16))
    for step in range(1, 15):  # shingles of a few rows: their pairs, one by one
        at = few[:-step][column[few[:-step]] == column[few[step:]]]
        np.add.at(shared, (row[at], row[at + step]), 1)
        np.add.at(shared, (row[at + step], row[at]), 1)
    many = often >= 16
    _, dense = np.unique(column[many], return_inverse=True)
    for begin in range(0, int(dense.max(initial=-1)) + 1, 512):  # the others: a dense matrix
        part = (dense >= begin) & (dense < begin + 512)
        matrix = np.zeros((rows, 512), np.float32)
        matrix[row[many][part], dense[part] - begin] = 1
        for strip in _strips(rows):
            shared[strip] += matrix[strip] @ matrix.T
    return shared


def _shared_with_other_groups(crowded: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """component and shared: how many shingles of each crowded group's union other groups have too.

    Only counted by shingle and by group, so a shingle that every text has is combined before it is moved.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.unpack(batches, 1 << 19):
            shingle, first = shingle_sets(batch.column("text"), size)
            group = np.repeat(batch.column("component").to_numpy(), np.diff(first))
            order = np.lexsort((shingle, group))
            group, shingle = group[order], shingle[order]
            new = np.ones(len(group), bool)  # near copies have most of their shingles in common
            new[1:] = (group[1:] != group[:-1]) | (shingle[1:] != shingle[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(group[new]), ta.signed(shingle[new])], ["component", "shingle"])

    nodes = crowded.select("node", "component").distinct()
    union = nodes.join(texts, "node").select("component", "text").mapInArrow(run, "component long, shingle long").distinct()
    alone = union.groupBy("shingle").agg(F.count("*").alias("groups"), F.min("component").alias("component")).filter("groups = 1")
    sizes = union.groupBy("component").agg(F.count("*").alias("size"))
    alone = alone.groupBy("component").agg(F.count("*").alias("alone"))
    return sizes.join(alone, "component", "left").select("component", (F.col("size") - F.coalesce("alone", F.lit(0))).alias("shared")).checkpoint()


def _links_in_crowds(members: DataFrame, matrix: DataFrame, texts: DataFrame, size: int, percent: int, block_rows: int) -> DataFrame:
    """Links (a, b) that connect whatever links among members (node, n, component) whose groups have a token of the matrix in common.

    No task gets more than two blocks.
    """
    matrix = matrix.join(members.select("component").distinct(), "component", "left_semi").checkpoint()
    first = matrix.groupBy("token").agg(F.min("component").alias("b")).checkpoint()
    crowds = connected_components(matrix.select(F.col("component").alias("node")).distinct(), matrix.join(first, "token").select(F.col("component").alias("a"), "b"))
    crowds = members.join(shuffled_apart(crowds.select(F.col("node").alias("component"), F.col("component").alias("crowd"))), "component").select("node", "n", "crowd").checkpoint()
    blocks = F.ceil(F.greatest(F.count("*") / block_rows, F.sum("n") / 1_000_000)).cast("int")
    dealt = crowds.join(crowds.groupBy("crowd").agg(blocks.alias("blocks")), "crowd")
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("node", "crowd", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    def compare(rows: pa.Table) -> pa.Table:
        node, parts, before = [], [], 0
        for batch in ta.unpack(iter(rows.select(["node", "text"]).to_batches()), 1 << 19):
            shingle, begin = shingle_sets(batch.column("text"), size)
            parts.append((shingle, np.repeat(np.arange(batch.num_rows), np.diff(begin)) + before))
            node.append(batch.column("node").to_numpy())
            before += batch.num_rows
        node, shingle, row = np.concatenate(node), np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
        n, shared = np.bincount(row, minlength=len(node)).astype(np.float32), _shared_counts(shingle, row, len(node))
        np.fill_diagonal(shared, n)
        linked = np.concatenate([100 * shared[strip] >= percent * (n[strip, None] + n[None, :] - shared[strip]) for strip in _strips(len(node))])
        del shared
        label = np.arange(len(node), dtype=np.int32)
        while True:
            least = np.concatenate([np.where(linked[strip], label[None, :], np.int32(len(node))).min(1) for strip in _strips(len(node))])
            least = least[least]
            if (least == label).all():
                return pa.table({"a": node[label != np.arange(len(node))], "b": node[label[label != np.arange(len(node))]]})
            label = least

    return dealt.join(texts, "node").groupBy("crowd", "i", "j").applyInArrow(compare, "a long, b long").checkpoint()


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 75, pairs_listed: int = 5_000, block_rows: int = 1_000) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable by links, its own included) of every row.

    ``pairs_listed`` is how many pairs of a node and a group one shingle may lead
    to before its nodes are compared in blocks of ``block_rows``; neither
    changes the result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    ta.hand_over_small_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(_sketches(docs, size))
    rare = _rare_shingles(sketches.filter("n > 0"), percent)
    wanted = sketches.join(rare.select("node").distinct(), "node").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    texts = _texts(docs, wanted, size)

    leaders = rare.groupBy("token").agg(F.max(F.struct("common", "node", "n")).alias("leader")).checkpoint()
    led = rare.join(leaders, "token").filter(F.col("node") != F.col("leader.node")).filter(_sizes_allow(F.col("n"), F.col("leader.n"), percent))
    links = _links(led.select(F.col("node").alias("a"), F.col("leader.node").alias("b")).distinct(), texts, size, percent)
    groups = connected_components(rare.select("node"), links).checkpoint()

    members = stored(rare.drop("common").join(groups, "node"))
    matrix = members.groupBy("token", "component").agg(F.min("n").alias("least"), F.max("n").alias("most"), F.count("*").alias("size"))
    matrix = matrix.withColumnRenamed("component", "group").checkpoint()
    spread = matrix.groupBy("token").agg(F.count("*").alias("groups"), F.sum("size").alias("size")).filter("groups > 1")
    spread = spread.select("token", (F.col("groups") * F.col("size") > pairs_listed).alias("crowded")).checkpoint()
    members = stored(members.join(spread, "token"))
    crowded, members = members.filter("crowded"), members.filter("NOT crowded")
    shared = shuffled_apart(_shared_with_other_groups(crowded, texts, size))
    able = crowded.select("node", "n", "component").distinct().join(shared, "component").filter(F.col("shared") * 100 >= F.col("n") * percent).checkpoint()
    fits = (F.col("component") != F.col("group")) & (F.col("n") * 100 >= F.col("least") * percent) & (F.col("most") * 100 >= F.col("n") * percent)
    opened = members.join(matrix, "token").filter(fits).select("token", "group", F.col("node").alias("a"), F.col("n").alias("n_a"))
    inside = members.select("token", F.col("component").alias("group"), F.col("node").alias("b"), F.col("n").alias("n_b"))
    pairs = opened.join(inside, ["token", "group"]).filter("a < b").filter(_sizes_allow(F.col("n_a"), F.col("n_b"), percent)).select("a", "b").distinct()
    more = _links(pairs, texts, size, percent).unionAll(_links_in_crowds(able, crowded.select("token", "component").distinct(), texts, size, percent, block_rows))
    of = lambda side: groups.select(F.col("node").alias(side), F.col("component").alias(f"{side}_group"))
    between = more.join(of("a"), "a").join(of("b"), "b").select(F.col("a_group").alias("a"), F.col("b_group").alias("b"))
    merged = connected_components(groups.select(F.col("component").alias("node")), between)
    found = groups.join(merged.select(F.col("node").alias("component"), F.col("component").alias("family")), "component").select("node", "family")

    placed = sketches.select("doc_id", "n", "node").join(found.checkpoint(), "node", "left").withColumn("family", F.coalesce("family", "node"))
    smallest = placed.groupBy("family").agg(F.min("doc_id").alias("smallest")).checkpoint()
    component = F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("smallest"))
    return placed.join(smallest, "family").select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's component of texts that share at least 75 % of their shingles of five words."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
