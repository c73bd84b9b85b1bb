"""Connected components of a large graph, as iterated DataFrame joins.

The alternating large-star / small-star algorithm (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) rewires edges towards the
smallest node of each component and converges in O(log^2 n) rounds, however
long the chains. Each round is a few aggregations and joins; a node with
millions of neighbours is reduced map-side by the ``min`` aggregation and its
join partition can be split by adaptive execution. Every round's edges are
checkpointed to the shared checkpoint folder, which cuts the lineage and lets
a lost executor be recovered from the last round instead of from scratch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfold.operators.joins import shuffled_apart
from snapfold.settings import ensure_checkpoint_dir

HI, LO = "hi", "lo"


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as distinct (hi, lo) pairs with hi > lo; self-loops dropped."""
    return (
        edges.select(F.greatest("a", "b").alias(HI), F.least("a", "b").alias(LO))
        .filter(F.col(HI) != F.col(LO))
        .distinct()
    )


def _both_directions(edges: DataFrame) -> DataFrame:
    return edges.select(F.col(HI).alias("u"), F.col(LO).alias("v")).unionAll(
        edges.select(F.col(LO).alias("u"), F.col(HI).alias("v"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every strictly larger neighbour of u to the smallest node of u's neighbourhood."""
    d = _both_directions(edges)
    m = d.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    out = d.filter(F.col("v") > F.col("u")).join(shuffled_apart(m), "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return _canonical(out)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    smaller = edges.select(F.col(HI).alias("u"), F.col(LO).alias("v"))
    m = smaller.groupBy("u").agg(F.min("v").alias("m"))
    spokes = smaller.join(shuffled_apart(m), "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    centres = m.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return _canonical(spokes.unionAll(centres))


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge joins a node to its component's smallest node.

    That holds when no node has two smaller neighbours and no node is both
    somebody's smaller neighbour and somebody's larger one; one job checks both.
    """
    two_parents = edges.groupBy(HI).count().filter(F.col("count") > 1).select(F.col(HI).alias("n"))
    middle = edges.select(F.col(HI).alias("n")).join(edges.select(F.col(LO).alias("n")).distinct(), "n")
    return two_parents.unionAll(middle).limit(1).count() == 0


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    ``nodes``: column ``node``. ``edges``: columns ``a`` and ``b`` (undirected;
    endpoints should be nodes). Returns ``node`` and ``component``.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    current = _canonical(edges).checkpoint()
    for _ in range(max_rounds):
        current = _small_star(_large_star(current)).checkpoint()
        if _is_star_forest(current):
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    parent = current.select(F.col(HI).alias("node"), F.col(LO).alias("component"))
    labelled = nodes.select("node").distinct().join(parent, "node", "left")
    return labelled.select("node", F.coalesce("component", "node").alias("component"))
