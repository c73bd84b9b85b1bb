"""Name similarity joins: Jaccard index of character 3-gram sets, with exact prefix filtering.

Comparing every pair of records within a block grows quadratically. Prefix
filtering (Chaudhuri et al., ICDE 2006; Bayardo et al., WWW 2007) is exact:
order every record's grams by one global order; two sets with Jaccard index
at least t must share a gram among the first |x| - ceil(t*|x|) + 1 grams of
each. Candidates are therefore generated by an equi-join on (block, prefix
gram) and verified with the full sets, without losing any qualifying pair.
The global order is rarest gram first; the gram frequencies are a
distributed aggregate joined to the grams, never collected or broadcast.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def trigrams(text: Column) -> Column:
    """Distinct 3-grams of code points (no padding); empty for text under three code points."""
    n = F.char_length(text)
    starts = F.sequence(F.lit(1), F.greatest(n - 2, F.lit(1)))
    grams = F.transform(starts, lambda i: F.substring(text, i, 3))
    return F.when(n >= 3, F.array_distinct(grams)).otherwise(F.array().cast("array<string>"))


def jaccard(a: Column, b: Column) -> Column:
    """Jaccard index of two arrays taken as sets."""
    inter = F.size(F.array_intersect(a, b))
    union = F.size(F.array_union(a, b))
    return inter.cast("double") / union.cast("double")


def _at_least(a: Column, b: Column, threshold: Fraction) -> Column:
    """Exact rational test |a & b| / |a | b| >= threshold."""
    inter = F.size(F.array_intersect(a, b)).cast("long")
    union = F.size(F.array_union(a, b)).cast("long")
    return inter * F.lit(threshold.denominator) >= union * F.lit(threshold.numerator)


def prefix_length(size: Column, threshold: Fraction) -> Column:
    """How many of a record's ordered grams must include a shared gram of any qualifying partner."""
    needed = (size * F.lit(threshold.numerator) + F.lit(threshold.denominator - 1)) / F.lit(threshold.denominator)
    return (size - F.floor(needed) + 1).cast("int")


def similar_pairs(records: DataFrame, block: str, text: str, record_id: str, threshold: float) -> DataFrame:
    """All pairs of records in the same ``block`` whose ``text`` 3-gram sets have Jaccard >= ``threshold``.

    ``records`` must hold ``record_id``, ``block`` and ``text``; each pair is
    returned once as (``<id>_a``, ``<id>_b``) with ``<id>_a < <id>_b`` by record id,
    together with the two texts and ``similarity``.

    Grams are ordered rarest first (by their frequency over all records, then
    text), which keeps common grams out of the prefixes and candidate groups
    small. A size filter drops pairs whose set sizes alone rule the threshold
    out before any set is compared.
    """
    t = Fraction(str(threshold))
    grams = records.select(
        F.col(record_id).alias("rid"), F.col(block).alias("blk"), F.col(text).alias("txt"),
        trigrams(F.col(text)).alias("grams"),
    ).filter(F.size("grams") > 0)
    exploded = grams.select("rid", "blk", F.explode("grams").alias("g"))
    frequency = exploded.groupBy("g").agg(F.count(F.lit(1)).alias("f"))
    ordered = (
        exploded.join(frequency, "g")
        .groupBy("rid", "blk")
        .agg(F.array_sort(F.collect_list(F.struct("f", "g"))).alias("order"))
        .select("rid", "blk", F.size("order").alias("n"),
                F.slice(F.transform("order", lambda s: s["g"]), 1, prefix_length(F.size("order"), t)).alias("prefix"))
    )
    tokens = ordered.select("rid", "blk", "n", F.explode("prefix").alias("tok"))
    a, b = tokens.alias("a"), tokens.alias("b")
    sizes_fit = (F.col("b.n") * F.lit(t.denominator) >= F.col("a.n") * F.lit(t.numerator)) & (
        F.col("a.n") * F.lit(t.denominator) >= F.col("b.n") * F.lit(t.numerator)
    )
    cand = (
        a.join(b, (F.col("a.blk") == F.col("b.blk")) & (F.col("a.tok") == F.col("b.tok")))
        .filter((F.col("a.rid") < F.col("b.rid")) & sizes_fit)
        .select(F.col("a.rid").alias("rid_a"), F.col("b.rid").alias("rid_b"), F.col("a.blk").alias("blk"))
        .distinct()
    )
    ga = grams.select(F.col("rid").alias("rid_a"), F.col("blk"), F.col("txt").alias("txt_a"), F.col("grams").alias("g_a"))
    gb = grams.select(F.col("rid").alias("rid_b"), F.col("blk"), F.col("txt").alias("txt_b"), F.col("grams").alias("g_b"))
    full = cand.join(ga, ["rid_a", "blk"]).join(gb, ["rid_b", "blk"])
    return full.filter(_at_least(F.col("g_a"), F.col("g_b"), t)).select(
        F.col("rid_a").alias(f"{record_id}_a"),
        F.col("rid_b").alias(f"{record_id}_b"),
        F.col("blk").alias(block),
        F.col("txt_a"),
        F.col("txt_b"),
        jaccard(F.col("g_a"), F.col("g_b")).alias("similarity"),
    )
