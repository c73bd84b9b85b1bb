"""Find the keys whose rows differ between two tables, by digests instead of whole rows.

A group of rows is described by its number of rows and the sums of two 64-bit
hashes of each row. The sums don't depend on the rows' order and are combined
before anything moves between machines. Ranges of keys are compared first, so
where few records changed, most keys are never looked at one by one.

Two groups that differ have equal digests with a probability of about 2**-128.
Columns must have types that Spark can hash, which all but maps are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfold.functions.text import col

_RANGE, _GROUP = "__snapfold_range", "__snapfold_group"


def _digests(df: DataFrame, group: Column) -> DataFrame:
    values = [col(c) for c in df.columns if c != _RANGE]
    missing = F.array(*[v.isNull() for v in values])  # a hash passes over NULLs
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), *values, missing).cast("decimal(20,0)"))
    return df.groupBy(group.alias(_GROUP)).agg(F.struct(F.count(F.lit(1)).alias("n"), total(1).alias("a"), total(2).alias("b")).alias("digest"))


def _differing_groups(old: DataFrame, new: DataFrame, group: Column) -> DataFrame:
    a, b = _digests(old, group).withColumnRenamed("digest", "old"), _digests(new, group).withColumnRenamed("digest", "new")
    both = a.alias("a").join(b.alias("b"), F.col(f"a.{_GROUP}").eqNullSafe(F.col(f"b.{_GROUP}")), "full_outer")
    return both.filter(~F.col("old").eqNullSafe(F.col("new"))).select(F.coalesce(f"a.{_GROUP}", f"b.{_GROUP}").alias(_GROUP))


def differing_rows(old: DataFrame, new: DataFrame, key: str, ranges: int = 65_536) -> tuple[DataFrame, DataFrame]:
    """The rows of ``old`` and of ``new`` whose key has different rows in the other table, in whatever order they come.

    ``ranges`` is how many ranges of hashed keys are compared at first.
    """
    split = lambda df: df.withColumn(_RANGE, F.pmod(F.xxhash64(col(key)), F.lit(ranges)).cast("int"))
    old, new = split(old), split(new)
    open_ranges = F.broadcast(_differing_groups(old, new, F.col(_RANGE)).checkpoint())  # at most ``ranges`` numbers
    old, new = (df.join(open_ranges, F.col(_RANGE) == F.col(_GROUP), "left_semi").drop(_RANGE) for df in (old, new))
    keys = _differing_groups(old, new, col(key)).checkpoint()
    return tuple(df.join(keys, col(key).eqNullSafe(F.col(_GROUP)), "left_semi") for df in (old, new))
