"""Periods of time per key: merge those that touch, and find where two of them overlap.

Both are linear in the number of periods. A key with very many periods is cut
into chunks of time (see ``history``), so no task depends on the most frequent key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfold.functions.text import col
from snapfold.operators.history import with_max_before, with_next_in_order

_KEY, _AT = "__snapfold_key", "__snapfold_at"


def merged_periods(periods: DataFrame, keys: Sequence[str], start: str = "valid_from", end: str = "valid_to") -> DataFrame:
    """``keys``, ``start`` and ``end`` of the longest periods without a gap; an open end is NULL.

    Periods of one key must not overlap. A period adds 1 at its start and
    takes 1 at its end, so that where two touch, nothing is left. Empty periods vanish for the same reason.
    """
    ends = F.array(F.struct(col(start).alias(_AT), F.lit(1).alias("step")), F.struct(col(end).alias(_AT), F.lit(-1).alias("step")))
    steps = periods.select(F.struct(*[col(k) for k in keys]).alias(_KEY), F.explode(ends).alias("e")).select(_KEY, "e.*").filter(F.col(_AT).isNotNull())
    steps = steps.groupBy(_KEY, _AT).agg(F.sum("step").alias("step")).filter("step <> 0")
    found = with_next_in_order(steps, _KEY, [_AT], _AT, end).filter("step > 0")
    return found.select(*[F.col(f"{_KEY}.`{k}`").alias(k) for k in keys], F.col(_AT).alias(start), col(end))


def overlapping_periods(periods: DataFrame, key: str, side: str, start: str = "valid_from", end: str = "valid_to") -> DataFrame:
    """``key``, ``<side>_a`` < ``<side>_b``, ``start`` and ``end``: when periods of two sides of a key overlap.

    Periods of one side must neither touch nor overlap (see :func:`merged_periods`). An
    overlap begins where one side's period begins while the other side's last one goes on,
    so each period is compared with one other, not with all. A key should have few sides.
    """
    a, b = f"{side}_a", f"{side}_b"
    sides = periods.groupBy(col(key)).agg(F.collect_set(col(side)).alias("sides")).filter(F.size("sides") > 1)
    paired = periods.join(sides, key).withColumn("other", F.explode(F.array_except("sides", F.array(col(side)))))
    paired = paired.withColumns({a: F.least(col(side), "other"), b: F.greatest(col(side), "other"), "first": (col(side) < F.col("other")).cast("int")})
    own = F.struct(col(start).alias("from"), col(end).alias("to"))
    rows = paired.select(
        F.struct(col(key), col(a), col(b)).alias(_KEY), col(start), "first", col(end),
        F.when(F.col("first") == 1, own).alias("of_a"), F.when(F.col("first") == 0, own).alias("of_b"),
    )
    for mine in ("of_a", "of_b"):  # of two that start together, only the first side's sees the other
        rows = with_max_before(rows, _KEY, [start, "first"], mine, f"last_{mine}")
    other = F.when(F.col("first") == 1, F.col("last_of_b")).otherwise(F.col("last_of_a"))
    rows = rows.withColumn("other", other).filter("other IS NOT NULL").filter(F.col("other.to").isNull() | (F.col("other.to") > col(start)))
    return rows.select(*[F.col(f"{_KEY}.`{name}`").alias(name) for name in (key, a, b)], col(start), F.least(col(end), F.col("other.to")).alias(end))
