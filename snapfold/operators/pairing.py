"""Pairing snapshot rows with increment rows on equal keys (a full outer equi-join).

Semantics: rows pair when every key part is equal; a NULL part never pairs;
m snapshot rows and n increment rows of one key give m x n pairs; unpaired rows
of both sides are kept once.

Plan shape, chosen for skewed change data:

* Rows with a NULL key part cannot pair, so they bypass the join entirely
  instead of all hashing into one shuffle partition.
* The increment's keys are reduced with a partially aggregated ``distinct``,
  so a hot key arrives as one row, and counted.
* If there are at most ``broadcast_keys_up_to`` of them, the key set is
  broadcast: unpaired snapshot rows come from ``snapshot LEFT ANTI JOIN keys``
  and the rows that can pair from ``snapshot LEFT SEMI JOIN keys``, so a huge
  snapshot meeting a small increment is never shuffled. Beyond that bound,
  the anti join hashes the snapshot on the key and the pairing join reuses
  that exchange.
* Pairs and unpaired increment rows come from ``increment LEFT JOIN`` those
  snapshot rows, a join between two shuffled sides. Adaptive execution can
  split a hot increment key across tasks in a left outer join (it cannot in
  a full outer join).

A snapshot bucketed on the key skips its shuffle in every case.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfold.functions.text import col
from snapfold.operators.columns import null_columns, prefix_columns, require_columns

# Column prefixes of the side-by-side layout: snapshot columns, then increment columns.
BASE_PREFIX = "df1_"
INC_PREFIX = "df2_"
# Marker column of paired rows: TRUE when the row carries a snapshot row, NULL otherwise.
BASE_PRESENT = "__snapfold_base_present"


def _any_null(columns: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a | b, [c.isNull() for c in columns])


def _all_equal(left: Sequence[Column], right: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a & b, [x == y for x, y in zip(left, right, strict=True)])


@dataclass(frozen=True)
class Pairing:
    """The two halves of a full outer pairing.

    ``base_only``: snapshot rows without an increment partner, original columns.
    ``with_increment``: one row per increment row and snapshot partner (or per
    unpaired increment row), with snapshot columns under ``base_prefix``,
    increment columns under ``inc_prefix`` and the ``BASE_PRESENT`` marker.
    """

    base_only: DataFrame
    with_increment: DataFrame
    base_columns: tuple[str, ...]
    inc_columns: tuple[str, ...]
    base_prefix: str
    inc_prefix: str


def pair_rows(
    base: DataFrame,
    inc: DataFrame,
    base_keys: Sequence[str],
    inc_keys: Sequence[str] | None = None,
    base_prefix: str = BASE_PREFIX,
    inc_prefix: str = INC_PREFIX,
    broadcast_keys_up_to: int = 1_000_000,
) -> Pairing:
    """Pair ``base`` and ``inc`` rows whose keys are all equal (see module docs).

    Counts the increment's distinct keys first (one pass over its key
    columns) to choose between the broadcast and the shuffled plan.
    """
    inc_keys = list(inc_keys) if inc_keys is not None else list(base_keys)
    if not base_keys or len(base_keys) != len(inc_keys):
        raise ValueError("pairing needs the same, non-zero number of keys on both sides")
    require_columns(base, base_keys, "snapshot")
    require_columns(inc, inc_keys, "increment")

    base_null = _any_null([col(k) for k in base_keys])
    inc_null = _any_null([col(k) for k in inc_keys])

    # Distinct increment keys: a hot key is reduced map-side before the shuffle.
    key_names = [f"__snapfold_k{i}" for i in range(len(inc_keys))]
    inc_key_set = (
        inc.filter(~inc_null).select([col(k).alias(n) for k, n in zip(inc_keys, key_names, strict=True)]).distinct()
    )
    base_ok = base.filter(~base_null)
    in_keys = _all_equal([col(k) for k in base_keys], [col(n) for n in key_names])
    if inc_key_set.limit(broadcast_keys_up_to + 1).count() <= broadcast_keys_up_to:
        # A key set of proven size is broadcast: the snapshot streams through both joins
        # unshuffled, and only its rows that can pair are shuffled for the pairing join.
        keys = F.broadcast(inc_key_set)
        unmatched = base_ok.join(keys, in_keys, "left_anti")
        candidates = base_ok.join(keys, in_keys, "left_semi")
    else:
        # Both joins hash the whole snapshot on the key, sharing one exchange.
        unmatched = base_ok.join(inc_key_set, in_keys, "left_anti")
        candidates = base_ok
    base_only = base.filter(base_null).unionAll(unmatched)

    left = prefix_columns(inc, inc_prefix)
    clash = [c for c in base.columns if c in left.columns]
    if clash:
        raise ValueError(f"snapshot columns {clash} clash with prefixed increment columns")
    condition = _all_equal([col(inc_prefix + k) for k in inc_keys], [col(k) for k in base_keys])
    joined = left.join(candidates, condition, "left")
    with_increment = joined.select(
        *[col(c).alias(base_prefix + c) for c in base.columns],
        *[col(inc_prefix + c) for c in inc.columns],
        F.when(col(base_keys[0]).isNotNull(), F.lit(True)).alias(BASE_PRESENT),
    )
    return Pairing(
        base_only=base_only,
        with_increment=with_increment,
        base_columns=tuple(base.columns),
        inc_columns=tuple(inc.columns),
        base_prefix=base_prefix,
        inc_prefix=inc_prefix,
    )


def full_outer_join(
    base: DataFrame,
    inc: DataFrame,
    base_keys: Sequence[str],
    inc_keys: Sequence[str] | None = None,
    base_prefix: str = BASE_PREFIX,
    inc_prefix: str = INC_PREFIX,
    with_markers: bool = False,
) -> DataFrame:
    """Side-by-side full outer equi-join: all prefixed snapshot columns, then all increment ones.

    A row without partner appears once with NULL in every column of the other
    side. ``with_markers`` adds boolean ``__snapfold_base_present`` and
    ``__snapfold_inc_present`` columns that tell which sides a row carries.
    """
    p = pair_rows(base, inc, base_keys, inc_keys, base_prefix, inc_prefix)
    inc_schema = inc.schema
    base_only = p.base_only.select(
        *[col(c).alias(base_prefix + c) for c in p.base_columns],
        *null_columns(inc_schema, prefix=inc_prefix),
        F.lit(True).alias(BASE_PRESENT),
        F.lit(False).alias("__snapfold_inc_present"),
    )
    paired = p.with_increment.select(
        *[col(base_prefix + c) for c in p.base_columns],
        *[col(inc_prefix + c) for c in p.inc_columns],
        F.coalesce(col(BASE_PRESENT), F.lit(False)).alias(BASE_PRESENT),
        F.lit(True).alias("__snapfold_inc_present"),
    )
    out = paired.unionAll(base_only)
    if not with_markers:
        out = out.drop(BASE_PRESENT, "__snapfold_inc_present")
    return out


def classify_presence(
    base: DataFrame,
    inc: DataFrame,
    keys: Sequence[str] = ("hash_key",),
    presence_col: str | None = None,
) -> DataFrame:
    """Label every pairing as 'both', 'base_only' or 'increment_only'.

    Output: the key columns (the same on both sides of a pair) and ``presence``.
    With ``presence_col`` a side whose marker value is NULL or blank counts as
    absent, as the legacy extracts used a blank first column for "no row".
    """
    from snapfold.functions.text import is_blank

    p = pair_rows(base, inc, keys)
    bp, ip = p.base_prefix, p.inc_prefix
    present = col(BASE_PRESENT).isNotNull()
    label = F.when(present, F.lit("both")).otherwise(F.lit("increment_only"))
    if presence_col is not None:
        base_absent = col(bp + presence_col).isNull() | is_blank(col(bp + presence_col))
        inc_absent = col(ip + presence_col).isNull() | is_blank(col(ip + presence_col))
        label = (
            F.when(~present, F.lit("increment_only"))
            .when(base_absent & ~inc_absent, F.lit("increment_only"))
            .when(inc_absent & ~base_absent, F.lit("base_only"))
            .otherwise(F.lit("both"))
        )
    paired = p.with_increment.select(
        *[F.coalesce(col(bp + k), col(ip + k)).alias(k) for k in keys], label.alias("presence")
    )
    alone = p.base_only.select(*[col(k) for k in keys], F.lit("base_only").alias("presence"))
    return paired.unionAll(alone)
