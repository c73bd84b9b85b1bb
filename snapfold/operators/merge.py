"""Picking the later row of every pairing: the heart of snapshot compaction.

For each joined row the first matching rule decides which whole row survives:

1. no increment row: the snapshot row;
2. no snapshot row: the increment row;
3. with ``presence_col``, a side whose marker is NULL or blank is absent,
   so the other side wins;
4. equal versions, or both NULL: the ``on_tie`` side (snapshot by default);
5. a NULL or earlier snapshot version: the increment row;
6. otherwise the snapshot row.

The whole row wins; columns are never mixed between sides, so a NULL in the
winner stays NULL. The result has the snapshot's names, order and types.
Versions may be timestamps or month-first text; text is parsed only to
compare and is written back unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from snapfold.functions.text import col, is_blank
from snapfold.functions.timestamps import parse_month_first_timestamp, truncate_to_second
from snapfold.operators.columns import check_same_layout, require_columns
from snapfold.operators.pairing import BASE_PRESENT, Pairing, pair_rows

TIES = ("base", "increment")
PRECISIONS = ("microsecond", "second")
ON_ERROR = ("raise", "null")

OUTCOMES = ("inserted", "updated", "stale", "tie", "untouched")


def comparable_version(
    value: Column, data_type, precision: str = "microsecond", on_error: str = "raise"
) -> Column:
    """A version column as an instant that compares at the requested precision.

    Text versions are parsed as month-first UTC text. NULL or blank text is
    NULL; any other unparsable text fails the job (``on_error='raise'``),
    because a silent NULL would let a real update lose.
    """
    if precision not in PRECISIONS:
        raise ValueError(f"precision must be one of {PRECISIONS}")
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    if isinstance(data_type, StringType):
        parsed = parse_month_first_timestamp(value)
        if on_error == "raise":
            bad = parsed.isNull() & value.isNotNull() & ~is_blank(value)
            parsed = F.when(
                bad, F.raise_error(F.concat(F.lit("unparsable version text: "), value)).cast("timestamp")
            ).otherwise(parsed)
        value = parsed
    if precision == "second":
        value = truncate_to_second(value)
    return value


def increment_wins(base_version: Column, inc_version: Column, on_tie: str = "base") -> Column:
    """Rules 4 to 6 for a pair whose two rows are both present."""
    if on_tie == "base":
        later = F.coalesce(inc_version > base_version, F.lit(False))
        return later | (base_version.isNull() & inc_version.isNotNull())
    if on_tie == "increment":
        base_later = F.coalesce(base_version > inc_version, F.lit(False))
        return ~(base_later | (inc_version.isNull() & base_version.isNotNull()))
    raise ValueError(f"on_tie must be one of {TIES}")


def _versions(p: Pairing, base: DataFrame, version: str, precision: str, on_error: str):
    dtype = base.schema[version].dataType
    b = comparable_version(col(p.base_prefix + version), dtype, precision, on_error)
    i = comparable_version(col(p.inc_prefix + version), dtype, precision, on_error)
    return b, i


def _take_increment(
    p: Pairing, base: DataFrame, version: str, on_tie: str, precision: str, on_error: str,
    presence_col: str | None,
) -> Column:
    b, i = _versions(p, base, version, precision, on_error)
    decided = increment_wins(b, i, on_tie)
    if presence_col is not None:
        bm, im = col(p.base_prefix + presence_col), col(p.inc_prefix + presence_col)
        base_absent = bm.isNull() | is_blank(bm)
        inc_absent = im.isNull() | is_blank(im)
        decided = (
            F.when(base_absent & ~inc_absent, F.lit(True))
            .when(inc_absent & ~base_absent, F.lit(False))
            .otherwise(decided)
        )
    return col(BASE_PRESENT).isNull() | decided


def merge_latest(
    base: DataFrame,
    inc: DataFrame,
    keys: Sequence[str] = ("hash_key",),
    version: str = "cdc_ts",
    on_tie: str = "base",
    precision: str = "microsecond",
    presence_col: str | None = None,
    on_error: str = "raise",
    with_source: bool = False,
    broadcast_keys_up_to: int = 1_000_000,
) -> DataFrame:
    """The next snapshot: per pairing, the whole later row (see module docs).

    Duplicate keys multiply: m snapshot and n increment rows of one key give
    m x n output rows. ``with_source`` adds ``from_increment`` (boolean).
    ``broadcast_keys_up_to`` bounds the increment key set that is broadcast
    instead of shuffling the snapshot (see :func:`pair_rows`).
    """
    require_columns(base, [*keys, version], "snapshot")
    require_columns(inc, [*keys, version], "increment")
    check_same_layout(base, inc)
    if presence_col is not None:
        require_columns(base, [presence_col], "snapshot")
    p = pair_rows(base, inc, keys, broadcast_keys_up_to=broadcast_keys_up_to)
    take_inc = _take_increment(p, base, version, on_tie, precision, on_error, presence_col)
    chosen = p.with_increment.withColumn("__snapfold_take_inc", take_inc)
    pick = F.col("__snapfold_take_inc")
    winners = chosen.select(
        *[
            F.when(pick, col(p.inc_prefix + c)).otherwise(col(p.base_prefix + c)).alias(c)
            for c in p.base_columns
        ],
        pick.alias("from_increment"),
    )
    untouched = p.base_only.select(*[col(c) for c in p.base_columns], F.lit(False).alias("from_increment"))
    out = winners.unionAll(untouched)
    if not with_source:
        out = out.drop("from_increment")
    return out


def merge_latest_prefer_increment(
    base: DataFrame, inc: DataFrame, keys: Sequence[str] = ("hash_key",), version: str = "cdc_ts", **kwargs
) -> DataFrame:
    """As :func:`merge_latest`, but the increment wins equal versions."""
    return merge_latest(base, inc, keys, version, on_tie="increment", **kwargs)


def pair_outcomes(
    base: DataFrame,
    inc: DataFrame,
    keys: Sequence[str] = ("hash_key",),
    version: str = "cdc_ts",
    extra: Sequence[str] = (),
) -> DataFrame:
    """One row per pairing with the outcome of applying the increment.

    ``inserted``: an unpaired increment row; ``untouched``: an unpaired
    snapshot row; for a pair, ``tie`` (equal or both NULL versions),
    ``updated`` (increment later, or only the snapshot's NULL) or ``stale``.
    ``extra`` columns are taken from the increment row, or from the snapshot
    row for ``untouched``.
    """
    require_columns(base, [*keys, version, *extra], "snapshot")
    require_columns(inc, [*keys, version, *extra], "increment")
    p = pair_rows(base, inc, keys)
    b, i = col(p.base_prefix + version), col(p.inc_prefix + version)
    outcome = (
        F.when(col(BASE_PRESENT).isNull(), F.lit("inserted"))
        .when((b == i) | (b.isNull() & i.isNull()), F.lit("tie"))
        .when(increment_wins(b, i), F.lit("updated"))
        .otherwise(F.lit("stale"))
    )
    paired = p.with_increment.select(
        *[col(p.inc_prefix + c).alias(c) for c in extra], outcome.alias("outcome")
    )
    alone = p.base_only.select(*[col(c) for c in extra], F.lit("untouched").alias("outcome"))
    return paired.unionAll(alone)


WEIGHT = "__snapfold_rows"


def _version_groups(df: DataFrame, keys: Sequence[str], version: str, extra: Sequence[str]) -> DataFrame:
    return df.groupBy(*[col(c) for c in (*keys, version, *extra)]).agg(F.count(F.lit(1)).alias(WEIGHT))


def outcome_counts(
    base: DataFrame,
    inc: DataFrame,
    keys: Sequence[str] = ("hash_key",),
    version: str = "cdc_ts",
    extra: Sequence[str] = (),
) -> DataFrame:
    """Row counts per outcome, as :func:`pair_outcomes` would count them, without building the pairs.

    Each side is first reduced to one row per (key, version, extra) with its
    row count; groups are paired and a pair of groups counts base rows x
    increment rows. A key repeated on both sides therefore costs the product
    of its distinct versions, not of its rows. Returns ``extra`` columns
    (from the increment, or the snapshot for 'untouched'), ``outcome`` and
    ``row_count``.
    """
    require_columns(base, [*keys, version, *extra], "snapshot")
    require_columns(inc, [*keys, version, *extra], "increment")
    p = pair_rows(_version_groups(base, keys, version, extra), _version_groups(inc, keys, version, extra), keys)
    b, i = col(p.base_prefix + version), col(p.inc_prefix + version)
    alone_inc = col(BASE_PRESENT).isNull()
    outcome = (
        F.when(alone_inc, F.lit("inserted"))
        .when((b == i) | (b.isNull() & i.isNull()), F.lit("tie"))
        .when(increment_wins(b, i), F.lit("updated"))
        .otherwise(F.lit("stale"))
    )
    rows = F.when(alone_inc, col(p.inc_prefix + WEIGHT)).otherwise(
        col(p.base_prefix + WEIGHT) * col(p.inc_prefix + WEIGHT)
    )
    paired = p.with_increment.select(
        *[col(p.inc_prefix + c).alias(c) for c in extra], outcome.alias("outcome"), rows.alias(WEIGHT)
    )
    alone = p.base_only.select(*[col(c) for c in extra], F.lit("untouched").alias("outcome"), col(WEIGHT))
    return paired.unionAll(alone).groupBy(*extra, "outcome").agg(F.sum(WEIGHT).alias("row_count"))


def winner_counts(
    base: DataFrame,
    inc: DataFrame,
    keys: Sequence[str] = ("hash_key",),
    version: str = "cdc_ts",
    extra: Sequence[str] = (),
    on_tie: str = "base",
) -> DataFrame:
    """Rows of the merged snapshot per ``extra`` values of the winning row, and how many came from the increment.

    Counted like :func:`outcome_counts`, from per-version row counts, so the
    merged rows themselves are never built. Returns ``extra``, ``row_count``
    and ``from_increment``.
    """
    require_columns(base, [*keys, version, *extra], "snapshot")
    require_columns(inc, [*keys, version, *extra], "increment")
    p = pair_rows(_version_groups(base, keys, version, extra), _version_groups(inc, keys, version, extra), keys)
    b, i = col(p.base_prefix + version), col(p.inc_prefix + version)
    alone_inc = col(BASE_PRESENT).isNull()
    take_inc = alone_inc | increment_wins(b, i, on_tie)
    rows = F.when(alone_inc, col(p.inc_prefix + WEIGHT)).otherwise(
        col(p.base_prefix + WEIGHT) * col(p.inc_prefix + WEIGHT)
    )
    paired = p.with_increment.select(
        *[F.when(take_inc, col(p.inc_prefix + c)).otherwise(col(p.base_prefix + c)).alias(c) for c in extra],
        rows.alias(WEIGHT),
        F.when(take_inc, rows).otherwise(F.lit(0)).alias("__snapfold_inc_rows"),
    )
    alone = p.base_only.select(*[col(c) for c in extra], col(WEIGHT), F.lit(0).cast("long").alias("__snapfold_inc_rows"))
    return paired.unionAll(alone).groupBy(*extra).agg(
        F.sum(WEIGHT).alias("row_count"), F.sum("__snapfold_inc_rows").alias("from_increment")
    )
