"""Column shaping: prefixing, slicing and conforming to a target layout.

All of these are projections, so Catalyst keeps column pruning and predicate
pushdown through them (unlike a round trip through an RDD).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapfold.functions.keys import composite_key
from snapfold.functions.text import col, is_blank
from snapfold.functions.timestamps import parse_month_first_timestamp


class SchemaMismatchError(ValueError):
    """Two tables that must share a layout do not."""


def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    """Prefix every column name, keeping order, type and nullability."""
    return df.select([col(c).alias(prefix + c) for c in df.columns])


def strip_prefix(df: DataFrame, prefix: str) -> DataFrame:
    """Remove ``prefix`` from the names of the columns that carry it."""
    return df.select(
        [col(c).alias(c[len(prefix):]) if c.startswith(prefix) else col(c) for c in df.columns]
    )


def slice_columns(df: DataFrame, start: int, length: int) -> DataFrame:
    """Project ``length`` consecutive columns beginning at position ``start`` (0-based)."""
    width = len(df.columns)
    if start < 0 or length < 0 or start + length > width:
        raise IndexError(f"slice [{start}, {start + length}) is outside the {width} columns")
    return df.select([col(c) for c in df.columns[start:start + length]])


def require_columns(df: DataFrame, names: Iterable[str], what: str = "table") -> None:
    """Fail early, with the missing names, when ``df`` lacks any of ``names``."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise SchemaMismatchError(f"{what} lacks column(s) {missing}")


def _same_names(df: DataFrame, schema: StructType, what: str) -> None:
    wanted = [f.name for f in schema.fields]
    missing = [n for n in wanted if n not in df.columns]
    extra = [n for n in df.columns if n not in wanted]
    if missing or extra:
        raise SchemaMismatchError(f"{what}: missing columns {missing}, unexpected columns {extra}")


def conform_schema(df: DataFrame, schema: StructType, what: str = "table") -> DataFrame:
    """Give ``df`` the names, order and types of ``schema``.

    Columns are matched by exact name. A missing or an extra column is an
    error: filling a missing column with NULL would erase values in a merge.
    """
    _same_names(df, schema, what)
    return df.select([col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def check_same_layout(base: DataFrame, other: DataFrame, what: str = "increment") -> None:
    """Fail unless ``other`` has the names, order and types of ``base``."""
    left = [(f.name, f.dataType) for f in base.schema.fields]
    right = [(f.name, f.dataType) for f in other.schema.fields]
    if left != right:
        diff = [
            (a, b) for a, b in zip(left, right, strict=False) if a != b
        ] or f"{len(left)} versus {len(right)} columns"
        raise SchemaMismatchError(f"{what} layout differs from the snapshot's: {diff}")


def null_columns(schema: StructType, names: Sequence[str] | None = None, prefix: str = ""):
    """Typed NULL columns, one per field of ``schema`` (optionally only ``names``)."""
    fields = [f for f in schema.fields if names is None or f.name in names]
    return [F.lit(None).cast(f.dataType).alias(prefix + f.name) for f in fields]


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores appended until ``df`` has no such column, whatever the case of its letters."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def with_composite_key(df: DataFrame, columns: Sequence[str], out: str, encoding: str = "json") -> DataFrame:
    """Add ``out``: one text key built from ``columns`` (see :func:`snapfold.functions.composite_key`)."""
    return df.withColumn(out, composite_key(columns, encoding))


def normalize_cdc_timestamp(df: DataFrame, column: str = "cdc_ts", on_error: str = "raise") -> DataFrame:
    """Replace month-first version text in ``column`` with UTC timestamps.

    NULL or blank text becomes NULL. Other text that does not parse fails the
    job by default, since a silently NULL version would let a real update
    lose; ``on_error='null'`` turns it into NULL instead.
    """
    if on_error not in ("raise", "null"):
        raise ValueError("on_error must be 'raise' or 'null'")
    text = col(column)
    parsed = parse_month_first_timestamp(text)
    if on_error == "raise":
        bad = parsed.isNull() & text.isNotNull() & ~is_blank(text)
        parsed = F.when(
            bad, F.raise_error(F.concat(F.lit(f"unparsable version text in {column}: "), text)).cast("timestamp")
        ).otherwise(parsed)
    return df.withColumn(column, parsed)
