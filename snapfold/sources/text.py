"""Text dumps of rows, one line per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfold.functions.text import col


def row_text(df: DataFrame) -> Column:
    """A row as ``[v1,v2,...]``: every cell as Spark text, NULL written as ``null``.

    Nothing is escaped, so a comma inside a value is indistinguishable from a
    separator; the dump is for people and diff tools, not for parsing back.
    """
    cells = [F.coalesce(col(c).cast("string"), F.lit("null")) for c in df.columns]
    return F.concat(F.lit("["), F.concat_ws(",", *cells), F.lit("]"))


def sink_text_rows(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write every row of ``df`` as one ``[v1,v2,...]`` line under ``path``."""
    df.select(row_text(df).alias("value")).write.mode(mode).text(path)
