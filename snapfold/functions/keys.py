"""Composite record keys built from several columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapfold.functions.text import col

ENCODINGS = ("json", "concat")


def composite_key(columns: Sequence[str], encoding: str = "json") -> Column:
    """One text key from several columns, in the order given.

    ``json`` writes a JSON array of the parts as strings (NULL as ``null``); two
    rows get equal keys exactly when every part is equal as text. ``concat``
    is the legacy key: the parts' text glued together without a separator, so
    ('1', '23') and ('12', '3') collide, and any NULL part gives a NULL key.
    """
    if not columns:
        raise ValueError("a composite key needs at least one column")
    parts = [col(c).cast("string") for c in columns]
    if encoding == "json":
        return F.to_json(F.array(*parts))
    if encoding == "concat":
        return F.concat(*parts)
    raise ValueError(f"unknown key encoding {encoding!r}; use one of {ENCODINGS}")
