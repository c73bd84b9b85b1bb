"""Text cleaning with the legacy extract rules.

The extracts were produced by JVM code whose ``trim`` removes every character
up to U+0020 (spaces, tabs, newlines and other control characters), while
Spark's ``trim`` removes only spaces. These helpers apply the wider rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character from U+0000 to U+0020: what the legacy trim strips.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))


def col(name: str) -> Column:
    """Reference a top-level column by its exact name, even if it holds a dot."""
    return F.col("`" + name.replace("`", "``") + "`")


def _as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def strip_control(value: Column | str) -> Column:
    """Remove leading and trailing characters up to U+0020; NULL stays NULL."""
    return F.trim(_as_column(value), F.lit(CONTROL_AND_SPACE))


def is_blank(value: Column | str) -> Column:
    """True for text that is empty or only characters up to U+0020; NULL for NULL."""
    return strip_control(value) == F.lit("")


def blank_to_null(value: Column | str) -> Column:
    """Strip characters up to U+0020 and turn the empty result into NULL."""
    stripped = strip_control(value)
    return F.when(stripped == F.lit(""), F.lit(None).cast("string")).otherwise(stripped)


def normalize_name(value: Column | str) -> Column:
    """Strip characters up to U+0020 and lower-case (Unicode, locale-free)."""
    return F.lower(strip_control(value))
