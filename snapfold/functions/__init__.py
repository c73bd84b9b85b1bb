"""Column expressions: text cleaning, version parsing, UTC calendar arithmetic, keys.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it runs inside whole-stage code generation on the executors.
"""

from snapfold.functions.keys import composite_key
from snapfold.functions.text import blank_to_null, col, is_blank, normalize_name, strip_control
from snapfold.functions.timestamps import (
    parse_month_first_timestamp,
    truncate_to_second,
    utc_date,
    utc_hour_start,
)

__all__ = [
    "blank_to_null",
    "col",
    "composite_key",
    "is_blank",
    "normalize_name",
    "parse_month_first_timestamp",
    "strip_control",
    "truncate_to_second",
    "utc_date",
    "utc_hour_start",
]
