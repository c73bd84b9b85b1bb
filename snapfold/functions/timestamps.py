"""Row versions: parsing month-first text and UTC calendar arithmetic.

Versions are instants. Calendar cuts (day, hour, second) are computed on epoch
microseconds so they are UTC cuts whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapfold.functions.text import _as_column, strip_control

# Month-first version text: M-d-yyyy H:m:s with an optional fraction of 1 to 9
# digits; month, day, hour, minute and second take one or two digits.
MONTH_FIRST_PATTERN = (
    r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(?:\.([0-9]{1,9}))?\z"
)

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def parse_month_first_timestamp(value: Column | str) -> Column:
    """Parse month-first version text into a UTC instant.

    Leading and trailing characters up to U+0020 are ignored. The calendar is
    strict: month 13, February 30, hour 24 or second 60 give NULL, as do NULL,
    blank and any other text. Fractions beyond microseconds are truncated.
    """
    text = strip_control(_as_column(value))
    part = [F.regexp_extract(text, MONTH_FIRST_PATTERN, i) for i in range(1, 8)]
    month, day, year, hour, minute, second, fraction = part
    micros = F.when(fraction == F.lit(""), F.lit(0)).otherwise(
        F.substring(F.rpad(fraction, 6, "0"), 1, 6).try_cast("int")
    )
    whole_seconds = F.try_make_timestamp(
        year.try_cast("int"),
        month.try_cast("int"),
        day.try_cast("int"),
        hour.try_cast("int"),
        minute.try_cast("int"),
        second.try_cast("int"),
        F.lit("UTC"),
    )
    parsed = F.timestamp_micros(F.unix_micros(whole_seconds) + micros)
    well_formed = text.rlike(MONTH_FIRST_PATTERN) & (second.try_cast("int") < 60)
    return F.when(well_formed, parsed)


def utc_date(value: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    micros = F.unix_micros(_as_column(value))
    start = micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))  # a whole number of days, which division keeps exact
    return F.date_from_unix_date((start / F.lit(_MICROS_PER_DAY)).cast("int"))


def _truncate(value: Column | str, unit_micros: int) -> Column:
    micros = F.unix_micros(_as_column(value))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(unit_micros)))


def utc_hour_start(value: Column | str) -> Column:
    """An instant truncated to the whole UTC hour."""
    return _truncate(value, _MICROS_PER_HOUR)


def truncate_to_second(value: Column | str) -> Column:
    """A timestamp (zoned or not) truncated to the whole second; no zone offset splits a second."""
    return F.date_trunc("second", _as_column(value))
