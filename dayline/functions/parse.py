"""Lenient parsing of text delivered by market APIs and event feeds.

Everything here is a Column expression (JVM-side, inside whole-stage codegen):
a value that does not match the accepted shape becomes null instead of
failing the job, and impossible calendar dates (``2023-02-30``) are caught by
``try_cast``. Strict variants are built on top by checking for nulls.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO day, optionally followed by a space or 'T' and a time of day that may
# end in 'Z' or a +/-HH:MM offset. Group 1 is the day, group 2 the time.
ISO_DAY_PATTERN = (r"^(\d{4}-\d{2}-\d{2})"
                   r"(?:[ T](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)(?:Z|[+-]\d{2}:\d{2})?)?\z")

# An event time: ISO day, a space or 'T', hours and minutes, optional seconds,
# optional 'Z' or +/-HH:MM offset. Groups: day, HH:MM, :SS.
EVENT_TIME_PATTERN = (r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2})(:\d{2})?"
                      r"(?:Z|[+-]\d{2}:\d{2})?\z")

# A decimal or scientific number (3.210, -1.2340E+00, .5); no NaN or infinity.
NUMBER_PATTERN = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_day(c: Column | str) -> Column:
    """Day of an ISO date/time text; the offset is dropped, the written day kept.

    A time part, when present, must itself be a valid time of day.
    """
    text = _col(c)
    day = F.regexp_extract(text, ISO_DAY_PATTERN, 1)
    clock = F.regexp_extract(text, ISO_DAY_PATTERN, 2)
    parsed_day = day.try_cast("date")
    clock_ok = (clock == "") | F.concat_ws(" ", day, clock).try_cast("timestamp_ntz").isNotNull()
    return F.when(text.rlike(ISO_DAY_PATTERN) & clock_ok, parsed_day)


def parse_event_time(c: Column | str) -> Column:
    """Wall-clock event time (TIMESTAMP_NTZ); offset dropped, seconds default 0.

    ``2024-01-01T23:30:00-05:00`` stays at 23:30 on January 1: the local
    wall clock is what the daily rollups count by.
    """
    text = _col(c)
    # one rewrite to "day HH:MM[:SS]" (offset dropped); the cast checks the calendar
    stamp = F.regexp_replace(text, EVENT_TIME_PATTERN, "$1 $2$3")
    return F.when(text.rlike(EVENT_TIME_PATTERN), stamp.try_cast("timestamp_ntz"))


def parse_number(c: Column | str) -> Column:
    """Number in decimal or scientific text; null, empty, NA, '-', NaN -> null."""
    text = _col(c)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def null_non_finite(c: Column | str) -> Column:
    """NaN and +/-infinity become null (models treat them as missing)."""
    x = _col(c)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def series_column_name(series_id: str) -> str:
    """Column name for a series id: lower case, non-alphanumeric runs -> '_'.

    ``NG.FG.KESTREL-0000.D`` -> ``ng_fg_kestrel_0000_d``.
    """
    return re.sub(r"[^a-z0-9]+", "_", series_id.lower())
