"""Event-label classification and column resolution for vessel event feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Event-time columns, in order of preference, as the feeds name them.
TIME_COLUMNS = ("timestamp", "time", "datetime", "ts")
# Wider header candidates accepted when reading raw CSV files (case-sensitive).
CSV_TIME_COLUMNS = ("timestamp", "time", "datetime", "ts", "Timestamp", "DateTime")
# Vessel identifier columns, in order of preference.
ID_COLUMNS = ("vessel_id", "mmsi", "imo")
CSV_ID_COLUMNS = ("vessel_id", "mmsi", "MMSI", "imo", "IMO")


def is_departure(label: Column | str) -> Column:
    """Label upper-cased (Unicode mapping, no trim) contains 'DEP'; null -> false."""
    c = F.col(label) if isinstance(label, str) else label
    return F.coalesce(F.upper(c).contains("DEP"), F.lit(False))


def is_arrival(label: Column | str) -> Column:
    """Label upper-cased contains 'ARR'; null -> false."""
    c = F.col(label) if isinstance(label, str) else label
    return F.coalesce(F.upper(c).contains("ARR"), F.lit(False))


def first_non_null(df: DataFrame, candidates: Sequence[str]) -> Column:
    """Row-wise first non-null of the candidate columns that exist in ``df``."""
    present = [F.col(c) for c in candidates if c in df.columns]
    if not present:
        return F.lit(None).cast("string")
    return present[0] if len(present) == 1 else F.coalesce(*present)


def carried_column(df: DataFrame, candidates: Sequence[str]) -> str | None:
    """First candidate column that holds a non-null value anywhere in ``df``.

    Each probe is ``where(c IS NOT NULL).limit(1)``: the null filter is pushed
    to the Parquet scan, so row groups whose statistics say "all null" are
    skipped, and the probe stops at the first hit.
    """
    for c in candidates:
        if c in df.columns and df.where(F.col(c).isNotNull()).select(c).limit(1).count() > 0:
            return c
    return None
