"""Calendar fields of a day and horizon date arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_columns(date_col: str = "date") -> dict[str, Column]:
    """``dow`` (Monday 0 .. Sunday 6), ``month`` (1-12), ``is_wknd`` (dow >= 5)."""
    d = F.col(date_col)
    dow = F.weekday(d).cast("int")
    return {
        "dow": dow,
        "month": F.month(d).cast("int"),
        "is_wknd": (dow >= 5).cast("int"),
    }


def target_date(date_col: str | Column, horizon: int | Column) -> Column:
    """The day ``horizon`` calendar days after the input day."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.date_add(d, horizon)
