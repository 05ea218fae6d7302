"""Calendar alignment of keyed daily series.

A daily series is a DataFrame ``(*keys, date, values...)``. Positional
operators (fills, lags, rolling frames) need one row per key and day, so the
first step is always a dense calendar. All windows here share one
specification -- partition by the series keys, order by date -- so Spark
plans them as a single exchange and sort per stage.

Scale note: a partition of these windows is one series' calendar, bounded by
the length of history (days), not by raw data volume; raw volume is reduced by
the daily aggregations before anything reaches a window.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """Raised when a table that must have one row per key has more."""


def series_window(keys: Sequence[str], date_col: str = "date"):
    return Window.partitionBy(*keys).orderBy(date_col) if keys else Window.orderBy(date_col)


def date_bounds(df: DataFrame, keys: Sequence[str], date_col: str = "date") -> DataFrame:
    """First and last day per series (rows with null values still count)."""
    return (df.where(F.col(date_col).isNotNull())
              .groupBy(*keys)
              .agg(F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date")))


def calendar_spine(df: DataFrame, keys: Sequence[str], date_col: str = "date") -> DataFrame:
    """One row per series and calendar day from its first to its last day."""
    bounds = date_bounds(df, keys, date_col)
    return bounds.select(
        *keys,
        F.explode(F.sequence("first_date", "last_date", F.expr("INTERVAL 1 DAY"))).alias(date_col))


def assert_unique(df: DataFrame, keys: Sequence[str], what: str) -> None:
    """Fail when some key combination has two or more rows.

    Implemented as an aggregate plus ``limit(1)``: partial aggregation keeps the
    shuffle to one row per key, and only an offending example reaches the driver.
    """
    bad = (df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect())
    if bad:
        row = bad[0].asDict()
        raise DuplicateKeyError(f"{what}: {row['count']} rows for {{{', '.join(f'{k}={row[k]!r}' for k in keys)}}}")


def daily_grid(df: DataFrame, keys: Sequence[str], date_col: str = "date",
               check_unique: bool = True) -> DataFrame:
    """Left-join a series onto its dense calendar; added days hold nulls.

    Repeated days are rejected, since tied rows have no defined order for the
    positional operators that follow.
    """
    if check_unique:
        assert_unique(df, [*keys, date_col], "repeated series day")
    spine = calendar_spine(df, keys, date_col)
    return spine.join(df, [*keys, date_col], "left")


def forward_fill(cols: Iterable[str], keys: Sequence[str], date_col: str = "date") -> dict[str, Column]:
    """Carry the last non-null value forward without limit."""
    w = series_window(keys, date_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return {c: F.last(c, ignorenulls=True).over(w) for c in cols}


def backward_fill_leading(cols: Iterable[str], keys: Sequence[str], date_col: str = "date") -> dict[str, Column]:
    """Fill leading nulls with the series' first observation.

    Used after ``forward_fill`` (so only leading nulls remain). The whole-
    partition frame is evaluated once per partition, unlike a per-row
    ``rowsBetween(0, unboundedFollowing)`` frame, which is quadratic.
    """
    w = series_window(keys, date_col).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return {c: F.coalesce(F.col(c), F.first(c, ignorenulls=True).over(w)) for c in cols}


def zero_fill(cols: Iterable[str]) -> dict[str, Column]:
    return {c: F.coalesce(F.col(c), F.lit(0.0)) for c in cols}


def latest_rows(df: DataFrame, keys: Sequence[str], n: int | Column, date_col: str = "date",
                rank_col: str = "_rank") -> DataFrame:
    """The ``n`` latest rows per series by date (all rows when fewer).

    ``row_number`` over descending date with a constant bound plans as a
    ``WindowGroupLimit`` that trims each partition before the full sort.
    """
    w = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(F.col(date_col).desc())
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    limit = F.lit(n) if isinstance(n, int) else n
    return ranked.where(F.col(rank_col) <= limit)


def spread(rows: DataFrame, *columns: str) -> DataFrame:
    """``rows`` dealt by ``columns`` to more tasks than their size calls for.

    For groups of few rows with long work. Adaptive execution joins small partitions,
    which would put all groups into one task, but keeps a stated number of them.
    """
    return rows.repartition(4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)
