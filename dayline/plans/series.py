"""Series API jobs: daily anchors and covariates, bounds, grids, audits.

Input is ``series_points``: the records of saved series API responses, one per
series and period, values as text, with re-deliveries and revisions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayline.functions.parse import parse_iso_day, parse_number, series_column_name
from dayline.operators.align import daily_grid, forward_fill
from dayline.operators.series import latest_per_day, parsed_records, process_daily
from dayline.plans.sqlparts import iso_day, number
from dayline.session import table_path
from dayline.sources.tables import read_table, write_table


class SeriesError(ValueError):
    """A series selection is empty or holds an unparseable period."""


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "series_points")


def _nonempty(df: DataFrame, what: str) -> DataFrame:
    if df.limit(1).count() == 0:
        raise SeriesError(f"no records selected for {what}")
    return df


def price_series_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean hub price per series and trading day (the price anchor)."""
    recs = _nonempty(_points(spark, tables_dir).where(F.col("process") == "SPOT"), "SPOT prices")
    out = latest_per_day(parsed_records(recs), ["series_id"], out_col="henry_hub")
    return write_table(out, table_path(spark, tables_dir, "price_daily"))


def feedgas_series_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One feedgas value per terminal and day (the flow anchor)."""
    out = process_daily(_points(spark, tables_dir), "FEEDGAS", "terminal", "area", "feedgas_bcf_d")
    return write_table(out, table_path(spark, tables_dir, "feedgas_daily"))


def exports_series_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One export value per terminal and day (a flow covariate)."""
    out = process_daily(_points(spark, tables_dir), "EXPORTS", "terminal", "area", "exports_bcf_d")
    return write_table(out, table_path(spark, tables_dir, "exports_daily"))


def _latest_sql(process: str, key: str, key_from: str, out: str) -> str:
    return f"""
WITH p AS (
  SELECT {key_from} AS {key}, {iso_day('period')} AS date, {number('value')} AS v, fetched_at
  FROM series_points WHERE process = '{process}')
SELECT {key}, date, arg_max(v, (fetched_at, v)) AS {out}
FROM p WHERE date IS NOT NULL AND v IS NOT NULL GROUP BY {key}, date
"""


PRICE_SERIES_DAILY_SQL = _latest_sql("SPOT", "series_id", "series_id", "henry_hub")
FEEDGAS_SERIES_DAILY_SQL = _latest_sql("FEEDGAS", "terminal", "area", "feedgas_bcf_d")
EXPORTS_SERIES_DAILY_SQL = _latest_sql("EXPORTS", "terminal", "area", "exports_bcf_d")


def named_series(points: DataFrame, series_id: str) -> DataFrame:
    """One series as ``(date, <series column>)``; any bad period is an error.

    Null values are kept; repeats and revisions are not merged.
    """
    col = series_column_name(series_id)
    recs = points.where(F.col("series_id") == series_id).select(
        F.col("period"), parse_iso_day("period").alias("date"), parse_number("value").alias(col))
    bad = recs.where(F.col("date").isNull()).select("period").limit(1).collect()
    if bad:
        raise SeriesError(f"series {series_id}: unparseable period {bad[0]['period']!r}")
    if recs.limit(1).count() == 0:
        raise SeriesError(f"series {series_id}: no rows")
    return recs.select("date", col)


def named_series_strict(spark: SparkSession, tables_dir: str,
                        series_id: str = "NG.FG.KESTREL-0000.D") -> DataFrame:
    """The generic series load for one id, failing on any bad period."""
    out = named_series(_points(spark, tables_dir), series_id)
    return write_table(out, table_path(spark, tables_dir, f"series_{series_column_name(series_id)}"))


def series_range(points: DataFrame, start: str, end: str | None = None, **facets: str) -> DataFrame:
    """Records of the given facet values whose period falls in [start, end]."""
    recs = points
    for name, value in facets.items():
        recs = recs.where(F.col(name) == value)
    recs = recs.select("series_id", parse_iso_day("period").alias("date"), "value", "fetched_at")
    cond = F.col("date") >= F.lit(dt.date.fromisoformat(start))
    if end:
        cond = cond & (F.col("date") <= F.lit(dt.date.fromisoformat(end)))
    return recs.where(cond)


def series_range_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FEEDGAS daily records dated within 2023."""
    return series_range(_points(spark, tables_dir), "2023-01-01", "2023-12-31",
                        process="FEEDGAS", frequency="daily")


SERIES_RANGE_FILTER_SQL = f"""
SELECT series_id, date, value, fetched_at FROM (
  SELECT *, {iso_day('period')} AS date FROM series_points
  WHERE process = 'FEEDGAS' AND frequency = 'daily')
WHERE date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
"""


def series_date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last day, distinct days and rows of every series."""
    recs = _points(spark, tables_dir).select("series_id", parse_iso_day("period").alias("date"))
    return (recs.where(F.col("date").isNotNull()).groupBy("series_id")
                .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                     F.count_distinct("date").alias("n_days"), F.count(F.lit(1)).alias("n_rows")))


SERIES_DATE_BOUNDS_SQL = f"""
SELECT series_id, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date) AS n_days, count(*) AS n_rows
FROM (SELECT series_id, {iso_day('period')} AS date FROM series_points)
WHERE date IS NOT NULL GROUP BY series_id
"""


def series_duplicate_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series days with two or more parseable records."""
    recs = parsed_records(_points(spark, tables_dir))
    return (recs.where(F.col("date").isNotNull() & F.col("number").isNotNull())
                .groupBy("series_id", "date")
                .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("number").alias("n_values"),
                     F.min("fetched_at").alias("first_fetched"), F.max("fetched_at").alias("last_fetched"))
                .where(F.col("n_rows") >= 2))


SERIES_DUPLICATE_DATES_SQL = f"""
SELECT series_id, date, count(*) AS n_rows, count(DISTINCT v) AS n_values,
       min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
FROM (SELECT series_id, {iso_day('period')} AS date, {number('value')} AS v, fetched_at FROM series_points)
WHERE date IS NOT NULL AND v IS NOT NULL
GROUP BY series_id, date HAVING count(*) >= 2
"""


def series_daily_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hub price series on a dense calendar, null on days without a price."""
    prices = price_series_daily(spark, tables_dir)
    return daily_grid(prices, ["series_id"]).select("series_id", "date", "henry_hub")


SERIES_DAILY_GRID_SQL = f"""
WITH prices AS ({PRICE_SERIES_DAILY_SQL}),
spine AS (
  SELECT series_id, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM prices GROUP BY series_id)
SELECT s.series_id, s.date, p.henry_hub FROM spine s LEFT JOIN prices p USING (series_id, date)
"""


def feedgas_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each terminal's feedgas on a dense calendar, gaps carried forward."""
    feed = feedgas_series_daily(spark, tables_dir)
    grid = daily_grid(feed, ["terminal"])
    return grid.select("terminal", "date",
                       forward_fill(["feedgas_bcf_d"], ["terminal"])["feedgas_bcf_d"].alias("y"),
                       F.col("feedgas_bcf_d").isNotNull().alias("observed"))


FEEDGAS_GAP_FILL_SQL = f"""
WITH feed AS ({FEEDGAS_SERIES_DAILY_SQL}),
spine AS (
  SELECT terminal, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM feed GROUP BY terminal)
SELECT s.terminal, s.date,
       last_value(f.feedgas_bcf_d IGNORE NULLS) OVER (PARTITION BY s.terminal ORDER BY s.date
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS y,
       f.feedgas_bcf_d IS NOT NULL AS observed
FROM spine s LEFT JOIN feed f USING (terminal, date)
"""


NAMED_SERIES_STRICT_SQL = f"""
SELECT {iso_day('period')} AS date, {number('value')} AS ng_fg_kestrel_0000_d
FROM series_points WHERE series_id = 'NG.FG.KESTREL-0000.D'
"""
