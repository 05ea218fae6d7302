"""Series API records -> clean daily values.

Records arrive as text (``period``, ``value``) with re-deliveries and
revisions. The daily value of a series day is the latest fetched record, ties
broken by the larger value. Two hash aggregations find it (the largest value of
each fetch, then that of the last fetch); both combine map-side, so the raw
records are never sorted and a hot series day costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayline.functions.parse import parse_iso_day, parse_number


def parsed_records(records: DataFrame) -> DataFrame:
    """Add ``date`` (lenient ISO day) and ``number`` (lenient numeric value)."""
    return records.withColumns({
        "date": parse_iso_day("period"),
        "number": parse_number("value"),
    })


def latest_per_day(records: DataFrame, keys: Sequence[str], value_col: str = "number",
                   out_col: str = "value", keep_fetched: bool = False) -> DataFrame:
    """One row per (*keys, date): latest ``fetched_at`` wins, ties take the larger value.

    Rows with a null date or value are dropped first; exact repeats collapse.
    """
    fetches = (records.where(F.col("date").isNotNull() & F.col(value_col).isNotNull())
                      .groupBy(*keys, "date", "fetched_at").agg(F.max(value_col).alias("_v")))
    kept = [F.max("fetched_at").alias("fetched_at")] if keep_fetched else []
    return fetches.groupBy(*keys, "date").agg(F.max_by("_v", "fetched_at").alias(out_col), *kept)


def process_daily(series_points: DataFrame, process: str, key: str, key_from: str,
                  out_col: str) -> DataFrame:
    """Daily values of one API process (SPOT, FEEDGAS, EXPORTS) keyed by ``key``."""
    recs = (series_points.where(F.col("process") == process)
                         .select(F.col(key_from).alias(key), "period", "value", "fetched_at"))
    return latest_per_day(parsed_records(recs), [key], out_col=out_col)
