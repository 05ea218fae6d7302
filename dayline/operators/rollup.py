"""Vessel event logs -> typed events -> daily counts.

The event log is the one input whose size grows with raw volume, so every
rollup is a single ``groupBy(*keys, date).agg(...)``: all counts come out of
one pass with map-side partial aggregation, and the exact distinct-vessel
count is planned by Spark as a two-stage distinct aggregation on
``(*keys, date, vessel)``. A hot key (one terminal holding a large share of
rows) is split across days and across those partial aggregates, so no single
task receives all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayline.functions.events import ID_COLUMNS, TIME_COLUMNS, first_non_null, is_arrival, is_departure
from dayline.functions.parse import parse_event_time


def clean_events(raw: DataFrame, time_columns: Sequence[str] = TIME_COLUMNS,
                 id_columns: Sequence[str] = ID_COLUMNS) -> DataFrame:
    """Typed events: rows whose event time parses, repeats kept.

    Columns: source_file, event_time, date, terminal, event_type, vessel,
    is_departure, is_arrival (missing input columns become null).
    """
    def opt(c: str):
        return F.col(c) if c in raw.columns else F.lit(None).cast("string")

    event_time = parse_event_time(first_non_null(raw, time_columns))
    typed = raw.select(
        opt("source_file").alias("source_file"),
        event_time.alias("event_time"),
        opt("terminal").alias("terminal"),
        opt("event_type").alias("event_type"),
        first_non_null(raw, id_columns).alias("vessel"),
    ).where(F.col("event_time").isNotNull())
    return typed.select(
        "source_file", "event_time", F.to_date("event_time").alias("date"), "terminal",
        "event_type", "vessel",
        is_departure("event_type").alias("is_departure"),
        is_arrival("event_type").alias("is_arrival"))


def daily_event_counts(raw: DataFrame, keys: Sequence[str] = (), id_col: str | None = "vessel_id",
                       event_col: str | None = "event_type",
                       time_columns: Sequence[str] = TIME_COLUMNS) -> DataFrame:
    """Daily ``departures``, ``arrivals`` and ``unique_vessels`` per key.

    ``event_col=None`` (no file carries an event label) counts every kept row
    as a departure and yields no ``arrivals`` column; ``id_col=None`` yields no
    ``unique_vessels`` column. Rows whose event time does not parse are dropped.
    """
    event_time = parse_event_time(first_non_null(raw, time_columns))
    kept = raw.select(*keys, F.to_date(event_time).alias("date"),
                      *( [F.col(event_col)] if event_col else []),
                      *( [F.col(id_col)] if id_col else [])).where(F.col("date").isNotNull())
    aggs = []
    if event_col:
        aggs += [F.count_if(is_departure(event_col)).alias("departures"),
                 F.count_if(is_arrival(event_col)).alias("arrivals")]
    else:
        aggs.append(F.count(F.lit(1)).alias("departures"))
    if id_col:
        aggs.append(F.count_distinct(id_col).alias("unique_vessels"))
    return kept.groupBy(*keys, "date").agg(*aggs)


def approx_daily_vessels(raw: DataFrame, keys: Sequence[str], id_col: str = "vessel_id",
                         log_registers: int = 12, time_columns: Sequence[str] = TIME_COLUMNS) -> DataFrame:
    """HyperLogLog estimate of distinct vessels per key and day.

    Sketches merge map-side. One holds the few vessels of a quiet day as a short
    list, and at most 2^``log_registers`` bytes however large the fleet is (12: a
    relative standard deviation of 0.02).
    """
    event_time = parse_event_time(first_non_null(raw, time_columns))
    kept = raw.select(*keys, F.to_date(event_time).alias("date"), id_col).where(F.col("date").isNotNull())
    # hashes, since a sketch skips empty text
    vessel = F.when(F.col(id_col).isNotNull(), F.xxhash64(id_col))
    return kept.groupBy(*keys, "date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(vessel, log_registers)).cast("bigint").alias("unique_vessels_est"))


def label_profile(raw: DataFrame, event_col: str = "event_type") -> DataFrame:
    """Each distinct label (null included) with its row count and classes."""
    return (raw.groupBy(event_col).agg(F.count(F.lit(1)).alias("n_rows"))
               .select(event_col, "n_rows",
                       is_departure(event_col).alias("is_departure"),
                       is_arrival(event_col).alias("is_arrival")))


def file_headers(raw: DataFrame, time_columns: Sequence[str] = TIME_COLUMNS,
                 id_columns: Sequence[str] = ID_COLUMNS, event_col: str = "event_type") -> DataFrame:
    """Per source file: the columns its header resolves to, rows and bad times.

    A file carries a column when any of its rows has it non-null. One
    aggregation computes, per file, a carried flag and a bad-time count for
    every candidate; the resolved column then picks its own count.
    """
    present_t = [c for c in time_columns if c in raw.columns]
    present_i = [c for c in id_columns if c in raw.columns]
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.max(F.col(c).isNotNull()).alias(f"_has_{c}") for c in {*present_t, *present_i, event_col}
             if c in raw.columns]
    aggs += [F.count_if(parse_event_time(c).isNull()).alias(f"_bad_{c}") for c in present_t]
    per_file = raw.groupBy("source_file").agg(*aggs)

    def first_carried(cands):
        expr = F.lit(None).cast("string")
        for c in reversed(cands):
            expr = F.when(F.col(f"_has_{c}"), F.lit(c)).otherwise(expr)
        return expr

    bad = F.col("n_rows")  # no time column carried: every row lacks a time
    for c in reversed(present_t):
        bad = F.when(F.col(f"_has_{c}"), F.col(f"_bad_{c}")).otherwise(bad)
    has_event = F.col(f"_has_{event_col}") if event_col in raw.columns else F.lit(False)
    return per_file.select(
        "source_file",
        first_carried(present_t).alias("time_column"),
        has_event.alias("has_event_type"),
        first_carried(present_i).alias("id_column"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
        bad.cast("bigint").alias("n_bad_time"))
