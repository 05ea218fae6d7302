"""Vessel event jobs: clean events, daily rollups, label and header audits.

Input is the ``vessel_events`` table: rows of many event CSV files unioned by
column name, with a ``source_file`` column. Each feed names its time and
vessel columns differently; a row's event time is its first non-null time
column, which is the column its file's header resolves to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayline.functions.events import ID_COLUMNS, carried_column
from dayline.operators.align import calendar_spine
from dayline.operators.identities import vessel_groups
from dayline.operators.port_calls import port_calls
from dayline.operators.rollup import (approx_daily_vessels, clean_events, daily_event_counts,
                                      file_headers, label_profile)
from dayline.plans.sqlparts import EVENT_TEXT, event_time
from dayline.session import table_path
from dayline.sources.event_contents import read_event_contents, vessel_column
from dayline.sources.tables import read_table, write_table


class NoInputError(ValueError):
    """The job's input selection is empty."""


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vessel_events")


def rollup_events(raw: DataFrame, keys=()) -> DataFrame:
    """Daily counts with the event and vessel columns resolved over the input.

    The event column is used when some row carries it (else every row is a
    departure and there is no ``arrivals``); the vessel column is the first of
    vessel_id, mmsi, imo that some row carries.
    """
    if raw.limit(1).count() == 0:
        raise NoInputError("no event rows match the input selection")
    event_col = carried_column(raw, ["event_type"])
    id_col = carried_column(raw, ID_COLUMNS)
    return daily_event_counts(raw, keys=keys, id_col=id_col, event_col=event_col)


def vessel_event_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily departures, arrivals and unique vessels over all event files."""
    out = rollup_events(_events(spark, tables_dir))
    return write_table(out, table_path(spark, tables_dir, "ais_daily"))


VESSEL_EVENT_ROLLUP_SQL = f"""
WITH kept AS (
  SELECT CAST({event_time(EVENT_TEXT)} AS DATE) AS date, event_type, vessel_id
  FROM vessel_events)
SELECT date,
       count(*) FILTER (WHERE coalesce(contains(upper(event_type), 'DEP'), false)) AS departures,
       count(*) FILTER (WHERE coalesce(contains(upper(event_type), 'ARR'), false)) AS arrivals,
       count(DISTINCT vessel_id) AS unique_vessels
FROM kept WHERE date IS NOT NULL GROUP BY date
"""


def terminal_event_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily departures, arrivals and unique vessels per terminal."""
    out = daily_event_counts(_events(spark, tables_dir), keys=["terminal"],
                             id_col="vessel_id", event_col="event_type")
    return write_table(out, table_path(spark, tables_dir, "terminal_daily_counts"))


TERMINAL_EVENT_ROLLUP_SQL = f"""
WITH kept AS (
  SELECT terminal, CAST({event_time(EVENT_TEXT)} AS DATE) AS date, event_type, vessel_id
  FROM vessel_events)
SELECT terminal, date,
       count(*) FILTER (WHERE coalesce(contains(upper(event_type), 'DEP'), false)) AS departures,
       count(*) FILTER (WHERE coalesce(contains(upper(event_type), 'ARR'), false)) AS arrivals,
       count(DISTINCT vessel_id) AS unique_vessels
FROM kept WHERE date IS NOT NULL GROUP BY terminal, date
"""


def vessel_events_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed events from mixed-header files, one row per row with a valid time."""
    return clean_events(_events(spark, tables_dir))


VESSEL_EVENTS_CLEAN_SQL = f"""
SELECT source_file, t AS event_time, CAST(t AS DATE) AS date, terminal, event_type,
       coalesce(vessel_id, mmsi, imo) AS vessel,
       coalesce(contains(upper(event_type), 'DEP'), false) AS is_departure,
       coalesce(contains(upper(event_type), 'ARR'), false) AS is_arrival
FROM (SELECT *, {event_time(EVENT_TEXT)} AS t FROM vessel_events)
WHERE t IS NOT NULL
"""


def positions_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rollup of position files (ts and mmsi only): every kept row is a departure.

    The feed's header has no event label, so no label is read even if a stray
    row carries one; vessels are counted by mmsi and there is no arrivals column.
    """
    raw = _events(spark, tables_dir).where(F.col("source_file").startswith("ais_positions_"))
    if raw.limit(1).count() == 0:
        raise NoInputError("no position files")
    return daily_event_counts(raw, id_col="mmsi", event_col=None)


POSITIONS_ROLLUP_SQL = f"""
SELECT CAST({event_time(EVENT_TEXT)} AS DATE) AS date, count(*) AS departures,
       count(DISTINCT mmsi) AS unique_vessels
FROM vessel_events WHERE starts_with(source_file, 'ais_positions_')
  AND {event_time(EVENT_TEXT)} IS NOT NULL
GROUP BY 1
"""


def event_label_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct event label with its row count and departure/arrival classes."""
    return label_profile(_events(spark, tables_dir))


EVENT_LABEL_PROFILE_SQL = """
SELECT event_type, count(*) AS n_rows,
       coalesce(contains(upper(event_type), 'DEP'), false) AS is_departure,
       coalesce(contains(upper(event_type), 'ARR'), false) AS is_arrival
FROM vessel_events GROUP BY event_type
"""


def event_file_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event file: resolved time, event and vessel columns, rows, bad times."""
    return file_headers(_events(spark, tables_dir))


def _first_carried_sql(cands):
    parts = " ".join(f"WHEN bool_or(\"{c}\" IS NOT NULL) THEN '{c}'" for c in cands)
    return f"CASE {parts} END"


def _bad_time_sql(cands):
    parts = []
    for c in cands:
        quoted = f'"{c}"'
        parts.append(f"WHEN bool_or({quoted} IS NOT NULL) "
                     f"THEN count(*) FILTER (WHERE {event_time(quoted)} IS NULL)")
    parts = " ".join(parts)
    return f"CASE {parts} ELSE count(*) END"


EVENT_FILE_HEADERS_SQL = f"""
SELECT source_file,
       {_first_carried_sql(['timestamp', 'time', 'datetime', 'ts'])} AS time_column,
       bool_or(event_type IS NOT NULL) AS has_event_type,
       {_first_carried_sql(['vessel_id', 'mmsi', 'imo'])} AS id_column,
       count(*) AS n_rows,
       {_bad_time_sql(['timestamp', 'time', 'datetime', 'ts'])} AS n_bad_time
FROM vessel_events GROUP BY source_file
"""


def unique_vessels_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct vessels per terminal and day (HyperLogLog++)."""
    return approx_daily_vessels(_events(spark, tables_dir), keys=["terminal"])


def vessel_counts_dense(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terminal daily counts on a dense calendar, 0 on days without events."""
    counts = terminal_event_rollup(spark, tables_dir).where(F.col("terminal").isNotNull())
    spine = calendar_spine(counts, ["terminal"])
    cols = ["departures", "arrivals", "unique_vessels"]
    return (spine.join(counts, ["terminal", "date"], "left")
                 .select("terminal", "date", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                               for c in cols]))


VESSEL_COUNTS_DENSE_SQL = f"""
WITH counts AS ({TERMINAL_EVENT_ROLLUP_SQL}),
nn AS (SELECT * FROM counts WHERE terminal IS NOT NULL),
spine AS (
  SELECT terminal, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM nn GROUP BY terminal)
SELECT s.terminal, s.date, coalesce(departures, 0) AS departures, coalesce(arrivals, 0) AS arrivals,
       coalesce(unique_vessels, 0) AS unique_vessels
FROM spine s LEFT JOIN nn USING (terminal, date)
"""


def vessel_port_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each vessel stayed at each terminal, one row per port call."""
    return port_calls(_events(spark, tables_dir))


VESSEL_PORT_CALLS_SQL = f"""
WITH e AS (
  SELECT vessel_id, terminal, {event_time(EVENT_TEXT)} AS t, upper(event_type) AS label FROM vessel_events
  WHERE vessel_id IS NOT NULL AND terminal IS NOT NULL),
d AS (
  SELECT *, lag(t) OVER (PARTITION BY vessel_id, terminal ORDER BY t) AS before
  FROM (SELECT DISTINCT vessel_id, terminal, t FROM e WHERE t IS NOT NULL AND contains(label, 'DEP')))
SELECT d.vessel_id, d.terminal, min(a.t) AS arrived, d.t AS departed,
       epoch(d.t - min(a.t)) / 3600.0 AS hours
FROM d JOIN e a ON a.vessel_id = d.vessel_id AND a.terminal = d.terminal AND contains(a.label, 'ARR')
               AND a.t < d.t AND (d.before IS NULL OR a.t >= d.before)
GROUP BY d.vessel_id, d.terminal, d.t
"""


def _file_events(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, str | None]:
    """Rows of the event files, parsed once and written, and their vessel column."""
    rows = write_table(read_event_contents(read_table(spark, tables_dir, "vessel_event_files")),
                       table_path(spark, tables_dir, "event_file_rows"))
    if rows.isEmpty():
        raise NoInputError("no event files")
    return rows.where("ids IS NULL"), vessel_column(rows)


def _file_counts(events: DataFrame, id_col: str | None, keys=()) -> DataFrame:
    counts = daily_event_counts(events, keys=keys, id_col=id_col, time_columns=("time_text",))
    return counts if id_col else counts.withColumn("unique_vessels", F.lit(0).cast("bigint"))


def vessel_event_rollup_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily departures, arrivals and distinct vessels over event files with differing headers."""
    return write_table(_file_counts(*_file_events(spark, tables_dir)), table_path(spark, tables_dir, "event_files_daily"))


def terminals_named(texts: DataFrame, codes: DataFrame) -> DataFrame:
    """``(destination, named)``: the one terminal whose code occurs in each distinct text.

    Case does not matter; texts that name no terminal or several are left out.
    Codes are looked up by equality with the text's pieces of their lengths,
    so texts and codes are never compared pair by pair.
    """
    codes = codes.where("terminal_code <> ''").select(F.col("terminal_code").alias("named"),
                                                      F.lower("terminal_code").alias("piece")).distinct()
    lengths = [r[0] for r in codes.select(F.length("piece")).distinct().collect()]
    text = F.lower("destination")

    def pieces_of(n: int):
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1)))
        return F.transform(starts, lambda start: F.substring(text, start, F.lit(n)))

    found = (texts.select("destination").distinct()
                  .select("destination", F.explode(F.array_distinct(F.concat(F.array().cast("array<string>"), *map(pieces_of, lengths))))
                          .alias("piece")).join(codes, "piece"))
    return (found.groupBy("destination").agg(F.min("named").alias("named"), F.max("named").alias("_last"))
                 .where("named = _last").drop("_last"))


def event_files_by_terminal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts per terminal from event files; the destination tells the terminal where none is given."""
    events, id_col = _file_events(spark, tables_dir)
    unknown = F.col("terminal").isNull() & F.col("destination").isNotNull()
    named = terminals_named(events.where(unknown), read_table(spark, tables_dir, "terminals"))
    inferred = events.where(unknown).join(named, "destination", "left").withColumn("terminal", F.col("named"))
    rows = events.where(~unknown).unionByName(inferred.drop("named"))
    return write_table(_file_counts(rows, id_col, ["terminal"]), table_path(spark, tables_dir, "event_files_by_terminal"))


def vessel_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which ids of different feeds name the same vessel."""
    steps = table_path(spark, tables_dir, "vessel_identity_steps")
    return vessel_groups(_events(spark, tables_dir), lambda table: write_table(table, steps))
