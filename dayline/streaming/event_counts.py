"""Incremental daily terminal event counts from event rows arriving as a stream.

Each micro-batch is counted per terminal, day and vessel and added to the
table; reading it sums the counts and counts the vessels. A late row (a file
of an earlier month) still updates its own day. No state is kept between
batches, and no row holds a list of vessels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayline.functions.events import TIME_COLUMNS, first_non_null, is_arrival, is_departure
from dayline.functions.parse import parse_event_time
from dayline.session import table_path
from dayline.streaming.common import parquet_stream, read_batches, run_to_end, table_glob, write_batch

SCHEMA = "terminal string, date date, vessel_id string, departures bigint, arrivals bigint"


def vessel_day_counts(events: DataFrame) -> DataFrame:
    """Departures and arrivals per terminal, day and vessel; rows without a valid time are dropped."""
    event_time = parse_event_time(first_non_null(events, TIME_COLUMNS))
    kept = events.select("terminal", F.to_date(event_time).alias("date"), "event_type", "vessel_id") \
                 .where(F.col("date").isNotNull())
    return kept.groupBy("terminal", "date", "vessel_id").agg(
        F.count_if(is_departure("event_type")).alias("departures"),
        F.count_if(is_arrival("event_type")).alias("arrivals"))


def start_event_counts(spark: SparkSession, source: str, schema, table: str, checkpoint: str,
                       max_files: int | None = None):
    stream = parquet_stream(spark, source, schema, max_files)
    return (stream.writeStream
            .foreachBatch(lambda df, batch_id: write_batch(vessel_day_counts(df), table, batch_id))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_counts_table(spark: SparkSession, table: str) -> DataFrame:
    """``(terminal, date, departures, arrivals, unique_vessels)`` over all batches."""
    vessels = read_batches(spark, table, SCHEMA).groupBy("terminal", "date", "vessel_id").agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"))
    return vessels.groupBy("terminal", "date").agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"),
        F.count("vessel_id").alias("unique_vessels"))


def terminal_event_rollup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily terminal counts maintained from the event rows read as a stream."""
    base = table_path(spark, tables_dir, "streams/terminal_counts")
    schema = spark.read.parquet(f"{tables_dir.rstrip('/')}/vessel_events.parquet").schema
    run_to_end(start_event_counts(spark, table_glob(tables_dir, "vessel_events"), schema,
                                  f"{base}/table", f"{base}/checkpoint"))
    return read_counts_table(spark, f"{base}/table")
