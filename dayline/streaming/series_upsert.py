"""Incremental daily series table: API records in, latest value per series day out.

Each micro-batch is reduced to its latest record per (series_id, date) and
added to the table. Reading it picks, per series day, the record fetched last
(ties: larger value), so late revisions win and late stale fetches change
nothing, in any arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dayline.operators.series import latest_per_day, parsed_records
from dayline.plans.sqlparts import iso_day, number
from dayline.session import table_path
from dayline.streaming.common import parquet_stream, read_batches, run_to_end, table_glob, write_batch

SCHEMA = "series_id string, date date, value double, fetched_at timestamp"


def upsert_batch(batch: DataFrame, batch_id: int, table: str) -> None:
    write_batch(latest_per_day(parsed_records(batch), ["series_id"], keep_fetched=True), table, batch_id)


def start_series_upsert(spark: SparkSession, source: str, schema, table: str, checkpoint: str,
                        max_files: int | None = None):
    """Start the upsert stream over Parquet files at ``source`` (processes what is there, then stops)."""
    stream = parquet_stream(spark, source, schema, max_files)
    return (stream.writeStream.foreachBatch(lambda df, batch_id: upsert_batch(df, batch_id, table))
                  .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_series_table(spark: SparkSession, table: str) -> DataFrame:
    """``(series_id, date, value, fetched_at)``, the latest record of each series day."""
    return latest_per_day(read_batches(spark, table, SCHEMA), ["series_id"], value_col="value", keep_fetched=True)


def series_upsert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily series table kept current from the series records read as a stream."""
    base = table_path(spark, tables_dir, "streams/series_upsert")
    schema = spark.read.parquet(f"{tables_dir.rstrip('/')}/series_points.parquet").schema
    run_to_end(start_series_upsert(spark, table_glob(tables_dir, "series_points"), schema,
                                   f"{base}/table", f"{base}/checkpoint"))
    return read_series_table(spark, f"{base}/table")


SERIES_UPSERT_STREAM_SQL = f"""
WITH p AS (
  SELECT series_id, {iso_day('period')} AS date, {number('value')} AS v, fetched_at FROM series_points)
SELECT series_id, date, arg_max(v, (fetched_at, v)) AS value, max(fetched_at) AS fetched_at
FROM p WHERE date IS NOT NULL AND v IS NOT NULL GROUP BY series_id, date
"""
