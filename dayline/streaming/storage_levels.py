"""Incremental daily storage levels from saved API pages arriving as a stream.

Each micro-batch adds the records of its pages, parsed, to the table. Whether
a facility's fractions are scaled to percent depends on all of its records,
and a later fetch of a page replaces the earlier one; both are settled when
the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayline.operators.storage import PAGE_SCHEMA, facility_profile, latest_pages, level_rows, used_fields
from dayline.session import table_path
from dayline.streaming.common import parquet_stream, read_batches, run_to_end, table_glob, write_batch

SCHEMA = ("facility string, request_id string, page int, page_id bigint, fetched_at timestamp, "
          "data array<map<string,string>>")


def parsed_pages(pages: DataFrame) -> DataFrame:
    """One row per page, its records parsed; a page without records keeps its row, as it may replace another."""
    return pages.select("facility", "request_id", F.col("page").cast("int").alias("page"), "page_id", "fetched_at",
                        F.from_json("body", PAGE_SCHEMA).getField("data").alias("data"))


def start_storage_levels(spark: SparkSession, source: str, schema, table: str, checkpoint: str,
                         max_files: int | None = None):
    stream = parquet_stream(spark, source, schema, max_files)
    return (stream.writeStream.foreachBatch(lambda df, batch_id: write_batch(parsed_pages(df), table, batch_id))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_levels_table(spark: SparkSession, table: str) -> DataFrame:
    """``(facility, date, level_pct)`` from the latest copy of every page."""
    pages = latest_pages(read_batches(spark, table, SCHEMA))
    records = used_fields(pages.select("facility", F.explode("data").alias("rec")))
    return level_rows(records, facility_profile(records))


def storage_level_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily storage levels kept current from the saved pages read as a stream."""
    base = table_path(spark, tables_dir, "streams/storage_pages")
    schema = spark.read.parquet(f"{tables_dir.rstrip('/')}/storage_pages.parquet").schema
    run_to_end(start_storage_levels(spark, table_glob(tables_dir, "storage_pages"), schema,
                                    f"{base}/table", f"{base}/checkpoint"))
    return read_levels_table(spark, f"{base}/table")
