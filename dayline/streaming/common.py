"""Shared pieces of the incremental jobs: stream sources and append-only tables.

A batch adds its own folder to the table, ``batch_id=<n>``, and touches no
other one. Running a batch again after a failure replaces its own folder
alone, so nothing is lost or counted twice. Readers combine what the batches
hold; the cost of a batch does not grow with the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def table_glob(tables_dir: str, name: str) -> str:
    """Stream source path for the table ``name``, whether a file or a folder.

    The last character is written as a one-letter class so the path is a glob:
    file sources need a glob (not a plain file path) to stream a single file.
    """
    base = f"{tables_dir.rstrip('/')}/{name}.parquet"
    return base[:-1] + f"[{base[-1]}]"


def parquet_stream(spark: SparkSession, source: str, schema, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def write_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    """Write a batch's rows to its own folder of ``table``."""
    rows.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The rows of all batches; ``schema`` keeps text that looks like a number as text."""
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(table).drop("batch_id")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
