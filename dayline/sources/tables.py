"""Parquet input tables and result-table sinks.

Input tables live as ``<tables_dir>/<name>.parquet``. Result tables are
written, each run to its own folder, and read back, so that the written files --
not the lineage that produced them -- feed later steps. That both satisfies
"write the table" steps and cuts long plans at a durable boundary, which makes
downstream stages restartable after executor loss.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` from ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def run_folder(path: str) -> str:
    """A new folder under ``path`` for one run; the last one by name is the newest."""
    return f"{path}/run-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S.%fZ}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                fmt: str = "parquet", read_back: bool = True) -> DataFrame | None:
    """Write ``df`` as the newest run of the table at ``path`` and return it, read back.

    Each run has a folder of its own, ``run-<UTC time>-<id>``, so a DataFrame
    returned earlier still finds its files. The last folder by name is the newest.
    ``fmt='csv'`` writes a headed CSV folder (for report readers that want CSV);
    parquet is the default because it keeps types and supports pushdown.
    """
    path = run_folder(path)
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)
    if not read_back:
        return None
    spark = df.sparkSession
    if fmt == "csv":
        back = spark.read.option("header", True).schema(df.schema).csv(path)
    else:
        back = spark.read.format(fmt).schema(df.schema).load(path)
    # partition columns come back last; restore the written column order
    return back.select(*df.columns)


def complete_run(spark: SparkSession, run: str) -> None:
    """Mark a run of several writes as complete, as Spark marks a single one."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(run, "_SUCCESS")
    mark.getFileSystem(spark._jsc.hadoopConfiguration()).create(mark).close()


def newest_run(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest complete run of the table at ``path``; None if there is none.

    Spark marks a folder once all its files are in place, so a run that was stopped
    midway has no mark and is passed over.
    """
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    runs = [s.getPath() for s in fs.listStatus(root)] if fs.exists(root) else []
    done = [r for r in runs if r.getName().startswith("run-") and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(r, "_SUCCESS"))]
    return max((r.toString() for r in done), default=None)


def read_dated_csv(spark: SparkSession, path: str, required: bool = True,
                   schema: str | None = None) -> DataFrame | None:
    """Read a headed CSV with a ``date`` column; None when optional and absent.

    With a schema the file is read without inference; otherwise types are
    inferred, and ``date`` is parsed as a calendar day (bad text -> null).
    """
    from pyspark.sql import functions as F

    from dayline.functions.parse import parse_iso_day

    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.globStatus(jvm_path):
        if required:
            raise FileNotFoundError(f"required input missing: {path}")
        return None
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    df = reader.csv(path)
    if "date" not in df.columns:
        raise ValueError(f"{path}: no date column")
    if dict(df.dtypes)["date"] != "date":
        df = df.withColumn("date", parse_iso_day(F.col("date").cast("string")))
    return df
