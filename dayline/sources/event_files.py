"""Raw vessel-event CSV files whose headers differ from file to file.

All files are read in one scan, each whole, and every one is parsed under its own
header by the task that read it. The columns are then resolved by name:

* event time: per file, the first of ``time_col``, timestamp, time, datetime, ts,
  Timestamp, DateTime present in its header; a file with none is an error;
* event label: ``event_col`` when some file has it (rows of other files
  belong to neither class), else every row counts as a departure;
* vessel id: the first of vessel_id, mmsi, MMSI, imo, IMO present in any
  header; rows of files lacking that exact column have no vessel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayline.operators.rollup import daily_event_counts
from dayline.session import output_root, ship_package
from dayline.sources.event_contents import EventFileError, read_event_contents, vessel_column
from dayline.sources.tables import write_table


def scan_event_files(spark: SparkSession, pattern: str, time_col: str = "timestamp",
                     event_col: str = "event_type") -> DataFrame:
    """Rows of every CSV file matching ``pattern``, header rows included; see ``event_contents``.

    Quoted fields may hold commas, doubled quotes and line breaks, so a file is
    never split: it has to fit into a task, and text of 2 GB is Spark's limit.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path):
        raise EventFileError(f"no input file matches {pattern}")
    ship_package(spark)
    files = spark.read.text(pattern, wholetext=True).select(F.col("_metadata.file_name").alias("file_name"),
                                                            F.col("value").alias("content"))
    return read_event_contents(files, time_col, event_col)


def daily_event_counts_from_files(spark: SparkSession, pattern: str, time_col: str = "timestamp",
                                  event_col: str = "event_type", keys: Sequence[str] = ()) -> DataFrame:
    """Daily ``departures[, arrivals][, unique_vessels]`` over raw event CSV files.

    ``keys`` may name terminal or destination. The parsed rows are written once,
    under the session's output root.
    """
    rows = write_table(scan_event_files(spark, pattern, time_col, event_col), f"{output_root(spark)}/event_file_rows")
    labelled = not rows.where("ids IS NOT NULL AND event_type IS NOT NULL").isEmpty()
    return daily_event_counts(rows.where("ids IS NULL"), keys=keys, id_col=vessel_column(rows),
                              event_col="event_type" if labelled else None, time_columns=["time_text"])
