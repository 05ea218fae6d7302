"""Saved series API responses -> series records.

A saved response is one JSON document ``{"response": {"data": [records]}}``.
Records are read as ``map<string,string>`` (numbers and strings both arrive
as text) and exploded into the columns of the ``series_points`` table, so the
series jobs run unchanged on saved responses. Each file is one document; the
fetch time is the file's modification time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RESPONSE_SCHEMA = "struct<response:struct<data:array<map<string,string>>>>"


class EmptyPayloadError(ValueError):
    """No record was found in the saved responses."""


def read_series_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Records of every saved response at ``path`` (file, folder or glob).

    Columns: series_id, period, value, units, frequency, area, process,
    series_description, fetched_at. Field names follow the API
    (``series``, ``duoarea``, ``series-description``) with plain fallbacks.
    """
    docs = spark.read.text(path, wholetext=True).select(
        F.from_json("value", RESPONSE_SCHEMA).alias("doc"),
        F.col("_metadata.file_modification_time").alias("fetched_at"))
    recs = docs.select(F.explode("doc.response.data").alias("r"), "fetched_at")
    r = F.col("r")
    out = recs.select(
        F.coalesce(r["series"], r["series_id"]).alias("series_id"),
        r["period"].alias("period"), r["value"].alias("value"), r["units"].alias("units"),
        r["frequency"].alias("frequency"),
        F.coalesce(r["duoarea"], r["area"]).alias("area"),
        r["process"].alias("process"),
        F.coalesce(r["series-description"], r["series_description"]).alias("series_description"),
        "fetched_at")
    if out.limit(1).count() == 0:
        raise EmptyPayloadError(f"no records in {path}")
    return out
