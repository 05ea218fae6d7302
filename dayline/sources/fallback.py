"""Substitute storage input: a headed CSV of ``date, level_pct``.

Used when the storage API is unavailable. The file must have both columns;
extra columns and null values are kept, values are not rescaled, and rows
come out sorted by date (nulls last).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayline.functions.parse import parse_iso_day, parse_number

REQUIRED = ("date", "level_pct")


class FallbackSchemaError(ValueError):
    """The substitute file lacks a required column."""


def load_storage_fallback(spark: SparkSession, path: str) -> DataFrame:
    """Read the substitute storage CSV at ``path`` (a file, folder or glob)."""
    raw = spark.read.option("header", True).csv(path)
    missing = [c for c in REQUIRED if c not in raw.columns]
    if missing:
        raise FallbackSchemaError(f"{path}: missing column(s) {', '.join(missing)}")
    endless = F.when(F.col("level_pct").rlike(r"^[+-]?(?i:inf|infinity)\z"), F.col("level_pct").try_cast("double"))
    typed = raw.withColumns({"date": parse_iso_day("date"), "level_pct": F.coalesce(parse_number("level_pct"), endless)})
    return typed.select(*REQUIRED, *[c for c in raw.columns if c not in REQUIRED]) \
                .orderBy(F.asc_nulls_last("date"))
