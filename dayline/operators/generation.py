"""Generation-by-fuel exports -> hourly rows and the daily fuel mix.

Each export row holds one day's hourly MW values as an array (23, 24 or 25
hours). The daily mix sums each array in place with a higher-order function
(``aggregate`` over the non-null elements), so the daily job never explodes
rows; the hourly view explodes only when hourly rows are what is asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fuels of the daily mix and the columns they fill.
MIX_FUELS = {"wind": "pjm_wind_mwh", "solar": "pjm_solar_mwh", "gas": "pjm_gas_mwh"}


def normalized_fuel(col: str = "fuel_type"):
    return F.lower(F.trim(F.col(col)))


def hourly_rows(exports: DataFrame) -> DataFrame:
    """One row per hour: area, date, fuel_type (trimmed, lower), hour_ending, mw."""
    return (exports.distinct()
                   .select("area", "date", normalized_fuel().alias("fuel_type"),
                           F.posexplode("mw").alias("pos", "mw"))
                   .select("area", "date", "fuel_type",
                           (F.col("pos") + 1).cast("int").alias("hour_ending"), "mw"))


def daily_energy(mw: str = "mw"):
    """Sum of a day's non-null hourly MW values (MWh); null when none."""
    vals = F.filter(F.col(mw), lambda x: x.isNotNull())
    return F.when(F.size(vals) > 0,
                  F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + x))


def fuel_mix(exports: DataFrame) -> DataFrame:
    """Daily wind, solar and gas MWh per area; exact repeated rows count once."""
    rows = (exports.distinct()
                   .select("area", "date", normalized_fuel().alias("fuel"), daily_energy().alias("mwh"))
                   .where(F.col("fuel").isin(*MIX_FUELS)))
    return rows.groupBy("area", "date").agg(
        *[F.sum(F.when(F.col("fuel") == f, F.col("mwh"))).alias(c) for f, c in MIX_FUELS.items()])
