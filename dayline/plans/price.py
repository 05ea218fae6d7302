"""Price (hub gas price) feature jobs.

The price table has one row per hub series and day: the price anchor
``henry_hub``, the daily fuel mix of one balancing area, one storage
facility's fill level and two weather outlook indices as covariates shared by
every series, calendar fields, lags, trailing means and 7- and 30-day labels.
By default a day without trading has price 0 (missing prices are zero-filled
with the covariates); ``anchor_fill='ffill'`` carries the last price instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayline.operators.features import Covariate, FeatureSpec, build_features, check_covariates
from dayline.operators.generation import fuel_mix
from dayline.operators.weather import weather_indices
from dayline.plans.grids import FUEL_MIX_DAILY_SQL, WEATHER_INDEX_DAILY_SQL
from dayline.plans.series import PRICE_SERIES_DAILY_SQL, price_series_daily
from dayline.plans.storage import STORAGE_LEVEL_DAILY_SQL, facility_level
from dayline.session import table_path
from dayline.sources.tables import read_table, write_table

KEYS = ["series_id"]
HORIZONS = (7, 30)
LAGS = (1, 7, 14)
MEANS = (7, 30)
# Which covariate series the price features use.
FUEL_AREA = "BA-0000"
STORAGE_FACILITY = "ST00000"
OUTLOOK_PRODUCTS = {"610": "cpc_610_idx", "814": "cpc_814_idx"}
FUEL_COLUMNS = ("pjm_wind_mwh", "pjm_solar_mwh", "pjm_gas_mwh")


class PriceInputError(ValueError):
    """A required price input (anchor or fuel mix) is missing."""


def price_spec(anchor_fill: str = "zero", backward_fill: bool = True, keep_unlabelled: bool = False) -> FeatureSpec:
    return FeatureSpec(anchor="henry_hub", anchor_fill=anchor_fill, lags=LAGS, means=MEANS,
                       horizons=HORIZONS, backward_fill=backward_fill, keep_unlabelled=keep_unlabelled)


def price_covariates(spark: SparkSession, tables_dir: str) -> list[Covariate]:
    """The covariates, each computed for the one area, facility or product that the price table uses."""
    exports = read_table(spark, tables_dir, "generation_by_fuel").where(F.col("area") == FUEL_AREA)
    fuel = write_table(fuel_mix(exports), table_path(spark, tables_dir, "price_fuel_mix")).select("date", *FUEL_COLUMNS)
    if fuel.limit(1).count() == 0:
        raise PriceInputError(f"no fuel mix rows for area {FUEL_AREA}")
    storage = facility_level(spark, tables_dir, STORAGE_FACILITY).select("date", "level_pct")
    cells = read_table(spark, tables_dir, "weather_cells").where(F.col("product").isin(list(OUTLOOK_PRODUCTS)))
    index = write_table(weather_indices(cells, read_table(spark, tables_dir, "population_cells")),
                        table_path(spark, tables_dir, "price_outlooks"))
    covs = [Covariate("fuel mix", fuel, FUEL_COLUMNS), Covariate("storage", storage, ("level_pct",))]
    for product, name in OUTLOOK_PRODUCTS.items():
        covs.append(Covariate(f"outlook {product}",
                              index.where(F.col("product") == product).select("date", F.col("index_mean").alias(name)),
                              (name,)))
    return covs


def build_price(spark: SparkSession, tables_dir: str, anchor_fill: str = "zero",
                backward_fill: bool = True, name: str = "price_features", keep_unlabelled: bool = False) -> DataFrame:
    anchor = price_series_daily(spark, tables_dir)
    if anchor.limit(1).count() == 0:
        raise PriceInputError("no price anchor rows")
    covs = price_covariates(spark, tables_dir)
    check_covariates(covs, KEYS)
    out = build_features(anchor, KEYS, price_spec(anchor_fill, backward_fill, keep_unlabelled), covs)
    return write_table(out, table_path(spark, tables_dir, name))


def price_feature_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price project's model-ready daily table per hub series."""
    return build_price(spark, tables_dir)


def price_feature_build_anchor_ffill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price table with missing prices carried forward instead of zeroed."""
    return build_price(spark, tables_dir, anchor_fill="ffill", name="price_features_anchor_ffill")


def price_feature_build_no_bfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price table without backward filling: no covariate takes a future value."""
    return build_price(spark, tables_dir, backward_fill=False, name="price_features_no_bfill")


# ---------------------------------------------------------------- reference SQL

def _price_sql(anchor_fill: str = "zero", backward_fill: bool = True) -> str:
    covs = [*FUEL_COLUMNS, "level_pct", *OUTLOOK_PRODUCTS.values()]
    anchor_f1 = ("last_value(henry_hub IGNORE NULLS) OVER wf AS henry_hub" if anchor_fill == "ffill"
                 else "henry_hub")
    ffill = ", ".join([anchor_f1] + [f"last_value({c} IGNORE NULLS) OVER wf AS {c}" for c in covs])
    if backward_fill:
        bf = [f"coalesce({c}, first_value({c} IGNORE NULLS) OVER wa, 0) AS {c}" for c in covs]
    else:
        bf = [f"coalesce({c}, 0) AS {c}" for c in covs]
    fill2 = ", ".join(["coalesce(henry_hub, 0) AS henry_hub"] + bf)
    derived = ["isodow(date) - 1 AS dow", "month(date) AS month", "CAST(isodow(date) - 1 >= 5 AS INTEGER) AS is_wknd"]
    derived += [f"lag(henry_hub, {k}) OVER w AS henry_hub_lag{k}" for k in LAGS]
    derived += [f"avg(henry_hub) OVER (w ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) AS henry_hub_ma{n}"
                for n in MEANS]
    derived += [f"lead(henry_hub, {h}) OVER w AS target_t{h}" for h in HORIZONS]
    keep = " AND ".join(["henry_hub IS NOT NULL"] + [f"target_t{h} IS NOT NULL" for h in HORIZONS])
    return f"""
WITH anchor AS ({PRICE_SERIES_DAILY_SQL}),
mix AS (SELECT * FROM ({FUEL_MIX_DAILY_SQL}) WHERE area = '{FUEL_AREA}'),
st AS (SELECT * FROM ({STORAGE_LEVEL_DAILY_SQL}) WHERE facility = '{STORAGE_FACILITY}'),
idx AS ({WEATHER_INDEX_DAILY_SQL}),
i610 AS (SELECT date, index_mean AS cpc_610_idx FROM idx WHERE product = '610'),
i814 AS (SELECT date, index_mean AS cpc_814_idx FROM idx WHERE product = '814'),
spine AS (
  SELECT series_id, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM anchor GROUP BY series_id),
g AS (
  SELECT s.series_id, s.date, a.henry_hub, m.pjm_wind_mwh, m.pjm_solar_mwh, m.pjm_gas_mwh, st.level_pct,
         i610.cpc_610_idx, i814.cpc_814_idx
  FROM spine s LEFT JOIN anchor a ON a.series_id = s.series_id AND a.date = s.date
  LEFT JOIN mix m ON m.date = s.date LEFT JOIN st ON st.date = s.date
  LEFT JOIN i610 ON i610.date = s.date LEFT JOIN i814 ON i814.date = s.date),
f1 AS (SELECT series_id, date, {ffill} FROM g
       WINDOW wf AS (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
f2 AS (SELECT series_id, date, {fill2} FROM f1
       WINDOW wa AS (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
f3 AS (SELECT *, {', '.join(derived)} FROM f2 WINDOW w AS (PARTITION BY series_id ORDER BY date))
SELECT * FROM f3 WHERE {keep}
"""


PRICE_FEATURE_BUILD_SQL = _price_sql()
PRICE_FEATURE_BUILD_ANCHOR_FFILL_SQL = _price_sql(anchor_fill="ffill")
PRICE_FEATURE_BUILD_NO_BFILL_SQL = _price_sql(backward_fill=False)
