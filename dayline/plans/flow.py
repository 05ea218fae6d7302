"""Flow (LNG feedgas) feature jobs.

The flow table has one row per terminal and day: the feedgas anchor ``y``
(filled forward over gaps), the terminal's vessel counts, outage notices,
regional weather and exports as covariates, calendar fields, lags, trailing
means, trailing departure sums and 7- and 30-day labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayline.operators.features import Covariate, FeatureSpec, build_features, feature_columns, resolve_target
from dayline.plans.events import TERMINAL_EVENT_ROLLUP_SQL, terminal_event_rollup
from dayline.plans.series import (EXPORTS_SERIES_DAILY_SQL, FEEDGAS_SERIES_DAILY_SQL,
                                  exports_series_daily, feedgas_series_daily)
from dayline.session import table_path
from dayline.sources.tables import read_table, write_table

KEYS = ["terminal"]
HORIZONS = (7, 30)
COUNT_COLUMNS = ("departures", "arrivals", "unique_vessels")
OUTAGE_COLUMNS = ("outage_flag", "outage_pct")
WEATHER_COLUMNS = ("hdd", "cdd", "temp")
EXPORT_COLUMNS = ("exports_bcf_d",)
LAGS = (1, 2, 7, 14)
MEANS = (7, 30)
DEPARTURE_SUMS = (("departures", 7, "dep_7d"), ("departures", 14, "dep_14d"))
# Walk-forward defaults: first fold after 365 training rows, a new fold every 7 rows.
FOLD_START = 365
FOLD_STEP = 7


class FlowInputError(ValueError):
    """The flow inputs fail a check (missing target, repeated covariate date)."""


def flow_spec(keep_unlabelled: bool = False, with_sums: bool = True) -> FeatureSpec:
    return FeatureSpec(anchor="y", anchor_fill="ffill", lags=LAGS, means=MEANS,
                       sums=DEPARTURE_SUMS if with_sums else (), horizons=HORIZONS,
                       keep_unlabelled=keep_unlabelled)


def anchor_of(feed: DataFrame) -> DataFrame:
    """The flow anchor ``(terminal, date, y)`` from the daily feedgas table."""
    return resolve_target(feed, "feedgas_bcf_d", keys=KEYS)


def flow_anchor_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per terminal, the model-ready feedgas table without covariates."""
    feed = feedgas_series_daily(spark, tables_dir)
    return build_features(anchor_of(feed), KEYS, flow_spec(with_sums=False))


class FlowInputs:
    """The daily inputs of the flow build, each computed once per run."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.feed = feedgas_series_daily(spark, tables_dir)
        self.counts = terminal_event_rollup(spark, tables_dir)
        self.exports = exports_series_daily(spark, tables_dir)
        self.terminals = read_table(spark, tables_dir, "terminals")
        self.outages = read_table(spark, tables_dir, "outage_notices").select(
            "terminal", "date", *OUTAGE_COLUMNS).distinct()
        sites = self.terminals.select(F.col("terminal_code").alias("terminal"), "region")
        self.weather = (read_table(spark, tables_dir, "weather_daily").distinct()
                        .join(sites, "region").select("terminal", "date", *WEATHER_COLUMNS))

    def covariates(self, zero_counts: bool = False) -> list[Covariate]:
        return [
            Covariate("vessel counts", self.counts.where(F.col("terminal").isNotNull()),
                      COUNT_COLUMNS, ("terminal",), "zero" if zero_counts else "carry"),
            Covariate("outages", self.outages, OUTAGE_COLUMNS, ("terminal",)),
            Covariate("weather", self.weather, WEATHER_COLUMNS, ("terminal",)),
            Covariate("exports", self.exports, EXPORT_COLUMNS, ("terminal",)),
        ]

    def problems(self) -> DataFrame:
        """One row per input problem: missing targets and repeated covariate dates."""
        have = self.feed.select("terminal").distinct()
        missing = (self.terminals.select(F.col("terminal_code").alias("terminal"))
                   .join(have, "terminal", "left_anti")
                   .select("terminal", F.lit("target").alias("covariate"),
                           F.lit(None).cast("date").alias("date"),
                           F.lit("missing_target").alias("problem"),
                           F.lit(None).cast("bigint").alias("n_rows")))
        repeated = []
        for name, df in (("outages", self.outages), ("weather", self.weather), ("exports", self.exports)):
            repeated.append(
                df.groupBy("terminal", "date").agg(F.count(F.lit(1)).alias("n_rows"))
                  .where(F.col("n_rows") >= 2)
                  .select("terminal", F.lit(name).alias("covariate"), "date",
                          F.lit("repeated_date").alias("problem"), "n_rows"))
        out = missing
        for df in repeated:
            out = out.unionByName(df)
        return out

    def check(self) -> None:
        bad = self.problems().limit(1).collect()
        if bad:
            b = bad[0]
            raise FlowInputError(f"{b['problem']}: terminal {b['terminal']!r} covariate {b['covariate']} "
                                 f"date {b['date']} rows {b['n_rows']}")


def build_flow(spark: SparkSession, tables_dir: str, zero_counts: bool = False,
               keep_unlabelled: bool = False, name: str = "flow_features") -> DataFrame:
    inputs = FlowInputs(spark, tables_dir)
    inputs.check()
    out = build_features(anchor_of(inputs.feed), KEYS, flow_spec(keep_unlabelled=keep_unlabelled),
                         inputs.covariates(zero_counts=zero_counts))
    return write_table(out, table_path(spark, tables_dir, name))


def flow_input_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems that stop the flow build: missing targets, repeated covariate dates."""
    return FlowInputs(spark, tables_dir).problems()


def flow_feature_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flow project's model-ready daily table per terminal."""
    return build_flow(spark, tables_dir)


def flow_feature_build_zero_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flow table with vessel counts 0 (not carried) on days without events."""
    return build_flow(spark, tables_dir, zero_counts=True, name="flow_features_zero_counts")


def flow_feature_build_unlabelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flow table that also keeps the latest days whose labels lie in the future."""
    return build_flow(spark, tables_dir, keep_unlabelled=True, name="flow_features_unlabelled")


def fold_assignment(features: DataFrame, keys=KEYS, start: int = FOLD_START,
                    step: int = FOLD_STEP) -> DataFrame:
    """Each test row's walk-forward fold: ``(*keys, date_input, fold_start, fold_first_date, n_train)``.

    Rows are numbered r = 0..n-1 per series by date; fold starts are
    start, start+step, ... while below n-1; row r >= start belongs to the fold
    starting at start + step*floor((r-start)/step) and is scored by a model
    trained on the rows before it.
    """
    w = Window.partitionBy(*keys).orderBy("date")
    numbered = features.select(*keys, "date").withColumns({
        "r": (F.row_number().over(w) - 1).cast("bigint"),
        "n": F.count(F.lit(1)).over(Window.partitionBy(*keys)),
    })
    fold = F.lit(start) + F.floor((F.col("r") - start) / step).cast("bigint") * step
    tests = numbered.where(F.col("r") >= start).withColumn("fold_start", fold.cast("bigint")) \
                    .where(F.col("fold_start") < F.col("n") - 1)
    wf = Window.partitionBy(*keys, "fold_start").orderBy("date")
    return tests.select(*keys, F.col("date").alias("date_input"), "fold_start",
                        F.first("date").over(wf.rowsBetween(Window.unboundedPreceding, Window.currentRow))
                         .alias("fold_first_date"),
                        F.col("fold_start").alias("n_train"))


def walk_forward_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Walk-forward test fold of every labelled flow row (start 365, step 7)."""
    return fold_assignment(flow_feature_build(spark, tables_dir))


def long_features(features: DataFrame, keys=KEYS) -> DataFrame:
    """``(*keys, feature, value)``: one row per series day and feature."""
    feats = feature_columns(features, keys)
    return features.select(*keys, *[F.col(c).cast("double") for c in feats]).unpivot(
        keys, feats, "feature", "value")


def feature_medians_of(features: DataFrame, keys=KEYS) -> DataFrame:
    """Exact median of every feature per series (non-null values; null if none)."""
    return long_features(features, keys).groupBy(*keys, "feature").agg(F.median("value").alias("median"))


def feature_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact per-terminal median of every flow feature (the imputation values)."""
    return feature_medians_of(flow_feature_build(spark, tables_dir))


def approx_medians_of(features: DataFrame, keys=KEYS) -> DataFrame:
    """Per-series feature medians from a percentile sketch (rank error <= n/10000)."""
    return long_features(features, keys).groupBy(*keys, "feature").agg(
        F.percentile_approx("value", 0.5, 10000).alias("median_est"))


def feature_medians_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-terminal feature medians with bounded rank error (percentile sketch)."""
    return approx_medians_of(flow_feature_build(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL

def _flow_sql(covariates: bool = True, zero_counts: bool = False, keep_unlabelled: bool = False) -> str:
    counts = list(COUNT_COLUMNS)
    carry = ([] if zero_counts else counts) + list(OUTAGE_COLUMNS) + list(WEATHER_COLUMNS) + list(EXPORT_COLUMNS)
    covs = counts + list(OUTAGE_COLUMNS) + list(WEATHER_COLUMNS) + list(EXPORT_COLUMNS) if covariates else []
    if not covariates:
        carry = []
    joins = ""
    sel = ""
    if covariates:
        joins = """
  LEFT JOIN counts c ON c.terminal = s.terminal AND c.date = s.date
  LEFT JOIN outages o ON o.terminal = s.terminal AND o.date = s.date
  LEFT JOIN weather w ON w.terminal = s.terminal AND w.date = s.date
  LEFT JOIN exports e ON e.terminal = s.terminal AND e.date = s.date"""
        sel = ", " + ", ".join(
            [f"CAST(c.{x} AS DOUBLE) AS {x}" for x in counts]
            + [f"CAST(o.{x} AS DOUBLE) AS {x}" for x in OUTAGE_COLUMNS]
            + [f"w.{x}" for x in WEATHER_COLUMNS] + ["e.exports_bcf_d"])
    ffill = ", ".join(["last_value(y IGNORE NULLS) OVER wf AS y"]
                      + [f"last_value({x} IGNORE NULLS) OVER wf AS {x}" if x in carry
                         else f"coalesce({x}, 0) AS {x}" for x in covs])
    bfill = ", ".join(["y"] + [f"coalesce({x}, first_value({x} IGNORE NULLS) OVER wa, 0) AS {x}" if x in carry
                               else x for x in covs])
    derived = ["isodow(date) - 1 AS dow", "month(date) AS month", "CAST(isodow(date) - 1 >= 5 AS INTEGER) AS is_wknd"]
    derived += [f"lag(y, {k}) OVER w AS y_lag{k}" for k in LAGS]
    derived += [f"avg(y) OVER (w ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) AS y_ma{n}" for n in MEANS]
    if covariates:
        derived += [f"sum(departures) OVER (w ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) AS {name}"
                    for _, n, name in DEPARTURE_SUMS]
    derived += [f"lead(y, {h}) OVER w AS target_t{h}" for h in HORIZONS]
    keep = "y IS NOT NULL" + ("" if keep_unlabelled else "".join(f" AND target_t{h} IS NOT NULL" for h in HORIZONS))
    return f"""
WITH feed AS ({FEEDGAS_SERIES_DAILY_SQL}),
counts AS ({TERMINAL_EVENT_ROLLUP_SQL}),
outages AS (SELECT DISTINCT terminal, date, outage_flag, outage_pct FROM outage_notices),
weather AS (
  SELECT t.terminal_code AS terminal, w.date, w.hdd, w.cdd, w.temp
  FROM (SELECT DISTINCT * FROM weather_daily) w JOIN terminals t ON t.region = w.region),
exports AS ({EXPORTS_SERIES_DAILY_SQL}),
spine AS (
  SELECT terminal, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM feed GROUP BY terminal),
g AS (
  SELECT s.terminal, s.date, f.feedgas_bcf_d AS y{sel}
  FROM spine s LEFT JOIN feed f ON f.terminal = s.terminal AND f.date = s.date{joins}),
f1 AS (SELECT terminal, date, {ffill} FROM g
       WINDOW wf AS (PARTITION BY terminal ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
f2 AS (SELECT terminal, date, {bfill} FROM f1
       WINDOW wa AS (PARTITION BY terminal ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
f3 AS (SELECT *, {', '.join(derived)} FROM f2 WINDOW w AS (PARTITION BY terminal ORDER BY date))
SELECT * FROM f3 WHERE {keep}
"""


FLOW_ANCHOR_FEATURES_SQL = _flow_sql(covariates=False)
FLOW_FEATURE_BUILD_SQL = _flow_sql()
FLOW_FEATURE_BUILD_ZERO_COUNTS_SQL = _flow_sql(zero_counts=True)
FLOW_FEATURE_BUILD_UNLABELLED_SQL = _flow_sql(keep_unlabelled=True)

WALK_FORWARD_FOLDS_SQL = f"""
WITH f AS ({FLOW_FEATURE_BUILD_SQL}),
n AS (SELECT terminal, date, row_number() OVER (PARTITION BY terminal ORDER BY date) - 1 AS r,
             count(*) OVER (PARTITION BY terminal) AS n FROM f),
t AS (SELECT *, {FOLD_START} + {FOLD_STEP} * CAST(floor((r - {FOLD_START}) / {FOLD_STEP}) AS BIGINT) AS fold_start
      FROM n WHERE r >= {FOLD_START})
SELECT terminal, date AS date_input, fold_start,
       first_value(date) OVER (PARTITION BY terminal, fold_start ORDER BY date) AS fold_first_date,
       fold_start AS n_train
FROM t WHERE fold_start < n - 1
"""

FLOW_FEATURE_NAMES = (["y", *COUNT_COLUMNS, *OUTAGE_COLUMNS, *WEATHER_COLUMNS, *EXPORT_COLUMNS,
                       "dow", "month", "is_wknd"] + [f"y_lag{k}" for k in LAGS]
                      + [f"y_ma{n}" for n in MEANS] + [name for _, _, name in DEPARTURE_SUMS])

FEATURE_MEDIANS_SQL = f"""
WITH f AS ({FLOW_FEATURE_BUILD_SQL}),
l AS (UNPIVOT (SELECT terminal, {', '.join(f'CAST({c} AS DOUBLE) AS {c}' for c in FLOW_FEATURE_NAMES)} FROM f)
      ON {', '.join(FLOW_FEATURE_NAMES)} INTO NAME feature VALUE value)
SELECT terminal, feature, median(value) AS median FROM l GROUP BY terminal, feature
"""

FLOW_INPUT_CHECKS_SQL = f"""
WITH feed AS ({FEEDGAS_SERIES_DAILY_SQL}),
outages AS (SELECT DISTINCT terminal, date, outage_flag, outage_pct FROM outage_notices),
weather AS (
  SELECT t.terminal_code AS terminal, w.date FROM (SELECT DISTINCT * FROM weather_daily) w
  JOIN terminals t ON t.region = w.region),
exports AS ({EXPORTS_SERIES_DAILY_SQL})
SELECT terminal_code AS terminal, 'target' AS covariate, CAST(NULL AS DATE) AS date,
       'missing_target' AS problem, CAST(NULL AS BIGINT) AS n_rows
FROM terminals WHERE terminal_code NOT IN (SELECT terminal FROM feed)
UNION ALL SELECT terminal, 'outages', date, 'repeated_date', count(*) FROM outages GROUP BY ALL HAVING count(*) >= 2
UNION ALL SELECT terminal, 'weather', date, 'repeated_date', count(*) FROM weather GROUP BY ALL HAVING count(*) >= 2
UNION ALL SELECT terminal, 'exports', date, 'repeated_date', count(*) FROM exports GROUP BY ALL HAVING count(*) >= 2
"""
