"""Estimates checked against exact answers; small readers checked on made-up files."""

import os

import pytest
from pyspark.sql import functions as F

from dayline.operators.rollup import approx_daily_vessels
from dayline.plans.events import terminal_event_rollup, unique_vessels_approx
from dayline.plans.flow import approx_medians_of, flow_feature_build, long_features
from dayline.sources.tables import read_dated_csv


def test_unique_vessels_estimate_within_bounds(spark, sf001):
    exact = terminal_event_rollup(spark, sf001).select("terminal", "date", "unique_vessels")
    est = unique_vessels_approx(spark, sf001)
    joined = exact.join(est, [exact.terminal.eqNullSafe(est.terminal), exact.date == est.date], "full_outer")
    rows = joined.select(exact.unique_vessels.alias("x"), est.unique_vessels_est.alias("e")).collect()
    assert rows and all(r["x"] is not None and r["e"] is not None for r in rows)
    close = sum(abs(r["e"] - r["x"]) <= 0.05 * r["x"] + 1 for r in rows)
    assert close >= 0.95 * len(rows)
    assert all(abs(r["e"] - r["x"]) <= 0.2 * r["x"] + 2 for r in rows)
    assert all(r["e"] == 0 for r in rows if r["x"] == 0)


def test_vessel_sketches_of_quiet_days_are_small(spark):
    # made-up events: one vessel with an empty id, one row without a vessel
    rows = spark.createDataFrame([("T", "2024-01-01 00:00", v) for v in ("a", "a", "", None)] + [("U", "2024-01-01 00:00", None)],
                                 "terminal string, time string, vessel_id string")
    est = approx_daily_vessels(rows, ["terminal"], time_columns=["time"])
    assert {r["terminal"]: r["unique_vessels_est"] for r in est.collect()} == {"T": 2, "U": 0}
    # a fixed block of registers for each group would be part of the aggregation's row
    assert "MS[" not in est._jdf.queryExecution().executedPlan().toString()


def test_sketch_medians_rank_close_to_middle(spark, sf0001):
    features = flow_feature_build(spark, sf0001)
    long = long_features(features).where(F.col("value").isNotNull())
    est = approx_medians_of(features)
    stats = (long.join(est, ["terminal", "feature"])
                 .groupBy("terminal", "feature")
                 .agg(F.count(F.lit(1)).alias("n"),
                      F.count_if(F.col("value") <= F.col("median_est")).alias("le"),
                      F.count_if(F.col("value") >= F.col("median_est")).alias("ge"),
                      F.count_if(F.col("value") == F.col("median_est")).alias("eq")).collect())
    assert stats
    for r in stats:
        assert r["eq"] >= 1, "the estimate is one of the values"
        assert r["le"] >= 0.49 * r["n"] and r["ge"] >= 0.49 * r["n"]


def test_dated_csv_reader(spark, scratch):
    folder = os.path.join(scratch, "dated")
    os.makedirs(folder, exist_ok=True)
    # a small made-up covariate file with one bad date
    with open(os.path.join(folder, "storage.csv"), "w") as f:
        f.write("date,level_pct\n2024-01-02,50.5\nnot-a-date,1\n2024-01-01,40\n")
    df = read_dated_csv(spark, os.path.join(folder, "storage.csv"))
    assert dict(df.dtypes)["date"] == "date"
    assert sorted(str(r["date"]) for r in df.collect()) == ["2024-01-01", "2024-01-02", "None"]
    assert read_dated_csv(spark, os.path.join(folder, "missing.csv"), required=False) is None
    with pytest.raises(FileNotFoundError):
        read_dated_csv(spark, os.path.join(folder, "missing.csv"))
