"""Regridded weather, port load, storage totals and pooled ridge on small made-up rows."""

import datetime as dt
import json
import math
import random

import numpy as np
import pytest

from dayline.operators.port_calls import port_load
from dayline.operators.ridge import fit_ridge
from dayline.operators.storage import country_levels, facility_profile, seasonal_norm
from dayline.plans.storage import storage_records
from dayline.sources.tables import write_table

DAY = dt.date(2024, 1, 1)


def metres(a, b):
    (lat, lon), (to_lat, to_lon) = [map(math.radians, p) for p in (a, b)]
    half = math.sin((lat - to_lat) / 2) ** 2 + math.cos(lat) * math.cos(to_lat) * math.sin((lon - to_lon) / 2) ** 2
    return round(12742000 * math.asin(min(1, math.sqrt(half))))


def test_port_load_splits_days_and_changes_of_berth(spark):
    at = lambda day, hour: dt.datetime(2024, 1, day, hour)
    calls = [("v1", "T", at(1, 12), at(2, 6)), ("v2", "T", at(2, 6), at(3, 0)), ("v3", "T", at(2, 5), at(2, 7)), ("v1", "T", at(5, 1), at(6, 0))]
    rows = port_load(spark.createDataFrame(calls, "vessel_id string, terminal string, arrived timestamp_ntz, departed timestamp_ntz"))
    got = [tuple(r)[1:] for r in rows.orderBy("date").collect()]
    assert got == [(dt.date(2024, 1, d), *x) for d, x in enumerate([(1, 1, 12.0), (3, 2, 26.0), (0, 0, 0.0), (0, 0, 0.0), (1, 1, 23.0), (0, 0, 0.0)], 1)]


def test_port_load_counts_a_vessel_once_a_day_and_shuffles_no_row_for_each_day_of_a_stay(spark):
    at = lambda day, hour: dt.datetime(2024, 1, 1) + dt.timedelta(days=day, hours=hour)
    calls = [("v1", "T", at(0, 12), at(1000, 6)), ("v1", "T", at(1000, 8), at(1000, 10)), ("v2", "T", at(999, 0), at(1000, 7))]
    rows = port_load(spark.createDataFrame(calls, "vessel_id string, terminal string, arrived timestamp_ntz, departed timestamp_ntz"))
    got = [tuple(r)[2:] for r in rows.orderBy("date").collect()]
    assert got == [(1, 1, 12.0)] + [(1, 1, 24.0)] * 998 + [(2, 2, 48.0), (2, 2, 15.0)]
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("sequence(date")]  # days are made after the last shuffle


def test_a_record_of_the_whole_counts_once(spark):
    rows = [(i, f"r{i}", f"f{i}", 1, 1, dt.datetime(2024, 1, 1), json.dumps({"data": [
        {"gasDayStart": "2024-01-01", "country": country, "gasInStorage": "50", "workingGasVolume": "100"}]}))
        for i, country in enumerate(["EU", "DE", None])]
    records = storage_records(spark.createDataFrame(rows, "page_id long, request_id string, facility string, page int, last_page int, "
                                                          "fetched_at timestamp, body string"))
    got = {r["country"]: (r["gas_in_storage"], r["n_facilities"]) for r in country_levels(records, facility_profile(records)).collect()}
    assert got == {"EU": (150.0, 3), "DE": (50.0, 1), None: (50.0, 1)}


def test_seasonal_norm_on_leap_days(spark):
    levels = [("A", dt.date(2024, 2, 29), 50.0), ("A", dt.date(2023, 2, 28), 40.0), ("A", dt.date(2020, 2, 29), 20.0), (None, dt.date(2023, 2, 28), 1.0)]
    got = {(r["country"], r["date"].year): tuple(r)[3:] for r in
           seasonal_norm(spark.createDataFrame(levels, "country string, date date, level_pct double")).collect()}
    assert got["A", 2024] == (2, 30.0, 20.0, 40.0, 20.0)
    assert got["A", 2020] == got[None, 2023] == got["A", 2023] == (0, None, None, None, None)


def test_pooled_ridge_equals_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(4000, 3)) + [0, 100, -5]
    y = x @ [1.0, -2.0, 0.5] + rng.normal(size=4000)
    rows = [(f"t{i % 7}", DAY + dt.timedelta(days=i), *map(float, x[i]), float(y[i])) for i in range(4000)]
    features = spark.createDataFrame(rows, "terminal string, date date, a double, b double, c double, target_t7 double").repartition(16)
    model = fit_ridge(features, [], ["a", "b", "c"], [7], pooled=True).first()
    centred = x - x.mean(axis=0)
    want = np.linalg.solve(centred.T @ centred + np.eye(3), centred.T @ (y - y.mean()))
    assert [model.b_a, model.b_b, model.b_c] == pytest.approx(list(want), rel=1e-9)
    assert model.n_train == 4000 and model.intercept == pytest.approx(y.mean() - x.mean(axis=0) @ want)
