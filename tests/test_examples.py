"""Small hand-built cases with known answers for the core operators."""

import datetime as dt
import json
import math
import os
import warnings

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from dayline.operators.features import Covariate, FeatureSpec, build_features
from dayline.operators.ridge import fit_ridge, prediction
from dayline.operators.shocks import UnknownShockColumn, scenario_rows, shock_entries
from dayline.plans.flow import fold_assignment
from dayline.plans.storage import normalize_storage
from dayline.sources.event_files import daily_event_counts_from_files


def d(day):
    return dt.date(2024, 1, day)


@pytest.fixture(scope="module")
def anchor(spark):
    return spark.createDataFrame([(d(4), 2.0), (d(5), 4.0), (d(8), 6.0), (d(9), 8.0)], "date date, v double")


@pytest.fixture(scope="module")
def departures(spark):
    return spark.createDataFrame([(d(3), 9), (d(5), 1), (d(8), 3)], "date date, departures bigint")


def rows_by_date(df):
    return {r["date"]: r for r in df.orderBy("date").collect()}


def test_zero_filled_anchor_lags_and_means(anchor):
    spec = FeatureSpec(anchor="v", anchor_fill="zero", lags=(1,), means=(7,), horizons=(2,), keep_unlabelled=True)
    got = rows_by_date(build_features(anchor, [], spec))
    assert [got[d(i)]["v"] for i in range(4, 10)] == [2, 4, 0, 0, 6, 8]
    assert [got[d(i)]["v_lag1"] for i in range(4, 10)] == [None, 2, 4, 0, 0, 6]
    ma = [got[d(i)]["v_ma7"] for i in range(4, 10)]
    assert ma[:5] == pytest.approx([2, 3, 2, 1.5, 2.4]) and ma[5] == pytest.approx(10 / 3)
    assert [got[d(i)]["dow"] for i in range(4, 10)] == [3, 4, 5, 6, 0, 1]


def test_carried_anchor_backward_filled_counts(anchor, departures):
    spec = FeatureSpec(anchor="v", anchor_fill="ffill", lags=(1,), means=(7,),
                       sums=(("departures", 7, "dep_7d"),), horizons=(2,), keep_unlabelled=True)
    cov = Covariate("counts", departures, ("departures",))
    got = rows_by_date(build_features(anchor, [], spec, [cov]))
    days = range(4, 10)
    assert [got[d(i)]["v"] for i in days] == [2, 4, 4, 4, 6, 8]
    # January 4 takes the first in-calendar count (January 5) backward, not January 3's 9
    assert [got[d(i)]["departures"] for i in days] == [1, 1, 1, 1, 3, 3]
    assert [got[d(i)]["dep_7d"] for i in days] == [1, 2, 3, 4, 7, 10]
    assert [got[d(i)]["target_t2"] for i in days] == [4, 4, 6, 8, None, None]
    assert [got[d(i)]["v_ma7"] for i in days] == pytest.approx([2, 3, 10 / 3, 3.5, 4, 14 / 3])


def test_labelled_filter_keeps_rows_with_every_label(anchor):
    spec = FeatureSpec(anchor="v", anchor_fill="ffill", lags=(1,), means=(7,), horizons=(2,))
    assert [r["date"] for r in build_features(anchor, [], spec).orderBy("date").collect()] == \
        [d(4), d(5), d(6), d(7)]


def test_mixed_header_files(spark, scratch):
    # made-up event files for the test: two feeds with different headers and one bad time
    folder = os.path.join(scratch, "events_csv")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write("timestamp,event_type,vessel_id\n2024-01-01T01:00:00-05:00,Departure,v1\n"
                "2024-01-01T23:30:00-05:00,carrier_departed,v1\ngarbage,ARRIVAL,v2\n"
                "2024-01-03T08:00:00-05:00,anchored,\n")
    with open(os.path.join(folder, "b.csv"), "w") as f:
        f.write("mmsi,ts\n111,2024-01-03 09:00:00\n")
    both = daily_event_counts_from_files(spark, os.path.join(folder, "*.csv"))
    assert sorted(tuple(r) for r in both.collect()) == [(d(1), 2, 1, 1), (d(3), 0, 0, 0)]
    only_b = daily_event_counts_from_files(spark, os.path.join(folder, "b.csv"))
    assert only_b.columns == ["date", "departures", "unique_vessels"]
    assert [tuple(r) for r in only_b.collect()] == [(d(3), 1, 1)]


def _pages(spark, cases):
    rows = []
    for i, (facility, records) in enumerate(cases):
        body = json.dumps({"last_page": 1, "data": records})
        rows.append(Row(page_id=i, request_id=f"r{i}", facility=facility, page=1, last_page=1,
                        fetched_at=dt.datetime(2024, 1, 1), body=body))
    return spark.createDataFrame(rows)


def test_storage_level_branches(spark):
    day = "2024-01-0{}"
    cases = [
        ("A", [{"gasDayStart": day.format(1), "full": 0.5}, {"gasDayStart": day.format(2), "full": 1.5}]),
        ("B", [{"gasDayStart": day.format(1), "full": 0.5}, {"gasDayStart": day.format(2), "full": 1.6}]),
        ("C", [{"gasDayStart": day.format(1), "full": "-"}, {"gasDayStart": day.format(2), "full": "0.25"}]),
        ("D", [{"gasDayStart": day.format(1), "full": 0.5}, {"gasDayStart": "n/a", "full": 80}]),
        ("E", [{"gasDayStart": day.format(1), "full": None, "level": 40}]),
        ("F", [{"date": day.format(1), "gasInStorage": "50", "workingGasVolume": "200"},
               {"date": day.format(2), "gasInStorage": "5", "workingGasVolume": "0"},
               {"date": day.format(3), "gasInStorage": "0", "workingGasVolume": "0"}]),
    ]
    got = {}
    for r in normalize_storage(_pages(spark, cases)).collect():
        got.setdefault(r["facility"], []).append(r["level_pct"])
    assert sorted(got["A"]) == [50, 150]
    assert sorted(got["B"]) == [0.5, 1.6]
    assert got["C"] == [25]
    assert got["D"] == [0.5]
    assert "E" not in got
    assert sorted(got["F"]) == [25, math.inf]


@pytest.mark.parametrize("n,starts,scored", [
    (4, [], []), (5, [3], [3, 4]), (10, [3, 6], list(range(3, 9))), (11, [3, 6, 9], list(range(3, 11)))])
def test_fold_bounds(spark, n, starts, scored):
    feats = spark.createDataFrame([("t", dt.date(2024, 1, 1) + dt.timedelta(days=i)) for i in range(n)],
                                  "terminal string, date date")
    folds = fold_assignment(feats, ["terminal"], start=3, step=3).orderBy("date_input").collect()
    assert [(r["date_input"] - dt.date(2024, 1, 1)).days for r in folds] == scored
    assert sorted({r["fold_start"] for r in folds}) == starts
    for r in folds:
        assert r["n_train"] == r["fold_start"]
        assert (r["fold_first_date"] - dt.date(2024, 1, 1)).days == r["fold_start"]


def test_median_imputation_ridge_and_shocks(spark):
    rows = [("k", dt.date(2024, 1, i + 1), x, y) for i, (x, y) in enumerate([(1.0, 2.0), (2.0, 4.0), (3.0, 6.0)])]
    feats = spark.createDataFrame(rows, "key string, date date, x double, target_t1 double")
    model = fit_ridge(feats, ["key"], ["x"], (1,), alpha=1.0).first()
    assert model["b_x"] == pytest.approx(4 / 3) and model["intercept"] == pytest.approx(4 / 3)

    med_rows = [("k", dt.date(2024, 1, i + 1), x, 1.0) for i, x in enumerate([1.0, 2.0, 3.0, 10.0, None])]
    med = fit_ridge(spark.createDataFrame(med_rows, "key string, date date, x double, target_t1 double"),
                    ["key"], ["x"], (1,)).first()
    assert med["m_x"] == pytest.approx(2.5)

    # shock spec made up for the test: one known column, one unknown
    spec = spark.createDataFrame([(1, "t", 1, 1, "add", '{"x": 3, "unknown": 1}')],
                                 "scenario_id bigint, name string, horizon int, rows int, mode string, shocks string")
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        sets = shock_entries(spec, ["x"])
    assert sum(issubclass(w.category, UnknownShockColumn) for w in caught) == 1
    shocked = scenario_rows(feats, ["key"], sets)
    model_df = fit_ridge(feats, ["key"], ["x"], (1,))
    scored = shocked.join(model_df, ["key", "horizon"]).select(prediction(["x"]).alias("p")).collect()
    assert [r["p"] for r in scored] == pytest.approx([28 / 3])
    unshocked = feats.join(model_df, "key").where(F.col("x") == 3).select(prediction(["x"]).alias("p")).first()
    assert unshocked["p"] == pytest.approx(16 / 3)


def test_flow_build_stops_on_missing_target(spark, sf0001, scratch):
    import shutil

    import pyarrow as pa
    import pyarrow.parquet as pq

    from dayline.plans.flow import FlowInputError, flow_feature_build, flow_input_checks

    folder = os.path.join(scratch, "tables_missing_target")
    os.makedirs(folder, exist_ok=True)
    for name in os.listdir(sf0001):
        if name != "terminals.parquet":
            shutil.copy(os.path.join(sf0001, name), os.path.join(folder, name))
    terminals = pq.read_table(os.path.join(sf0001, "terminals.parquet"))
    # a made-up terminal with no feedgas records
    extra = {c: [None] for c in terminals.column_names}
    extra.update(terminal_id=[999], terminal_code=["GHOST-0999"], terminal_name=["Ghost LNG"],
                 region=["WX-0000"], feedgas_series=["NG.FG.GHOST-0999.D"])
    pq.write_table(pa.concat_tables([terminals, pa.Table.from_pydict(extra, schema=terminals.schema)]),
                   os.path.join(folder, "terminals.parquet"))
    problems = flow_input_checks(spark, folder).collect()
    assert [(p["terminal"], p["covariate"], p["problem"]) for p in problems] == \
        [("GHOST-0999", "target", "missing_target")]
    with pytest.raises(FlowInputError):
        flow_feature_build(spark, folder)
