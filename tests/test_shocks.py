"""What-if shocks that multiply."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dayline.operators.shocks import scenario_rows, shock_entries, shocked_values

SPEC = "scenario_id bigint, name string, horizon int, rows int, mode string, shocks string"


def test_multiplied_columns_keep_nulls_and_leave_others_alone(spark):
    day = dt.date(2024, 1, 1)
    features = spark.createDataFrame([("a", day, 1.0, 5.0), ("a", day + dt.timedelta(days=1), 4.0, None), ("b", day, None, 7.0)],
                                     "terminal string, date date, x double, y double")
    # shock sets made up for the test
    sets = shock_entries(spark.createDataFrame([(1, "half", 7, 1, " MUL ", '{"x": "0.5"}'), (2, "none", 7, 2, "mul", "{}")], SPEC), ["x", "y"])
    got = {tuple(r) for r in scenario_rows(features, ["terminal"], sets).select("scenario_id", "terminal", F.dayofmonth("date"), "x", "y").collect()}
    assert got == {(1, "a", 2, 2.0, None), (1, "b", 1, None, 7.0), (2, "a", 1, 1.0, 5.0), (2, "a", 2, 4.0, None), (2, "b", 1, None, 7.0)}
    changed = shocked_values(features, ["terminal"], sets).where("terminal = 'a'").collect()
    assert [(r["feature"], r["value_before"], r["value_after"]) for r in changed] == [("x", 4.0, 2.0)]
    with pytest.raises(ValueError):
        shock_entries(spark.createDataFrame([(3, "odd", 7, 1, "div", "{}")], SPEC), ["x"])
