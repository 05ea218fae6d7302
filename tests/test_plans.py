"""Physical-plan checks: pushdown reaches the scan, feature builds stay on the JVM."""

import os


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_filter_pushes_facets_to_the_scan(spark, sf0001):
    from dayline.plans.series import series_range_filter
    plan = plan_text(series_range_filter(spark, sf0001))
    assert "PushedFilters" in plan and "process" in plan.split("PushedFilters")[1][:400]
    assert "ReadSchema" in plan and "units" not in plan.split("ReadSchema")[1][:400]


def test_feature_build_has_no_python_step(spark, sf0001):
    from dayline.operators.features import build_features
    from dayline.plans.flow import FlowInputs, KEYS, anchor_of, flow_spec
    inputs = FlowInputs(spark, sf0001)
    plan = plan_text(build_features(anchor_of(inputs.feed), KEYS, flow_spec(), inputs.covariates()))
    assert "Python" not in plan and "ArrowEval" not in plan
    # fills, lags, means, sums and labels share one window specification
    assert plan.count("Exchange hashpartitioning(terminal") <= 2


def test_rollup_is_one_aggregation_per_day(spark, sf0001):
    from dayline.operators.rollup import daily_event_counts
    raw = spark.read.parquet(os.path.join(sf0001, "vessel_events.parquet"))
    plan = plan_text(daily_event_counts(raw, keys=["terminal"]))
    assert "Window" not in plan and "SortMergeJoin" not in plan
