"""Readers of raw inputs, checked on small made-up files."""

import json
import os

import pytest

from dayline.operators.series import latest_per_day, parsed_records
from dayline.sources.payloads import EmptyPayloadError, read_series_payloads


def test_saved_responses_become_series_records(spark, scratch):
    folder = os.path.join(scratch, "payloads")
    os.makedirs(folder, exist_ok=True)
    # made-up saved responses: numbers as text and as numbers, a missing value, a bad period
    docs = [
        {"response": {"data": [
            {"period": "2024-01-02", "series": "S1", "value": "3.5", "duoarea": "A1", "process": "SPOT"},
            {"period": "2024-01-03", "series": "S1", "value": 4.25, "duoarea": "A1", "process": "SPOT"},
            {"period": "n/a", "series": "S1", "value": "1", "duoarea": "A1", "process": "SPOT"},
            {"period": "2024-01-04", "series": "S1", "value": None, "duoarea": "A1", "process": "SPOT"}]}},
        {"response": {"data": []}},
    ]
    for i, doc in enumerate(docs):
        with open(os.path.join(folder, f"resp{i}.json"), "w") as f:
            json.dump(doc, f)
    recs = read_series_payloads(spark, os.path.join(folder, "*.json"))
    assert recs.count() == 4
    daily = latest_per_day(parsed_records(recs), ["series_id"]).orderBy("date").collect()
    assert [(str(r["date"]), r["value"]) for r in daily] == [("2024-01-02", 3.5), ("2024-01-03", 4.25)]
    with pytest.raises(EmptyPayloadError):
        read_series_payloads(spark, os.path.join(folder, "resp1.json"))


def test_target_resolution(spark):
    from dayline.operators.features import TargetColumnError, resolve_target
    named = spark.createDataFrame([("2024-01-01", 1.0, 5.0)], "date string, feedgas_bcf_d double, other double")
    assert resolve_target(named, "feedgas_bcf_d").columns == ["date", "y"]
    single = spark.createDataFrame([("2024-01-01", 2.0)], "date string, exports double")
    assert resolve_target(single, "feedgas_bcf_d").first()["y"] == 2.0
    with pytest.raises(TargetColumnError):
        resolve_target(named.drop("feedgas_bcf_d").withColumn("x", named["other"]), "feedgas_bcf_d")
