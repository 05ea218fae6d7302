"""Inputs at the edges of what feeds deliver."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from dayline.functions.parse import parse_event_time, parse_iso_day, parse_number
from dayline.operators.ridge import walk_forward_ridge
from dayline.session import table_path
from dayline.sources.event_files import daily_event_counts_from_files
from dayline.sources.fallback import load_storage_fallback
from dayline.sources.tables import write_table
from dayline.streaming.common import write_batch
from dayline.streaming.storage_levels import parsed_pages, read_levels_table

DAY = dt.date(2024, 1, 1)


@pytest.mark.parametrize(("parse", "text", "want"), [
    (parse_iso_day, "2024-01-01", DAY), (parse_iso_day, "2024-01-01T00:00:00-05:00", DAY), (parse_iso_day, "2024-01-01\n", None),
    (parse_iso_day, "2023-02-30", None), (parse_iso_day, "31/12/2022", None), (parse_iso_day, "", None), (parse_iso_day, None, None),
    (parse_event_time, "2024-01-01T23:30Z", dt.datetime(2024, 1, 1, 23, 30)), (parse_event_time, "2024-01-01 23:30\n", None),
    (parse_number, "1.2340E+00", 1.234), (parse_number, "3.5\n", None), (parse_number, "NaN", None), (parse_number, "-", None), (parse_number, ".5", 0.5)])
def test_texts_and_their_values(spark, parse, text, want):
    assert spark.createDataFrame([(text,)], "t string").select(parse("t")).first()[0] == want


@pytest.mark.parametrize("gap", [False, True])
def test_backtest_skips_series_without_a_fold(spark, gap):
    rows = [(k, 7, DAY + dt.timedelta(days=i), float(i % 11), float(i % 7)) for k, n in (("short", 300), ("long", 500)) for i in range(n)]
    stacked = spark.createDataFrame(rows, "terminal string, horizon int, date date, x double, label double")
    got = walk_forward_ridge(stacked, ["terminal"], ["x"], start=365, step=7, gap=gap).groupBy("terminal").count().collect()
    assert [tuple(r) for r in got] == [("long", 135)]


def test_earlier_results_stay_readable(spark, tmp_path):
    first = write_table(spark.range(3), str(tmp_path / "t"))
    second = write_table(spark.range(5), str(tmp_path / "t"))
    assert (first.count(), second.count()) == (3, 5)
    assert table_path(spark, "/a-b", "x") != table_path(spark, "/a_b", "x")


def test_quoted_header_and_infinite_level(spark, tmp_path):
    (tmp_path / "events.csv").write_text('"timestamp","event_type","note, long"\n"2024-01-01 10:00","Departure","a, b"\n')
    row = daily_event_counts_from_files(spark, str(tmp_path / "events.csv")).first()
    assert row.departures == 1
    (tmp_path / "levels.csv").write_text("date,level_pct\n2024-01-01,Infinity\n2024-01-02,-inf\n2024-01-03,n/a\n")
    assert [r.level_pct for r in load_storage_fallback(spark, str(tmp_path / "levels.csv")).collect()] == [math.inf, -math.inf, None]


def test_storage_stream_keeps_codes_and_drops_emptied_facilities(spark, sf0001, tmp_path):
    levels = str(tmp_path / "levels")
    schema = spark.read.parquet(f"{sf0001}/storage_pages.parquet").schema
    def batch(page_id, facility, records):
        body = '{"last_page": 1, "total": 1, "data": [%s]}' % records
        made = {"page_id": page_id, "request_id": f"r{facility}", "facility": facility, "page": 1, "last_page": 1,
                "fetched_at": dt.datetime(2024, 1, page_id), "body": body}
        return spark.createDataFrame([[made[f.name] for f in schema]], schema)
    full = '{"gasDayStart": "2024-01-01", "full": "55.5"}'
    write_batch(parsed_pages(batch(1, "002", '{"gasDayStart": "2024-01-01"}')), levels, 0)  # no level field yet
    write_batch(parsed_pages(batch(2, "001", full)), levels, 1)
    write_batch(parsed_pages(batch(2, "001", full)), levels, 1)  # replayed
    assert [tuple(r) for r in read_levels_table(spark, levels).select("facility", "date", F.col("level_pct")).collect()] == [("001", DAY, 55.5)]
    write_batch(parsed_pages(batch(3, "001", "")), levels, 2)
    assert read_levels_table(spark, levels).count() == 0
