"""Event files given as text: parsing, counts and inferred terminals."""

import csv
import io
import os

import duckdb
import pytest

from dayline.plans.events import event_files_by_terminal, terminals_named, vessel_event_rollup_files
from dayline.sources.event_contents import file_rows
from dayline.sources.event_files import EventFileError, daily_event_counts_from_files


def test_quoted_fields_blank_lines_and_short_rows():
    # file text made up for the test
    text = 'ts,"event_type",MMSI,destination\r\n\r\n2024-01-01 10:00,DEP,1,"A ""x"",\nB"\r\n2024-01-02 10:00\r\n'
    header, first, second = file_rows("f.csv", text)
    assert header[-1] == ["MMSI"]
    assert first[:4] == ("2024-01-01 10:00", "DEP", None, 'A "x",\nB')
    assert second[0] == "2024-01-02 10:00" and set(second[1:]) == {None}
    with pytest.raises(EventFileError):
        list(file_rows("g.csv", "day,event_type\n2024-01-01,DEP\n"))


def test_only_an_unambiguous_destination_names_a_terminal(spark):
    texts = spark.createDataFrame([("to ab-1, berth 2",), ("AB-1 or C-22",), ("at sea",), ("",), ("c-22",), ("ab-1 AB-1",)],
                                  "destination string")
    codes = spark.createDataFrame([("AB-1",), ("C-22",)], "terminal_code string")
    got = {r["destination"]: r["named"] for r in terminals_named(texts, codes).collect()}
    assert got == {"to ab-1, berth 2": "AB-1", "c-22": "C-22", "ab-1 AB-1": "AB-1"}


def test_files_are_read_with_quotes_and_line_breaks(spark, tmp_path):
    # event files made up for the test
    (tmp_path / "a.csv").write_text('timestamp,event_type,destination,MMSI\r\n2024-01-01 10:00,Departure,"A ""x"", B",7\r\n', newline="")
    (tmp_path / "b.csv").write_text('\ufeffseen,"kind",destination\n2024-01-01 11:00,ARR,"two\nlines"\n2024-01-02 11:00,DEP,\n')
    one = daily_event_counts_from_files(spark, str(tmp_path / "a.csv")).collect()
    assert [tuple(r)[1:] for r in one] == [(1, 0, 1)]
    other = daily_event_counts_from_files(spark, str(tmp_path / "b.csv"), "seen", "kind", ["destination"])
    assert {(r["destination"], r["departures"], r["arrivals"]) for r in other.collect()} == {("two\nlines", 0, 1), (None, 1, 0)}
    with pytest.raises(EventFileError):
        daily_event_counts_from_files(spark, str(tmp_path / "none*.csv"))
