"""Event CSV files that arrive as the text column of a table.

Every file has its own header. Python's CSV reader, fed one file at a time
inside the tasks, handles quoted commas and line breaks; only the columns that
counts need leave it, as typed columns common to all files.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayline.functions.events import CSV_ID_COLUMNS, CSV_TIME_COLUMNS


class EventFileError(ValueError):
    """No file matches, or a file has no event-time column."""


SOURCE_COLUMNS = ("event_type", "terminal", "destination", *CSV_ID_COLUMNS)
#: Vessel columns differ by case alone, so they are told apart by their place in the order of preference.
ID_NAMES = {c: f"vessel_{i}" for i, c in enumerate(CSV_ID_COLUMNS)}
TEXT_NAMES = ("time_text", *[ID_NAMES.get(c, c) for c in SOURCE_COLUMNS])
#: ``ids`` names the vessel columns of a file's header; it is set on one row per file, which holds the
#: header's names instead of an event.
SCHEMA = ", ".join(f"{name} string" for name in TEXT_NAMES) + ", ids array<string>"
BATCH_ROWS = 20_000


def file_rows(name: str, content: str, time_col: str = "timestamp", event_col: str = "event_type") -> Iterator[tuple]:
    """The header row and then the events of one file, as tuples in the order of ``SCHEMA``.

    ``time_col`` is the column preferred for event times, ``event_col`` the one that holds labels.
    """
    csv.field_size_limit(sys.maxsize)
    lines = (line for line in csv.reader(io.StringIO((content or "").removeprefix("\ufeff"), newline="")) if line)
    header = next(lines, [])
    time = next((c for c in (time_col, *CSV_TIME_COLUMNS) if c in header), None)
    if time is None:
        raise EventFileError(f"{name}: no event-time column in header {header}")
    places = [header.index(c) if c in header else None for c in (time, event_col, *SOURCE_COLUMNS[1:])]
    yield (*[header[i] if i is not None else None for i in places], [c for c in CSV_ID_COLUMNS if c in header])
    for line in lines:
        yield (*[(line[i] or None) if i is not None and i < len(line) else None for i in places], None)


def read_event_contents(files: DataFrame, time_col: str = "timestamp", event_col: str = "event_type") -> DataFrame:
    """All rows of the files (``file_name``, ``content``), header rows included.

    A file whose header has no event-time column is an error.
    """
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = []
        for batch in batches:
            for name, content in zip(batch["file_name"], batch["content"]):
                for row in file_rows(name, content, time_col, event_col):
                    rows.append(row)
                    if len(rows) == BATCH_ROWS:
                        yield pd.DataFrame(rows, columns=[*TEXT_NAMES, "ids"], dtype=object)
                        rows = []
        yield pd.DataFrame(rows, columns=[*TEXT_NAMES, "ids"], dtype=object)

    return files.select("file_name", "content").mapInPandas(parse, SCHEMA)


def vessel_column(rows: DataFrame) -> str | None:
    """The first vessel column, in order of preference, that any file's header has."""
    present = {r[0] for r in rows.where("ids IS NOT NULL").select(F.explode("ids")).distinct().collect()}
    return next((ID_NAMES[c] for c in CSV_ID_COLUMNS if c in present), None)
