"""Streaming jobs over split, shuffled input with a restart equal the batch result."""

import os
import random

import pyarrow.parquet as pq
import pytest

from dayline.plans import events, storage
from dayline.streaming.event_counts import read_counts_table, start_event_counts
from dayline.streaming.series_upsert import SERIES_UPSERT_STREAM_SQL, read_series_table, start_series_upsert
from dayline.streaming.storage_levels import read_levels_table, start_storage_levels
from oracle import assert_same


def split_table(src: str, folder: str, parts: int, seed: int) -> list[str]:
    """Write the table's rows, shuffled, as ``parts`` Parquet files; returns the file names."""
    table = pq.read_table(src)
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    table = table.take(order)
    os.makedirs(folder, exist_ok=True)
    names = []
    step = -(-table.num_rows // parts)
    for i in range(parts):
        name = f"part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f".{name}"))
        names.append(name)
    return names


def release(folder: str, names):
    """Make staged files visible to the stream (atomic rename, as a file drop would be)."""
    for n in names:
        os.rename(os.path.join(folder, f".{n}"), os.path.join(folder, n))


@pytest.mark.parametrize("kind", ["series", "events", "storage"])
def test_stream_with_restart_matches_batch(spark, data_root, scratch, kind):
    tables = os.path.join(data_root, "sf0.001")
    name = {"series": "series_points", "events": "vessel_events", "storage": "storage_pages"}[kind]
    base = os.path.join(scratch, f"stream-{kind}")
    source = os.path.join(base, "source")
    names = split_table(os.path.join(tables, f"{name}.parquet"), source, parts=6, seed=7)
    schema = spark.read.parquet(os.path.join(tables, f"{name}.parquet")).schema
    table, ckpt = os.path.join(base, "table"), os.path.join(base, "checkpoint")

    def run():
        if kind == "series":
            q = start_series_upsert(spark, source, schema, table, ckpt, max_files=1)
        elif kind == "events":
            q = start_event_counts(spark, source, schema, table, ckpt, max_files=2)
        else:
            q = start_storage_levels(spark, source, schema, table, ckpt, max_files=1)
        q.awaitTermination()
        assert q.exception() is None

    release(source, names[:3])
    run()                      # first half, then the query stops
    release(source, names[3:])
    run()                      # restart from the checkpoint with the rest
    run()                      # a restart with nothing new changes nothing
    if kind == "series":
        assert_same(read_series_table(spark, table), tables, SERIES_UPSERT_STREAM_SQL)
    elif kind == "events":
        assert_same(read_counts_table(spark, table), tables, events.TERMINAL_EVENT_ROLLUP_SQL)
    else:
        assert_same(read_levels_table(spark, table), tables, storage.STORAGE_LEVEL_DAILY_SQL)


def test_replayed_batches_and_emptied_pages(spark, scratch):
    """A batch run twice counts once, and a later page without records removes what its earlier copy gave."""
    from dayline.streaming.common import write_batch
    from dayline.streaming.event_counts import vessel_day_counts
    from dayline.streaming.storage_levels import parsed_pages

    # rows made up for the test; the facility's name looks like a number
    events = spark.createDataFrame([("T", "2024-01-01 10:00", "DEP", v) for v in ("a", "a", None)],
                                   "terminal string, timestamp string, event_type string, vessel_id string")
    table = os.path.join(scratch, "replayed-events")
    for batch_id in (0, 1, 1):
        write_batch(vessel_day_counts(events), table, batch_id)
    assert [tuple(r)[2:] for r in read_counts_table(spark, table).collect()] == [(6, 0, 1)]

    def pages(*rows):
        return parsed_pages(spark.createDataFrame(rows, "page_id bigint, request_id string, facility string, page int, "
                                                        "fetched_at string, body string")
                            .selectExpr("* EXCEPT (fetched_at)", "CAST(fetched_at AS timestamp) AS fetched_at"))
    table = os.path.join(scratch, "replayed-pages")
    write_batch(pages((1, "r", "001", 1, "2024-01-01", '{"data": [{"date": "2024-01-01"}]}')), table, 0)
    assert read_levels_table(spark, table).count() == 0
    write_batch(pages((2, "r", "001", 2, "2024-01-01", '{"data": [{"date": "2024-01-01", "full": "40"}]}')), table, 1)
    assert [r["facility"] for r in read_levels_table(spark, table).collect()] == ["001"]
    write_batch(pages((3, "r", "001", 2, "2024-01-02", '{"data": []}')), table, 2)
    assert read_levels_table(spark, table).count() == 0
