"""Vessel identities against a plain union of linked ids."""

import os
from collections import Counter

import duckdb
import pytest

from dayline.operators.identities import vessel_groups
from dayline.plans.events import vessel_identities
from dayline.sources.tables import write_table

KINDS = ("vessel_id", "mmsi", "imo")


def plain_groups(rows):
    groups, counts = {}, Counter()
    for row in rows:
        ids = [(k, x) for k, x in enumerate(row) if x is not None and any(c.isalpha() or c in "123456789" for c in x)]
        counts.update(ids)
        merged = set(ids).union(*[groups.get(i, ()) for i in ids])
        for i in merged:
            groups[i] = merged
    return {(KINDS[k], x, f"{KINDS[min(g)[0]]}:{min(g)[1]}", len(g), counts[k, x]) for (k, x), g in groups.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_identities_of_all_events(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    rows = duckdb.sql(f"SELECT vessel_id, mmsi, imo FROM '{tables}/vessel_events.parquet'").fetchall()
    got = vessel_identities(spark, tables).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain_groups(rows)


def test_long_chains_placeholders_and_equal_text(spark, tmp_path):
    # ids made up for the test: a chain over 80 rows that ends at the only vessel_id
    rows = [(None, f"{i:03}", f"{i + j:03}") for i in range(1, 41) for j in (0, 1)] + [("z:9", None, "041"), ("z:9", "000", ""), ("7", None, None), (None, None, None)]
    events = spark.createDataFrame(rows, "vessel_id string, mmsi string, imo string")
    got = {tuple(r) for r in vessel_groups(events, lambda t: write_table(t, str(tmp_path / "steps"))).collect()}
    assert got == plain_groups(rows)
    assert ("imo", "001", "vessel_id:z:9", 82, 1) in got
