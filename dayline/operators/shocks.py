"""What-if shocks on the latest feature rows of each series.

A shock set says by how much to change which columns (``{column: number}``,
added or multiplied) on how many latest rows of a series, for a forecast of
one horizon. Sets stay a table: they are joined to the latest rows by the
rows' rank, so neither the plan nor the driver grows with their number.
Shocks hit finished features: derived columns are not recomputed.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayline.functions.parse import parse_number
from dayline.operators.align import latest_rows


class UnknownShockColumn(UserWarning):
    """A shock names no column of the feature table, or its value is no number."""


def shock_entries(spec: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(scenario_id, scenario, horizon, rows, mode, shocks)`` with shocks as a map of numbers.

    ``spec`` holds the shocks as JSON text. Keys match ``columns`` exactly
    (case-sensitive) and numbers given as text count as numbers; other entries
    are left out with a warning. A mode other than 'add' (also if null) or
    'mul' is an error.
    """
    sets = spec.select(F.col("scenario_id").cast("bigint").alias("scenario_id"), F.col("name").alias("scenario"),
                       F.col("horizon").cast("int").alias("horizon"), F.col("rows").cast("int").alias("rows"),
                       F.lower(F.trim(F.coalesce("mode", F.lit("add")))).alias("mode"),
                       F.from_json("shocks", "map<string,string>", {"mode": "FAILFAST"}).alias("texts"))
    wrong = sets.where(~F.col("mode").isin("add", "mul")).first()
    if wrong:
        raise ValueError(f"shock set {wrong['scenario_id']}: unknown mode {wrong['mode']!r}")

    def usable(key: Column, text: Column) -> Column:
        return key.isin(list(columns)) & parse_number(F.trim(text)).isNotNull()

    ignored = sets.select("scenario_id", "scenario", F.explode("texts")).where(~usable(F.col("key"), F.col("value"))
                                                                             | F.col("value").isNull())
    for r in ignored.toLocalIterator():
        warnings.warn(f"shock set {r['scenario_id']} ({r['scenario']}): {r['key']!r} names no column or "
                      f"{r['value']!r} is no number; ignored", UnknownShockColumn, stacklevel=2)
    numbers = F.transform_values(F.map_filter("texts", usable), lambda _, text: parse_number(F.trim(text)))
    return sets.select("scenario_id", "scenario", "horizon", "rows", "mode", numbers.alias("shocks"))


def _shocked(column: str) -> Column:
    number, value = F.try_element_at("shocks", F.lit(column)), F.col(column).cast("double")
    return F.when(number.isNull(), value).when(F.col("mode") == "add", value + number).otherwise(value * number)


def _latest_by_set(features: DataFrame, keys: Sequence[str], entries: DataFrame) -> DataFrame:
    """One copy of a series' latest ``rows`` rows per shock set."""
    most = entries.agg(F.max("rows")).first()[0]
    if most is None:
        raise ValueError("no shock sets")
    ranks = entries.where("rows > 0").withColumn("_rank", F.explode(F.sequence(F.lit(1), "rows")))
    return latest_rows(features, keys, most).join(ranks, "_rank").drop("_rank", "rows")


def _numeric(features: DataFrame, keys: Sequence[str]) -> list[str]:
    return [c for c in features.columns if c not in (*keys, "date")]


def scenario_rows(features: DataFrame, keys: Sequence[str], entries: DataFrame) -> DataFrame:
    """Latest rows per series and shock set, shocks applied.

    Adds ``scenario_id``, ``scenario`` (the set's name) and ``horizon``.
    """
    rows = _latest_by_set(features, keys, entries)
    return rows.withColumns({c: _shocked(c) for c in _numeric(features, keys)}).drop("mode", "shocks")


def shocked_values(features: DataFrame, keys: Sequence[str], entries: DataFrame) -> DataFrame:
    """``(*keys, scenario_id, date, feature, value_before, value_after)`` per row and shock."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value_before"),
                               _shocked(c).alias("value_after")) for c in _numeric(features, keys)])
    hit = F.filter(pairs, lambda p: F.map_contains_key("shocks", p["feature"]))
    return (_latest_by_set(features, keys, entries).select(*keys, "scenario_id", "date", F.explode(hit).alias("p"))
            .select(*keys, "scenario_id", "date", "p.*"))
