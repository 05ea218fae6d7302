"""Saved pages of the paged storage API -> records -> daily fill level.

Page bodies are JSON ``{"last_page": n, "data": [records]}``. Records are read
as ``map<string,string>``: numbers and strings both arrive as text, and key
presence stays visible, which matters because the field chosen per facility
depends on which keys occur at all.

The per-facility decisions (date field, level field, whether fractions are
scaled to percent) are one ``groupBy(facility)`` aggregate joined back to the
records. The aggregate has one row per facility, so Spark broadcasts it
under its size threshold and falls back to a shuffle join above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dayline.functions.parse import null_non_finite, parse_iso_day, parse_number

PAGE_SCHEMA = "struct<last_page:int,total:int,dataset:string,data:array<map<string,string>>>"
# Record fields that may carry the gas day, in order of preference.
DATE_FIELDS = ("gasDayStart", "gasDay", "date", "day", "period", "time")
# Fraction columns at or below this maximum are taken as fractions of one.
FRACTION_MAX = 1.5


class StorageFieldError(ValueError):
    """A facility lacks a date field or any level field."""


class NoStorageRecords(ValueError):
    """The saved pages hold no record at all."""


def latest_pages(pages: DataFrame) -> DataFrame:
    """One copy per (request_id, page): the latest fetch (then highest page_id).

    The winners are found on the narrow columns; the page bodies are read for
    the join alone and never sorted.
    """
    fetches = pages.groupBy("request_id", "page", "fetched_at").agg(F.max("page_id").alias("page_id"))
    winners = fetches.groupBy("request_id", "page").agg(F.max_by("page_id", "fetched_at").alias("page_id"))
    return pages.join(winners.select("page_id").hint("shuffle_hash"), "page_id", "left_semi")


def page_records(pages: DataFrame) -> DataFrame:
    """One row per record of each kept page, with its place in the page and its fields (``rec``, a map)."""
    about = ["facility", "request_id", "page", "page_id", "fetched_at"]
    parsed = pages.select(*about, F.from_json("body", PAGE_SCHEMA).getField("data").alias("data"))
    return parsed.select(*about, F.posexplode("data").alias("place", "rec"))


def used_fields(records: DataFrame) -> DataFrame:
    """Records with only those fields that levels are made of."""
    names = (*DATE_FIELDS, "full", "level", "gasInStorage", "workingGasVolume", "country")
    return records.withColumn("rec", F.map_filter("rec", lambda name, _: name.isin(*names)))


def record_fields(records: DataFrame) -> DataFrame:
    """Record text fields as columns (nothing parsed or trimmed)."""
    r = F.col("rec")
    return records.select(
        "facility", "request_id", "page",
        F.coalesce(r["gasDayStart"], r["gasDay"], r["date"]).alias("date_text"),
        r["full"].alias("full"), r["level"].alias("level"),
        r["gasInStorage"].alias("gas_in_storage"),
        r["workingGasVolume"].alias("working_gas_volume"))


def facility_profile(records: DataFrame) -> DataFrame:
    """Per facility: which fields occur, the chosen date field and level source.

    ``source`` is 'full' if any record has ``full``, else 'level', else
    'ratio' when both ``gasInStorage`` and ``workingGasVolume`` occur, else
    'none'. ``max_full`` is the largest numeric ``full`` over all records,
    bad dates included.
    """
    r = F.col("rec")
    has = {k: F.max(F.map_contains_key(r, k)).alias(f"has_{k}")
           for k in (*DATE_FIELDS, "full", "level", "gasInStorage", "workingGasVolume")}
    prof = records.groupBy("facility").agg(
        *has.values(),
        F.max(parse_number(r["full"])).alias("max_full"),
        F.count(F.lit(1)).alias("n_records"))
    date_field = F.lit(None).cast("string")
    for k in reversed(DATE_FIELDS):
        date_field = F.when(F.col(f"has_{k}"), F.lit(k)).otherwise(date_field)
    source = (F.when(F.col("has_full"), F.lit("full"))
               .when(F.col("has_level"), F.lit("level"))
               .when(F.col("has_gasInStorage") & F.col("has_workingGasVolume"), F.lit("ratio"))
               .otherwise(F.lit("none")))
    return prof.select("facility", date_field.alias("date_field"), source.alias("source"),
                       "max_full", "n_records")


def record_day(rec) -> Column:
    """Day of a record by its facility's ``date_field``."""
    day_text = F.lit(None).cast("string")
    for k in reversed(DATE_FIELDS):
        day_text = F.when(F.col("date_field") == k, rec[k]).otherwise(day_text)
    return parse_iso_day(day_text)


def country_levels(records: DataFrame, profile: DataFrame) -> DataFrame:
    """``(country, date, gas_in_storage, working_gas_volume, level_pct, n_facilities)``.

    Stocks and volumes are summed over each country's facilities, and over all
    of them as country 'EU'. A record counts if its day is valid, its stock a
    number and its volume a number above 0; of several for one facility and
    day the last fetched counts (then the higher page id, then the later place
    in the page). Days without a record are not filled.
    """
    r = F.col("rec")
    rows = records.join(profile.select("facility", "date_field"), "facility").select(
        "facility", record_day(r).alias("date"), r["country"].alias("country"),
        null_non_finite(parse_number(r["gasInStorage"])).alias("gas"),
        null_non_finite(parse_number(r["workingGasVolume"])).alias("volume"), "fetched_at", "page_id", "place")
    newest = F.max_by(F.struct("country", "gas", "volume"), F.struct("fetched_at", "page_id", "place")).alias("r")
    daily = rows.where("date IS NOT NULL AND gas IS NOT NULL AND volume > 0").groupBy("facility", "date").agg(newest)
    # each record counts for its country and for the whole; one whose country is the whole counts once
    areas = F.explode(F.array_distinct(F.array(F.col("r.country"), F.lit("EU")))).alias("country")
    return (daily.select(areas, "date", "r.gas", "r.volume").groupBy("country", "date")
            .agg(F.sum("gas").alias("gas_in_storage"), F.sum("volume").alias("working_gas_volume"),
                 (100 * F.sum("gas") / F.sum("volume")).alias("level_pct"), F.count(F.lit(1)).alias("n_facilities")))


def seasonal_norm(levels: DataFrame, years: int = 5) -> DataFrame:
    """Each country's level next to the same calendar day of up to ``years`` earlier years.

    ``(country, date, level_pct, n_years, norm_pct, low_pct, high_pct, surplus_pct)``.
    29 February is compared with 28 February where a year lacks it. An earlier
    day without a level is not replaced by a neighbour. A null country is
    compared with itself.
    """
    now = levels.select("country", "date", "level_pct")
    back = F.explode(F.sequence(F.lit(1), F.lit(years))).alias("back")
    asked = now.select("country", "date", back).withColumn("day", F.add_months("date", -12 * F.col("back")))
    before = now.select(F.col("country").alias("_country"), F.col("date").alias("day"), F.col("level_pct").alias("was"))
    past = (asked.join(before, asked["country"].eqNullSafe(before["_country"]) & (asked["day"] == before["day"]))
                 .select("country", "date", "was", F.lit(None).cast("double").alias("level_pct")))
    rows = past.unionByName(now.withColumn("was", F.lit(None).cast("double")))
    return (rows.groupBy("country", "date")
                .agg(F.max("level_pct").alias("level_pct"), F.count("was").alias("n_years"), F.avg("was").alias("norm_pct"),
                     F.min("was").alias("low_pct"), F.max("was").alias("high_pct"))
                .withColumn("surplus_pct", F.round(F.col("level_pct") - F.col("norm_pct"), 4)))


def level_rows(records: DataFrame, profile: DataFrame) -> DataFrame:
    """``(facility, date, level_pct)`` per record; bad day or level dropped.

    full: its number, times 100 when the facility's ``max_full <= 1.5``;
    level: its number; ratio: gasInStorage / workingGasVolume * 100, where a
    zero volume gives +/-infinity for a non-zero stock and null for 0/0.
    """
    r = F.col("rec")
    joined = records.join(profile, "facility")
    full = parse_number(r["full"])
    gis = parse_number(r["gasInStorage"])
    wgv = parse_number(r["workingGasVolume"])
    ratio = (F.when(wgv == 0, F.when(gis > 0, F.lit(float("inf")))
                             .when(gis < 0, F.lit(float("-inf"))))
              .otherwise(gis / wgv * 100.0))
    level = (F.when(F.col("source") == "full",
                    F.when(F.col("max_full") <= FRACTION_MAX, full * 100.0).otherwise(full))
              .when(F.col("source") == "level", parse_number(r["level"]))
              .when(F.col("source") == "ratio", ratio))
    out = joined.select("facility", record_day(r).alias("date"), level.alias("level_pct"))
    return out.where(F.col("date").isNotNull() & F.col("level_pct").isNotNull())


def check_profile(profile: DataFrame) -> None:
    """Fail when some facility has no date field or no level field."""
    if profile.isEmpty():
        raise NoStorageRecords("the saved pages hold no record")
    bad = (profile.where(F.col("date_field").isNull() | (F.col("source") == "none"))
                  .select("facility", "date_field", "source").limit(1).collect())
    if bad:
        b = bad[0]
        what = "date field" if b["date_field"] is None else "level field"
        raise StorageFieldError(f"facility {b['facility']!r} has no {what}")
