"""Storage API jobs: page records, daily fill level, scaling audit, dense level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayline.operators.align import daily_grid, forward_fill
from dayline.operators.storage import (NoStorageRecords, check_profile, country_levels, facility_profile, latest_pages, level_rows,
                                       page_records, record_fields, seasonal_norm, used_fields)
from dayline.plans.sqlparts import iso_day, number
from dayline.session import table_path
from dayline.sources.tables import read_table, write_table


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "storage_pages")


def storage_records(pages: DataFrame) -> DataFrame:
    """Records of the latest copy of every (request, page)."""
    return page_records(latest_pages(pages))


def normalize_storage(pages: DataFrame) -> DataFrame:
    """Saved pages -> ``(facility, date, level_pct)``, one row per usable record."""
    records = storage_records(pages)
    return level_rows(records, facility_profile(records))


def written_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the saved pages, parsed once and written for the steps that read them again."""
    records = used_fields(storage_records(_pages(spark, tables_dir)))
    return write_table(records, table_path(spark, tables_dir, "storage_records"))


def storage_level_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily storage fill level (percent) per facility from the saved pages."""
    records = written_records(spark, tables_dir)
    profile = facility_profile(records)
    check_profile(profile)
    return write_table(level_rows(records, profile), table_path(spark, tables_dir, "storage_daily"))


def facility_level(spark: SparkSession, tables_dir: str, facility: str) -> DataFrame:
    """Daily fill level of one facility, empty if it has no record; other facilities' pages are not parsed."""
    pages = _pages(spark, tables_dir).where(F.col("facility") == facility)
    records = write_table(used_fields(storage_records(pages)), table_path(spark, tables_dir, "facility_records"))
    profile = facility_profile(records)
    if not records.isEmpty():
        check_profile(profile)
    return write_table(level_rows(records, profile), table_path(spark, tables_dir, "facility_daily"))


def storage_country_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily stock, volume and fill level per country and for the whole EU."""
    records = written_records(spark, tables_dir)
    if records.isEmpty():
        raise NoStorageRecords("the saved pages hold no record")
    out = country_levels(records, facility_profile(records))
    return write_table(out, table_path(spark, tables_dir, "storage_country_daily"))


def storage_seasonal_norm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus or deficit of each country's fill level against the five years before."""
    return seasonal_norm(storage_country_daily(spark, tables_dir))


def storage_page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per API record of the kept pages, fields as raw text."""
    return record_fields(storage_records(_pages(spark, tables_dir)))


def storage_autoscale_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per facility: level source used, largest fraction, whether it was scaled."""
    records = written_records(spark, tables_dir)
    profile = facility_profile(records)
    kept = level_rows(records, profile).groupBy("facility").agg(F.count(F.lit(1)).alias("n_rows"))
    is_full = F.col("source") == "full"
    return (profile.join(kept, "facility", "left")
                   .select("facility", "source",
                           F.when(is_full, F.col("max_full")).alias("max_full"),
                           F.coalesce(is_full & (F.col("max_full") <= 1.5), F.lit(False)).alias("scaled"),
                           F.col("n_records").cast("bigint").alias("n_records"),
                           F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows")))


def storage_level_dense(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily storage level per facility on a dense calendar, gaps carried forward."""
    level = storage_level_daily(spark, tables_dir)
    grid = daily_grid(level, ["facility"])
    return grid.select("facility", "date", forward_fill(["level_pct"], ["facility"])["level_pct"].alias("level_pct"))


_RECORDS_SQL = """
WITH pages AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, page ORDER BY fetched_at DESC, page_id DESC) AS rk
    FROM storage_pages) WHERE rk = 1),
recs AS (
  SELECT facility, request_id, page, unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS rec FROM pages)
"""

STORAGE_PAGE_RECORDS_SQL = _RECORDS_SQL + """
SELECT facility, request_id, page,
       coalesce(rec->>'gasDayStart', rec->>'gasDay', rec->>'date') AS date_text,
       rec->>'full' AS "full", rec->>'level' AS level,
       rec->>'gasInStorage' AS gas_in_storage, rec->>'workingGasVolume' AS working_gas_volume
FROM recs
"""


def _has(key: str) -> str:
    return f"bool_or(json_exists(rec, '$.{key}'))"


STORAGE_LEVEL_DAILY_SQL = _RECORDS_SQL + f""",
prof AS (
  SELECT facility,
    CASE WHEN {_has('gasDayStart')} THEN 'gasDayStart' WHEN {_has('gasDay')} THEN 'gasDay'
         WHEN {_has('date')} THEN 'date' WHEN {_has('day')} THEN 'day'
         WHEN {_has('period')} THEN 'period' WHEN {_has('time')} THEN 'time' END AS date_field,
    CASE WHEN {_has('full')} THEN 'full' WHEN {_has('level')} THEN 'level'
         WHEN {_has('gasInStorage')} AND {_has('workingGasVolume')} THEN 'ratio' ELSE 'none' END AS source,
    max({number("rec->>'full'")}) AS max_full
  FROM recs GROUP BY facility),
vals AS (
  SELECT r.facility, {iso_day("json_extract_string(rec, '$.' || date_field)")} AS date,
    CASE p.source
      WHEN 'full' THEN CASE WHEN p.max_full <= 1.5 THEN {number("rec->>'full'")} * 100.0 ELSE {number("rec->>'full'")} END
      WHEN 'level' THEN {number("rec->>'level'")}
      WHEN 'ratio' THEN CASE WHEN {number("rec->>'workingGasVolume'")} = 0 THEN
             CASE WHEN {number("rec->>'gasInStorage'")} > 0 THEN 'Infinity'::DOUBLE
                  WHEN {number("rec->>'gasInStorage'")} < 0 THEN '-Infinity'::DOUBLE END
           ELSE {number("rec->>'gasInStorage'")} / {number("rec->>'workingGasVolume'")} * 100.0 END
    END AS level_pct
  FROM recs r JOIN prof p USING (facility))
SELECT facility, date, level_pct FROM vals WHERE date IS NOT NULL AND level_pct IS NOT NULL
"""


STORAGE_AUTOSCALE_REPORT_SQL = _RECORDS_SQL + f""",
prof AS (
  SELECT facility,
    CASE WHEN {_has('full')} THEN 'full' WHEN {_has('level')} THEN 'level'
         WHEN {_has('gasInStorage')} AND {_has('workingGasVolume')} THEN 'ratio' ELSE 'none' END AS source,
    max({number("rec->>'full'")}) AS max_full, count(*) AS n_records
  FROM recs GROUP BY facility),
kept AS (SELECT facility, count(*) AS n_rows FROM ({STORAGE_LEVEL_DAILY_SQL}) GROUP BY facility)
SELECT p.facility, source, CASE WHEN source = 'full' THEN max_full END AS max_full,
       coalesce(source = 'full' AND max_full <= 1.5, false) AS scaled, n_records,
       coalesce(k.n_rows, 0) AS n_rows
FROM prof p LEFT JOIN kept k USING (facility)
"""

STORAGE_COUNTRY_DAILY_SQL = f"""
WITH pages AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, page ORDER BY fetched_at DESC, page_id DESC) AS rk
    FROM storage_pages) WHERE rk = 1),
lists AS (SELECT facility, fetched_at, page_id, CAST(json_extract(body, '$.data') AS JSON[]) AS data FROM pages),
recs AS (SELECT facility, fetched_at, page_id, unnest(data) AS rec, generate_subscripts(data, 1) AS place FROM lists),
prof AS (
  SELECT facility,
    CASE WHEN {_has('gasDayStart')} THEN 'gasDayStart' WHEN {_has('gasDay')} THEN 'gasDay'
         WHEN {_has('date')} THEN 'date' WHEN {_has('day')} THEN 'day'
         WHEN {_has('period')} THEN 'period' WHEN {_has('time')} THEN 'time' END AS date_field
  FROM recs GROUP BY facility),
vals AS (
  SELECT facility, {iso_day("json_extract_string(rec, '$.' || date_field)")} AS date, rec->>'country' AS country,
         {number("rec->>'gasInStorage'")} AS gas, {number("rec->>'workingGasVolume'")} AS volume,
         fetched_at, page_id, place
  FROM recs JOIN prof USING (facility)),
daily AS (
  SELECT * FROM vals WHERE date IS NOT NULL AND isfinite(gas) AND isfinite(volume) AND volume > 0
  QUALIFY row_number() OVER (PARTITION BY facility, date ORDER BY fetched_at DESC, page_id DESC, place DESC) = 1)
SELECT country, date, sum(gas) AS gas_in_storage, sum(volume) AS working_gas_volume,
       100 * sum(gas) / sum(volume) AS level_pct, count(*) AS n_facilities
FROM (SELECT country, date, gas, volume FROM daily WHERE country IS DISTINCT FROM 'EU'
      UNION ALL SELECT 'EU', date, gas, volume FROM daily)
GROUP BY country, date
"""

STORAGE_SEASONAL_NORM_SQL = f"""
WITH lv AS ({STORAGE_COUNTRY_DAILY_SQL}),
past AS (
  SELECT n.country, n.date, p.level_pct AS was
  FROM (SELECT country, date, unnest([1, 2, 3, 4, 5]) AS back FROM lv) n
  JOIN lv p ON p.country IS NOT DISTINCT FROM n.country AND p.date = CAST(n.date - to_years(CAST(n.back AS INTEGER)) AS DATE))
SELECT lv.country, lv.date, any_value(level_pct) AS level_pct, count(was) AS n_years, avg(was) AS norm_pct,
       min(was) AS low_pct, max(was) AS high_pct, round(any_value(level_pct) - avg(was), 4) AS surplus_pct
FROM lv LEFT JOIN past ON past.country IS NOT DISTINCT FROM lv.country AND past.date = lv.date
GROUP BY lv.country, lv.date
"""

STORAGE_LEVEL_DENSE_SQL = f"""
WITH lv AS ({STORAGE_LEVEL_DAILY_SQL}),
spine AS (
  SELECT facility, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM lv GROUP BY facility)
SELECT s.facility, s.date,
       last_value(l.level_pct IGNORE NULLS) OVER (PARTITION BY s.facility ORDER BY s.date
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS level_pct
FROM spine s LEFT JOIN lv l USING (facility, date)
"""
