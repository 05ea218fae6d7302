"""Terminal jobs: what outages cost, and how full the port is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dayline.operators.outages import outage_losses
from dayline.operators.port_calls import port_load
from dayline.plans.events import VESSEL_PORT_CALLS_SQL, vessel_port_calls
from dayline.plans.series import FEEDGAS_SERIES_DAILY_SQL, feedgas_series_daily
from dayline.sources.tables import read_table


def outage_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each terminal outage lasted and how much feedgas it cost."""
    return outage_losses(read_table(spark, tables_dir, "outage_notices"), feedgas_series_daily(spark, tables_dir))


OUTAGE_IMPACT_SQL = f"""
WITH feed AS ({FEEDGAS_SERIES_DAILY_SQL}),
days AS (
  SELECT DISTINCT terminal, date FROM outage_notices
  WHERE date IS NOT NULL AND (outage_flag > 0 OR (outage_pct > 0 AND NOT isnan(outage_pct)))),
marked AS (
  SELECT *, date - CAST(row_number() OVER (PARTITION BY terminal ORDER BY date) AS INTEGER) AS run FROM days),
runs AS (SELECT terminal, min(date) AS started, max(date) AS ended, count(*) AS n_days FROM marked GROUP BY terminal, run),
base AS (
  SELECT r.*, (SELECT avg(feedgas_bcf_d) FROM feed f WHERE f.terminal = r.terminal AND f.date < r.started
                 AND f.date >= r.started - 30
                 AND NOT EXISTS (SELECT 1 FROM days d WHERE d.terminal = f.terminal AND d.date = f.date)) AS base_bcf_d
  FROM runs r)
SELECT b.terminal, started, ended, n_days, base_bcf_d, count(f.date) AS n_measured, sum(base_bcf_d - feedgas_bcf_d) AS lost_bcf
FROM base b LEFT JOIN feed f ON f.terminal = b.terminal AND f.date BETWEEN started AND ended
GROUP BY b.terminal, started, ended, n_days, base_bcf_d
"""


def terminal_port_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many carriers lie in each port per day, at most at one time, and for how many hours."""
    return port_load(vessel_port_calls(spark, tables_dir))


TERMINAL_PORT_LOAD_SQL = f"""
WITH calls AS ({VESSEL_PORT_CALLS_SQL}),
spine AS (
  SELECT terminal, CAST(unnest(generate_series(CAST(min(arrived) AS DATE), CAST(max(departed) AS DATE), INTERVAL 1 DAY)) AS DATE) AS date
  FROM calls GROUP BY terminal),
stays AS (
  SELECT s.terminal, s.date, vessel_id, greatest(arrived, CAST(s.date AS TIMESTAMP)) AS b,
         least(departed, CAST(s.date + 1 AS TIMESTAMP)) AS e
  FROM spine s JOIN calls c ON c.terminal = s.terminal AND arrived < CAST(s.date + 1 AS TIMESTAMP)
                           AND departed > CAST(s.date AS TIMESTAMP)),
peaks AS (
  SELECT a.terminal, a.date, a.b, count(*) AS present
  FROM (SELECT DISTINCT terminal, date, b FROM stays) a
  JOIN stays o ON o.terminal = a.terminal AND o.date = a.date AND o.b <= a.b AND o.e > a.b
  GROUP BY a.terminal, a.date, a.b)
SELECT s.terminal, s.date, coalesce(v.vessels, 0) AS vessels, coalesce(p.peak, 0) AS peak, coalesce(v.hours, 0) AS vessel_hours
FROM spine s
LEFT JOIN (SELECT terminal, date, count(DISTINCT vessel_id) AS vessels, sum(epoch(e - b)) / 3600.0 AS hours
           FROM stays GROUP BY terminal, date) v USING (terminal, date)
LEFT JOIN (SELECT terminal, date, max(present) AS peak FROM peaks GROUP BY terminal, date) p USING (terminal, date)
"""
