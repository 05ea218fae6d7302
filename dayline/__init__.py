"""dayline: daily energy-market time-series analytics on Spark.

The package turns raw market feeds (series API records, paged storage API
responses, vessel event logs, generation exports, weather grids) into daily
tables, aligns many series on gap-filled calendars, derives model-ready
feature tables with multi-horizon labels, and fits, backtests and scores
forecasting models -- all as Spark DataFrame / MLlib jobs keyed by series.

Layout:
  sources/    reading tables and raw files, writing result tables
  functions/  column-level parsing and calendar expressions
  operators/  DataFrame -> DataFrame building blocks (alignment, rollups, models)
  plans/      the jobs users run: one function per job, (spark, tables_dir)
  streaming/  incremental versions of the ingest jobs
"""

__version__ = "0.1.0"
