"""The jobs users run. Each takes ``(spark, tables_dir)`` and returns a DataFrame.

Jobs whose result is a table other jobs build on write it (overwriting) under
the session's output root and return the written table.
"""
