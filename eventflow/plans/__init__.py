"""Named jobs over the stored event tables.

Each job is a function ``(spark, root) -> DataFrame`` that reads the tables
it needs under ``root`` and returns its result.  Where plain SQL can state a
job's result, the module also holds that SQL (DuckDB dialect, tables as
views under their names) as an independent check of the Spark plan.
"""
