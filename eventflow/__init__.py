"""eventflow: event-stream analytics as composable Spark DataFrame functions.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark
SQL expressions, so Catalyst can prune columns, push filters into the scan and
plan the shuffles.  Order-sensitive operators (running aggregates, as-of
lookups, per-row watermarks, count windows) take the arrival order as an
explicit column and are computed with a two-level prefix scan, which keeps a
hot key from landing in a single task.
"""

__version__ = "0.1.0"
