"""Jobs over the two interleaved line streams of ``pair_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators import joins, running
from eventflow.session import job
from eventflow.sources.tables import read_table


def pair_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pair_lines", "seq", "side", "value")


@job
def pair_join(spark: SparkSession, root: str) -> DataFrame:
    """Every (left, right) pair of equal lines:
    ``left_seq, right_seq, value, text``."""
    return joins.pair_join(pair_lines(spark, root))


PAIR_JOIN_SQL = """
SELECT l.seq AS left_seq, r.seq AS right_seq, l.value, l.value || chr(9) || l.value AS text
FROM pair_lines l JOIN pair_lines r ON l.value = r.value
WHERE l.side = 'left' AND r.side = 'right'
"""


@job
def pair_join_cumulative(spark: SparkSession, root: str) -> DataFrame:
    """On each arrival of a line, all pairs of that line so far:
    ``trigger_seq, left_seq, right_seq, value``."""
    return joins.cumulative_pair_join(pair_lines(spark, root))


PAIR_JOIN_CUMULATIVE_SQL = """
SELECT t.seq AS trigger_seq, l.seq AS left_seq, r.seq AS right_seq, t.value
FROM pair_lines t
JOIN pair_lines l ON l.value = t.value AND l.side = 'left' AND l.seq <= t.seq
JOIN pair_lines r ON r.value = t.value AND r.side = 'right' AND r.seq <= t.seq
"""


@job
def running_concat(spark: SparkSession, root: str) -> DataFrame:
    """Keyed by the whole line: after every line, the key's lines so far
    joined by TAB: ``seq, value, concat``."""
    rows = pair_lines(spark, root).filter(F.col("value").isNotNull()).select("seq", "value")
    return running.running_repeat_concat(rows, "value").select("seq", "value", "concat")


RUNNING_CONCAT_SQL = """
SELECT seq, value, string_agg(value, chr(9)) OVER (PARTITION BY value ORDER BY seq
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS concat
FROM pair_lines WHERE value IS NOT NULL
"""

RECONCILE_LINES_SQL = """
SELECT l.seq AS left_seq, r.seq AS right_seq, coalesce(l.value, r.value) AS value,
       CASE WHEN l.seq IS NULL THEN 'right_only' WHEN r.seq IS NULL THEN 'left_only' ELSE 'paired' END AS status
FROM (SELECT * FROM pair_lines WHERE side = 'left') l FULL JOIN (SELECT * FROM pair_lines WHERE side = 'right') r
  ON l.value = r.value AND abs(epoch_us(l.received_at) - epoch_us(r.received_at)) <= 600000000
"""
