"""Jobs over score lines (``name value``) and phone numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.parse import name_value, phone_ok
from eventflow.operators import running
from eventflow.operators.routing import with_route
from eventflow.plans.sql_common import SCORES
from eventflow.session import job, work_dir
from eventflow.sinks import files as sinks
from eventflow.sources.tables import read_table


def parsed_scores(spark: SparkSession, root: str, keep_raw: bool = False) -> DataFrame:
    """Every score line parsed: ``seq, name, value, grp, valid`` (nulls for
    invalid lines), with ``raw`` (the line of an invalid row) when
    ``keep_raw``.  Filter ``valid`` for the main output, ``~valid`` for the
    reject output."""
    rows = read_table(spark, root, "score_lines", "seq", "value")
    p = rows.select("seq", "value", name_value("value").alias("_p"))
    raw = [F.when(~F.col("_p.valid"), F.col("value")).alias("raw")] if keep_raw else []
    return p.select(
        "seq",
        F.col("_p.name").alias("name"),
        F.col("_p.value").alias("value"),
        F.substring(F.col("_p.name"), 1, 1).alias("grp"),
        F.col("_p.valid").alias("valid"),
        *raw,
    )


SCORE_OUTPUTS = "seq long, name string, value int, grp string, raw string, valid boolean"


@job
def parse_score_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed score lines written in one job as a valid output and a reject
    output that keeps the raw line (``valid=true`` and ``valid=false``
    folders), read back as one row per input line:
    ``seq, name, value, grp, valid``."""
    out = work_dir(spark, "score-lines")
    sinks.write_split(parsed_scores(spark, root, keep_raw=True), "valid", out)
    return spark.read.schema(SCORE_OUTPUTS).parquet(out).select("seq", "name", "value", "grp", "valid")


PARSE_SCORE_LINES_SQL = f"""
SELECT s.seq, v.name, v.value, v.grp, v.seq IS NOT NULL AS valid
FROM score_lines s LEFT JOIN {SCORES} v ON s.seq = v.seq
"""


def _valid(spark, root):
    return parsed_scores(spark, root).filter("valid").select("seq", "name", "value", "grp")


def _extremes(spark, root):
    return running.running_extremes(_valid(spark, root), "grp", "value", "name")


@job
def score_running_min(spark: SparkSession, root: str) -> DataFrame:
    """Minimum so far per group, labelled with the group's first line."""
    return _extremes(spark, root).select(
        "seq", "grp", F.col("first_label").alias("name"), F.col("min_value").alias("value")
    )


@job
def score_running_max(spark: SparkSession, root: str) -> DataFrame:
    """Maximum so far per group, labelled with the group's first line."""
    return _extremes(spark, root).select(
        "seq", "grp", F.col("first_label").alias("name"), F.col("max_value").alias("value")
    )


@job
def score_running_min_by(spark: SparkSession, root: str) -> DataFrame:
    """The earliest line holding the group's minimum so far."""
    return _extremes(spark, root).select(
        "seq", "grp", F.col("min_label").alias("name"), F.col("min_value").alias("value")
    )


@job
def score_running_max_by(spark: SparkSession, root: str) -> DataFrame:
    """The earliest line holding the group's maximum so far."""
    return _extremes(spark, root).select(
        "seq", "grp", F.col("max_label").alias("name"), F.col("max_value").alias("value")
    )


_RUN = "PARTITION BY grp ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

SCORE_RUNNING_MIN_SQL = f"""
SELECT seq, grp, first_value(name) OVER ({_RUN}) AS name, min(value) OVER ({_RUN}) AS value
FROM {SCORES}
"""

SCORE_RUNNING_MAX_SQL = f"""
SELECT seq, grp, first_value(name) OVER ({_RUN}) AS name, max(value) OVER ({_RUN}) AS value
FROM {SCORES}
"""

SCORE_RUNNING_MIN_BY_SQL = f"""
SELECT seq, grp, m.name AS name, m.value AS value
FROM (SELECT seq, grp, min({{'value': value, 'seq': seq, 'name': name}}) OVER ({_RUN}) AS m
      FROM {SCORES})
"""

SCORE_RUNNING_MAX_BY_SQL = f"""
SELECT seq, grp, m.name AS name, m.value AS value
FROM (SELECT seq, grp, max({{'value': value, 'neg': -seq, 'name': name}}) OVER ({_RUN}) AS m
      FROM {SCORES})
"""


@job
def score_final_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Per group: final min and max with the earliest lines holding them,
    the first line and the number of valid lines."""
    agg = running.final_extremes(_valid(spark, root), "grp", "value", "name")
    return agg.select(
        "grp", "min_value", F.col("min_label").alias("min_name"), "max_value",
        F.col("max_label").alias("max_name"), F.col("first_label").alias("first_name"),
        F.col("n_rows").alias("n_lines"),
    )


SCORE_FINAL_EXTREMES_SQL = f"""
SELECT grp, min(value) AS min_value, arg_min(name, [value, seq]) AS min_name,
       max(value) AS max_value, arg_min(name, [-value, seq]) AS max_name,
       arg_min(name, seq) AS first_name, count(*) AS n_lines
FROM {SCORES}
GROUP BY grp
"""


def phones(spark: SparkSession, root: str) -> DataFrame:
    rows = read_table(spark, root, "phone_lines", "seq", "value")
    return with_route(rows, phone_ok("value"))


@job
def phone_split(spark: SparkSession, root: str) -> DataFrame:
    """Phone numbers routed by ``valid`` (11 UTF-16 units, prefix 138, 178
    or 137) into a valid and an invalid output, both written by one job
    from one read, and read back together: ``seq, value, valid``."""
    out = work_dir(spark, "phone-split")
    sinks.write_split(phones(spark, root), "valid", out)
    return spark.read.schema("seq long, value string, valid boolean").parquet(out)


PHONE_SPLIT_SQL = """
SELECT seq, value,
       coalesce(len(value) + len(regexp_replace(value, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')) = 11
                AND substr(value, 1, 3) IN ('138', '178', '137'), false) AS valid
FROM phone_lines
"""
