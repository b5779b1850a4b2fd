"""Every job that plain SQL can state is checked against that SQL.

The SQL (DuckDB, tables registered as views under their names) sits beside
each job as a module constant.  Batch jobs are checked on the smallest
tables and on the tables with nulls, repeated rows and repeated keys;
streaming jobs replay their input in many small micro-batches, so the check
also shows that the stream result does not depend on batch size.
"""

import os

import duckdb
import pytest

from eventflow.plans import dictionary, scores, streams, text, topics, user
from tests.conftest import data_root
from tests.helpers import bag

TABLES = ["text_lines", "score_lines", "phone_lines", "dict_polls", "dict_updates",
          "code_probes", "readings", "pair_lines", "topic_records"]


def _expected(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_topic_audit_matches_sql(spark, folder):
    root = os.path.join(data_root(), folder)
    got = topics.topic_audit(spark, root)
    assert bag(got.drop("bad_text").collect()) == bag(_expected(root, topics.TOPIC_AUDIT_SQL))
    bad = 0
    for row in topics.records(spark, root).select("value").collect():
        try:
            bytes(row.value or b"").decode()
        except UnicodeDecodeError:
            bad += 1
    assert sum(r.bad_text for r in got.collect()) == bad > 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stream_salted_lookup_equals_batch(spark, folder):
    root = os.path.join(data_root(), folder)
    got = streams.stream_code_lookup_salted(spark, root, rows_per_batch=97).collect()
    assert bag(got) == bag(dictionary.code_lookup_salted(spark, root).collect())
