from pyspark.sql import functions as F

from eventflow.functions.parse import code_name, name_value, phone_ok
from eventflow.operators import running
from tests.helpers import bag


def test_score_lines_running_extremes(spark):
    data = ["a1 5", "a2 3", "b1 7", "a3 3", "a4 9", "a5", "a6 x", "a7  5", " a8 5", "a9 99999999999"]
    df = spark.createDataFrame(list(enumerate(data)), "seq long, value string")
    parsed = df.select("seq", name_value("value").alias("p")).select(
        "seq", "p.name", "p.value", "p.valid", F.substring("p.name", 1, 1).alias("grp")
    )
    assert [r.valid for r in parsed.orderBy("seq").collect()] == [True] * 5 + [False] * 5
    ext = running.running_extremes(parsed.filter("valid"), "grp", "value", "name", block_size=2)
    got = {
        r.seq: (r.first_label, r.min_value, r.min_label, r.max_value, r.max_label)
        for r in ext.collect()
    }
    assert got == {
        0: ("a1", 5, "a1", 5, "a1"),
        1: ("a1", 3, "a2", 5, "a1"),
        2: ("b1", 7, "b1", 7, "b1"),
        3: ("a1", 3, "a2", 5, "a1"),
        4: ("a1", 3, "a2", 9, "a4"),
    }


def test_phone_rule(spark):
    valid = ["13800000000", "17800000000", "13700000000", "138abcdefgh"]
    invalid = ["13900000000", "1380000000", "138000000000", "", None, " 1380000000",
               "+8613800000", "138-0000-0000", "１３８00000000", "1380000000\U0001F600"]
    df = spark.createDataFrame([(v,) for v in valid + invalid], "value string")
    got = [r.ok for r in df.select(phone_ok("value").alias("ok")).collect()]
    assert got == [True] * len(valid) + [False] * len(invalid)


def test_code_name_fields(spark):
    data = ["CN\tChina", "QZ\t", "qz\tlower", " QZ\tlead", "AB\tname\textra", "nofield", "",
            "AB CD", "XY\t\tZ", None]
    df = spark.createDataFrame([(v,) for v in data], "value string")
    got = [tuple(r) for r in df.select(code_name("value").alias("p")).select("p.*").collect()]
    assert got == [
        ("CN", "China", True), (None, None, False), ("qz", "lower", True), (" QZ", "lead", True),
        ("AB", "name", True), (None, None, False), (None, None, False), (None, None, False),
        ("XY", "", True), (None, None, False),
    ]


def test_repeat_concat(spark):
    df = spark.createDataFrame([(0, "x"), (1, "y"), (2, "x")], "seq long, value string")
    got = bag(running.running_repeat_concat(df, "value", block_size=1).collect())
    assert got == bag([(0, "x", "x"), (1, "y", "y"), (2, "x", "x\tx")])
