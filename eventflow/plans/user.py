"""Jobs that show the user-function surfaces with example functions."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.operators import user, windows
from eventflow.plans.streams import _foreach, dictionary_line
from eventflow.session import job, work_dir
from eventflow.sources.tables import read_table
from eventflow.streaming import keyed, replay
from eventflow.streaming.replay import BATCH_ROWS
from eventflow.streaming.stateful import LATEST_WRITE, latest_write


def split_on_space(line: str) -> list[str]:
    """Example user tokenizer: split on U+0020 keeping leading and inner
    empty tokens, dropping trailing ones; an all-space line has none."""
    parts = line.split(" ")
    while parts and parts[-1] == "" and len(parts) > 1:
        parts.pop()
    if parts == [""] and line != "":
        return []
    return parts


@job
def udf_tokenize_lines(spark: SparkSession, root: str) -> DataFrame:
    """Tokens from a user function applied per line: ``seq, pos, word``."""
    rows = read_table(spark, root, "text_lines", "seq", "value")
    return user.flat_map(rows, "value", split_on_space)


TASK_TOKENS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("word", T.StringType()),
    T.StructField("task", T.IntegerType()),
])


def tokenize_batch(pdf: pd.DataFrame, task: int, resource) -> pd.DataFrame:
    """Example per-task transform: tokenize a batch and tag it with the task."""
    resource["batches"] += 1
    rows = [
        (seq, pos, word, task)
        for seq, value in zip(pdf["seq"], pdf["value"])
        if value is not None
        for pos, word in enumerate(split_on_space(value))
    ]
    return pd.DataFrame(rows, columns=["seq", "pos", "word", "task"])


@job
def udf_partition_setup_tokenize(spark: SparkSession, root: str) -> DataFrame:
    """Tokens from a per-task transform with set-up and clean-up around it,
    each row tagged with the producing task: ``seq, pos, word, task``."""
    rows = read_table(spark, root, "text_lines", "seq", "value")
    return user.with_task_setup(
        rows, TASK_TOKENS, tokenize_batch,
        setup=lambda task: {"task": task, "batches": 0},
        cleanup=lambda resource: resource.clear(),
    )


CONCAT_OUT = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("concat", T.StringType()),
])


def append_line(key, row, state):
    """Example keyed logic: append the line to the key's text and emit it."""
    text = row["value"] if state is None else state[0] + "\t" + row["value"]
    return [(row["seq"], row["value"], text)], (text,)


@job
def keyed_process_running_concat(spark: SparkSession, root: str,
                                 rows_per_batch: int = BATCH_ROWS) -> DataFrame:
    """Per line key, user logic over keyed state appends each arrival and
    emits the concatenation so far: ``seq, value, concat``."""
    base = work_dir(spark, "keyed-process")
    rows = read_table(spark, root, "pair_lines", "seq", "value").filter(F.col("value").isNotNull())
    stream = replay.replay(spark, rows, "seq", f"{base}/input", rows_per_batch)
    handler = keyed.process_batches(spark, f"{base}/out", "value", ["seq"], append_line, "text string", CONCAT_OUT)
    _foreach(stream, handler, f"{base}/checkpoint")
    return keyed.emitted(spark, f"{base}/out", CONCAT_OUT)


LOOKUP_OUT = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("matched", T.BooleanType()),
])


def dictionary_or_probe(code, row, state):
    """Example connected-input logic: an update writes the code's entry, a
    probe reads it (``not match`` when absent or the code is null)."""
    if row["is_update"]:
        return [], latest_write(row, state)
    if code is None or state is None:
        return [(row["seq"], code, "not match", False)], state
    return [(row["seq"], code, state[0], True)], state


@job
def coprocess_code_lookup(spark: SparkSession, root: str, rows_per_batch: int = BATCH_ROWS) -> DataFrame:
    """Updates and probes connected on one time line, sharing keyed state:
    ``seq, code, name, matched``."""
    base = work_dir(spark, "coprocess")
    line = dictionary_line(spark, root).withColumn("tie", F.when(F.col("is_update"), 0).otherwise(1))
    stream = replay.replay(spark, line, "t_ms", f"{base}/input", rows_per_batch)
    handler = keyed.process_batches(spark, f"{base}/out", "code", ["t_ms", "tie", "seq"], dictionary_or_probe,
                                    LATEST_WRITE, LOOKUP_OUT)
    _foreach(stream, handler, f"{base}/checkpoint")
    return keyed.emitted(spark, f"{base}/out", LOOKUP_OUT)


# Example mergeable aggregate: the sum of n as a 64-bit integer.
SUM_N = user.UserAggregate(
    create=lambda: 0,
    add=lambda acc, v: acc + (0 if v is None or pd.isna(v) else int(v)),
    merge=lambda a, b: a + b,
    result=lambda acc: acc,
    acc_type=T.LongType(),
    result_type=T.LongType(),
)


@job
def udaf_session_sum(spark: SparkSession, root: str) -> DataFrame:
    """A user aggregate (create, add, merge, result) summing n per
    dynamic-gap session: ``sensor, session_start, session_end, n_sum``."""
    rows = read_table(spark, root, "readings", "seq", "event_ms", "sensor", "n").filter(
        F.col("n").isNotNull()
    )
    s = windows.sessionize(rows, "sensor", "event_ms", windows.reading_gap("n"))
    sums = user.aggregate(s, ["sensor", "session_start"], "n", SUM_N, "n_sum")
    ends = s.groupBy("sensor", "session_start").agg(F.max("_end").alias("session_end"))
    return ends.join(sums, ["sensor", "session_start"]).select(
        "sensor", "session_start", "session_end", "n_sum"
    )


WINDOW_ROWS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("sensor", T.StringType()),
    T.StructField("event_ms", T.LongType()),
    T.StructField("window_start", T.LongType()),
    T.StructField("window_end", T.LongType()),
])


def emit_rows_with_window(key, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Example whole-window function: re-emit every row with its window, whose
    bounds are columns of the row."""
    yield from batches


@job
def window_function_rows(spark: SparkSession, root: str) -> DataFrame:
    """A user function over the full contents of each sensor's 10 s window
    (offset 2 s): ``seq, sensor, event_ms, window_start, window_end``."""
    rows = read_table(spark, root, "readings", "seq", "event_ms", "sensor")
    placed = windows.tumble(rows, "event_ms", 10_000, 2_000)
    return user.per_window(placed, ["sensor", "window_start"], emit_rows_with_window, WINDOW_ROWS)
