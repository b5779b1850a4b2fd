"""Surfaces for user functions: scalar and table functions, per-task set-up
and clean-up, mergeable aggregates and whole-window functions.

Column expressions stay the first choice; these run user Python where the
logic cannot be expressed with them.  All of them are Arrow-batched (pandas)
and run inside Spark tasks; none gathers a whole input in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.llm.frames import fresh


def flat_map(df: DataFrame, col: str, fn: Callable[[str], list], keep: tuple[str, ...] = ("seq",),
             out: str = "word") -> DataFrame:
    """Apply a user function ``value -> list of items`` to every row and
    emit one row per item with its 0-based ``pos`` (a lateral table
    function).  The function runs on Arrow batches; nulls give no items."""

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def items(s: pd.Series) -> pd.Series:
        return s.map(lambda v: list(fn(v)) if v is not None else [])

    return df.select(*keep, F.posexplode(items(F.col(col))).alias("pos", out)).withColumn(
        "pos", F.col("pos").cast("int")
    )


def with_task_setup(df: DataFrame, schema: T.StructType, transform: Callable,
                    setup: Callable[[int], Any] = lambda task: None,
                    cleanup: Callable[[Any], None] = lambda resource: None) -> DataFrame:
    """Run ``transform(pdf, task, resource) -> pdf`` over each task's Arrow
    batches, with ``setup(task)`` once before the first batch and
    ``cleanup(resource)`` once after the last, also when the task fails.
    ``task`` is the index of the task (its partition) in [0, tasks)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get().partitionId()
        resource = setup(task)
        try:
            for pdf in batches:
                yield transform(pdf, task, resource)
        finally:
            cleanup(resource)

    return df.mapInPandas(run, schema)


@dataclass
class UserAggregate:
    """A mergeable aggregate: ``create() -> acc``, ``add(acc, value) -> acc``,
    ``merge(acc, acc) -> acc``, ``result(acc) -> value``.  Accumulators must
    be values of ``acc_type``."""

    create: Callable[[], Any]
    add: Callable[[Any, Any], Any]
    merge: Callable[[Any, Any], Any]
    result: Callable[[Any], Any]
    acc_type: T.DataType
    result_type: T.DataType


def _group_key(values) -> tuple:
    """A hashable group key; pandas nulls (None or NaN) become None."""
    return tuple(None if v is None or v != v else v for v in values)


# Accumulators that a task holds before it passes them on.
MOST_GROUPS = 100_000


def aggregate(df: DataFrame, keys: list[str], value: str, agg: UserAggregate,
              out: str, most_groups: int = MOST_GROUPS) -> DataFrame:
    """Apply a user aggregate per group with map-side partial aggregation.

    Each task folds its rows into one accumulator per group (create + add)
    and sends them on whenever it holds ``most_groups``.  The accumulators
    are hash-partitioned and sorted by group, so the final stage merges
    neighbours and holds one group at a time.  The shuffle carries
    accumulators, not rows, so a hot group costs few rows per task.
    """
    key_fields = [df.schema[k] for k in keys]
    partial_schema = T.StructType(key_fields + [T.StructField("_acc", agg.acc_type)])

    def fold(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict = {}
        for pdf in batches:
            for *k, v in pdf[[*keys, value]].itertuples(index=False, name=None):
                k = _group_key(k)
                accs[k] = agg.add(accs[k] if k in accs else agg.create(), v)
                if len(accs) >= most_groups:
                    yield pd.DataFrame([[*k, a] for k, a in accs.items()], columns=[*keys, "_acc"])
                    accs = {}
        if accs:
            yield pd.DataFrame([[*k, a] for k, a in accs.items()], columns=[*keys, "_acc"])

    result_schema = T.StructType(key_fields + [T.StructField(out, agg.result_type)])

    def finish(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, acc = None, None
        for pdf in batches:
            done = []
            for *k, a in pdf.itertuples(index=False, name=None):
                k = _group_key(k)
                if k != group:
                    if group is not None:
                        done.append([*group, agg.result(acc)])
                    group, acc = k, agg.create()
                acc = agg.merge(acc, a)
            if done:
                yield pd.DataFrame(done, columns=[*keys, out])
        if group is not None:
            yield pd.DataFrame([[*group, agg.result(acc)]], columns=[*keys, out])

    partial = df.select(*keys, value).mapInPandas(fold, partial_schema)
    return partial.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(finish, result_schema)


# Rows of small windows that a task passes on together.
ROWS_TOGETHER = 10_000


def _together(frames: Iterable[pd.DataFrame], most_rows: int = ROWS_TOGETHER) -> Iterator[pd.DataFrame]:
    """The same rows in fewer frames.  Only frames of equal column types are
    joined, so no value changes its type."""
    held: dict[tuple, list[pd.DataFrame]] = {}
    rows = 0
    for frame in frames:
        held.setdefault((*frame.columns, *frame.dtypes), []).append(frame)
        rows += len(frame)
        if rows >= most_rows:
            yield from (pd.concat(alike, ignore_index=True) for alike in held.values())
            held, rows = {}, 0
    yield from (pd.concat(alike, ignore_index=True) for alike in held.values())


def per_window(df: DataFrame, keys: list[str],
               fn: Callable[[tuple, Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
               schema: T.StructType) -> DataFrame:
    """Run ``fn(key, batches) -> batches`` over the full contents of each
    group of ``keys`` (a key and its window).

    The group's rows reach ``fn`` as an iterator of Arrow-sized pandas
    batches rather than one frame, so a window of a hot key is streamed
    through its task instead of being held in memory at once.

    Spark sorts the rows by group and marks where each begins.  A task then
    cuts its batches at the marks, so many small windows share the cost of
    one batch.
    """
    begins, nulls = fresh("_begins", df), fresh("_nulls", df)
    # pandas turns a batch's whole integers into floats for one null, so nulls travel as bits.
    whole = [f.name for f in df.schema.fields if isinstance(f.dataType, T.IntegralType) and f.nullable]
    bits = F.concat(F.lit(""), *(F.when(F.col(f"`{c}`").isNull(), "1").otherwise("0") for c in whole))
    group = [F.col(f"`{k}`") for k in keys]
    first = F.lag(F.lit(True)).over(Window.partitionBy(*group).orderBy(*group)).isNull()
    filled = {c: F.coalesce(F.col(f"`{c}`"), F.lit(0).cast(df.schema[c].dataType)) for c in whole}
    rows = df.withColumn(begins, first).withColumn(nulls, bits).withColumns(filled)
    no_nulls = "0" * len(whole)

    def pieces(batches: Iterable[pd.DataFrame]) -> Iterator[tuple[bool, tuple, pd.DataFrame]]:
        for pdf in batches:
            starts, gaps = pdf[begins].to_numpy(), pdf[nulls].to_numpy()
            some = gaps != no_nulls
            pdf = pdf.drop(columns=[begins, nulls])
            of = [pdf[k].array for k in keys]
            cuts = np.flatnonzero(starts[1:]) + 1
            for i, j in pairwise([0, *cuts.tolist(), len(pdf)]):
                if i == j:
                    continue
                piece = pdf.iloc[i:j].reset_index(drop=True)
                key = tuple(values[i] for values in of)
                if some[i:j].any():
                    for n, c in enumerate(whole):
                        piece[c] = piece[c].mask([g[n] == "1" for g in gaps[i:j]])
                    key = tuple(piece[k].iloc[0] for k in keys)
                yield bool(starts[i]), key, piece

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = 0

        def numbered() -> Iterator[tuple[int, tuple, pd.DataFrame]]:
            nonlocal number
            for new, key, piece in pieces(batches):
                number += new
                yield number, key, piece

        for _, own in groupby(numbered(), key=itemgetter(0)):
            _, key, piece = next(own)
            yield from fn(key, chain([piece], (later for _, _, later in own)))

    return rows.mapInPandas(lambda batches: _together(run(batches)), schema)
