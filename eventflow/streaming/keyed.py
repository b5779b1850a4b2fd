"""User logic over keyed state, for streams with very many keys.

A micro-batch is sorted by key, and a task runs the user's function over its keys one
after the other, so a key with a few rows costs little more than those rows.  What a
key leaves is stored under the batch id, one row for each key, and the next batch
starts from it.  A batch that is replayed after a failure reads the same states and
overwrites its own folder, so each row is emitted once, whatever the batch sizes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Emitted rows that a task collects before it passes them on.
MOST_ROWS = 10_000


def _struct(values: list[tuple], kind: pa.StructType) -> pa.StructArray:
    fields = [kind.field(i) for i in range(kind.num_fields)]
    return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*values), fields)], fields=fields)


def _processed(rows: DataFrame, fn: Callable, initial: tuple | None, schema: T.StructType) -> DataFrame:
    """The rows that ``fn`` emits (``emitted``), and for each key its last state
    (``key, state``) in a ``_held`` row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state, kinds = None, None, None

        def part(held: bool, **columns: list[tuple]) -> pa.RecordBatch:
            n = len(next(iter(columns.values())))
            made = {name: _struct(values, kinds.field(name).type) for name, values in columns.items()}
            rest = {name: pa.nulls(n, kinds.field(name).type) for name in ("emitted", "key", "state") if name not in made}
            made = {**made, **rest, "_held": pa.array([held] * n)}
            return pa.record_batch([made[name] for name in schema.names], schema.names)

        for batch in batches:
            kinds = batch.schema
            emitted, ended = [], []
            for of, row, before in zip(*(batch[c].to_pylist() for c in ("key", "row", "state"))):
                of = tuple(of.values())
                if of != key:
                    if state is not None:
                        ended.append((key, state))
                    key, state = of, initial
                if row is None:
                    state = tuple(before.values())
                    continue
                new, state = fn(key[0] if len(key) == 1 else key, row, state)
                emitted.extend(new)
                if len(emitted) >= MOST_ROWS:
                    yield part(False, emitted=emitted)
                    emitted = []
            if emitted:
                yield part(False, emitted=emitted)
            if ended:
                yield part(True, key=[k for k, _ in ended], state=[s for _, s in ended])
        if state is not None:
            yield part(True, key=[key], state=[state])

    return rows.mapInArrow(run, schema)


def process_batches(spark: SparkSession, out: str, key: str | Sequence[str], order: Sequence[str], fn: Callable,
                    state_schema: str, output_schema: T.StructType, initial: tuple | None = None):
    """``foreachBatch`` handler that runs ``fn(key, row, state) -> (rows, state)``.

    ``key`` is a column name or a list of them (``fn`` then gets the key as a tuple); rows
    with a null key belong together.  ``row`` is a dict, ``state`` the key's state tuple
    (``initial`` for a new key) and ``rows`` an iterable of output tuples.  Rows of a key
    are given to ``fn`` in ``order``.  A key whose state becomes None is forgotten.
    ``emitted`` reads the output.
    """
    keys = [key] if isinstance(key, str) else list(key)
    state = T.StructType.fromDDL(state_schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        of = T.StructType([T.StructField(k, batch.schema[k].dataType) for k in keys])
        none = lambda kind: F.lit(None).cast(kind)
        rows = batch.select(F.struct(*keys).cast(of).alias("key"), F.struct(*batch.columns).alias("row"),
                            none(state).alias("state"), none(output_schema).alias("emitted"))
        schema = T.StructType([T.StructField("emitted", output_schema), T.StructField("key", of),
                               T.StructField("state", state), T.StructField("_held", T.BooleanType())])
        if batch_id > 0:
            before = spark.read.schema(schema).parquet(f"{out}/batch_id={batch_id - 1}").where("_held")
            rows = rows.unionByName(before.select("key", none(rows.schema["row"].dataType).alias("row"), "state", "emitted"))
        arrival = [F.col(f"row.{c}").asc_nulls_last() for c in order]
        rows = rows.repartition("key").sortWithinPartitions("key", F.col("row").isNotNull(), *arrival)
        _processed(rows, fn, initial, schema).write.mode("overwrite").partitionBy("_held").parquet(f"{out}/batch_id={batch_id}")

    return handle


def emitted(spark: SparkSession, out: str, output_schema: T.StructType) -> DataFrame:
    """The rows that all batches under ``out`` emitted."""
    schema = T.StructType([T.StructField("emitted", output_schema), T.StructField("_held", T.BooleanType())])
    return spark.read.schema(schema).parquet(out).where("not _held").select("emitted.*")
