"""Running reduce with a user's function of two records.

The function need not be associative, so the records of a key are folded one after
the other.  They stream through a sorted partition, and memory holds one result only.
A large table is cut into blocks of the order column: each block starts from the
results that the block before it stored, so a lost executor costs part of one block,
and a key with very many records is never one long task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.operators.prefix import BLOCK, auto_blocks, block_at
from eventflow.session import work_dir

#: Rows that are folded before results are stored.
BLOCK_ROWS = 1 << 26
_KEY, _HELD = "_fold_key", "_held"


def _folded(rows: DataFrame, record: Sequence[str], fn: Callable, order: Sequence[str]) -> DataFrame:
    """``rows`` with the result so far in place of each record, and one ``_held`` row for
    each key with its last result.  A ``_held`` row in the input is where its key starts."""
    def ended(keys: list, results: list, schema: pa.Schema) -> pa.RecordBatch:
        values = {_KEY: keys, _HELD: [True] * len(keys), **dict(zip(record, zip(*results)))}
        return pa.record_batch([pa.array(values.get(f.name, [None] * len(keys)), f.type) for f in schema], schema=schema)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        started, last, result, schema = False, None, None, None
        for batch in batches:
            # Fields that are set in every input row are null where a key ends.
            schema = pa.schema([f.with_nullable(True) for f in batch.schema])
            results, keys, lasts = [], [], []
            for key, own in zip(batch[_KEY].to_pylist(), zip(*(batch[c].to_pylist() for c in record))):
                if started and key == last:
                    result = fn(result, own)
                else:
                    if started:
                        keys.append(last)
                        lasts.append(result)
                    started, last, result = True, key, own
                results.append(result)
            new = dict(zip(record, zip(*results)))
            columns = [pa.array(new[f.name], f.type) if f.name in new else batch[f.name] for f in schema]
            yield pa.record_batch(columns, schema=schema).filter(pa.compute.invert(batch[_HELD]))
            if keys:
                yield ended(keys, lasts, schema)
        if started:
            yield ended([last], [result], schema)

    schema = T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema])
    ordered = rows.repartition(_KEY).sortWithinPartitions(_KEY, F.desc(_HELD), *order)
    return ordered.mapInArrow(fold, schema)


def running_reduce(df: DataFrame, key: str, record: Sequence[str], fn: Callable[[tuple, tuple], tuple],
                   order_by: str | Sequence[str] = "seq", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Fold the records of each ``key`` in order: ``fn(result so far, record)``.

    A record is the tuple of the columns ``record``, and so is what ``fn`` returns.  Each
    row comes back with the result so far in their place; the first record of a key is its
    own result.  Rows with a null key belong together, those with a null order come first.
    """
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    rows = df.withColumn(_KEY, F.col(key)).withColumn(_HELD, F.lit(False))
    cuts = auto_blocks(df, order[0], block_rows)
    blocks = max(1, len(cuts[0]) - 1) * cuts[1]
    if blocks == 1:
        return _folded(rows, record, fn, order).where(~F.col(_HELD)).select(df.columns)

    spark, base = df.sparkSession, work_dir(df.sparkSession, "running-reduce")
    rows.withColumn(BLOCK, F.coalesce(block_at(cuts, F.col(order[0])), F.lit(0))).write.partitionBy(BLOCK).parquet(f"{base}/rows")
    fields = [T.StructField(f.name, f.dataType) for f in rows.schema]
    staged = spark.read.schema(T.StructType([*fields, T.StructField(BLOCK, T.LongType())])).parquet(f"{base}/rows")
    held = None
    for block in range(blocks):
        part = staged.where(F.col(BLOCK) == block).drop(BLOCK)
        part = part if held is None else part.unionByName(held)
        _folded(part, record, fn, order).write.partitionBy(_HELD).parquet(f"{base}/folded/{BLOCK}={block}")
        held = spark.read.schema(T.StructType(fields)).parquet(f"{base}/folded/{BLOCK}={block}").where(_HELD)
    return spark.read.schema(T.StructType(fields)).parquet(f"{base}/folded").where(~F.col(_HELD)).select(df.columns)
