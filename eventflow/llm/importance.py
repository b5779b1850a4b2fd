"""Quality selection by importance resampling.

Two generative models over hashed words and word pairs are compared: one of target
text, known to be good, and one of all raw text.  A document's importance weight is
the ratio of their probabilities.  Documents are drawn without replacement in
proportion to it: a Gumbel-distributed number is added to each log weight and the
largest sums are taken.

Both models have a fixed number of buckets.  Tasks count into arrays and send one
row for each bucket, however much text they read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.llm.frames import stored
from eventflow.llm.words import Words, slices, windows

BUCKETS = 1 << 16
SMOOTHING = 1.0
#: Weights are those of a text with so many words and pairs, whatever its length.
TYPICAL_GRAMS = 100
TARGET_ROWS = 50_000
_BINS = 4096
_LAST_ROWS = 10_000


def _grams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and pairs, and the word at which each begins."""
    hashes, pairs = words.hashes(), np.flatnonzero(words.room() >= 2)
    keys = np.concatenate([hashes, windows(hashes, 2)[pairs]]) if len(pairs) else hashes
    return (keys % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([np.arange(len(words)), pairs])


def gram_counts(texts: DataFrame) -> np.ndarray:
    """Words and pairs of the only column of ``texts``, by bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, part in slices(batch.column(0)):
                sums += np.bincount(_grams(Words(part))[0], minlength=BUCKETS)
        seen = np.flatnonzero(sums)
        yield pa.record_batch([pa.array(seen), pa.array(sums[seen])], ["bucket", "n"])

    table = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(BUCKETS)
    out[table["bucket"].to_numpy()] = table["n"].to_numpy()
    return out


def log_ratio(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log of a gram's probability in target text over that in raw text."""
    share = lambda n: np.log((n + SMOOTHING) / (n.sum() + SMOOTHING * BUCKETS))
    return share(target) - share(raw)


def log_weight(ratio: np.ndarray, text: Column) -> Column:
    """Log importance weight of each text; null for texts without words."""

    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        out = []
        for _, part in slices(texts):
            words = Words(part)
            buckets, at = _grams(words)
            owner = words.document()[at]
            sums = np.bincount(owner, ratio[buckets], len(part))
            n = np.bincount(owner, minlength=len(part))
            out.append(pa.array(TYPICAL_GRAMS * sums / np.maximum(n, 1), mask=n == 0))
        return pa.chunked_array(out, pa.float64()).combine_chunks() if out else pa.array([], pa.float64())

    return weigh(text)


def largest(rows: DataFrame, key: str, id: str, k: int) -> DataFrame:
    """Exactly the ``k`` rows with the largest ``key`` (ties: smallest ``id``), or all.

    The bound is found by histograms, each of one bin of the last, so only counts
    and the rows of one narrow bin are ever gathered.
    """
    value = F.col(key)
    inside, above = F.lit(True), F.lit(False)
    low, high, n = rows.agg(F.min(key), F.max(key), F.count("*")).first()
    if k >= n:
        return rows
    while n > _LAST_ROWS and high > low:
        width = (high - low) / _BINS
        bin_ = F.least(F.lit(_BINS - 1), F.floor((value - F.lit(low)) / F.lit(width))).cast("int") if width > 0 else F.lit(0)
        counts = {r.bin: r for r in rows.where(inside).groupBy(bin_.alias("bin")).agg(F.count("*").alias("n"), F.min(key).alias("low"), F.max(key).alias("high")).collect()}
        for b in sorted(counts, reverse=True):
            if counts[b].n >= k:
                break
            k -= counts[b].n
        if counts[b].n == n:
            break
        low, high, n = counts[b].low, counts[b].high, counts[b].n
        inside, above = value.between(F.lit(low), F.lit(high)), value > F.lit(high)
    return rows.where(above).unionAll(rows.where(inside).orderBy(F.desc(key), id).limit(k))


def resample(
    docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", good: str = "quality", share: float | None = None,
) -> DataFrame:
    """Draw documents that resemble those labelled good: ``(id, log_weight, kept)``.

    Only drawn documents are returned, so ``kept`` is true.  ``share`` is the part of all rows to
    draw; by default, that of good ones among labelled rows.  The target model is learnt
    from up to ``TARGET_ROWS`` good rows, chosen by a hash of the id; the raw model
    from all of ``docs``.  Texts without words are drawn last.  Reruns agree.
    """
    known = labels.select(F.col(id).alias("id"), F.col(good).cast("int").alias("good")).dropna()
    if share is None:
        share = known.agg(F.avg("good")).first()[0] or 0.0
    chosen = known.where("good = 1").select("id").orderBy(F.xxhash64("id")).limit(TARGET_ROWS)
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    ratio = log_ratio(gram_counts(rows.join(F.broadcast(chosen), "id", "left_semi").select("text")), gram_counts(rows.select("text")))
    uniform = (F.pmod(F.xxhash64(F.lit("gumbel"), "id"), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    rows = rows.select("id", log_weight(ratio, F.col("text")).alias("log_weight"))
    rows = rows.withColumn("key", F.coalesce("log_weight", F.lit(-1e6)) - F.log(-F.log(uniform)))
    rows = stored(rows, "weights")
    drawn = largest(rows, "key", "id", round(share * rows.count()))
    return drawn.select(F.col("id").alias(id), "log_weight", F.lit(True).alias("kept"))
