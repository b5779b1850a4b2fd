"""Mixing sources to target weights, by words.

Each source's documents lie in a random order on an axis of words, which is cut
into blocks of equal size.  A source whose target is above its size starts over
at the end, up to three times.  The blocks that a source owes are dealt to the
output shards by a splitting tree: each node halves its shards and draws, from a
multivariate hypergeometric distribution, how many blocks of each source go left.
All quotas are therefore exact, and each shard is a random mix.  A shard's blocks
of a source are disjoint ranges of the random order, and a shard is shuffled on
its own.

Sources stay in a table, so there may be one for each web host.  They are dealt in
groups of bounded size, each by a tree of its own.  Positions are running sums
within slots of the random order, so a source with a third of all rows is spread
over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.llm.frames import fresh, one_for_each, stored

WORD = r"[^\x20\x09-\x0D]+"
MOST_COPIES = 3
SHARD_WORDS = 1 << 24
BLOCKS_IN_SHARD = 1 << 10
SLOT_ROWS = 200_000
LEAST_SLOTS = 64
GROUP_QUOTAS = 1 << 20  # sources times shards that are dealt at once: 8 MB


def _ranked(sources: DataFrame) -> DataFrame:
    """``sources`` with their ``rank`` in code point order, null last, from 0."""
    sources = stored(sources.orderBy(F.col("source").asc_nulls_last()).withColumn("at", F.monotonically_increasing_id()), "sources")
    part, row = F.shiftright("at", 33).cast("int"), F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    counts = dict(sources.groupBy(part).count().collect())
    before = np.cumsum([0, *(counts.get(i, 0) for i in range(max(counts, default=0)))]).tolist()
    return sources.withColumn("rank", F.element_at(F.array(*map(F.lit, before)), part + 1) + row).drop("at")


def _with_targets(sources: DataFrame, weights: Sequence[float], share: float) -> DataFrame:
    """Give each source its ``target``: ``share`` of all words by weight.  No target
    passes ``MOST_COPIES`` times its size, and what is above goes to the others."""
    kind = (F.col("rank") % len(weights)).cast("int")
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), kind + 1)
    most = F.col("size") * MOST_COPIES
    words = sources.agg(F.sum("size")).first()[0] or 0
    total, rate, before = min(float(share * words), float(MOST_COPIES * words)), 0.0, -1
    while True:
        full = weight * F.lit(rate) >= most
        found = sources.where("size > 0").groupBy(kind.alias("kind")).agg(
            F.count_if(~full).alias("open"), F.count_if(full).alias("full"), F.sum(F.when(full, most).otherwise(0)).alias("words")).collect()
        done, open_ = sum(r.full for r in found), sum(weights[r.kind] * r.open for r in sorted(found))
        if done == before or not open_:
            return sources.withColumn("target", F.when(full, most).otherwise(F.when(F.col("size") > 0, weight * F.lit(rate)).otherwise(0)).cast("double"))
        rate, before = (total - sum(r.words for r in found)) / open_, done


def _dealt(sources: DataFrame, shards: int, block: int, seed: int) -> DataFrame:
    """For each source, the shards that take of it, and where the part of each ends."""
    kind = pa.list_(pa.struct([("end", pa.int64()), ("shard", pa.int32())]))

    def deal(key, own):
        group = key[0].as_py()
        own = own.sort_by("rank")
        dealt = split_quotas(-(-own["quota"].to_numpy() // block), shards, seed + group)
        # the odd blocks of different groups go to different shards
        dealt = np.roll(dealt, int(np.random.default_rng([seed, group]).integers(shards)) if group else 0, axis=0)
        ends = []
        for blocks in dealt.T:
            at = np.flatnonzero(blocks)
            ends.append([{"end": e, "shard": k} for e, k in zip((np.cumsum(blocks[at]) * block).tolist(), at.tolist())])
        return own.select(["source", "source_size", "target", "quota"]).append_column("ends", pa.array(ends, kind))

    group = F.floor(F.col("rank") / max(1, GROUP_QUOTAS // shards)).alias("group")
    sources = sources.select("source", F.col("size").alias("source_size"), "target", "quota", "rank")
    return stored(sources.groupBy(group).applyInArrow(
        deal, "source binary, source_size long, target double, quota long, ends array<struct<end:long,shard:int>>"), "quotas")


def split_quotas(quotas: Sequence[int], shards: int, seed: int) -> np.ndarray:
    """Deal ``quotas[i]`` blocks of each source ``i`` to shards of equal size.

    Returns blocks by shard and source.  Rows differ by one block at most in
    their sum; columns sum to the quotas.
    """
    out = np.zeros((shards, len(quotas)), np.int64)
    total = int(np.sum(quotas))
    todo = [(0, shards, np.asarray(quotas, np.int64))]
    while todo:
        low, high, own = todo.pop()
        if high - low == 1:
            out[low] = own
            continue
        middle = (low + high) // 2
        left = total * middle // shards - total * low // shards
        rng = np.random.default_rng([seed, low, high])
        go_left = _draw(rng, own, left)
        todo += [(low, middle, go_left), (middle, high, own - go_left)]
    return out


def _draw(rng: np.random.Generator, own: np.ndarray, n: int) -> np.ndarray:
    """``n`` of the blocks at random, counted by source (numpy bounds the
    population of a single draw, so large ones are drawn source by source)."""
    out, rest = np.zeros_like(own), int(own.sum())
    for i, size in enumerate(own.tolist()):
        rest -= size
        if size and n:
            if size + rest < 1_000_000_000:
                out[i] = rng.hypergeometric(size, rest, n)
            else:  # beyond numpy's range the distribution is a normal one
                share = size / (size + rest)
                spread = math.sqrt(n * share * (1 - share) * (1 - n / (size + rest)))
                out[i] = min(size, n, max(0, n - rest, round(rng.normal(n * share, spread))))
            n -= int(out[i])
    return out


def _row(id: str, text: str, source: str, seed: int) -> Column:
    """A row's place in the random order; equal rows share one."""
    return F.xxhash64(F.lit(seed), *(F.col(f"`{c}`") for c in (id, text, source)))


def mix_plan(
    docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", **options,
) -> DataFrame:
    """What the mix takes of each document.

    Sources in code point order, null last, weigh ``weights`` (1, 2, 3), repeating;
    the mix has ``share`` (1) times the words of all documents.  One row for each row
    of ``docs``: ``id``, ``size`` (words), ``source_size``, ``target`` (words of its
    source in the mix), ``taken`` (words the mix takes of it, repeats counted) and
    ``copies``, an array of ``(shard, words)``.  A copy is whole, but for the
    last one of a source, which ends where the target is met.

    Null and blank texts have size 0 and no copies.  Equal rows are placed side
    by side, so reruns agree.
    """
    return _plan(docs, id, text, source, **options).drop("order")


def _plan(
    docs: DataFrame, id: str, text: str, source: str,
    weights: Sequence[float] = (1, 2, 3), share: float = 1.0, seed: int = 0,
) -> DataFrame:
    """The rows of ``mix_plan`` with their place in the random ``order``."""
    column = lambda c: F.col(f"`{c}`")
    name = F.encode(column(source).cast("string"), "UTF-8")  # bytes sort by code point
    rows = docs.select(
        column(id).alias("id"), name.alias("source"), _row(id, text, source, seed).alias("order"),
        F.coalesce(F.regexp_count(column(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    rows = stored(rows, "sizes")

    sources = _ranked(rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")))
    sources = _with_targets(sources, weights, share).withColumn("quota", F.rint("target").cast("long"))
    whole, n = sources.agg(F.coalesce(F.sum("quota"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    shards = max(1, math.ceil(whole / SHARD_WORDS))
    quotas = _dealt(sources, shards, max(1, math.ceil(whole / (shards * BLOCKS_IN_SHARD))), seed)

    slots = max(LEAST_SLOTS, math.ceil(n / SLOT_ROWS))
    rows = rows.withColumn("slot", F.shiftrightunsigned("order", 32) * slots / F.lit(1 << 32)).withColumn("slot", F.col("slot").cast("int"))
    before = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("source", "slot").agg(F.sum("size").alias("words"))
    offsets = offsets.select("source", "slot", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    # by slot, as a large source's rows would all meet in one task otherwise
    offsets = offsets.join(quotas, same(offsets, quotas)).drop(quotas["source"])
    within = Window.partitionBy("source", "slot").orderBy("order", "id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("end", F.sum("size").over(within))
    rows = rows.join(offsets, same(rows, offsets) & (rows["slot"] == offsets["slot"]), "left").select(
        rows["id"], rows["order"], rows["size"], "source_size", "target", "quota", "ends", (F.col("end") - F.col("size") + F.col("offset")).alias("start"))

    def copy(k):
        begin = F.col("start") + k * F.col("source_size")
        words = F.greatest(F.lit(0), F.least(F.col("size"), F.col("quota") - begin))
        return F.struct(F.get(F.filter("ends", lambda e: e["end"] > begin), F.lit(0))["shard"].alias("shard"), words.cast("long").alias("words"))

    copies = F.filter(F.array(*(copy(k) for k in range(MOST_COPIES))), lambda c: c["words"] > 0)
    rows = rows.withColumn("copies", copies)
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda a, c: a + c["words"])
    return rows.select(F.col("id").alias(id), "size", "source_size", "target", taken.alias("taken"), "copies", "order")


def mix_sources(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", seed: int = 0, **options) -> DataFrame:
    """The mix itself: the rows of ``docs`` as often as they are taken.

    A long ``shard`` is added (or replaced).  Rows of one shard lie together, in
    random order.  The last copy of a source is cut after its last taken word.
    Of rows that are equal in id, text and source, one stands for all.
    """
    row, copy, size, at = (fresh(name, docs) for name in ("row", "copy", "size", "at"))
    plan = _plan(docs, id, text, source, seed=seed, **options)
    plan = plan.select(F.col("order").alias(row), F.col("size").alias(size), F.posexplode("copies").alias("pass", copy))
    plan = plan.withColumn(at, F.xxhash64(row, "pass")).drop("pass")
    out = one_for_each(docs.withColumn(row, _row(id, text, source, seed)), row).join(plan, row)
    words = F.col(copy)["words"]
    part = F.regexp_extract(F.col(f"`{text}`"), r"^[\x20\x09-\x0D]*", 0)
    # words are counted off one by one only in the single copy that is cut
    cut = F.array_join(F.slice(F.regexp_extract_all(F.col(f"`{text}`"), F.lit(r"([^\x20\x09-\x0D]+[\x20\x09-\x0D]*)"), F.lit(1)), F.lit(1), words.cast("int")), "")
    out = out.withColumn(text, F.when(words < F.col(size), F.concat(part, cut)).otherwise(F.col(f"`{text}`")))
    out = out.withColumn("shard", F.col(copy)["shard"].cast("long"))
    out = out.repartition("shard").sortWithinPartitions("shard", at)
    return out.select(*(f"`{c}`" for c in docs.columns if c != "shard"), "shard")
