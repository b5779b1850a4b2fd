"""Enrichment from a changing dictionary: as-of lookups in arrival order.

A probe gets the latest dictionary value written before it, never a later
one.  Updates and probes are put on one time line (updates before probes at
equal time, then by sequence number) and the latest update per key is a
running ``max(struct(time, seq, name))`` over that line, computed with the
two-level prefix scan, so a hot code is spread over many tasks and no
dictionary has to fit in memory.  ``broadcast_lookup`` replicates a
dictionary of checked size to every task instead; ``salted_lookup`` spreads
each code over ``n`` salts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.operators.prefix import Agg, auto_blocks, block_at, block_of, next_value, prefix_scan

# Largest dictionary that ``broadcast_lookup`` replicates to every task: at
# most this many versions and this many bytes of key and name text.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 << 20


def _latest_update(
    probes: DataFrame,
    updates: DataFrame,
    keys: list[str],
    probe_time: str,
    update_time: str,
    block_size: int | None,
) -> DataFrame:
    """Probe rows (null-key probes excluded) with ``_last``, the latest
    ``struct(t, s, name)`` of an update of the same key before the probe."""
    u = updates.select(
        *keys,
        F.col(update_time).cast("long").alias("_t"),
        F.lit(0).alias("_tie"),
        F.col("seq").alias("_s"),
        F.struct(
            F.col(update_time).cast("long").alias("t"),
            F.col("seq").alias("s"),
            F.col("name").alias("name"),
        ).alias("_upd"),
    )
    probe_cols = probes.columns
    p = probes.select(
        *probe_cols,
        F.col(probe_time).cast("long").alias("_t"),
        F.lit(1).alias("_tie"),
        F.col("seq").alias("_s"),
    )
    line = p.unionByName(u, allowMissingColumns=True)
    scanned = prefix_scan(
        line,
        keys,
        [F.col("_t"), F.col("_tie"), F.col("_s")],
        [Agg("_last", "max", F.col("_upd"))],
        block=block_of(line, "_t", block_size),
    )
    return scanned.filter(F.col("_tie") == 1).select(*probe_cols, "_last")


def lookup(
    probes: DataFrame,
    updates: DataFrame,
    *,
    key: str = "code",
    probe_time: str = "probe_ms",
    update_time: str = "upd_ms",
    default: str = "not match",
    block_size: int | None = None,
) -> DataFrame:
    """Keyed latest-value lookup.

    ``updates`` has ``key, name, seq, update_time``; ``probes`` has ``key,
    seq, probe_time``.  Returns the probe rows with ``name`` (the latest
    earlier update's name, or ``default``) and ``matched``.  Null keys never
    match.
    """
    hit = _latest_update(
        probes.filter(F.col(key).isNotNull()), updates, [key], probe_time, update_time, block_size
    )
    miss = probes.filter(F.col(key).isNull()).withColumn(
        "_last", F.lit(None).cast(hit.schema["_last"].dataType)
    )
    both = hit.unionByName(miss)
    return both.select(
        *probes.columns,
        F.coalesce(F.col("_last.name"), F.lit(default)).alias("name"),
        F.col("_last").isNotNull().alias("matched"),
    )


def lookup_ttl(
    probes: DataFrame,
    updates: DataFrame,
    *,
    ttl_ms: int = 100_000,
    key: str = "code",
    probe_time: str = "probe_ms",
    update_time: str = "upd_ms",
    default: str = "no match",
    block_size: int | None = None,
) -> DataFrame:
    """Latest-value lookup where a value lives ``ttl_ms`` from its latest
    write.  ``status`` is ``hit``, ``expired`` or ``miss``; expired values
    are never returned."""
    hit = _latest_update(
        probes.filter(F.col(key).isNotNull()), updates, [key], probe_time, update_time, block_size
    )
    miss = probes.filter(F.col(key).isNull()).withColumn(
        "_last", F.lit(None).cast(hit.schema["_last"].dataType)
    )
    both = hit.unionByName(miss)
    age = F.col(probe_time).cast("long") - F.col("_last.t")
    status = (
        F.when(F.col("_last").isNull(), "miss").when(age < ttl_ms, "hit").otherwise("expired")
    )
    return both.select(
        *probes.columns,
        F.when(status == "hit", F.col("_last.name")).otherwise(F.lit(default)).alias("name"),
        status.alias("status"),
    )


def latest_state(updates: DataFrame, key: str = "code", update_time: str = "upd_ms") -> DataFrame:
    """The keyed state a lookup leaves behind: each key's latest update,
    ``key, update_time, seq, name`` (one row per key, partially aggregated
    on the map side).  A later run passes these rows along with its own
    updates: they are the updates that came before it."""
    last = updates.groupBy(key).agg(
        F.max(F.struct(
            F.col(update_time).cast("long").alias("t"), F.col("seq").alias("s"), F.col("name").alias("n")
        )).alias("_l")
    )
    return last.select(
        key, F.col("_l.t").alias(update_time), F.col("_l.s").alias("seq"), F.col("_l.n").alias("name")
    )


def salt_of(seq: Column, n: int) -> Column:
    """A salt in [0, n) that depends only on the probe's sequence number."""
    return F.pmod(F.xxhash64(seq), F.lit(n)).cast("int")


def salted_lookup(
    probes: DataFrame,
    updates: DataFrame,
    *,
    n: int = 8,
    key: str = "code",
    probe_time: str = "probe_ms",
    update_time: str = "upd_ms",
    default: str = "not match!",
    block_size: int | None = None,
) -> DataFrame:
    """``lookup`` with each probe salted into [0, n) and every update copied
    to all n salts, so one hot code is spread over n keys."""
    p = probes.withColumn("salt", salt_of(F.col("seq"), n))
    u = updates.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    hit = _latest_update(
        p.filter(F.col(key).isNotNull()), u, [key, "salt"], probe_time, update_time, block_size
    )
    miss = p.filter(F.col(key).isNull()).withColumn(
        "_last", F.lit(None).cast(hit.schema["_last"].dataType)
    )
    both = hit.unionByName(miss)
    return both.select(
        *probes.columns,
        F.coalesce(F.col("_last.name"), F.lit(default)).alias("name"),
        F.col("_last").isNotNull().alias("matched"),
        "salt",
    )


def versions(updates: DataFrame, key: str, time: str, order: list[str]) -> DataFrame:
    """Validity ranges of a dictionary: ``key, name, valid_from, valid_to``
    (``valid_to`` null for the current value).  Meant for dictionaries of
    bounded size, as the per-key window keeps each key in one task."""
    w = Window.partitionBy(key).orderBy(*[F.col(c) for c in order])
    return updates.select(
        key,
        "name",
        F.col(time).alias("valid_from"),
        F.lead(F.col(time)).over(w).alias("valid_to"),
    )


def broadcast_lookup(
    probes: DataFrame,
    updates: DataFrame,
    *,
    key: str = "code",
    probe_time: str = "probe_ms",
    update_time: str = "t_ms",
    update_order: tuple[str, ...] = ("t_ms", "path", "line_no"),
    default: str = "not match",
    max_rows: int = BROADCAST_MAX_ROWS,
    max_bytes: int = BROADCAST_MAX_BYTES,
) -> DataFrame:
    """Lookup against a dictionary replicated to every task.

    The dictionary's size is checked first (one aggregation job); up to
    ``max_rows`` versions and ``max_bytes`` of key and name text it is
    broadcast and each probe joins on its key with a
    ``valid_from <= t < valid_to`` condition, so the probe side is never
    shuffled.  A larger dictionary takes the shuffled as-of scan instead.
    An update takes effect at ``update_time`` (<= the probe's time).
    """
    vers = versions(updates, key, update_time, list(update_order))
    size = updates.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.octet_length(F.col(key)) + F.coalesce(F.octet_length("name"), F.lit(0))),
                   F.lit(0)).alias("bytes"),
    ).first()
    if size.rows > max_rows or size.bytes > max_bytes:
        # Updates of one code at the same instant apply in ``update_order``;
        # their rank among those orders them on the code's time line (a
        # whole file version shares one instant, so rank per code, not per
        # instant).
        same_time = Window.partitionBy(key, update_time).orderBy(*update_order)
        ranked = updates.select(
            key, "name", F.col(update_time).alias("_ut"),
            F.row_number().over(same_time).cast("long").alias("seq"),
        )
        return lookup(
            probes, ranked, key=key, probe_time=probe_time, update_time="_ut", default=default
        )
    t = F.col(probe_time)
    cond = (
        (probes[key] == F.col("_v_key"))
        & (F.col("valid_from") <= t)
        & (F.col("valid_to").isNull() | (t < F.col("valid_to")))
    )
    v = vers.withColumnRenamed(key, "_v_key")
    joined = probes.join(F.broadcast(v), cond, "left")
    return joined.select(
        *[probes[c] for c in probes.columns],
        F.coalesce(F.col("name"), F.lit(default)).alias("name"),
        F.col("_v_key").isNotNull().alias("matched"),
    )


def change_feed(probe_results: DataFrame, updates: DataFrame, key: str = "code") -> DataFrame:
    """One stream of lookup results and dictionary updates.

    Probe rows give ``kind='probe'`` with the looked-up name as ``text``;
    update rows give ``kind='update'`` with ``text = (code,name)``.
    """
    p = probe_results.select(
        F.lit("probe").alias("kind"), "seq", F.col(key).alias("code"), F.col("name").alias("text")
    )
    u = updates.select(
        F.lit("update").alias("kind"),
        "seq",
        F.col(key).alias("code"),
        F.format_string("(%s,%s)", F.col(key), F.col("name")).alias("text"),
    )
    return p.unionByName(u)


# Updates whose snapshots are formed in one task.
SNAPSHOT_BLOCK_ROWS = 4096


def snapshots(updates: DataFrame, key: str = "code", block_size: int | None = None,
              initial: DataFrame | None = None) -> DataFrame:
    """After every update (in ``seq`` order), every current dictionary entry.

    Each update row (repeats included) is an event at its ``seq``.  A code's
    value written at ``seq`` s is current for events in ``[s, next write of
    the code)``.  Events and values meet through an equi-join on event
    blocks: a value is copied to each block it is current in, and each block
    pairs its events with its values under the range condition.  The output
    is the sum over events of the dictionary size, as the operation demands.
    Blocks hold equally many events and each is a task of its own, so tasks stay
    even however often single codes are written.

    ``initial`` (``key, seq, name``: one row per entry, written before every
    update here) is the dictionary the updates start from, e.g. what earlier
    micro-batches left.
    """
    events = updates.select(F.col("seq").alias("upd_seq"))
    distinct_writes = updates.select(key, "seq", "name").dropDuplicates([key, "seq"])
    if initial is not None:
        distinct_writes = distinct_writes.unionByName(initial.select(key, "seq", "name"))
    vals = next_value(distinct_writes, [key], "seq", "to_seq").select(
        key, "name", F.col("seq").alias("from_seq"), "to_seq"
    )
    last_seq = events.select(F.max("upd_seq")).scalar()
    if block_size:
        at = lambda seq: F.floor(seq / F.lit(int(block_size)).cast("long")).cast("int")
        tasks = int(updates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    else:
        blocks = auto_blocks(events, "upd_seq", SNAPSHOT_BLOCK_ROWS)
        at = lambda seq: block_at(blocks, seq).cast("int")
        tasks = max(1, len(blocks[0]) - 1) * blocks[1]
    first_seq = events.select(F.min("upd_seq")).scalar()
    ev = events.withColumn("_blk", at(F.col("upd_seq")))
    # A value is copied to the blocks from its write (or the first event,
    # for a value written before all of them) to its last current event.
    start = F.greatest(F.col("from_seq"), first_seq)
    stop = F.coalesce(F.col("to_seq") - 1, last_seq)
    vb = vals.withColumn(
        "_blk",
        F.explode(
            F.sequence(
                at(start),
                at(F.greatest(stop, start)),
            )
        ),
    )
    # Partitions by id are not merged, as those of a few small input rows would be.
    ev, vb = (rows.repartitionById(tasks, F.col("_blk")) for rows in (ev, vb))
    joined = vb.join(ev, "_blk").where(
        (F.col("from_seq") <= F.col("upd_seq"))
        & (F.col("to_seq").isNull() | (F.col("upd_seq") < F.col("to_seq")))
    )
    return joined.select(
        "upd_seq",
        F.col(key).alias("code"),
        "name",
        F.concat(F.col(key), F.lit("--->"), F.col("name")).alias("text"),
    )
