"""Jobs over the code dictionary: parsing, polled files, lookups and skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.parse import code_name
from eventflow.functions.time import epoch_ms, window_start
from eventflow.operators import lookups, running
from eventflow.operators.prefix import Agg, block_of, next_value, prefix_scan
from eventflow.operators.routing import key_skew, route_by_id
from eventflow.plans.sql_common import UPDATES
from eventflow.session import job, work_dir
from eventflow.sinks import files as sinks
from eventflow.sources import files
from eventflow.sources.tables import read_table


# --- parsing -----------------------------------------------------------------

def parsed_updates(spark: SparkSession, root: str, keep_raw: bool = False) -> DataFrame:
    """Every dictionary update line parsed: ``seq, upd_ms, code, name,
    valid``, with ``raw`` (the line of an invalid row) when ``keep_raw``."""
    rows = read_table(spark, root, "dict_updates", "seq", "upd_ms", "value")
    p = rows.select("seq", "upd_ms", "value", code_name("value").alias("_p"))
    raw = [F.when(~F.col("_p.valid"), F.col("value")).alias("raw")] if keep_raw else []
    return p.select(
        "seq", "upd_ms", F.col("_p.code").alias("code"), F.col("_p.name").alias("name"),
        F.col("_p.valid").alias("valid"), *raw,
    )


UPDATE_OUTPUTS = "seq long, upd_ms long, code string, name string, raw string, valid boolean"


@job
def dict_file_watch(spark: SparkSession, root: str) -> DataFrame:
    """What every poll of the dictionary files found: ``path, poll, status,
    version, checksum``.  Live files are polled by ``files.watch_files``."""
    return files.poll_log(read_table(spark, root, "dict_polls", "path", "poll", "content"))


@job
def parse_dict_updates(spark: SparkSession, root: str) -> DataFrame:
    """Typed dictionary updates written in one job as a valid output and a
    reject output keeping the raw line, read back as one row per input row:
    ``seq, upd_ms, code, name, valid``."""
    out = work_dir(spark, "dict-updates")
    sinks.write_split(parsed_updates(spark, root, keep_raw=True), "valid", out)
    return spark.read.schema(UPDATE_OUTPUTS).parquet(out).select(
        "seq", "upd_ms", "code", "name", "valid"
    )


PARSE_DICT_UPDATES_SQL = r"""
SELECT seq, upd_ms,
       CASE WHEN len(f) >= 2 THEN f[1] END AS code,
       CASE WHEN len(f) >= 2 THEN f[2] END AS name,
       len(f) >= 2 AS valid
FROM (SELECT seq, upd_ms, string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS f
      FROM dict_updates)
"""


def valid_updates(spark: SparkSession, root: str) -> DataFrame:
    return parsed_updates(spark, root).filter("valid").select("seq", "upd_ms", "code", "name")


def probes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "code_probes", "seq", "probe_ms", "code")


# --- lookups -----------------------------------------------------------------

@job
def code_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each probe with the latest earlier dictionary name of its code:
    ``seq, code, name, matched`` (default ``not match``)."""
    return lookups.lookup(probes(spark, root), valid_updates(spark, root)).select(
        "seq", "code", "name", "matched"
    )


@job
def code_lookup_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Probes whose answer the dictionary has changed since, or only learned
    later: ``seq, code, served, current``.  ``served`` is null where the
    dictionary had no name yet."""
    updates = valid_updates(spark, root)
    answered = lookups.lookup(probes(spark, root).filter(F.col("code").isNotNull()), updates)
    served = F.when(F.col("matched"), F.col("name"))
    current = updates.groupBy("code").agg(F.max_by("name", F.struct("upd_ms", "seq")).alias("current"))
    return answered.select("seq", "code", served.alias("served")).join(current, "code").filter(
        ~F.col("served").eqNullSafe(F.col("current"))).select("seq", "code", "served", "current")


_LINE = f"""
WITH u AS {UPDATES},
line AS (
  SELECT code, upd_ms AS t, 0 AS tie, seq, name, true AS is_u FROM u
  UNION ALL
  SELECT code, probe_ms, 1, seq, NULL, false FROM code_probes
),
scan AS (
  SELECT *, max(CASE WHEN is_u THEN {{'t': t, 's': seq, 'name': name}} END)
            OVER (PARTITION BY code ORDER BY t, tie, seq
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last
  FROM line
)
"""

CODE_LOOKUP_SQL = _LINE + """
SELECT seq, code,
       CASE WHEN code IS NOT NULL AND last IS NOT NULL THEN last.name ELSE 'not match' END AS name,
       code IS NOT NULL AND last IS NOT NULL AS matched
FROM scan WHERE NOT is_u
"""


CODE_LOOKUP_CORRECTIONS_SQL = f"""
SELECT seq, code, served, current
FROM (SELECT seq, code, CASE WHEN matched THEN name END AS served FROM ({CODE_LOOKUP_SQL}))
JOIN (SELECT code, arg_max(name, (upd_ms, seq)) AS current FROM {UPDATES} GROUP BY code) USING (code)
WHERE served IS DISTINCT FROM current
"""


@job
def code_lookup_ttl(spark: SparkSession, root: str, ttl_ms: int = 100_000,
                    cut_ms: int | None = None) -> DataFrame:
    """Lookup where a value lives ``ttl_ms`` after its latest write:
    ``seq, code, name, status`` (hit, expired or miss; default ``no match``).

    The keyed state (each code's latest write) is kept across a restart: a
    first run handles updates and probes before ``cut_ms`` (default: the
    middle of the probes' time range) and saves the state; a restarted run
    handles the rest, taking the saved writes as the updates that came
    before it.  Both runs append to one output table, read back whole."""
    base = work_dir(spark, "lookup-ttl")
    upd, prb = valid_updates(spark, root), probes(spark, root)
    cut = _middle(prb, "probe_ms") if cut_ms is None else cut_ms
    out = f"{base}/out"
    cols = ["seq", "code", "name", "status"]
    early = upd.filter(F.col("upd_ms") < cut)
    lookups.lookup_ttl(prb.filter(F.col("probe_ms") < cut), early, ttl_ms=ttl_ms).select(
        *cols).write.parquet(f"{out}/run=0")
    lookups.latest_state(early).write.parquet(f"{base}/state/run=0")
    saved = spark.read.schema("code string, upd_ms long, seq long, name string").parquet(
        f"{base}/state/run=0")
    later = upd.filter(F.col("upd_ms") >= cut).unionByName(saved)
    lookups.lookup_ttl(prb.filter(F.col("probe_ms") >= cut), later, ttl_ms=ttl_ms).select(
        *cols).write.parquet(f"{out}/run=1")
    return spark.read.schema("seq long, code string, name string, status string").parquet(out).select(
        *cols)


CODE_LOOKUP_TTL_SQL = _LINE + """
SELECT seq, code,
       CASE WHEN code IS NOT NULL AND last IS NOT NULL AND t - last.t < 100000 THEN last.name
            ELSE 'no match' END AS name,
       CASE WHEN code IS NULL OR last IS NULL THEN 'miss'
            WHEN t - last.t < 100000 THEN 'hit' ELSE 'expired' END AS status
FROM scan WHERE NOT is_u
"""


@job
def code_lookup_salted(spark: SparkSession, root: str, n: int = 8) -> DataFrame:
    """``code_lookup`` with probes salted into ``n`` keys per code:
    ``seq, code, name, matched, salt`` (default ``not match!``)."""
    return lookups.salted_lookup(probes(spark, root), valid_updates(spark, root), n=n).select(
        "seq", "code", "name", "matched", "salt"
    )


@job
def dict_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Lookup results and dictionary updates in one stream:
    ``kind, seq, code, text``."""
    upd = valid_updates(spark, root)
    results = lookups.lookup(probes(spark, root), upd)
    return lookups.change_feed(results, upd)


DICT_CHANGE_FEED_SQL = _LINE + """
SELECT 'probe' AS kind, seq, code,
       CASE WHEN code IS NOT NULL AND last IS NOT NULL THEN last.name ELSE 'not match' END AS text
FROM scan WHERE NOT is_u
UNION ALL
SELECT 'update', seq, code, '(' || code || ',' || name || ')' FROM """ + UPDATES + """ u
"""


@job
def dict_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """After every update, every current entry: ``upd_seq, code, name, text``."""
    return lookups.snapshots(valid_updates(spark, root))


DICT_SNAPSHOTS_SQL = f"""
WITH u AS {UPDATES},
w AS (SELECT DISTINCT code, seq, name FROM u),
v AS (SELECT code, name, seq AS from_seq,
             lead(seq) OVER (PARTITION BY code ORDER BY seq) AS to_seq FROM w)
SELECT u.seq AS upd_seq, v.code, v.name, v.code || '--->' || v.name AS text
FROM u JOIN v ON v.from_seq <= u.seq AND (v.to_seq IS NULL OR u.seq < v.to_seq)
"""


@job
def code_counts_per_window(spark: SparkSession, root: str, size_ms: int = 10_000,
                           offset_ms: int = 2_000) -> DataFrame:
    """Enriched probes per name and tumbling window of probe time:
    ``window_start, window_end, name, probes``."""
    enriched = lookups.lookup(probes(spark, root), valid_updates(spark, root))
    ws = window_start("probe_ms", size_ms, offset_ms)
    return enriched.groupBy(ws.alias("window_start"), "name").agg(
        F.count(F.lit(1)).alias("probes")
    ).select("window_start", (F.col("window_start") + size_ms).alias("window_end"), "name", "probes")


CODE_COUNTS_PER_WINDOW_SQL = _LINE + """
SELECT ws AS window_start, ws + 10000 AS window_end, name, count(*) AS probes
FROM (SELECT 2000 + 10000 * floor((t - 2000) / 10000)::BIGINT AS ws,
             CASE WHEN code IS NOT NULL AND last IS NOT NULL THEN last.name ELSE 'not match' END AS name
      FROM scan WHERE NOT is_u)
GROUP BY ws, name
"""


# --- polled dictionary files ---------------------------------------------------

def polls(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dict_polls", "path", "poll", "polled_at", "content")


@job
def dict_file_changes(spark: SparkSession, root: str) -> DataFrame:
    """All lines of each changed file version: ``path, poll, line_no, line``."""
    return files.dict_file_changes(polls(spark, root))


@job
def dict_file_changes_resumable(spark: SparkSession, root: str, cut: int = 90,
                                folder: str | None = None) -> DataFrame:
    """``dict_file_changes`` run twice: over the polls before ``cut``, then,
    after a restart from the manifest, over all polls.  Returns the emitted
    lines read back (equal to a single run, no line twice).  A later call with
    the same shared ``folder`` continues from the manifest there."""
    base = folder or work_dir(spark, "dict-file-changes")
    out, manifest = f"{base}/lines", f"{base}/manifest"
    all_polls = polls(spark, root)
    files.emit_changes_resumable(spark, all_polls.filter(F.col("poll") < cut), out, manifest)
    files.emit_changes_resumable(spark, all_polls, out, manifest)
    return files.read_emitted_lines(spark, out)


def update_log(spark: SparkSession, root: str) -> DataFrame:
    """Parsed updates of changed dictionary versions:
    ``path, poll, polled_at, line_no, code, name``."""
    versions = files.changed_versions(polls(spark, root))
    lines = files.version_lines(versions, keep=("polled_at",))
    return files.update_log(lines).select("path", "poll", "polled_at", "line_no", "code", "name")


@job
def dict_polls_to_update_log(spark: SparkSession, root: str) -> DataFrame:
    """The update log appended to a change-log table and read back."""
    path = work_dir(spark, "update-log")
    update_log(spark, root).write.mode("append").parquet(path)
    return spark.read.parquet(path)


@job
def dict_polls_resumable_log(spark: SparkSession, root: str, cut: int = 90) -> DataFrame:
    """The change-log table kept up to date by resumable runs: each run
    emits only the file versions that changed since its manifest, and the
    log holds the parsed updates of every emitted version, each once:
    ``path, poll, polled_at, line_no, code, name`` (equal to
    ``dict_polls_to_update_log`` whatever the cut)."""
    base = work_dir(spark, "resumable-log")
    out, manifest = f"{base}/lines", f"{base}/manifest"
    all_polls = polls(spark, root)
    files.emit_changes_resumable(spark, all_polls.filter(F.col("poll") < cut), out, manifest)
    files.emit_changes_resumable(spark, all_polls, out, manifest)
    times = all_polls.select("path", "poll", "polled_at")
    lines = files.read_emitted_lines(spark, out).join(times, ["path", "poll"])
    return files.update_log(lines).select("path", "poll", "polled_at", "line_no", "code", "name")


@job
def code_lookup_broadcast(spark: SparkSession, root: str) -> DataFrame:
    """Probes enriched from the dictionary polled from files, replicated to
    every task: ``seq, code, name, matched``."""
    log = update_log(spark, root).select(
        "code", "name", epoch_ms("polled_at").alias("t_ms"), "path", "line_no"
    )
    return lookups.broadcast_lookup(probes(spark, root), log).select("seq", "code", "name", "matched")


# --- probes ------------------------------------------------------------------

@job
def probe_code_skew(spark: SparkSession, root: str) -> DataFrame:
    """Probes per code with share and rank: ``code, probes, share, rank``."""
    return key_skew(read_table(spark, root, "code_probes", "code"), "code")


PROBE_CODE_SKEW_SQL = """
SELECT code, count(*) AS probes, count(*) / sum(count(*)) OVER () AS share,
       CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
FROM code_probes GROUP BY code
"""


@job
def route_probes_by_salt(spark: SparkSession, root: str, n: int = 8) -> DataFrame:
    """Probes laid out in ``n`` partitions, partition i holding salt
    ``seq mod n`` = i: ``seq, code, salt``."""
    rows = read_table(spark, root, "code_probes", "seq", "code")
    salted = rows.withColumn("salt", F.pmod(F.col("seq"), F.lit(n)).cast("int"))
    return route_by_id(salted, n, "salt")


ROUTE_PROBES_BY_SALT_SQL = """
SELECT seq, code, CAST(((seq % 8) + 8) % 8 AS INTEGER) AS salt FROM code_probes
"""


def _middle(df: DataFrame, col: str) -> int:
    """The middle of ``col``'s range (one small aggregation)."""
    r = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    return 0 if r.lo is None else (r.lo + r.hi) // 2


@job
def keyed_state_counter(spark: SparkSession, root: str, cut: int | None = None) -> DataFrame:
    """Per code, the running probe count after every probe: ``seq, code,
    count`` (null codes skipped).

    The counters live in a checkpointed state table.  A first run counts the
    probes before ``cut`` (default: the middle of the seq range) and saves
    each code's counter; a restarted run counts the rest from that saved
    state.  Both runs append to one output table, read back whole."""
    base = work_dir(spark, "probe-counter")
    rows = read_table(spark, root, "code_probes", "seq", "code").filter(F.col("code").isNotNull())
    cut = _middle(rows, "seq") if cut is None else cut
    before, after = rows.filter(F.col("seq") < cut), rows.filter(F.col("seq") >= cut)
    out = f"{base}/out"
    running.running_count(before, "code").select("seq", "code", "count").write.parquet(f"{out}/run=0")
    running.count_state(before, "code").write.parquet(f"{base}/state/run=0")
    saved = spark.read.schema("code string, count long").parquet(f"{base}/state/run=0")
    running.running_count(after, "code", initial=saved).select("seq", "code", "count").write.parquet(
        f"{out}/run=1"
    )
    return spark.read.schema("seq long, code string, count long").parquet(out).select(
        "seq", "code", "count")


KEYED_STATE_COUNTER_SQL = """
SELECT seq, code, count(*) OVER (PARTITION BY code ORDER BY seq
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM code_probes WHERE code IS NOT NULL
"""


@job
def dict_name_history(spark: SparkSession, root: str) -> DataFrame:
    """The dictionary's change log as a history table, one row per period in
    which a code kept one name: ``code, name, valid_from, valid_to`` (epoch
    milliseconds, end exclusive, null while the name is current)."""
    last = valid_updates(spark, root).groupBy("code", "upd_ms").agg(F.max_by("name", "seq").alias("name"))
    before = prefix_scan(
        last, ["code"], [F.col("upd_ms")], [Agg("before", "max", F.struct("upd_ms", "name"))],
        block=block_of(last, "upd_ms"), include_current=False,
    )
    changes = before.where(F.col("before").isNull() | (F.col("before.name") != F.col("name")))
    path = work_dir(spark, "name-changes")  # each of the next steps reads them
    changes.select("code", "name", F.col("upd_ms").alias("valid_from")).write.parquet(path)
    periods = next_value(spark.read.parquet(path), ["code"], "valid_from", "valid_to")
    return periods.select("code", "name", "valid_from", "valid_to")


DICT_NAME_HISTORY_SQL = f"""
SELECT code, name, upd_ms AS valid_from,
       lead(upd_ms) OVER (PARTITION BY code ORDER BY upd_ms) AS valid_to
FROM (SELECT *, lag(name) OVER (PARTITION BY code ORDER BY upd_ms) AS before
      FROM (SELECT code, upd_ms, max_by(name, seq) AS name FROM {UPDATES} GROUP BY ALL))
WHERE before IS NULL OR before <> name
"""
