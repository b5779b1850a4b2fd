"""URL filters: rules for hosts and paths, and trust that spreads over links.

Pages that rules allow or block make their hosts seeds.  Trust flows from allowed
hosts along links; distrust flows from blocked hosts against them, to the hosts
that link there.  Both are personalised PageRanks over edges between hosts: trust is
what walks from allowed hosts bring, distrust the chance that a walk from the host
ends at a blocked one.  Each is taken as a share of what the host would get if all
hosts were seeds.  A blocked host thus taints those that link only there, however
many they are, and hardly those with many other links.  Where no rule fits, a page
gets the verdict of its host.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.llm.frames import stored

DAMPING = 0.7
STEPS = 9
STEPS_AT_ONCE = 3
MARGIN = 0.5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A link to another site, or an address at one.
_LINK = r"(?:(?:href|src|HREF|SRC)\s*=\s*[\"']?(?:[A-Za-z]+:)?//|@)([A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+(?::[0-9]+)?)"


def host_of(url: Column) -> Column:
    """Host after the first ``://``, A to Z lower-cased; empty if there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as ``(rule, verdict)``, or null.

    ``rules`` are pairs of a verdict and a host with a path, such as
    ``("block", "example.com/de/")``.  A rule fits its host and all subdomains, for
    paths that start with its own.
    """
    out = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def spread(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Trust and distrust of each host, from 0 to 1.

    ``edges (host, target, links)`` join different hosts; ``seeds (host, allowed,
    blocked)`` has a row for every host that may be asked for, with weights from 0 to 1.
    Hosts that no seed reaches get 0.  Hosts without a weight of their own are judged
    by their links alone.
    """
    one_way = lambda kind, a, b: edges.select(F.lit(kind).alias("kind"), F.col(a).alias("host"), F.col(b).alias("target"), "part")
    # Either way a link counts as its share of all links on the host that has it.
    out_of = edges.groupBy("host").agg(F.sum("links").alias("all"))
    edges = edges.join(out_of, "host").withColumn("part", F.col("links") / F.col("all"))
    both = stored(one_way("allowed", "host", "target").union(one_way("blocked", "target", "host")), "host-edges")

    targets = both.where("kind = 'allowed'").select(F.col("target").alias("host"), F.lit(0.0).alias("allowed"), F.lit(0.0).alias("blocked"))
    hosts = seeds.unionByName(targets).groupBy("host").agg(F.max("allowed").alias("allowed"), F.max("blocked").alias("blocked"))
    weights = F.explode(F.create_map(F.lit("allowed"), F.col("allowed"), F.lit("blocked"), F.col("blocked"))).alias("kind", "score")
    first = stored(hosts.select("host", (F.col("allowed") + F.col("blocked") > 0).cast("double").alias("own"), F.lit(1.0).alias("most"), weights), "host-seeds")
    scores = first.select("kind", "host", "score", "most")
    for step in range(1, STEPS + 1):
        part = lambda c: (F.col(c) * F.col("part") * DAMPING).alias(c)
        moved = scores.join(both, ["kind", "host"]).select("kind", F.col("target").alias("host"), part("score"), part("most"))
        most = F.col("most" if step < STEPS else "own")
        seeded = first.select("kind", "host", (F.col("score") * (1 - DAMPING)).alias("score"), (most * (1 - DAMPING)).alias("most"))
        scores = moved.unionByName(seeded).groupBy("kind", "host").agg(F.sum("score").alias("score"), F.sum("most").alias("most"))
        if step % STEPS_AT_ONCE == 0:
            scores = stored(scores, "host-scores")
    of = lambda kind: F.coalesce(F.sum(F.when((F.col("kind") == kind) & (F.col("most") > 0), F.col("score") / F.col("most"))), F.lit(0.0))
    return scores.groupBy("host").agg(of("allowed").alias("trust"), of("blocked").alias("distrust"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Judge each page: ``id``, ``host``, ``path``, ``rule`` (null where none fits),
    ``verdict`` (``allow`` or ``block``), ``trust`` and ``distrust`` of the host.

    Without a rule, pages are blocked if their host's distrust exceeds its trust by
    more than a half.  Null urls and urls without ``://`` have an empty
    host and path and are allowed.  Repeated rows are judged alike.
    """
    column = lambda c: F.col(f"`{c}`")
    found = fitting_rule(F.col("host"), F.col("path"), rules)
    rows = pages.select(column(id).alias("id"), host_of(column(url)).alias("host"), path_of(column(url)).alias("path")).withColumn("found", found)
    share = lambda verdict: F.avg((F.coalesce(F.col("found.verdict"), F.lit("")) == verdict).cast("double"))
    hosts = stored(rows.where("host != ''").groupBy("host").agg(share("allow").alias("allowed"), share("block").alias("blocked")), "hosts")

    links = F.transform(F.regexp_extract_all(column(html), F.lit(_LINK), F.lit(1)), lambda h: F.translate(h, _UPPER, _LOWER))
    edges = pages.select(host_of(column(url)).alias("host"), F.explode(links).alias("target"))
    edges = edges.where("host != '' and host != target").groupBy("host", "target").agg(F.count("*").alias("links"))

    scores = spread(edges, hosts)
    out = rows.join(scores, "host", "left").withColumn("trust", F.coalesce("trust", F.lit(0.0))).withColumn("distrust", F.coalesce("distrust", F.lit(0.0)))
    by_host = F.when(F.col("distrust") > F.col("trust") + MARGIN, "block").otherwise("allow")
    return out.select(
        F.col("id").alias(id), "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", by_host).alias("verdict"), "trust", "distrust")
