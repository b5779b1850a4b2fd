"""Chat training text from reply trees.

Messages name the message that they answer.  Each path from a root to a leaf is
one conversation; a tree's paths are ranked by the sum of their messages' scores
and the best are formatted with a ChatML template.

Paths are enumerated by self-joins with doubling steps.  One join turns links to
the ancestor ``n`` steps up into links ``2n`` steps up, and each leaf then gathers
its ancestors in as many joins.  A thread of a thousand replies takes ten rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.llm.frames import stored

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Break up control strings: each ``<`` and ``|`` with nothing but backslashes
    between them get one backslash more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(escape(role), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def _unescape_role(role: Column) -> Column:
    plain = F.regexp_replace(role, r"(?<!\\)((?:\\\\)*)\\n", "$1\n")
    return unescape(F.replace(plain, F.lit("\\\\"), F.lit("\\")))


def paths(messages: DataFrame) -> DataFrame:
    """Rows ``(tree, leaf, node, steps_up)``: each leaf with itself and all its
    ancestors, from ``messages (tree, node, parent)``.

    A message whose parent is null or absent is a root.  Messages that answer each
    other in a circle have no root, and neither they nor their replies are on a path.
    """
    nodes = messages.select("tree", "node", "parent")
    parents = nodes.select("tree", F.col("node").alias("up"))
    links = nodes.select("tree", "node", F.col("parent").alias("up")).join(parents, ["tree", "up"], "left_semi").select("tree", "node", "up")
    jumps, n = [stored(links, "jumps")], messages.count()
    while not jumps[-1].isEmpty() and 1 << len(jumps) <= 2 * n:
        last = jumps[-1]
        further = last.select("tree", F.col("node").alias("up"), F.col("up").alias("further"))
        jumps.append(stored(last.join(further, ["tree", "up"]).select("tree", "node", F.col("further").alias("up")), "jumps"))
    answered = jumps[0].select("tree", F.col("up").alias("node"))
    endless = jumps.pop().select("tree", "node")  # empty without circles
    out = nodes.select("tree", "node").join(answered, ["tree", "node"], "left_anti").join(endless, ["tree", "node"], "left_anti")
    out = out.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("steps_up"))
    for k in range(len(jumps) - 1, -1, -1):
        more = out.join(jumps[k], ["tree", "node"]).select("tree", "leaf", F.col("up").alias("node"), F.col("steps_up") + (1 << k))
        out = stored(out.union(more), "paths")
    return out


def format_conversations(messages: DataFrame, best: int = 1, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """One formatted conversation for each chosen path of a reply tree.

    ``messages`` has ``tree``, ``node`` (unique in its tree), ``parent``, ``role``,
    ``text`` and ``score``.  The ``best`` paths of each tree are kept, ties going to
    the smaller leaf.  The result has ``tree``, ``leaf``, ``formatted`` and ``loss``, an
    array of ``(start, length)`` in characters of ``formatted``: the texts to train on.

    Null roles, texts and scores count as empty and 0.  Messages with a null tree
    form a tree of their own, and a null node is a message that nothing answers.  Of
    messages with the same tree and node one is used.  A conversation has to fit into
    one row.
    """
    # joins match structs that hold nulls, unlike nulls themselves
    parent = F.when(F.col("parent").isNotNull(), F.struct(F.col("parent").alias("node")))
    messages = messages.dropDuplicates(["tree", "node"]).select(
        F.struct("tree").alias("tree"), F.struct("node").alias("node"), parent.alias("parent"), "role", "text", "score")
    messages = stored(messages, "messages")
    score = F.coalesce(F.col("score").cast("double"), F.lit(0.0))
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = messages.select(
        "tree", "node", score.alias("score"), (role == trained_role).alias("trained"),
        F.concat(F.lit(START), _escape_role(role), F.lit("\n")).alias("head"), escape(text).alias("body"))
    on_path = paths(messages)
    ranked = on_path.join(turns.select("tree", "node", "score"), ["tree", "node"]).groupBy("tree", "leaf").agg(F.sum("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf"))
    chosen = ranked.withColumn("rank", rank).where(F.col("rank") <= best).select("tree", "leaf")
    turns = on_path.join(chosen, ["tree", "leaf"]).join(turns, ["tree", "node"])

    piece = F.concat("head", "body", F.lit(END + "\n"))
    before = Window.partitionBy("tree", "leaf").orderBy(F.desc("steps_up")).rowsBetween(Window.unboundedPreceding, -1)
    turns = turns.withColumn("piece", piece).withColumn("start", F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)) + F.length("head"))
    span = F.when(F.col("trained"), F.struct("start", F.length("body").cast("long").alias("length")))
    out = turns.groupBy("tree", "leaf").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("steps_up")).alias("at"), "piece"))).alias("pieces"), F.array_sort(F.collect_list(span)).alias("loss"))
    return out.select("tree.tree", F.col("leaf.node").alias("leaf"), F.array_join("pieces.piece", "").alias("formatted"), "loss")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``(role, text)``."""
    turns = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(
        _unescape_role(F.substring_index(F.substring(t, len(START) + 1, 1 << 30), "\n", 1)).alias("role"),
        unescape(F.regexp_replace(t, r"^[^\n]*\n", "")).alias("text")))


def trained_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, one after the other, as it was written."""
    own = F.transform(loss, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return F.array_join(own, "")


def linear_threads(conversations: DataFrame, id: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Conversations without branches as messages: each turn answers the one before.
    Equal turns are ordered by role and text; a null turn comes first."""
    order = Window.partitionBy("tree").orderBy("turn", "role", "text")
    rows = conversations.select(F.col(id).alias("tree"), F.col(turn).alias("turn"), "role", "text")
    rows = rows.withColumn("node", F.row_number().over(order).cast("long"))
    return rows.select("tree", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score"))
