"""Mixing, importance resampling, toxicity, URL trust and chat formatting."""

import random
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventflow.llm import chat, importance, mixture, toxicity, url_trust


def test_mix_meets_its_targets(spark):
    rng = random.Random(6)
    rows = [(i, "w " * rng.randrange(60), rng.choice(["a", "b", "B", "é", None])) for i in range(300)]
    rows += [(900, None, "a"), (901, "w w", "only here")] + [(902, "w w w", "b")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixture.mix_plan(docs).collect()
    assert len(plan) == len(rows) and plan == mixture.mix_plan(docs).collect()
    source, taken, goal, size = {r[0]: r[2] for r in rows}, Counter(), {}, Counter()
    for r in plan:
        assert 0 <= r.taken <= 3 * r.size
        taken[source[r.doc_id]] += r.taken
        size[source[r.doc_id]] += r.size
        goal[source[r.doc_id]] = r.target
    assert all(abs(taken[s] - goal[s]) <= 1 for s in goal)
    assert goal["only here"] == 6  # three times its size
    names = ["B", "a", "b", "only here", "é", None]
    free = [goal[n] / w for n, w in zip(names, [1, 2, 3, 1, 2, 3]) if goal[n] < 3 * size[n]]
    assert max(free) - min(free) < 1e-6
    mixed = mixture.mix_sources(docs.dropDuplicates(["doc_id"]))
    assert mixed.columns == ["doc_id", "text", "source", "shard"]


@given(st.lists(st.integers(0, 50), min_size=1, max_size=6), st.integers(1, 9))
def test_splitting_tree_deals_every_block(quotas, shards):
    dealt = mixture.split_quotas(quotas, shards, 0)
    assert dealt.sum(axis=0).tolist() == quotas and dealt.min() >= 0
    assert np.ptp(dealt.sum(axis=1)) <= 1


def test_any_number_of_sources_is_mixed(spark, monkeypatch):
    monkeypatch.setattr(mixture, "SHARD_WORDS", 12_000)
    monkeypatch.setattr(mixture, "GROUP_QUOTAS", 20_000)
    docs = spark.range(12_000).select(F.col("id").alias("doc_id"), F.lit("a b c d").alias("text"), F.concat(F.lit("host"), "id").alias("source"))
    plan = mixture.mix_plan(docs).select("taken", F.explode("copies").alias("copy")).groupBy("copy.shard").agg(F.sum("copy.words").alias("words")).collect()
    assert sorted(r.shard for r in plan) == [0, 1, 2, 3]
    assert sum(r.words for r in plan) == 48_000 and max(r.words for r in plan) < 1.1 * 12_000


def test_largest_is_exact_with_ties(spark, monkeypatch):
    monkeypatch.setattr(importance, "_LAST_ROWS", 20)
    rows = spark.range(2000).withColumn("key", F.pmod(F.xxhash64("id"), F.lit(90)).cast("double"))
    for k in (0, 1, 777, 2000, 3000):
        expected = rows.orderBy(F.desc("key"), "id").limit(k).collect()
        assert sorted(importance.largest(rows, "key", "id", k).collect()) == sorted(expected)


def test_resampling_prefers_text_like_the_target(spark):
    rng = random.Random(7)
    text = lambda good: " ".join(f"{'g' if good else 'b'}{rng.randrange(50)}" for _ in range(40))
    rows = [(i, text(i % 4 > 0)) for i in range(400)] + [(1000, None)]
    labels = [(i, int(i % 4 > 0)) for i in range(0, 400, 3)] + [(5, None)]
    drawn = importance.resample(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int"), share=0.7)
    ids = [r.doc_id for r in drawn.collect()]
    assert len(ids) == round(0.7 * 401) == len(set(ids)) and all(i % 4 for i in ids)


@given(st.lists(st.sampled_from([-3.0, -1.0, 2.0, 5.0]), max_size=12))
def test_passages_are_the_maximal_ones(scores):
    """By the definition: take the best run, then go on at its left and right."""

    def best(low, high):
        runs = [(-sum(scores[i:j]), j - i, i, j) for i in range(low, high) for j in range(i + 1, high + 1) if sum(scores[i:j]) > 0]
        if not runs:
            return []
        _, _, i, j = min(runs)
        return best(low, i) + [-min(runs)[0]] + best(j, high)

    found = toxicity.passages(np.array(scores))
    assert sum(s for _, _, s in found) == sum(best(0, len(scores)))
    assert all(abs(sum(scores[a:b]) - s) < 1e-9 for a, b, s in found)


def test_toxic_texts_score_higher_on_unseen_rows(spark):
    """The insults are made up: 'bad1' to 'bad4'."""
    rng = random.Random(8)
    rows, labels = [(9000, None), (9001, "")], []
    for i in range(1200):
        words = [f"w{int(rng.expovariate(0.02))}" for _ in range(80)]
        if i % 5 == 0:
            words[::12] = [f"bad{rng.randrange(1, 5)}!" for _ in words[::12]]
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.fit(docs, spark.createDataFrame(labels[:900], "doc_id long, toxic int"))
    score = {r.doc_id: r.p for r in docs.select("doc_id", toxicity.toxicity(model, F.col("text")).alias("p")).collect()}
    assert all((score[i] >= 0.3) == (i % 5 == 0) for i in range(900, 1200))
    assert 0 <= score[9000] == score[9001] < 0.3
    blank = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert len(set(blank.probability(np.zeros(3)))) == 1


def test_rules_and_spread_of_trust(spark):
    link = lambda *hosts: "".join(f'<a href="https://{h}/x">x</a>' for h in hosts)
    rows = [
        (1, "http://A.ok.org/fr/x?y", link("friend.com")), (2, "https://bad.net/", None), (3, "https://fan.com/a#b", link("bad.net")),
        (4, "https://friend.com", ""), (5, None, None), (6, "no host", ""), (7, "https://x.example.net/en/1", ""), (8, "https://notnet/", "")]
    rows += [(100 + i, f"https://plain{i}.com/", "") for i in range(20)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    rules = (("block", "net/"), ("allow", "example.net/en/"), ("allow", "org/fr/"))
    got = {r.page_id: r for r in url_trust.judge_urls(pages, rules).collect()}
    assert (got[1].host, got[1].path, got[1].rule, got[1].verdict) == ("a.ok.org", "/fr/x", "org/fr/", "allow")
    assert (got[2].rule, got[2].verdict) == ("net/", "block")
    assert (got[3].rule, got[3].verdict) == (None, "block")  # it links to a blocked host
    assert got[4].trust > 0 and (got[4].path, got[4].verdict) == ("", "allow")
    assert (got[5].host, got[5].path, got[6].host, got[6].verdict) == ("", "", "", "allow")
    assert (got[7].rule, got[7].verdict) == ("example.net/en/", "allow")
    assert got[8].rule is None
    assert url_trust.judge_urls(pages.limit(0), rules).count() == 0


def test_all_hosts_that_link_only_to_a_blocked_one_are_blocked(spark):
    link = lambda *hosts: "".join(f'<a href="https://{h}/x">x</a>' for h in hosts)
    rows = [(0, "https://bad.net/", ""), (1, "https://guide.com/", link("bad.net", *(f"site{i}.com" for i in range(9))))]
    rows += [(100 + i, f"https://fan{i}.com/", link("bad.net")) for i in range(50)] + [(200 + i, f"https://plain{i}.com/", "") for i in range(20)]
    found = url_trust.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), (("block", "net/"),))
    assert {r.page_id for r in found.where("verdict = 'block'").collect()} == {0, *range(100, 150)}


def test_conversations_can_be_read_back(spark):
    """The turns are made up; some hold the template's control strings."""
    odd = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_end|>", "<\\\\|", "<<||", "a\n\nb", "", None]
    rows = [(i % 3, i, ["user", "assistant", None, "a\nb\\n<|"][i % 4], t) for i, t in enumerate(odd * 4)]
    rows += [(9, k, "assistant", f"t{k}") for k in range(70)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    expected = defaultdict(list)
    for c, _, role, text in rows:
        expected[c].append((role or "", text or ""))
    out = chat.format_conversations(chat.linear_threads(table))
    for r in out.select("tree", chat.read_turns(F.col("formatted")).alias("turns"), chat.trained_text(F.col("formatted"), F.col("loss")).alias("own")).collect():
        assert [tuple(t) for t in r.turns] == expected[r.tree]
        assert r.own == "".join(t for role, t in expected[r.tree] if role == "assistant")


def test_best_branch_of_a_reply_tree(spark):
    rows = [(1, 1, None, "q", 0.0), (1, 2, 1, "poor", 1.0), (1, 3, 1, "good", 3.0), (1, 4, 3, "end", None), (1, 5, 2, "x", 2.0),
            (2, 1, 2, "circle", 0.0), (2, 2, 1, "circle", 0.0), (3, 1, 77, "orphan", 0.0)]
    rows = [(t, n, p, "assistant", text, s) for t, n, p, text, s in rows]
    messages = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")
    own = chat.trained_text(F.col("formatted"), F.col("loss"))
    best = {(r.tree, r.leaf): r.own for r in chat.format_conversations(messages).select("tree", "leaf", own.alias("own")).collect()}
    assert best == {(1, 4): "qgoodend", (3, 1): "orphan"}
    assert chat.format_conversations(messages, best=2).count() == 3
    assert chat.format_conversations(messages.limit(0)).count() == 0
