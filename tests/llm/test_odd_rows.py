"""Every text operator and pipeline stage on odd rows: nulls in any column, empty and
very long texts, repeated rows and ids, empty tables, and columns whose names the
operators use themselves."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eventflow.llm import chat, decontaminate, importance, licenses, mixture, near_duplicates, repeated_text, repetition, toxicity, url_trust

#: Names of columns that the operators add on the way.
CLASHING = ("row", "copy", "size", "at", "part", "measures", "id", "hit", "class_id", "n_words", "order", "pass", "key", "slot", "tile_a")
PLAIN = " ".join(f"plain{i}" for i in range(70))
OTHER = " ".join(f"other{i}" for i in range(70))
LONG = " ".join(f"long{i}" for i in range(200_000))
ITEM = "what is the name of the river that runs past the old mill near the town"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (1, PLAIN, "en", "a"), (1, PLAIN, "en", "a"), (1, OTHER, "en", None), (2, PLAIN + " end", None, "b"), (None, LONG, "en", "a"),
        (None, None, None, None), (3, "", "en", "a"), (4, " \n\t ", "en", "b"), (5, None, "en", "b"), (6, f"{OTHER[::-1]} {ITEM}", "en", "b")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    table = table.withColumn("n_chars", F.length("text").cast("long"))
    return table.select("*", *(F.lit(name).alias(name) for name in CLASHING))


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(1, ITEM), (None, None), (2, ""), (1, ITEM)], "item_id long, text string")


def starts(table):
    return sorted((r.doc_id or 0, (r.text or "")[:5]) for r in table.collect())


def test_rows_that_share_an_id_are_judged_apart(docs):
    found = near_duplicates.near_duplicates(docs)
    assert found.count() == docs.count()
    assert sorted((r.class_id or 0, r.n_links) for r in found.where("doc_id = 1").collect()) == [(1, 0), (1, 2), (1, 2)]
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert starts(kept) == [(0, ""), (0, "long0"), (1, "other"), (1, "plain"), (3, ""), (4, " \n\t "), (5, ""), (6, "96reh")]


def test_every_taken_word_is_in_the_mix(docs):
    planned = mixture.mix_plan(docs).agg(F.sum("taken")).first()[0]
    mixed = mixture.mix_sources(docs)
    assert mixed.agg(F.sum(F.regexp_count("text", F.lit(mixture.WORD)))).first()[0] == planned
    assert mixed.columns == [*docs.columns, "shard"]
    assert mixed.where("doc_id is null").count() > 0


def test_passages_and_rules_on_odd_rows(docs):
    clean = repeated_text.remove_repeated_text(docs)
    assert sorted(r.n_removed for r in clean.collect())[-3:] == [0, 70, 70]
    assert set(clean.columns) == {*docs.columns, "n_removed"}
    assert {r.doc_id for r in repetition.drop_repetitive(docs).collect()} == {None, 1, 2, 6}


def test_benchmark_and_licenses_on_odd_rows(docs, items):
    assert {r.doc_id for r in decontaminate.benchmark_passages(docs, items).collect()} == {6}
    left = decontaminate.drop_contaminated(docs, items)
    assert left.count() == docs.count() - 1 and left.columns == docs.columns
    assert licenses.scan_licenses(docs).count() == 0


def test_scores_on_odd_rows(spark, docs):
    labels = spark.createDataFrame([(1, 1, 0), (None, 1, 1), (2, None, None), (2, 0, 1)], "doc_id long, quality int, toxic int")
    assert importance.resample(docs, labels, share=1.0).count() == docs.count()
    model = toxicity.fit(docs, labels)
    scores = [r[0] for r in docs.select(toxicity.toxicity(model, F.col("text"))).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)


def test_urls_on_odd_rows(spark):
    rows = [(None, None, None), (None, "http://a.net/x", None), (1, "://", ""), (1, "://", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit(1)).withColumn("trust", F.lit("x"))
    found = url_trust.judge_urls(pages, (("block", "net/"),))
    assert sorted((r.page_id or 0, r.host, r.verdict) for r in found.collect()) == [(0, "", "allow"), (0, "a.net", "block"), (1, "", "allow"), (1, "", "allow")]


def test_turns_without_a_conversation_form_one(spark):
    """The turns are made up."""
    rows = [(None, 1, "user", "a"), (None, 2, "assistant", "b"), (None, None, None, None), (7, None, None, "c"), (7, 1, "user", LONG), (7, 1, "user", LONG)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("node", F.lit("x"))
    out = chat.format_conversations(chat.linear_threads(table))
    turns = {r.tree: [t.text for t in r.turns] for r in out.select("tree", chat.read_turns(F.col("formatted")).alias("turns")).collect()}
    assert turns == {None: ["", "a", "b"], 7: ["c", LONG, LONG]}


@pytest.mark.parametrize("empty", [False, True])
def test_stages_on_odd_rows(spark, docs, items, tmp_dir, empty):
    items.write.parquet(os.path.join(tmp_dir, "benchmark.parquet"))
    table = docs.limit(0) if empty else docs
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, table, tmp_dir)
        assert out.columns[: len(docs.columns)] == docs.columns, name
        assert (out.count() == 0) == empty, name
