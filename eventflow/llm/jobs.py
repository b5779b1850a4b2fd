"""Named jobs over the text tables.

Each is a function ``(spark, root) -> DataFrame`` that applies one operator to a
whole table.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm import decontaminate, importance, language, licenses, mixture, near_duplicates, repeated_text, repetition, toxicity, url_trust
from eventflow.session import configure, ship_package
from eventflow.sources.tables import read_table

#: Verdict and place of the URL rules: a host with its subdomains, and the start of the path.
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
TOXIC_FROM = 0.3
#: Whole texts are long rows: fewer of them go to a Python worker at once.
TEXTS_AT_ONCE = 1000


def prepare(spark: SparkSession) -> None:
    """Settings and code that text operators need on the executors."""
    configure(spark)
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_AT_ONCE))


def text_job(fn):
    @functools.wraps(fn)
    def run(spark: SparkSession, root: str) -> DataFrame:
        prepare(spark)
        return fn(spark, root)

    return run


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by rules for its URL, and by links between hosts."""
    return url_trust.judge_urls(read_table(configure(spark), root, "pages"), URL_RULES)


@text_job
def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """The license notices in every document."""
    return licenses.scan_licenses(read_table(spark, root, "documents"))


@text_job
def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold items of the benchmark."""
    return decontaminate.benchmark_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


@text_job
def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix by source weights takes of every document."""
    return mixture.mix_plan(read_table(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken")


@text_job
def duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"))


@text_job
def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document.  A quarter of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, root, "documents", "doc_id", "text")
    model = toxicity.fit(docs, read_table(spark, root, "labels", "doc_id", "toxic").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


@text_job
def good_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents drawn by how much they resemble those labelled good."""
    return importance.resample(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


@text_job
def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Repetition and symbols in every document, and whether it is kept."""
    found = read_table(spark, root, "documents", "doc_id", "text").select("doc_id", repetition.repetition(F.col("text")).alias("r"))
    return found.select(
        "doc_id", "r.n_words", "r.word_chars", "r.n_symbols", "r.n_dup_lines", "r.n_repeat_words",
        repetition.failed_basics(F.col("r")).alias("base_failed"), repetition.passed(F.col("r")).alias("kept"))


@text_job
def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once repeated passages are removed, as a hash."""
    docs = repeated_text.remove_repeated_text(read_table(spark, root, "documents", "doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return docs.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


@text_job
def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document.  A fifth of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, root, "documents", "doc_id", "text", "lang")
    model = language.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
