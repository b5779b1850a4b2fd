"""From raw documents to a training mix, in five stages.

Each stage reads what the one before kept and returns the columns of
``documents``; the last adds the ``shard`` of the mix.  ``run`` writes the result of
each stage to the shared working folder, so a lost executor costs one stage's
tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm import decontaminate, mixture, near_duplicates, repeated_text, repetition
from eventflow.llm.frames import stored
from eventflow.llm.jobs import prepare
from eventflow.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or full of symbols."""
    prepare(spark)
    return repetition.drop_repetitive(docs)


def near_duplicates_out(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    prepare(spark)
    return near_duplicates.keep_one_of_each(docs)


def repeated_passages_out(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that an earlier document has.  Documents all stay."""
    prepare(spark)
    clean = repeated_text.remove_repeated_text(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def benchmark_out(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    prepare(spark)
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents until each source has its weight in the mix."""
    prepare(spark)
    mixed = mixture.mix_sources(docs)
    return mixed.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates_out),
    ("repeated passages", repeated_passages_out),
    ("benchmark decontamination", benchmark_out),
    ("source mixture", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
