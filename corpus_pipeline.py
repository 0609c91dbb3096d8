"""Prepare a training corpus: filter, de-duplicate, decontaminate and mix documents.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, sf_dir)`` and works on what the
step before it kept; ``sf_dir`` holds the other tables. ``run`` applies them to the table
``documents`` and writes the result of each to shared storage, so a later step starts from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.decontamination import benchmark_passages
from rillet.llm.frames import stage
from rillet.llm.line_templates import drop_boilerplate
from rillet.llm.mixing import mix_sources, word_count
from rillet.llm.ngram_join import ngram_classes
from rillet.llm.queries import quality_weights
from rillet.llm.toxicity import score_toxicity, toxicity_model
from rillet.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of at least 0.5."""
    model = toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return score_toxicity(docs.select(COLUMNS), model).where("score < 0.5").select("row.*")


def cut_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines whose template recurs across documents; every document stays."""
    row = drop_boilerplate(docs.select(COLUMNS)).select("row.*", "n_dropped")
    return row.withColumn("n_chars", F.when(F.col("n_dropped") > 0, F.length("text").cast("long"))
                          .otherwise(F.col("n_chars"))).select(COLUMNS)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near-copies (five-word n-grams, Jaccard similarity 0.8 or more), keep the first."""
    copies = (ngram_classes(docs).where("component < doc_id").select("doc_id").distinct())
    return docs.select(COLUMNS).join(stage(copies, "copies"), "doc_id", "left_anti").select(COLUMNS)


def reject_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    leaks = benchmark_passages(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.select(COLUMNS).join(stage(leaks, "leaks"), "doc_id", "left_anti").select(COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """How often to use each document so that the sources reach their weights.

    Returns the columns of the documents and ``times``, ``source_size`` and ``target`` (the
    words of its source, and those that the mix should take); documents not drawn are left out.
    """
    key = ["doc_id", "source", "size"]
    sized = docs.select(F.struct(COLUMNS).alias("doc"), "doc_id", "source", word_count("text").alias("size"))
    used = mix_sources(sized.join(quality_weights(spark, sf_dir), "doc_id", "left").select(*key, "weight"))
    chosen = stage(used.where("times > 0").groupBy(key).agg(
        *(F.max(c).alias(c) for c in ("times", "source_size", "target"))), "chosen").alias("chosen")
    same = [F.col(f"sized.{c}").eqNullSafe(F.col(f"chosen.{c}")) for c in key]
    return sized.alias("sized").join(chosen, same).select("sized.doc.*", "times", "source_size", "target")


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", cut_boilerplate),
    ("n-gram Jaccard join", keep_one_of_each_class),
    ("benchmark decontamination", reject_benchmark_leaks),
    ("mixing sources to target weights", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
