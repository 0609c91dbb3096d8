"""Mixing sources to target weights with weighted sampling, in DataFrame operations only.

Each source gets a budget of words. Whole epochs of a source come first; what is left of its
budget is filled with documents drawn without replacement, likelier the higher their quality
(Efraimidis and Spirakis: a document with weight w gets the key u^(1/w) for a random u, and the
largest keys win). The budget is met by running sums of words in key order. Sums are taken over
ranges of keys first and over single documents only in the one range in which a source's budget
ends, so no source, however large, is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.frames import stage

KEY_RANGES = 4096


def word_count(text: str) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Budgets for ``sizes(source, source_size)``, one row per source.

    Sources in the order of their code points (null last) take the weights in turn and divide
    ``share`` times all words by weight. No source gets more than ``most`` times its words; what
    it can't take goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    # With level l, each source gets weight * l, or its cap where that is less. Sources reach
    # their caps in the order of cap / weight; the level is the first that the next source can take.
    by_cap = Window.orderBy("full", F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    levels = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double"))
              .withColumn("cap", F.col("source_size") * F.lit(float(most)))
              .withColumn("full", F.col("cap") / F.col("weight"))
              .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
              .withColumn("level", (F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                          / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
              .withColumn("level", F.max(F.when(F.col("level") <= F.col("full"), F.col("level"))).over(everything)))
    return levels.select("source", "source_size", F.least(
        "cap", F.coalesce(F.col("weight") * F.col("level"), F.col("cap"))).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
                most: float = 2.0, seed: int = 0) -> DataFrame:
    """Choose how often each document of ``docs(doc_id, source, size, weight)`` is used.

    ``size`` is its number of words, ``weight`` its quality (over 0; null counts as 1). Returns
    one row per row with ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` (its
    source's budget) and ``times`` (whole uses, 0 to ``most`` rounded up). The words used of a
    source differ from its budget by half a document at most. Null is a source like any other;
    documents without words are used with the epochs only; reruns give the same result.
    """
    random = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 11) + 0.5) / F.lit(float(1 << 53))
    keyed = stage(docs.select("doc_id", "source", "size", F.pow(
        random, 1 / F.greatest(F.coalesce("weight", F.lit(1.0)), F.lit(1e-3))).alias("key"))
        .withColumn("range", F.floor((1 - F.col("key")) * KEY_RANGES).cast("int")), "mix-keys")
    ranges = stage(keyed.groupBy("source", "range").agg(F.sum("size").alias("words")), "mix-ranges")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    budget = (targets.withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
              .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")))
    # The range of keys in which the running sum passes the rest of the budget.
    running = ranges.withColumn("before", F.sum("words").over(Window.partitionBy("source").orderBy("range")) - F.col("words"))
    edges = (running.join(budget.select(F.col("source").alias("of"), "rest"), F.col("source").eqNullSafe(F.col("of")))
             .where(F.col("before") <= F.col("rest")).groupBy("source").agg(F.max(F.struct("range", "before")).alias("edge")))
    plan = stage(budget.alias("b").join(edges.alias("e"), F.col("b.source").eqNullSafe(F.col("e.source")))
                 .select(F.col("b.source").alias("of"), "source_size", "target", "epochs", "rest",
                         F.col("edge.range").alias("last"), F.col("edge.before").alias("before")), "mix-plan")
    rows = keyed.join(plan, F.col("source").eqNullSafe(F.col("of")))
    order = Window.partitionBy("source").orderBy(F.desc("key"), "doc_id", "size")
    # A document is drawn if the budget ends past its middle.
    middle = F.col("before") + F.sum("size").over(order) - F.col("size") / 2
    drawn = (rows.where("range <> last").withColumn("drawn", F.col("range") < F.col("last"))
             .union(rows.where("range = last").withColumn("drawn", middle < F.col("rest"))))
    return drawn.select("doc_id", "source", "size", "source_size", "target",
                        (F.col("epochs") + F.col("drawn").cast("long")).alias("times"))
