"""Periods in which a record stayed the same, from its versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def periods(versions: DataFrame, key: str, record: Sequence[str], bucket_width: int = 100_000) -> DataFrame:
    """One row per period of a key in which the columns ``record`` didn't change (null equals null).

    ``versions`` holds ``key``, ``msg_partition``, ``msg_offset``, ``produced_at`` and ``record``. Versions are
    ordered by offset, equal offsets by partition. ``to_offset`` is where the next period begins, null for the
    last one; ``n_versions`` counts the period's versions.

    Versions are ordered only within buckets of ``bucket_width`` consecutive offsets, so a busy key is spread
    over many tasks; a row per bucket tells the next ones what came before.
    """
    place = F.struct("msg_offset", "msg_partition")
    rows = versions.select(key, "msg_partition", "msg_offset", "produced_at", F.struct(*record).alias("record"),
                           F.floor(F.col("msg_offset") / bucket_width).alias("bucket"))
    of_key = Window.partitionBy(key)
    by_bucket = of_key.orderBy("bucket")
    carried = (rows.groupBy(key, "bucket").agg(F.count("*").alias("n"), F.max_by("record", place).alias("last"))
               .select(key, "bucket", F.sum("n").over(of_key).alias("total"), F.lag("last").over(by_bucket).alias("begun"),
                       (F.sum("n").over(by_bucket) - F.col("n")).alias("earlier")))
    within = Window.partitionBy(key, "bucket").orderBy("msg_offset", "msg_partition")
    ranked = (rows.join(carried, [key, "bucket"]).withColumn("rank", F.col("earlier") + F.row_number().over(within))
              .withColumn("previous", F.coalesce(F.lag("record").over(within), "begun")))
    starts = (ranked.where(~F.col("record").eqNullSafe(F.col("previous")))
              .withColumn("start", F.struct("rank", "msg_offset")))
    later = (starts.groupBy(key, "bucket").agg(F.min("start").alias("first"))
             .select(key, "bucket", F.lead("first").over(by_bucket).alias("later")))
    ended = starts.join(later, [key, "bucket"]).withColumn("next", F.coalesce(F.lead("start").over(within), "later"))
    return ended.select(
        key, "msg_partition", F.col("msg_offset").alias("from_offset"), F.col("next.msg_offset").alias("to_offset"),
        F.col("produced_at").alias("changed_at"), "record.*",
        (F.coalesce(F.col("next.rank"), F.col("total") + 1) - F.col("rank")).alias("n_versions"))
