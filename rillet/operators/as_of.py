"""Joining each row with the version of its key that was current at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_latest_version(rows: DataFrame, versions: DataFrame, key: str, order: str, bucket_width: int = 100_000) -> DataFrame:
    """``rows`` plus ``version``: of the ``versions(key, order, version)`` of the same key, the last one before the row.

    ``order`` is a whole number, different for all rows and versions. Rows without a key, and those before the
    first version, get null.

    Rows are ordered only within buckets of ``bucket_width`` consecutive order values, so a busy key is spread over
    many tasks. What was current when a bucket began comes from one row for each bucket of the key.
    """
    bucket = F.floor(F.col(order) / bucket_width).alias("__bucket")
    keyed = rows.where(F.col(key).isNotNull())
    events = keyed.select(key, order, bucket, F.struct(*rows.columns).alias("__row")).unionByName(
        versions.where(F.col(key).isNotNull()).select(key, order, bucket, "version"), allowMissingColumns=True)
    last = events.groupBy(key, "__bucket").agg(F.max_by("version", F.when(F.col("version").isNotNull(), F.col(order))).alias("__last"))
    earlier = Window.partitionBy(key).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    begun = last.select(key, "__bucket", F.last("__last", ignorenulls=True).over(earlier).alias("__begun"))
    before = Window.partitionBy(key, "__bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    found = (events.join(begun, [key, "__bucket"])
             .withColumn("__version", F.coalesce(F.last("version", ignorenulls=True).over(before), "__begun"))
             .where(F.col("__row").isNotNull()).select("__row.*", F.col("__version").alias("version")))
    return found.unionByName(rows.where(F.col(key).isNull()), allowMissingColumns=True)
