"""Live summaries per group with distinct values, mean and spread, as a changelog."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rillet.streaming.changelog import Accumulator, ChangelogJob, IncrementalAggregate, add_merge
from rillet.streaming.deliveries import run_on_messages
from rillet.streaming.jobs import accumulated, merge_delta, typed_rows

MOMENTS_TYPE = T.StructType([T.StructField("n", T.LongType()), T.StructField("total", T.DoubleType()),
                             T.StructField("squares", T.DoubleType())])


def _merge_moments(a: Column, b: Column) -> Column:
    apart = b["total"] / b["n"] - a["total"] / a["n"]
    squares = a["squares"] + b["squares"] + apart * apart * a["n"] * b["n"] / (a["n"] + b["n"])
    both = F.struct((a["n"] + b["n"]).alias("n"), (a["total"] + b["total"]).alias("total"), squares.alias("squares"))
    return F.when(a["n"] == 0, b).when(b["n"] == 0, a).otherwise(both)


def moments(name: str, value: Column) -> Accumulator:
    """Count, sum and squared deviations from the mean of the non-null values, which can be merged."""
    value = value.cast("double")
    batch = F.struct(F.count(value).alias("n"), F.coalesce(F.sum(value), F.lit(0.0)).alias("total"),
                     F.coalesce(F.var_pop(value) * F.count(value), F.lit(0.0)).alias("squares"))
    return Accumulator(name, batch, _merge_moments, MOMENTS_TYPE)


def mean(m: Column) -> Column:
    return F.when(m["n"] > 0, m["total"] / m["n"])


def sample_stddev(m: Column) -> Column:
    return F.when(m["n"] > 1, F.sqrt(m["squares"] / (m["n"] - 1)))


def first_sightings(job: ChangelogJob, rows: DataFrame, name: str, batch_id: int) -> DataFrame:
    """The distinct ``rows`` that no earlier batch held; they are kept under ``name`` for later ones."""
    spark = rows.sparkSession
    seen = job.history(spark, name, batch_id, rows.schema).select(*[F.col(c).alias(f"seen_{c}") for c in rows.columns])
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"seen_{c}")) for c in rows.columns])
    return job.write_state(spark, rows.distinct().join(seen, same, "left_anti"), name, batch_id)


def metric_summary() -> IncrementalAggregate:
    """Per metric: readings, reporting devices, mean and sample standard deviation of the values."""
    return IncrementalAggregate(
        keys=["metric"],
        accumulators=[Accumulator("n", F.count("is_reading"), add_merge, T.LongType()),
                      Accumulator("n_devices", F.count("new_device"), add_merge, T.LongType()),
                      moments("values", F.col("value"))],
        finish=lambda a: {"metric": a["metric"], "n": a["n"], "n_devices": a["n_devices"],
                          "avg_value": mean(a["values"]), "stddev_value": sample_stddev(a["values"])})


def metric_summary_changelog(log_stream: DataFrame, job: ChangelogJob) -> StreamingQuery:
    """Changelog of ``metric_summary`` over the readings topic.

    A device counts when a batch holds it for the first time under a metric; these first sightings join the
    readings as rows of their own, so one grouping updates the whole summary.
    """
    summary = metric_summary()
    state = accumulated(job, "summary", summary, {"metric": T.StringType()})

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        readings = job.write_state(spark, typed_rows(batch, "readings").select("metric", "device_id", "value"), "readings", batch_id)
        devices = first_sightings(job, readings.where("device_id is not null").select("metric", "device_id"), "devices", batch_id)
        rows = readings.select("metric", "value", F.lit(True).alias("is_reading")).unionByName(
            devices.select("metric", F.lit(True).alias("new_device")), allowMissingColumns=True)
        delta = job.write_state(spark, summary.batch_delta(rows), "delta", batch_id)
        job.write_changes(merge_delta(state, summary, delta, batch_id), batch_id)

    return run_on_messages(job, log_stream, ["readings"], handle)
