"""Retract streams (changelogs) of continuous queries.

A changelog row is ``(is_add, <result columns>)``: true adds a row to the result, false
withdraws one added before. After each micro-batch the job emits the *net* changes of that
batch, so folding all changes so far (adds minus withdrawals per distinct row) gives the query
over all input so far, and a row that did not change emits nothing.

Layout under a job's root folder (inside ``spark.checkpoint.dir``)::

    checkpoint/               Structured Streaming offsets and de-duplication state
    changes/batch_id=N/       changes of micro-batch N (overwritten if N is replayed)
    state/<name>/batch_id=N/  state after micro-batch N, or its part of the input history
    state/<name>/rows/        accumulators in buckets (see ``buckets``)

Micro-batch N reads state written by N-1 and writes its own, so a replayed batch (sinks of
``foreachBatch`` are at-least-once) recomputes exactly what it wrote before. Everything inside
a batch is DataFrame work on executors; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rillet.runtime import empty_frame

IS_ADD = "is_add"
_ALL = "__all"


@dataclass
class ChangelogJob:
    """Folders of one changelog job and the helpers its micro-batches use."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def changes(self) -> str:
        return f"{self.root}/changes"

    def state_folder(self, name: str) -> str:
        return f"{self.root}/state/{name}"

    def write_changes(self, changes: DataFrame, batch_id: int) -> None:
        changes.write.mode("overwrite").parquet(f"{self.changes}/batch_id={batch_id}")

    def read_state(self, spark: SparkSession, name: str, batch_id: int,
                   schema: T.StructType) -> DataFrame:
        """State written by batch ``batch_id - 1`` (empty before the first batch)."""
        if batch_id == 0:
            return empty_frame(spark, schema)
        return spark.read.schema(schema).parquet(f"{self.state_folder(name)}/batch_id={batch_id - 1}")

    def write_state(self, spark: SparkSession, state: DataFrame, name: str, batch_id: int) -> DataFrame:
        """Write the state after ``batch_id`` and return it read back (lineage cut)."""
        path = f"{self.state_folder(name)}/batch_id={batch_id}"
        state.write.mode("overwrite").parquet(path)
        return spark.read.schema(state.schema).parquet(path)

    def history(self, spark: SparkSession, name: str, batch_id: int,
                schema: T.StructType) -> DataFrame:
        """Rows appended under ``name`` by batches before ``batch_id``."""
        if batch_id == 0:
            return empty_frame(spark, schema)
        full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
        rows = spark.read.schema(full).parquet(self.state_folder(name))
        return rows.where(F.col("batch_id") < batch_id).drop("batch_id")

    def run(self, stream: DataFrame,
            handler: Callable[[DataFrame, int], None],
            available_now: bool = True) -> StreamingQuery:
        """Start ``stream`` into ``handler(batch_df, batch_id)`` with this job's checkpoint."""
        writer = (stream.writeStream.foreachBatch(handler)
                  .option("checkpointLocation", self.checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an available-now query has drained its input; raise its error if any."""
    query.awaitTermination()
    if query.exception():
        raise RuntimeError(str(query.exception()))


def read_changes(spark: SparkSession, job: ChangelogJob, result_schema: T.StructType) -> DataFrame:
    """All changes written so far, with ``batch_id``."""
    schema = T.StructType([T.StructField(IS_ADD, T.BooleanType())] + result_schema.fields
                          + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).parquet(job.changes)


def fold(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Current result from changes: per distinct row, adds minus withdrawals, repeated."""
    weight = F.when(F.col(IS_ADD), F.lit(1)).otherwise(F.lit(-1))
    net = changes.groupBy(*columns).agg(F.sum(weight).alias("__net"))
    positive = net.where(F.col("__net") > 0)
    return positive.select(*columns, F.explode(F.array_repeat(F.lit(0), F.col("__net").cast("int")))
                           .alias("__copy")).drop("__copy")


def net_counts(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per distinct row: adds minus withdrawals (for checking that none goes negative)."""
    weight = F.when(F.col(IS_ADD), F.lit(1)).otherwise(F.lit(-1))
    return changes.groupBy(*columns).agg(F.sum(weight).alias("net"))


def signed_rows(rows: DataFrame, is_add: bool) -> DataFrame:
    return rows.select(F.lit(is_add).alias(IS_ADD), *rows.columns)


@dataclass
class Accumulator:
    """A mergeable per-key accumulator: its batch aggregate and how two values combine."""

    name: str
    batch: Column
    merge: Callable[[Column, Column], Column]
    data_type: T.DataType


def add_merge(a: Column, b: Column) -> Column:
    return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))


def nullable_add_merge(a: Column, b: Column) -> Column:
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)


def min_merge(a: Column, b: Column) -> Column:
    return F.least(a, b)


def max_merge(a: Column, b: Column) -> Column:
    return F.greatest(a, b)


@dataclass
class IncrementalAggregate:
    """A grouped aggregate kept as accumulators and emitted as a changelog.

    ``finish`` turns accumulator columns (by name, plus the keys) into the ordered result
    columns; ``having`` (optional) filters result rows. A group's old row is withdrawn and its
    new row added when they differ, so groups may enter and leave the result.
    """

    keys: Sequence[str]
    accumulators: Sequence[Accumulator]
    finish: Callable[[dict[str, Column]], dict[str, Column]]
    having: Callable[[dict[str, Column]], Column] | None = None

    def state_schema(self, key_types: dict[str, T.DataType]) -> T.StructType:
        types = {**key_types, _ALL: T.IntegerType()}
        fields = [T.StructField(k, types[k]) for k in self._keys()]
        return T.StructType(fields + [T.StructField(a.name, a.data_type) for a in self.accumulators])

    def _keys(self) -> list[str]:
        return list(self.keys) if self.keys else [_ALL]

    def batch_delta(self, rows: DataFrame) -> DataFrame:
        """Accumulators of one batch, combined map-side before the shuffle by key."""
        if not self.keys:
            rows = rows.withColumn(_ALL, F.lit(0))
        aggs = [a.batch.cast(a.data_type).alias(a.name) for a in self.accumulators]
        return rows.groupBy(*self._keys()).agg(*aggs)

    def _result(self, accs: dict[str, Column], present: Column) -> Column:
        out = self.finish(accs)
        cond = present
        if self.having is not None:
            cond = cond & F.coalesce(self.having(out), F.lit(False))
        return F.when(cond, F.struct(*[c.alias(n) for n, c in out.items()]))

    def step(self, old_state: DataFrame, delta: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Merge a batch delta into the state; return (new state, changes of this batch)."""
        keys = self._keys()
        o = old_state.select(*[F.col(c).alias(f"o_{c}") for c in old_state.columns],
                             F.lit(True).alias("o_present"))
        d = delta.select(*[F.col(c).alias(f"d_{c}") for c in delta.columns],
                         F.lit(True).alias("d_present"))
        cond = reduce(lambda x, y: x & y, [F.col(f"o_{k}").eqNullSafe(F.col(f"d_{k}")) for k in keys])
        j = o.join(d, cond, "full")
        key_cols = {k: F.coalesce(F.col(f"o_{k}"), F.col(f"d_{k}")) for k in keys}
        merged = {a.name: F.when(F.col("o_present").isNull(), F.col(f"d_{a.name}"))
                  .when(F.col("d_present").isNull(), F.col(f"o_{a.name}"))
                  .otherwise(a.merge(F.col(f"o_{a.name}"), F.col(f"d_{a.name}")))
                  .cast(a.data_type) for a in self.accumulators}
        new_state = j.select(*[c.alias(k) for k, c in key_cols.items()],
                             *[c.alias(n) for n, c in merged.items()])
        user_keys = {k: key_cols[k] for k in self.keys}
        old_accs = {**user_keys, **{a.name: F.col(f"o_{a.name}") for a in self.accumulators}}
        new_accs = {**user_keys, **merged}
        old_row = self._result(old_accs, F.col("o_present").isNotNull())
        new_row = self._result(new_accs, F.lit(True))
        touched = j.where(F.col("d_present").isNotNull()).select(
            old_row.alias("old_row"), new_row.alias("new_row"))
        differ = ~F.col("old_row").eqNullSafe(F.col("new_row"))
        changed = touched.where(differ)
        result_names = list(self.finish(new_accs).keys())

        def signed(col: str, flag: bool) -> Column:
            return F.when(F.col(col).isNotNull(), F.struct(
                F.lit(flag).alias(IS_ADD), *[F.col(col)[n].alias(n) for n in result_names]))

        both = F.filter(F.array(signed("old_row", False), signed("new_row", True)),
                        lambda x: x.isNotNull())
        changes = changed.select(F.explode(both).alias("c")).select("c.*")
        return new_state, changes
