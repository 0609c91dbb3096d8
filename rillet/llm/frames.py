"""Helpers shared by the operators: staging, streaming over binary columns, grouped batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.runtime import new_run_folder


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder all executors share, and read it back.

    Later steps then start from files: a lost executor costs no recomputation, and a table
    used twice is computed once.
    """
    folder = new_run_folder(df.sparkSession, f"llm-{label}")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def tasks_for(spark: SparkSession, amount: float, per_task: float) -> int:
    """How many tasks ``amount`` units of work need at ``per_task`` units each."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(amount / per_task) + 1)


def utf8(column: str) -> F.Column:
    """The UTF-8 bytes of a text column; null counts as empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def map_grouped(df: DataFrame, keys: list[str], tasks: int, schema: str,
                fn: Callable[[pa.Table], Iterator[pa.RecordBatch] | list[pa.RecordBatch]],
                order: list[str] | None = None) -> DataFrame:
    """Call ``fn`` once for the rows of each group of ``keys`` (small groups, many of them).

    Rows are dealt out by ``keys``, sorted within each task and streamed, so a task holds one
    group at a time and pays no per-group set-up.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        current = None
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [batch.column(batch.schema.get_field_index(k)).to_pylist() for k in keys]
            rows = list(zip(*columns, strict=True))
            start = 0
            for i in range(1, len(rows) + 1):
                if i == len(rows) or rows[i] != rows[start]:
                    if held and current != rows[start]:
                        yield from fn(pa.Table.from_batches(held))
                        held = []
                    current = rows[start]
                    held.append(batch.slice(start, i - start))
                    start = i
        if held:
            yield from fn(pa.Table.from_batches(held))

    return (df.repartition(tasks, *keys).sortWithinPartitions(*keys, *(order or []))
            .mapInArrow(run, schema))
