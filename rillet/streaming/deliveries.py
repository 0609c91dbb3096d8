"""Telling new messages from repeated deliveries across micro-batches.

A message is named by topic, partition and offset. What a job has seen is kept as bitmaps: one bit
per offset for each block of 32,768 offsets, and a single row without a bitmap once a block is
complete. Offsets may arrive in any order; the state grows with the gaps, hardly with the messages.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rillet.operators.topics import MESSAGE_KEY
from rillet.streaming.changelog import ChangelogJob

BLOCK = ["topic", "msg_partition", "block"]
BLOCK_OFFSETS = 32_768  # offsets that Spark's bitmap functions put into one block

SEEN_SCHEMA = T.StructType([T.StructField("topic", T.StringType()), T.StructField("msg_partition", T.IntegerType()),
                            T.StructField("block", T.LongType()), T.StructField("bits", T.BinaryType())])


def _merged(blocks: DataFrame) -> DataFrame:
    """One row per block; ``bits`` is null for a complete one."""
    known = F.bitmap_or_agg("bits")
    complete = F.bool_or(F.col("bits").isNull()) | (F.bitmap_count(known) == BLOCK_OFFSETS)
    return blocks.groupBy(*BLOCK).agg(F.when(~complete, known).alias("bits"))


def new_messages(job: ChangelogJob, batch: DataFrame, batch_id: int) -> DataFrame:
    """The messages of a micro-batch that no earlier batch held, each once.

    What the job has seen after the batch is written as its state, so a batch that runs again gives
    the same rows.
    """
    placed = batch.withColumn("block", F.bitmap_bucket_number("msg_offset"))
    position = F.bitmap_bit_position("msg_offset")
    seen = job.read_state(batch.sparkSession, "seen", batch_id, SEEN_SCHEMA)
    added = placed.groupBy(*BLOCK).agg(F.bitmap_construct_agg(position).alias("bits"))
    job.write_state(batch.sparkSession, _merged(seen.unionByName(added)), "seen", batch_id)
    if batch_id > 0:
        byte = F.conv(F.hex(F.substring("bits", F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        old = F.col("known") & (F.col("bits").isNull() | (F.getbit(byte, (position % 8).cast("int")) == 1))
        placed = (placed.join(seen.withColumn("known", F.lit(True)), BLOCK, "left")
                  .where(~F.coalesce(old, F.lit(False))))
    return placed.select(*batch.columns).dropDuplicates(MESSAGE_KEY)


def run_on_messages(job: ChangelogJob, log_stream: DataFrame, topics: Sequence[str] | None,
                    handler: Callable[[DataFrame, int], None]) -> StreamingQuery:
    """Call ``handler(messages, batch_id)`` for each micro-batch of a topic log, every message once.

    ``topics`` names the topics to read (all if None).
    """
    stream = log_stream if topics is None else log_stream.where(F.col("topic").isin(list(topics)))
    return job.run(stream, lambda batch, batch_id: handler(new_messages(job, batch, batch_id), batch_id))
