"""A ledger of payments with the account version that was current when each one arrived.

Messages arrive in one order over all topics. A payment is written once, with the last version of
its account that had arrived by then; later versions don't change it. Between micro-batches only
the last version of each account is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rillet.functions.json_decode import decode_json
from rillet.functions.types import struct_type
from rillet.operators.as_of import with_latest_version
from rillet.operators.topics import ACCOUNTS, MESSAGE_KEY, PAYMENTS, TOPIC_COLUMNS
from rillet.streaming.changelog import ChangelogJob
from rillet.streaming.deliveries import new_messages

PAID = ["pay_id", "account_id", "amount", "currency", "status"]
VERSION = ["tier", "holder", "country", "risk"]

_ACCOUNT_TYPES = {f.name: f for f in struct_type(ACCOUNTS).fields}
VERSION_TYPE = T.StructType([_ACCOUNT_TYPES[c] for c in VERSION] + [T.StructField("account_offset", T.LongType())])
KNOWN_SCHEMA = T.StructType([_ACCOUNT_TYPES["account_id"], T.StructField("arrival_seq", T.LongType()),
                             T.StructField("version", VERSION_TYPE)])
LEDGER_SCHEMA = T.StructType(
    [T.StructField("msg_partition", T.IntegerType()), T.StructField("msg_offset", T.LongType())]
    + [f for f in struct_type(PAYMENTS).fields if f.name in PAID] + VERSION_TYPE.fields)


def write_ledger(arrivals: DataFrame, log: DataFrame, job: ChangelogJob) -> StreamingQuery:
    """Append payments to ``<root>/ledger`` as they arrive.

    ``arrivals(arrival_seq, topic, msg_partition, msg_offset)`` is a stream of deliveries in the order of
    ``arrival_seq``, cut into micro-batches anywhere; of several deliveries of a message the first counts.
    ``log`` is the topic log as a table, which holds a message before its arrival is announced.
    A batch that runs again after a stop overwrites what it wrote.
    """
    spark = log.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        first = (batch.where(F.col("topic").isin("payments", "accounts"))
                 .groupBy(*MESSAGE_KEY).agg(F.min("arrival_seq").alias("arrival_seq")))
        arrived = job.write_state(spark, new_messages(job, first, batch_id), "arrived", batch_id)

        def typed(topic: str, columns: list[str]) -> DataFrame:
            messages = log.where(F.col("topic") == topic).join(arrived, MESSAGE_KEY)
            keep = ["msg_partition", "msg_offset", "arrival_seq"]
            rows = decode_json(messages, TOPIC_COLUMNS[topic], keep=keep).where("malformed_reason is null")
            return rows.select(*keep, *columns).distinct()

        accounts = typed("accounts", ["account_id", *VERSION]).where("account_id is not null")
        versions = accounts.select("account_id", "arrival_seq", F.struct(
            *VERSION, F.col("msg_offset").alias("account_offset")).alias("version"))
        known = job.read_state(spark, "accounts", batch_id, KNOWN_SCHEMA).unionByName(versions)
        payments = with_latest_version(typed("payments", PAID), known, "account_id", "arrival_seq")
        (payments.select("msg_partition", "msg_offset", *PAID, "version.*")
         .write.mode("overwrite").parquet(f"{job.root}/ledger/batch_id={batch_id}"))
        job.write_state(spark, known.groupBy("account_id").agg(
            F.max("arrival_seq").alias("arrival_seq"), F.max_by("version", "arrival_seq").alias("version")), "accounts", batch_id)

    return job.run(arrivals, handle)


def read_ledger(spark: SparkSession, job: ChangelogJob) -> DataFrame:
    """All payments written so far, one row per payment message."""
    schema = T.StructType(LEDGER_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).parquet(f"{job.root}/ledger").drop("batch_id")
