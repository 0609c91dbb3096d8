"""A history of accounts, kept from the stream of their versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rillet.functions.json_decode import decode_json
from rillet.functions.types import struct_type
from rillet.operators.periods import periods
from rillet.operators.topics import ACCOUNTS
from rillet.streaming.buckets import BucketedTable
from rillet.streaming.changelog import ChangelogJob
from rillet.streaming.deliveries import run_on_messages

RECORD = [name for name, _ in ACCOUNTS if name != "account_id"]
PLACE = ["msg_partition", "msg_offset", "produced_at"]

_ID, *_RECORD_FIELDS = struct_type(ACCOUNTS).fields
VERSIONS_SCHEMA = T.StructType([_ID, T.StructField("msg_partition", T.IntegerType()), T.StructField("msg_offset", T.LongType()),
                                T.StructField("produced_at", T.TimestampType()), *_RECORD_FIELDS])
HISTORY_SCHEMA = T.StructType([
    _ID, T.StructField("msg_partition", T.IntegerType()), T.StructField("from_offset", T.LongType()),
    T.StructField("to_offset", T.LongType()), T.StructField("changed_at", T.TimestampType()), *_RECORD_FIELDS,
    T.StructField("n_versions", T.LongType())])


def _versions(job: ChangelogJob) -> BucketedTable:
    return BucketedTable(job.state_folder("versions"), VERSIONS_SCHEMA, ["account_id"])


def _history(job: ChangelogJob) -> BucketedTable:
    return BucketedTable(f"{job.root}/history", HISTORY_SCHEMA, ["account_id"])


def maintain_account_history(log_stream: DataFrame, job: ChangelogJob) -> StreamingQuery:
    """Merge each micro-batch of the accounts topic into ``<root>/history``, one row per period.

    Versions may be read in any order: one that belongs into a past period splits it. So all versions are
    kept beside the history, and a batch works out again the periods in the buckets of its accounts.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        typed = decode_json(batch.where(F.col("topic") == "accounts"), ACCOUNTS, keep=PLACE).where("malformed_reason is null")
        arrived = job.write_state(spark, typed.where("account_id is not null").select(*VERSIONS_SCHEMA.fieldNames()), "arrived", batch_id)
        versions, history = _versions(job), _history(job)
        touched = versions.buckets_of(arrived)
        known = versions.before(spark, batch_id, touched).unionByName(arrived)
        versions.replace(known, batch_id, touched)
        history.replace(periods(known, "account_id", RECORD), batch_id, touched)

    return run_on_messages(job, log_stream, ["accounts"], handle)


def read_account_history(spark: SparkSession, job: ChangelogJob) -> DataFrame:
    return _history(job).latest(spark)
