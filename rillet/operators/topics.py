"""Data topics read as typed tables.

A topic log row is one delivery of a message; a message is identified by
(topic, msg_partition, msg_offset) and repeated deliveries are identical rows, so every
reader keeps one row per message. Typed reads decode the JSON payload under the topic's
declared columns and set malformed messages aside with a reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions.json_decode import decode_json, malformed_reason_by_key
from rillet.functions.types import Columns

MESSAGE_KEY = ["topic", "msg_partition", "msg_offset"]

# Declared columns of the five data topics: name and SQL type, in declaration order.
PAYMENTS = [("pay_id", "BIGINT"), ("account_id", "BIGINT"), ("amount", "DOUBLE"),
            ("currency", "STRING"), ("status", "STRING"), ("channel", "STRING"),
            ("ts_us", "BIGINT"), ("note", "STRING")]
READINGS = [("device_id", "BIGINT"), ("metric", "STRING"), ("value", "FLOAT"),
            ("seq", "INT"), ("ts_us", "BIGINT")]
LOGINS = [("user_name", "STRING"), ("ip", "STRING"), ("ok", "TINYINT"), ("agent", "STRING"),
          ("ts_us", "BIGINT")]
ACCOUNTS = [("account_id", "BIGINT"), ("holder", "STRING"), ("tier", "STRING"),
            ("country", "STRING"), ("risk", "TINYINT"), ("opened_us", "BIGINT")]
PAGE_HITS = [("url", "STRING"), ("user_name", "STRING"), ("ms", "INT"), ("ts_us", "BIGINT")]

TOPIC_COLUMNS: dict[str, Columns] = {
    "payments": PAYMENTS,
    "readings": READINGS,
    "logins": LOGINS,
    "accounts": ACCOUNTS,
    "page-hits": PAGE_HITS,
}


def distinct_messages(log: DataFrame) -> DataFrame:
    """One row per message: repeated deliveries of (topic, partition, offset) count once."""
    return log.dropDuplicates(MESSAGE_KEY)


def topic_scan(log: DataFrame) -> DataFrame:
    """Raw message strings of every topic, one row per message, nothing parsed or filtered."""
    return log.select(*MESSAGE_KEY, "value").distinct()


def typed_topic(log: DataFrame, topic: str, columns: Columns | None = None,
                only: Sequence[str] | None = None) -> DataFrame:
    """Well-formed messages of ``topic``: partition, offset and the declared columns.

    ``only`` names the columns to return; the others are still checked, but not shuffled.
    """
    columns = columns if columns is not None else TOPIC_COLUMNS[topic]
    rows = log.where(F.col("topic") == F.lit(topic))
    decoded = decode_json(rows, columns, keep=["msg_partition", "msg_offset"])
    typed = decoded.where(F.col("malformed_reason").isNull()).drop("malformed_reason")
    if only is not None:
        typed = typed.select("msg_partition", "msg_offset", *only)
    # Repeated deliveries are identical rows, so filters on any column pass below this step.
    return typed.distinct()


ON_ERROR = ("drop", "keep", "fail")


def declared_table(log: DataFrame, table_name: str, columns: Columns,
                   on_error: str = "drop") -> DataFrame:
    """The topic named after a declared table, as typed rows (one per message).

    ``on_error`` decides what happens to malformed messages: ``drop`` leaves them out,
    ``keep`` keeps them with null columns and their ``malformed_reason``, ``fail`` stops the
    job at the first one with an error naming its partition and offset.
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    rows = log.where(F.col("topic") == F.lit(table_name))
    decoded = decode_json(rows, columns, keep=["msg_partition", "msg_offset"])
    if on_error == "drop":
        decoded = decoded.where(F.col("malformed_reason").isNull()).drop("malformed_reason")
    elif on_error == "fail":
        message = F.concat(F.lit(f"malformed message in topic {table_name} at partition "),
                           F.col("msg_partition").cast("string"), F.lit(" offset "),
                           F.col("msg_offset").cast("string"), F.lit(": "),
                           F.col("malformed_reason"))
        ok = F.when(F.col("malformed_reason").isNotNull(), F.raise_error(message)).cast("boolean")
        decoded = decoded.where(F.coalesce(ok, F.lit(True))).drop("malformed_reason")
    return decoded.dropDuplicates(["msg_partition", "msg_offset"])


def malformed_messages(log: DataFrame) -> DataFrame:
    """Every message that cannot be read under its topic's columns, with the reason.

    One scan of the log: each message is checked under its own topic's columns in the same
    projection. Messages of topics without declared columns are listed as ``unknown_topic``.
    """
    checked = malformed_reason_by_key(log.select(*MESSAGE_KEY, "value"), "topic", TOPIC_COLUMNS,
                                      reason_col="reason")
    return (checked.where(F.col("reason").isNotNull())
            .select(*MESSAGE_KEY, "reason", "value").dropDuplicates(MESSAGE_KEY))


def payments_dedup(payments: DataFrame) -> DataFrame:
    """One payment per pay_id: the message with the smallest (partition, offset).

    ``min`` over a struct is an algebraic aggregate, so hot keys are combined map-side.
    """
    carried = ["msg_partition", "msg_offset", "account_id", "amount", "currency", "status",
               "channel", "ts_us"]
    agg = (payments.where(F.col("pay_id").isNotNull())
           .groupBy("pay_id")
           .agg(F.min(F.struct(*carried)).alias("first"), F.count(F.lit(1)).alias("n_copies")))
    return agg.select("pay_id", *[F.col("first").getField(c).alias(c) for c in carried],
                      "n_copies")


def accounts_latest(accounts: DataFrame) -> DataFrame:
    """Each account's newest version (greatest offset) and its number of versions."""
    carried = ["holder", "tier", "country", "risk", "opened_us"]
    agg = (accounts.where(F.col("account_id").isNotNull())
           .groupBy("account_id")
           .agg(F.max(F.struct("msg_offset", *carried)).alias("newest"),
                F.count(F.lit(1)).alias("n_versions")))
    return agg.select("account_id", *[F.col("newest").getField(c).alias(c) for c in carried],
                      F.col("newest.msg_offset").alias("msg_offset"), "n_versions")


def topic_offset_summary(log: DataFrame, malformed: DataFrame) -> DataFrame:
    """Per topic partition: messages, offset range, extra copies, malformed and keyless counts."""
    per_message = (log.groupBy(*MESSAGE_KEY)
                   .agg(F.count(F.lit(1)).alias("copies"),
                        F.max(F.col("msg_key").isNull().cast("int")).alias("null_key")))
    flagged = malformed.select(*MESSAGE_KEY, F.lit(1).alias("is_malformed"))
    joined = per_message.join(flagged, MESSAGE_KEY, "left")
    return (joined.groupBy("topic", "msg_partition")
            .agg(F.count(F.lit(1)).alias("n_messages"),
                 F.min("msg_offset").alias("min_offset"),
                 F.max("msg_offset").alias("max_offset"),
                 (F.sum("copies") - F.count(F.lit(1))).alias("n_extra_copies"),
                 F.count("is_malformed").alias("n_malformed"),
                 F.coalesce(F.sum("null_key"), F.lit(0)).cast("bigint").alias("n_null_key")))
