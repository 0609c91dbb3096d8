"""Topics as folders of newline-delimited messages, or as Kafka topics.

A *topic folder* is ``<root>/<topic>/`` holding text files with one message per line; new
files are new messages. It stands in for a message broker where none is reachable, and is read
with Spark's text stream source. ``publish_rows`` appends rows as keyless JSON messages;
``kafka_stream`` / ``publish_rows_to_kafka`` do the same against a broker when Spark's Kafka
connector is on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def json_messages(rows: DataFrame) -> DataFrame:
    """Each row as one JSON object (``value``); null columns are left out of the object."""
    return rows.select(F.to_json(F.struct(*[F.col(c) for c in rows.columns])).alias("value"))


def publish_messages(messages: DataFrame, topic_folder: str, by: str | None = None) -> None:
    """Append the column ``value`` of ``messages`` to a topic folder, one message per line.

    With ``by``, each value of that column has a folder ``<by>=<value>`` of its own.
    """
    if by is None:
        messages.select("value").write.mode("append").text(topic_folder)
    else:
        (messages.select(by, "value").repartition(by)
         .write.mode("append").partitionBy(by).text(topic_folder))


def publish_rows(rows: DataFrame, topic_root: str, topic: str) -> None:
    """Append ``rows`` as one JSON message per line to the topic folder."""
    publish_messages(json_messages(rows), f"{topic_root.rstrip('/')}/{topic}")


def topic_folder_stream(spark: SparkSession, topic_root: str, topic: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the messages of a topic folder as ``value`` strings, oldest files first."""
    reader = spark.readStream.format("text").option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(f"{topic_root.rstrip('/')}/{topic}")


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """Stream a Kafka topic as the topic-log columns (needs Spark's Kafka connector)."""
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic).option("startingOffsets", "earliest").load())
    return raw.select(F.col("topic"), F.col("partition").alias("msg_partition"),
                      F.col("offset").alias("msg_offset"),
                      F.col("key").cast("string").alias("msg_key"),
                      F.col("timestamp").alias("produced_at"),
                      F.col("value").cast("string").alias("value"))


def publish_rows_to_kafka(rows: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write ``rows`` to a Kafka topic as keyless JSON messages (needs the connector)."""
    (json_messages(rows).write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())
