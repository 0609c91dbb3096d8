"""Readers for the input tables: one Parquet dataset per table name inside a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Fixed schemas of the logs, so streams never infer them.
TOPIC_MESSAGES_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("produced_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

MESSAGE_ARRIVALS_SCHEMA = T.StructType([
    T.StructField("arrival_seq", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
])

TABLE_DEFS_SCHEMA = T.StructType([
    T.StructField("session", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

SQL_REQUESTS_SCHEMA = T.StructType([
    T.StructField("session", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("sql_text", T.StringType()),
])

SESSIONS_SCHEMA = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("def_topic", T.StringType()),
    T.StructField("sql_topic", T.StringType()),
    T.StructField("opened_at", T.TimestampType()),
])

TEXT_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

SCHEMAS = {
    "topic_messages": TOPIC_MESSAGES_SCHEMA,
    "message_arrivals": MESSAGE_ARRIVALS_SCHEMA,
    "table_defs": TABLE_DEFS_SCHEMA,
    "sql_requests": SQL_REQUESTS_SCHEMA,
    "sessions": SESSIONS_SCHEMA,
    "text_files": TEXT_FILES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of table ``name`` from ``folder`` (the schema is fixed when known)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a new table and return it read back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` found in ``folder``, oldest first.

    The table is one file or a folder of files. Each file is read whole, in its row order; new
    files are picked up as they land.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if store.getFileStatus(path).isDirectory():
        return stream_parquet_folder(spark, table_path(folder, name), SCHEMAS[name], max_files_per_trigger)
    # A stream reads folders only, so a single file is picked out by its name.
    reader = (spark.readStream.schema(SCHEMAS[name])
              .option("pathGlobFilter", f"{name}.parquet")
              .option("latestFirst", "false"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def stream_parquet_folder(spark: SparkSession, folder: str, schema: T.StructType,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every Parquet file of a folder that holds one table split into files."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
