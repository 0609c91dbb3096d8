"""Streaming queries over the logs of a folder, run until their input is drained.

Each function takes ``(spark, folder)``, streams the log table found in ``folder`` with a
checkpoint in a fresh run folder under ``spark.checkpoint.dir`` (trigger: available now),
and returns what the job wrote, read back from storage: the typed table, the current catalog,
or the fold of the changelog (adds minus withdrawals per distinct row).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.operators import definitions as D
from rillet.operators.topics import PAYMENTS, TOPIC_COLUMNS, payments_dedup, typed_topic
from rillet.functions.json_decode import decode_json
from rillet.functions.types import declared_columns, struct_type
from rillet.runtime import new_run_folder
from rillet.sources.publish import publish_rows, topic_folder_stream
from rillet.sources.tables import read_table, stream_table
from rillet.streaming import jobs as J
from rillet.streaming.changelog import ChangelogJob, fold, read_changes, run_to_end
from rillet.streaming.history import maintain_account_history, read_account_history
from rillet.streaming.ledger import read_ledger, write_ledger
from rillet.streaming.summaries import metric_summary_changelog
from rillet.plans.duckdb_sql import typed_topic_cte
from rillet.plans.topic_reports import PAYMENTS_DEDUP_DUCKDB
from rillet.plans.topic_reports import payments_typed as payments_typed_batch


def _log_stream(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, "topic_messages")


def _job(spark: SparkSession, label: str) -> ChangelogJob:
    return ChangelogJob(new_run_folder(spark, label))


def ingested_topic(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """Stream ``topic`` into its typed table (and quarantine); return the typed table."""
    job = _job(spark, f"ingest-{topic}")
    run_to_end(J.ingest_topic(_log_stream(spark, folder), topic, job))
    return J.read_ingested(spark, job, topic)


def payments_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed payments, ingested as a stream with malformed messages quarantined."""
    return ingested_topic(spark, folder, "payments")


def readings_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings, ingested as a stream with malformed messages quarantined."""
    return ingested_topic(spark, folder, "readings")


def logins_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed logins, ingested as a stream with malformed messages quarantined."""
    return ingested_topic(spark, folder, "logins")


def accounts_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed account versions, ingested as a stream with malformed messages quarantined."""
    return ingested_topic(spark, folder, "accounts")


def page_hits_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed page hits, ingested as a stream with malformed messages quarantined."""
    return ingested_topic(spark, folder, "page-hits")


def topic_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic's raw messages, each once, streamed with offsets in a checkpoint."""
    job = _job(spark, "topic-scan")
    run_to_end(J.scan_topics(_log_stream(spark, folder), job))
    schema = "topic STRING, msg_partition INT, msg_offset BIGINT, value STRING, batch_id BIGINT"
    return spark.read.schema(schema).parquet(f"{job.root}/messages").drop("batch_id")


def accounts_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The accounts topic upserted, batch by batch, into a table of newest versions."""
    job = _job(spark, "accounts-latest")
    run_to_end(J.upsert_accounts(_log_stream(spark, folder), job))
    return J.read_accounts_table(spark, job)


def accounts_history(spark: SparkSession, folder: str) -> DataFrame:
    """One row per period in which an account's record stayed the same, for audits."""
    job = _job(spark, "accounts-history")
    run_to_end(maintain_account_history(_log_stream(spark, folder), job))
    return read_account_history(spark, job)


def payments_with_account(spark: SparkSession, folder: str) -> DataFrame:
    """Each payment once, with the account version that was current when it arrived.

    The ledger holds every payment message; of those with one ``pay_id``, the result keeps the first by
    partition and offset, as ``payments_dedup`` does.
    """
    job = _job(spark, "payment-ledger")
    log = read_table(spark, folder, "topic_messages")
    run_to_end(write_ledger(stream_table(spark, folder, "message_arrivals"), log, job))
    kept = payments_dedup(typed_topic(log, "payments")).select("msg_partition", "msg_offset")
    return read_ledger(spark, job).join(kept, ["msg_partition", "msg_offset"]).drop("msg_partition", "msg_offset")


def register_session_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Each session's catalog, maintained from the definition log read as a stream."""
    job = _job(spark, "session-catalog")
    run_to_end(J.maintain_catalog(stream_table(spark, folder, "table_defs"), job))
    return J.read_catalog(spark, job)


def changelog_append(spark: SparkSession, folder: str) -> DataFrame:
    """Changelog of failed payments (insert-only: every change is an add)."""
    job = _job(spark, "failed-payments")
    run_to_end(J.failed_payments_changelog(_log_stream(spark, folder), job))
    return read_changes(spark, job, UNMATCHED_SCHEMA).drop("batch_id")


def _folded(spark: SparkSession, job: ChangelogJob, schema: T.StructType) -> DataFrame:
    return fold(read_changes(spark, job, schema), schema.fieldNames())


STATUS_TOTALS_SCHEMA = T.StructType([T.StructField("status", T.StringType()),
                                     T.StructField("n", T.LongType()),
                                     T.StructField("total", T.DoubleType())])


def changelog_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-status totals with HAVING, as withdraw-old / add-new changes, folded."""
    job = _job(spark, "status-totals")
    run_to_end(J.aggregate_changelog(_log_stream(spark, folder), job, "payments",
                                     J.status_totals_aggregate(), {"status": T.StringType()}))
    return _folded(spark, job, STATUS_TOTALS_SCHEMA)


PAYMENT_TOTALS_SCHEMA = T.StructType([
    T.StructField("n", T.LongType()), T.StructField("n_amount", T.LongType()),
    T.StructField("total", T.DoubleType()), T.StructField("avg_amount", T.DoubleType()),
    T.StructField("min_amount", T.DoubleType()), T.StructField("max_amount", T.DoubleType())])


def changelog_global_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Changelog of whole-topic payment totals (always one current row), folded."""
    job = _job(spark, "payment-totals")
    run_to_end(J.aggregate_changelog(_log_stream(spark, folder), job, "payments",
                                     J.payment_totals_aggregate(), {}))
    return _folded(spark, job, PAYMENT_TOTALS_SCHEMA)


OUTER_JOIN_SCHEMA = T.StructType([
    T.StructField("pay_id", T.LongType()), T.StructField("account_id", T.LongType()),
    T.StructField("amount", T.DoubleType()), T.StructField("tier", T.StringType()),
    T.StructField("holder", T.StringType())])


def changelog_outer_join(spark: SparkSession, folder: str) -> DataFrame:
    """Changelog of payments left-joined to account versions, folded."""
    job = _job(spark, "payments-accounts")
    run_to_end(J.payments_with_accounts_changelog(_log_stream(spark, folder), job))
    return _folded(spark, job, OUTER_JOIN_SCHEMA)


UNMATCHED_SCHEMA = T.StructType([
    T.StructField("pay_id", T.LongType()), T.StructField("account_id", T.LongType()),
    T.StructField("amount", T.DoubleType())])


def changelog_unmatched_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Changelog of payments whose account has no message yet, folded."""
    job = _job(spark, "unmatched-payments")
    run_to_end(J.unmatched_payments_changelog(_log_stream(spark, folder), job))
    return _folded(spark, job, UNMATCHED_SCHEMA)


DISTRIBUTION_SCHEMA = T.StructType([T.StructField("n_payments", T.LongType()),
                                    T.StructField("n_accounts", T.LongType())])


def changelog_sink_readback(spark: SparkSession, folder: str) -> DataFrame:
    """Changelog of the payments-per-account distribution, persisted and read back."""
    job = _job(spark, "count-distribution")
    run_to_end(J.payment_count_distribution_changelog(_log_stream(spark, folder), job))
    return _folded(spark, job, DISTRIBUTION_SCHEMA)


METRIC_SUMMARY_SCHEMA = T.StructType([
    T.StructField("metric", T.StringType()), T.StructField("n", T.LongType()), T.StructField("n_devices", T.LongType()),
    T.StructField("avg_value", T.DoubleType()), T.StructField("stddev_value", T.DoubleType())])


def changelog_metric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Changelog of a live summary per sensor metric (devices, mean, spread), folded."""
    job = _job(spark, "metric-summary")
    run_to_end(metric_summary_changelog(_log_stream(spark, folder), job))
    return _folded(spark, job, METRIC_SUMMARY_SCHEMA)


# A definition message declaring the payments topic with its eight columns.
PAYMENTS_DEFINITION = (
    '{"schema":"demo","tblName":"payments",'
    '"filedNameList":["pay_id","account_id","amount","currency","status","channel","ts_us","note"],'
    '"filedTypeList":["long","long","double","string","string","string","long","string"]}')

STATUS_TOTALS_SQL = """
SELECT status, COUNT(*) AS n_payments,
       CAST(SUM(CAST(amount AS DECIMAL(28,2))) AS DOUBLE) AS total_amount
FROM payments GROUP BY status
"""


def declare_table(spark: SparkSession, definition: str) -> tuple[str, list[tuple[str, str]]]:
    """Table name and declared columns of one definition message; raises if it is invalid."""
    log = spark.createDataFrame([("local", 0, None, definition)],
                                "session STRING, seq BIGINT, sent_at TIMESTAMP, value STRING")
    row = D.validate_definitions(log).first()
    if row["error"] is not None:
        raise ValueError(f"invalid table definition: {row['error']}")
    return row["table_name"], declared_columns(row["column_names"], row["column_types"])


def payments_status_totals(spark: SparkSession, folder: str) -> DataFrame:
    """End to end: publish typed payments as JSON messages to a topic folder, declare the
    topic from a definition message, read it back as a stream until drained, and total
    amounts per status in complete mode."""
    root = new_run_folder(spark, "status-totals-slice")
    topic_root = f"{root}/topics"
    rows = payments_typed_batch(spark, folder).select(*[c for c, _ in PAYMENTS])
    publish_rows(rows, topic_root, "payments")
    name, columns = declare_table(spark, PAYMENTS_DEFINITION)
    messages = topic_folder_stream(spark, topic_root, name)
    typed = decode_json(messages, columns).where(F.col("malformed_reason").isNull())
    totals = (typed.groupBy("status")
              .agg(F.count(F.lit(1)).alias("n_payments"),
                   F.sum(F.col("amount").cast(T.DecimalType(28, 2))).cast("double")
                   .alias("total_amount")))
    result = f"{root}/result"

    def replace_result(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result)

    query = (totals.writeStream.outputMode("complete").foreachBatch(replace_result)
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    run_to_end(query)
    return spark.read.schema("status STRING, n_payments BIGINT, total_amount DOUBLE").parquet(result)


_PAYMENTS_CTE = "WITH " + typed_topic_cte("payments", TOPIC_COLUMNS["payments"]) + " "

# DuckDB: the current result each changelog folds to.
STATUS_TOTALS_DUCKDB = _PAYMENTS_CTE + """
SELECT status, CAST(COUNT(*) AS BIGINT) AS n,
       CAST(SUM(CAST(amount AS DECIMAL(28,2))) AS DOUBLE) AS total
FROM payments GROUP BY status
HAVING COUNT(*) >= 20 AND SUM(CAST(amount AS DECIMAL(28,2))) > 0
"""

FAILED_PAYMENTS_DUCKDB = _PAYMENTS_CTE + """
SELECT TRUE AS is_add, pay_id, account_id, amount FROM payments WHERE status = 'failed'
"""

PAYMENTS_STATUS_TOTALS_DUCKDB = _PAYMENTS_CTE + """
SELECT status, CAST(COUNT(*) AS BIGINT) AS n_payments,
       CAST(SUM(CAST(amount AS DECIMAL(28,2))) AS DOUBLE) AS total_amount
FROM payments GROUP BY status
"""

PAYMENTS_WITH_ACCOUNT_DUCKDB = "WITH " + typed_topic_cte("accounts", TOPIC_COLUMNS["accounts"]) + ", deduplicated AS (" + PAYMENTS_DEDUP_DUCKDB + """),
arrived AS (SELECT topic, msg_partition, msg_offset, MIN(arrival_seq) AS arrival_seq FROM message_arrivals GROUP BY ALL),
p AS (SELECT d.*, arrival_seq FROM deduplicated d JOIN arrived a ON topic = 'payments' AND a.msg_partition = d.msg_partition AND a.msg_offset = d.msg_offset),
v AS (SELECT c.*, arrival_seq FROM accounts c JOIN arrived a ON topic = 'accounts' AND a.msg_partition = c.msg_partition AND a.msg_offset = c.msg_offset)
SELECT p.pay_id, p.account_id, p.amount, p.currency, p.status, v.tier, v.holder, v.country, v.risk, v.msg_offset AS account_offset
FROM p ASOF LEFT JOIN v ON p.account_id = v.account_id AND p.arrival_seq >= v.arrival_seq
"""

METRIC_SUMMARY_DUCKDB = "WITH " + typed_topic_cte("readings", TOPIC_COLUMNS["readings"]) + """
SELECT metric, CAST(COUNT(*) AS BIGINT) AS n, CAST(COUNT(DISTINCT device_id) AS BIGINT) AS n_devices,
       AVG(CAST(value AS DOUBLE)) AS avg_value, STDDEV_SAMP(CAST(value AS DOUBLE)) AS stddev_value
FROM readings GROUP BY metric
"""

ACCOUNTS_HISTORY_DUCKDB = "WITH " + typed_topic_cte("accounts", TOPIC_COLUMNS["accounts"]) + """,
versions AS (
  SELECT DISTINCT a.*, produced_at, {'h': holder, 't': tier, 'c': country, 'r': risk, 'o': opened_us} AS record
  FROM accounts a JOIN topic_messages m ON topic = 'accounts' AND a.msg_partition = m.msg_partition AND a.msg_offset = m.msg_offset
  WHERE account_id IS NOT NULL),
compared AS (
  SELECT *, CAST(record IS DISTINCT FROM LAG(record) OVER w AS INTEGER) AS starts FROM versions
  WINDOW w AS (PARTITION BY account_id ORDER BY msg_offset, msg_partition)),
numbered AS (
  SELECT *, SUM(starts) OVER (PARTITION BY account_id ORDER BY msg_offset, msg_partition) AS period FROM compared),
counted AS (SELECT *, COUNT(*) OVER (PARTITION BY account_id, period) AS n_versions FROM numbered)
SELECT account_id, msg_partition, msg_offset AS from_offset,
       LEAD(msg_offset) OVER (PARTITION BY account_id ORDER BY period) AS to_offset,
       produced_at AS changed_at, holder, tier, country, risk, opened_us, n_versions
FROM counted WHERE starts = 1
"""
