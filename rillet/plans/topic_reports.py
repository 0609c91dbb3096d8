"""Reports over the data topics: typed tables, quarantine, de-duplication and monitoring.

Every function takes ``(spark, folder)`` where ``folder`` holds the ``topic_messages`` log.
Aggregations are algebraic (count, sum, min, max, min/max over structs, sketches), so Spark
combines them map-side before the shuffle and a hot key (one busy account) costs one row per
task, not a third of the input in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import topics as T
from rillet.plans.duckdb_sql import typed_topic_cte
from rillet.plans.session_sql import run_sql
from rillet.runtime import new_run_folder
from rillet.sources.publish import publish_messages
from rillet.sources.tables import read_table, write_table

HOUR_US = 3_600_000_000
DAY_US = 86_400_000_000

# log2 of the buffer size of the HyperLogLog distinct-count sketches: relative standard error
# about 1.04 / 2**8 = 0.4%, so five errors fit in the 2% allowed. The sketch is one binary
# buffer per group, merged across tasks, and counts small sets exactly.
SKETCH_LG_K = 16


def approx_distinct(col: Column) -> Column:
    """Estimated number of distinct non-null values (HyperLogLog sketch)."""
    # The sketch passes over empty strings, so no value is sent to it as it is.
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("k"), col), SKETCH_LG_K))

# Rank accuracy of the quantile sketch: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_messages")


def _typed(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    return T.typed_topic(_log(spark, folder), topic)


def hour_start(ts_us_col: str | Column = "ts_us"):
    """UTC hour containing ``ts_us`` (epoch microseconds), as a TIMESTAMP."""
    ts = F.col(ts_us_col) if isinstance(ts_us_col, str) else ts_us_col
    return F.timestamp_micros(ts - F.pmod(ts, F.lit(HOUR_US)))


def utc_day(ts_us_col: str = "ts_us"):
    ts = F.col(ts_us_col)
    return F.date_from_unix_date(((ts - F.pmod(ts, F.lit(DAY_US))) / F.lit(DAY_US)).cast("int"))


def trim_spaces(c):
    """Remove leading and trailing U+0020 only."""
    return F.expr(f"TRIM(BOTH ' ' FROM {c})") if isinstance(c, str) else F.trim(c)


def payments_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed payments messages as typed rows."""
    return _typed(spark, folder, "payments")


def readings_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed readings messages as typed rows (value rounded to 32-bit float)."""
    return _typed(spark, folder, "readings")


def logins_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed logins messages as typed rows, text kept exactly."""
    return _typed(spark, folder, "logins")


def accounts_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed accounts messages, one row per account version."""
    return _typed(spark, folder, "accounts")


def page_hits_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed messages of the keyless page-hits topic."""
    return _typed(spark, folder, "page-hits")


def malformed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every message that cannot be read under its topic's declared columns, with a reason.

    The messages are written to a quarantine table in a fresh run folder and read back.
    """
    return write_table(T.malformed_messages(_log(spark, folder)), new_run_folder(spark, "quarantine"))


def topic_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Raw message strings of every topic, one row per message (batch read of the log)."""
    return T.topic_scan(_log(spark, folder))


def payments_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Typed payments published as keyless JSON messages to the topic folder of a fresh run folder.

    A null column is left out of its message. Returns the messages sent, with the partition and
    offset that each payment came from.
    """
    run = new_run_folder(spark, "payments-publish")
    typed = _typed(spark, folder, "payments")
    sent = write_table(typed.select("msg_partition", "msg_offset", F.to_json(
        F.struct(*[F.col(c) for c, _ in T.PAYMENTS])).alias("value")), f"{run}/sent")
    publish_messages(sent, f"{run}/topics/payments")
    return sent


def payments_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One payment per pay_id (producer retries dropped), with its number of copies."""
    return T.payments_dedup(_typed(spark, folder, "payments"))


def accounts_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's newest version and its number of versions."""
    return T.accounts_latest(_typed(spark, folder, "accounts"))


ACCOUNT_ACTIVITY_SQL = """
WITH per_account AS (
  SELECT account_id,
         COUNT(*) AS n_payments,
         SUM(CASE WHEN LOWER(TRIM(BOTH ' ' FROM status)) = 'settled' THEN amount END)
           AS settled_total,
         COUNT_IF(amount < 0) AS n_refunds,
         MAX(ts_us) AS last_ts_us
  FROM payments_dedup
  WHERE account_id IS NOT NULL
  GROUP BY account_id
)
SELECT p.account_id, a.tier, a.holder, p.n_payments, p.settled_total, p.n_refunds,
       p.last_ts_us
FROM per_account p LEFT JOIN accounts_latest a ON p.account_id = a.account_id
"""


def account_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: current account state with de-duplicated payment statistics.

    Payments are aggregated per account before the join, so the join is one-to-one.
    """
    return run_sql(spark, {
        "payments_dedup": lambda s: payments_dedup(s, folder),
        "accounts_latest": lambda s: accounts_latest(s, folder),
    }, ACCOUNT_ACTIVITY_SQL)


CURRENCY_TOTALS_SQL = """
SELECT UPPER(TRIM(BOTH ' ' FROM currency)) AS currency,
       COUNT(*) AS n_settled, SUM(amount) AS total
FROM payments_dedup
WHERE LOWER(TRIM(BOTH ' ' FROM status)) = 'settled'
GROUP BY UPPER(TRIM(BOTH ' ' FROM currency))
"""


def currency_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Settled payment totals per normalized currency code."""
    return run_sql(spark, {"payments_dedup": lambda s: payments_dedup(s, folder)},
                   CURRENCY_TOTALS_SQL)


def hourly_payment_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Payment volume per event-time hour; late events land in their own hour."""
    d = payments_dedup(spark, folder).where(F.col("ts_us").isNotNull())
    return (d.groupBy(hour_start().alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"),
                 F.count_if(F.col("amount") < 0).alias("n_refunds")))


def device_metric_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly sensor summary per device and normalized metric."""
    r = (_typed(spark, folder, "readings")
         .where(F.col("device_id").isNotNull() & F.col("metric").isNotNull()
                & F.col("ts_us").isNotNull()))
    v = F.col("value").cast("double")
    return (r.groupBy("device_id", F.lower(trim_spaces("metric")).alias("metric"),
                      hour_start().alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n"), F.count(v).alias("n_values"),
                 F.avg(v).alias("avg_v"), F.min(v).alias("min_v"), F.max(v).alias("max_v")))


def failed_login_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users with at least three failed logins, their addresses and time span."""
    l = _typed(spark, folder, "logins").where((F.col("ok") == 0) & F.col("user_name").isNotNull())
    return (l.groupBy(F.lower(trim_spaces("user_name")).alias("user"))
            .agg(F.count(F.lit(1)).alias("n_failed"),
                 F.count_distinct("ip").alias("n_ips"),
                 F.min("ts_us").alias("first_ts_us"), F.max("ts_us").alias("last_ts_us"))
            .where(F.col("n_failed") >= 3))


def topic_offset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: messages, offset range, extra copies, malformed and keyless counts."""
    log = _log(spark, folder)
    return T.topic_offset_summary(log, T.malformed_messages(log))


# Event time trailing production by more than this many microseconds counts as late.
LATE_AFTER_US = HOUR_US


def payment_event_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Late-data monitor: per UTC hour of production, how many payments arrived, how many
    carry an event time more than an hour before they were produced, and the largest lag.

    Counts each message once (typed payments keep one row per partition and offset); payments
    without an event time are counted but never late.
    """
    log = _log(spark, folder).where(F.col("topic") == "payments")
    produced = (log.select("msg_partition", "msg_offset", "produced_at")
                .dropDuplicates(["msg_partition", "msg_offset"]))
    typed = _typed(spark, folder, "payments").select("msg_partition", "msg_offset", "ts_us")
    rows = typed.join(produced, ["msg_partition", "msg_offset"])
    lag = F.unix_micros("produced_at") - F.col("ts_us")
    hour = hour_start(F.unix_micros("produced_at"))
    return (rows.groupBy(hour.alias("produced_hour"))
            .agg(F.count(F.lit(1)).alias("n_payments"),
                 F.count_if(lag > F.lit(LATE_AFTER_US)).alias("n_late"),
                 F.max(lag).alias("max_lag_us")))


PAYMENT_EVENT_LAG_DUCKDB = ("WITH " + typed_topic_cte("payments", T.PAYMENTS) + """,
produced AS (SELECT DISTINCT msg_partition, msg_offset, produced_at FROM topic_messages
             WHERE topic = 'payments')
SELECT date_trunc('hour', p.produced_at) AS produced_hour, CAST(COUNT(*) AS BIGINT) AS n_payments,
       CAST(COUNT(*) FILTER (WHERE epoch_us(p.produced_at) - t.ts_us > 3600000000) AS BIGINT) AS n_late,
       MAX(epoch_us(p.produced_at) - t.ts_us) AS max_lag_us
FROM payments t JOIN produced p USING (msg_partition, msg_offset)
GROUP BY 1
""")


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of payment amounts per currency code."""
    p = _typed(spark, folder, "payments").where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = (p.groupBy(F.upper(trim_spaces("currency")).alias("currency"))
           .agg(F.count(F.lit(1)).alias("n"), q.alias("q")))
    return agg.select("currency", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def approx_daily_users(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct login users per UTC day, with the exact number of logins."""
    l = _typed(spark, folder, "logins").where(
        F.col("user_name").isNotNull() & F.col("ts_us").isNotNull())
    return (l.groupBy(utc_day().alias("day"))
            .agg(F.count(F.lit(1)).alias("n_logins"),
                 approx_distinct(F.lower(trim_spaces("user_name"))).alias("users_est")))


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic: exact number of messages and approximate number of distinct keys.

    Copies share their key, so the key sketch reads the raw log; only the exact message
    count needs the de-duplicating shuffle.
    """
    log = _log(spark, folder)
    keys = (log.groupBy("topic")
            .agg(approx_distinct(F.col("msg_key")).alias("keys_est")))
    messages = (log.select(*T.MESSAGE_KEY).dropDuplicates(T.MESSAGE_KEY)
                .groupBy("topic").agg(F.count(F.lit(1)).alias("n_messages")))
    return messages.join(keys, "topic").select("topic", "n_messages", "keys_est")


def _duck_payments_dedup() -> str:
    return (", payments_dedup AS (SELECT pay_id, "
            "arg_min(struct_pack(msg_partition, msg_offset, account_id, amount, currency, status, "
            "channel, ts_us), (msg_partition, msg_offset)) AS f, COUNT(*) AS n_copies "
            "FROM payments WHERE pay_id IS NOT NULL GROUP BY pay_id) ")


PAYMENTS_DEDUP_DUCKDB = ("WITH " + typed_topic_cte("payments", T.PAYMENTS) + _duck_payments_dedup() + """
SELECT pay_id, f.msg_partition, f.msg_offset, f.account_id, f.amount, f.currency, f.status,
       f.channel, f.ts_us, CAST(n_copies AS BIGINT) AS n_copies
FROM payments_dedup
""")

CURRENCY_TOTALS_DUCKDB = ("WITH " + typed_topic_cte("payments", T.PAYMENTS) + _duck_payments_dedup() + """
SELECT UPPER(TRIM(f.currency, ' ')) AS currency, CAST(COUNT(*) AS BIGINT) AS n_settled,
       SUM(f.amount) AS total
FROM payments_dedup WHERE LOWER(TRIM(f.status, ' ')) = 'settled'
GROUP BY 1
""")

HOURLY_PAYMENT_VOLUME_DUCKDB = ("WITH " + typed_topic_cte("payments", T.PAYMENTS) + _duck_payments_dedup() + """
SELECT date_trunc('hour', make_timestamp(f.ts_us)) AS hour_start, CAST(COUNT(*) AS BIGINT) AS n,
       SUM(f.amount) AS total, CAST(COUNT(*) FILTER (WHERE f.amount < 0) AS BIGINT) AS n_refunds
FROM payments_dedup WHERE f.ts_us IS NOT NULL GROUP BY 1
""")

ACCOUNTS_LATEST_DUCKDB = ("WITH " + typed_topic_cte("accounts", T.ACCOUNTS) + """
SELECT account_id, holder, tier, country, risk, opened_us, msg_offset, n_versions FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY account_id ORDER BY msg_offset DESC) AS rn,
         CAST(COUNT(*) OVER (PARTITION BY account_id) AS BIGINT) AS n_versions
  FROM accounts WHERE account_id IS NOT NULL) WHERE rn = 1
""")

FAILED_LOGIN_USERS_DUCKDB = ("WITH " + typed_topic_cte("logins", T.LOGINS) + """
SELECT LOWER(TRIM(user_name, ' ')) AS "user", CAST(COUNT(*) AS BIGINT) AS n_failed,
       CAST(COUNT(DISTINCT ip) AS BIGINT) AS n_ips, MIN(ts_us) AS first_ts_us,
       MAX(ts_us) AS last_ts_us
FROM logins WHERE ok = 0 AND user_name IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 3
""")

DEVICE_METRIC_HOURLY_DUCKDB = ("WITH " + typed_topic_cte("readings", T.READINGS) + """
SELECT device_id, LOWER(TRIM(metric, ' ')) AS metric,
       date_trunc('hour', make_timestamp(ts_us)) AS hour_start, CAST(COUNT(*) AS BIGINT) AS n,
       CAST(COUNT(value) AS BIGINT) AS n_values, AVG(CAST(value AS DOUBLE)) AS avg_v,
       MIN(CAST(value AS DOUBLE)) AS min_v, MAX(CAST(value AS DOUBLE)) AS max_v
FROM readings WHERE device_id IS NOT NULL AND metric IS NOT NULL AND ts_us IS NOT NULL
GROUP BY 1, 2, 3
""")


def _typed_select_duckdb(topic: str) -> str:
    name = topic.replace("-", "_")
    cols = ", ".join(["msg_partition", "msg_offset"] + [c for c, _ in T.TOPIC_COLUMNS[topic]])
    return f"WITH {typed_topic_cte(topic, T.TOPIC_COLUMNS[topic])} SELECT {cols} FROM {name}"


PAYMENTS_TYPED_DUCKDB = _typed_select_duckdb("payments")
READINGS_TYPED_DUCKDB = _typed_select_duckdb("readings")
LOGINS_TYPED_DUCKDB = _typed_select_duckdb("logins")
ACCOUNTS_TYPED_DUCKDB = _typed_select_duckdb("accounts")
PAGE_HITS_TYPED_DUCKDB = _typed_select_duckdb("page-hits")

TOPIC_SCAN_DUCKDB = """
SELECT DISTINCT topic, msg_partition, msg_offset, value FROM topic_messages
"""

# DuckDB: every message that is not well formed under its topic's columns, with the reason.
MALFORMED_QUARANTINE_DUCKDB = "WITH " + ", ".join(
    typed_topic_cte(t, cols) for t, cols in T.TOPIC_COLUMNS.items()) + """,
m AS (SELECT DISTINCT topic, msg_partition, msg_offset, value FROM topic_messages),
ok AS (
  SELECT 'payments' AS topic, msg_partition, msg_offset FROM payments
  UNION ALL SELECT 'readings', msg_partition, msg_offset FROM readings
  UNION ALL SELECT 'logins', msg_partition, msg_offset FROM logins
  UNION ALL SELECT 'accounts', msg_partition, msg_offset FROM accounts
  UNION ALL SELECT 'page-hits', msg_partition, msg_offset FROM page_hits)
SELECT m.topic, m.msg_partition, m.msg_offset,
       CASE WHEN m.topic NOT IN ('payments', 'readings', 'logins', 'accounts', 'page-hits')
              THEN 'unknown_topic'
            WHEN m.value IS NULL OR m.value = '' THEN 'empty'
            WHEN NOT json_valid(m.value) THEN 'not_json'
            WHEN json_type(CASE WHEN json_valid(m.value) THEN m.value END) <> 'OBJECT'
              THEN 'not_object'
            ELSE 'bad_field' END AS reason,
       m.value
FROM m ANTI JOIN ok USING (topic, msg_partition, msg_offset)
"""

ACCOUNT_ACTIVITY_DUCKDB = ("WITH " + typed_topic_cte("payments", T.PAYMENTS) + ", "
                           + typed_topic_cte("accounts", T.ACCOUNTS) + _duck_payments_dedup() + """,
latest AS (SELECT account_id, tier, holder FROM accounts WHERE account_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY msg_offset DESC) = 1),
per AS (SELECT f.account_id AS account_id, CAST(COUNT(*) AS BIGINT) AS n_payments,
               SUM(CASE WHEN lower(trim(f.status, ' ')) = 'settled' THEN f.amount END) AS settled_total,
               CAST(COUNT(*) FILTER (WHERE f.amount < 0) AS BIGINT) AS n_refunds,
               MAX(f.ts_us) AS last_ts_us
        FROM payments_dedup WHERE f.account_id IS NOT NULL GROUP BY f.account_id)
SELECT per.account_id, latest.tier, latest.holder, n_payments, settled_total, n_refunds, last_ts_us
FROM per LEFT JOIN latest USING (account_id)
""")

TOPIC_OFFSET_SUMMARY_DUCKDB = "WITH q AS (" + MALFORMED_QUARANTINE_DUCKDB + """),
per AS (SELECT topic, msg_partition, msg_offset, COUNT(*) AS copies,
               MAX(CASE WHEN msg_key IS NULL THEN 1 ELSE 0 END) AS null_key
        FROM topic_messages GROUP BY ALL)
SELECT per.topic, per.msg_partition, CAST(COUNT(*) AS BIGINT) AS n_messages,
       MIN(per.msg_offset) AS min_offset, MAX(per.msg_offset) AS max_offset,
       CAST(SUM(copies) - COUNT(*) AS BIGINT) AS n_extra_copies,
       CAST(COUNT(q.reason) AS BIGINT) AS n_malformed, CAST(SUM(null_key) AS BIGINT) AS n_null_key
FROM per LEFT JOIN q USING (topic, msg_partition, msg_offset)
GROUP BY per.topic, per.msg_partition
"""
