"""SQL over the typed data topics.

Every query here is plain SQL text run through ``run_sql`` over views of the typed topics
(``payments``, ``readings``, ``logins``, ``accounts``, ``page-hits``), exactly as a session
would run it. Each reads the topic log folder it is given; Catalyst pushes the topic filter
into the Parquet scan and prunes the unused columns.

Each ``*_DUCKDB`` constant states the same result in DuckDB over the raw ``topic_messages``
table, as an independent check.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rillet.operators.topics import TOPIC_COLUMNS, typed_topic
from rillet.plans.duckdb_sql import typed_topic_cte
from rillet.plans.session_sql import run_sql
from rillet.sources.tables import read_table


def topic_view(folder: str, topic: str, only: Sequence[str] | None = None):
    """Builder of the typed view of ``topic`` (of its columns ``only``) from the log in ``folder``."""
    return lambda s: typed_topic(read_table(s, folder, "topic_messages"), topic, only=only)


def _run(spark: SparkSession, folder: str, sql: str, *topics: str) -> DataFrame:
    """Run a statement that spells out its columns: views hold only those that occur in its text."""
    words = set(re.findall(r"\w+", sql))
    return run_sql(spark, {t: topic_view(folder, t, [c for c, _ in TOPIC_COLUMNS[t] if c in words]) for t in topics}, sql)


def _duck(*topics: str) -> str:
    return "WITH " + ", ".join(typed_topic_cte(t, TOPIC_COLUMNS[t]) for t in topics) + " "


PAYMENT_COLUMNS_SQL = """
SELECT pay_id, account_id, amount * 100 AS amount_cents, amount < 0 AS is_refund,
       channel AS pay_channel
FROM payments
"""
PAYMENT_COLUMNS_DUCKDB = _duck("payments") + PAYMENT_COLUMNS_SQL


def sql_project(spark: SparkSession, folder: str) -> DataFrame:
    """Select, rename and compute payment columns."""
    return _run(spark, folder, PAYMENT_COLUMNS_SQL, "payments")


PAYMENTS_COMPOUND_FILTER_SQL = """
SELECT pay_id, account_id, amount, currency, status, channel
FROM payments
WHERE (amount BETWEEN 100 AND 500 AND currency IN ('EUR', 'USD')
       AND status IS DISTINCT FROM 'failed')
   OR (account_id IS NULL AND channel LIKE 'c%')
"""
PAYMENTS_COMPOUND_FILTER_DUCKDB = _duck("payments") + PAYMENTS_COMPOUND_FILTER_SQL


def sql_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Payments meeting a compound condition under three-valued logic."""
    return _run(spark, folder, PAYMENTS_COMPOUND_FILTER_SQL, "payments")


PAYMENT_CLASSES_SQL = """
SELECT pay_id,
       CASE WHEN amount IS NULL THEN 'unknown'
            WHEN amount < 0 THEN 'refund'
            WHEN amount < 50 THEN 'small'
            WHEN amount < 500 THEN 'medium'
            ELSE 'large' END AS size_class,
       COALESCE(NULLIF(TRIM(BOTH ' ' FROM currency), ''), 'n/a') AS currency_clean,
       TRY_CAST(amount AS BIGINT) AS amount_int,
       ts_us DIV 1000000 AS ts_s
FROM payments
"""
PAYMENT_CLASSES_DUCKDB = _duck("payments") + """
SELECT pay_id,
       CASE WHEN amount IS NULL THEN 'unknown' WHEN amount < 0 THEN 'refund'
            WHEN amount < 50 THEN 'small' WHEN amount < 500 THEN 'medium'
            ELSE 'large' END AS size_class,
       COALESCE(NULLIF(TRIM(currency, ' '), ''), 'n/a') AS currency_clean,
       TRY_CAST(trunc(amount) AS BIGINT) AS amount_int,
       CAST(trunc(ts_us / 1000000) AS BIGINT) AS ts_s
FROM payments
"""


def sql_case_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Classify payments and convert types with CASE, COALESCE, NULLIF and CAST."""
    return _run(spark, folder, PAYMENT_CLASSES_SQL, "payments")


PAYMENT_TOTALS_SQL = """
SELECT COUNT(*) AS n, COUNT(amount) AS n_amount, SUM(amount) AS total,
       AVG(amount) AS avg_amount, MIN(amount) AS min_amount, MAX(amount) AS max_amount
FROM payments
"""
PAYMENT_TOTALS_DUCKDB = _duck("payments") + """
SELECT CAST(COUNT(*) AS BIGINT) AS n, CAST(COUNT(amount) AS BIGINT) AS n_amount,
       SUM(amount) AS total, AVG(amount) AS avg_amount, MIN(amount) AS min_amount,
       MAX(amount) AS max_amount
FROM payments
"""


def sql_global_agg(spark: SparkSession, folder: str) -> DataFrame:
    """All payments aggregated into exactly one row."""
    return _run(spark, folder, PAYMENT_TOTALS_SQL, "payments")


PAYMENTS_BY_STATUS_CHANNEL_SQL = """
SELECT status, channel, COUNT(*) AS n, COUNT(amount) AS n_amount, SUM(amount) AS total,
       AVG(amount) AS avg_amount, MIN(amount) AS min_amount, MAX(amount) AS max_amount
FROM payments
GROUP BY status, channel
"""
PAYMENTS_BY_STATUS_CHANNEL_DUCKDB = _duck("payments") + PAYMENTS_BY_STATUS_CHANNEL_SQL


def sql_group_agg(spark: SparkSession, folder: str) -> DataFrame:
    """Payments aggregated per status and channel (text compared exactly, null a group)."""
    return _run(spark, folder, PAYMENTS_BY_STATUS_CHANNEL_SQL, "payments")


READING_SPREAD_SQL = """
SELECT metric, COUNT(value) AS n_values,
       VAR_POP(CAST(value AS DOUBLE)) AS var_pop,
       VAR_SAMP(CAST(value AS DOUBLE)) AS var_samp,
       STDDEV_POP(CAST(value AS DOUBLE)) AS stddev_pop,
       STDDEV_SAMP(CAST(value AS DOUBLE)) AS stddev_samp
FROM readings
GROUP BY metric
"""
READING_SPREAD_DUCKDB = _duck("readings") + READING_SPREAD_SQL


def sql_stats_agg(spark: SparkSession, folder: str) -> DataFrame:
    """Variance and standard deviation of sensor values per metric."""
    return _run(spark, folder, READING_SPREAD_SQL, "readings")


BUSY_ACCOUNTS_SQL = """
SELECT account_id, COUNT(*) AS n, SUM(amount) AS total
FROM payments
GROUP BY account_id
HAVING COUNT(*) >= 5 AND SUM(amount) > 1000
"""
BUSY_ACCOUNTS_DUCKDB = _duck("payments") + BUSY_ACCOUNTS_SQL


def sql_having(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts with at least five payments totalling over 1000."""
    return _run(spark, folder, BUSY_ACCOUNTS_SQL, "payments")


CHANNEL_CURRENCY_PAIRS_SQL = "SELECT DISTINCT channel, currency FROM payments"
CHANNEL_CURRENCY_PAIRS_DUCKDB = _duck("payments") + CHANNEL_CURRENCY_PAIRS_SQL


def sql_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (channel, currency) combinations."""
    return _run(spark, folder, CHANNEL_CURRENCY_PAIRS_SQL, "payments")


LOGIN_SPREAD_SQL = """
SELECT user_name, COUNT(*) AS n_logins, COUNT(DISTINCT ip) AS n_ips,
       COUNT(DISTINCT agent) AS n_agents
FROM logins
GROUP BY user_name
"""
LOGIN_SPREAD_DUCKDB = _duck("logins") + LOGIN_SPREAD_SQL


def sql_distinct_agg(spark: SparkSession, folder: str) -> DataFrame:
    """Per login user: logins, distinct addresses and distinct agents."""
    return _run(spark, folder, LOGIN_SPREAD_SQL, "logins")


# The multiset is built from (account, tier) counts, so no group's raw rows are ever
# gathered into one array: each account collects at most its number of distinct tiers.
ACCOUNT_TIERS_SQL = """
WITH tier_counts AS (
  SELECT account_id, tier, COUNT(*) AS k FROM accounts GROUP BY account_id, tier
)
SELECT account_id,
       flatten(transform(
         array_sort(collect_list(CASE WHEN tier IS NOT NULL
                                      THEN named_struct('tier', tier, 'k', k) END)),
         x -> array_repeat(x.tier, CAST(x.k AS INT)))) AS tiers,
       SUM(k) AS n_versions
FROM tier_counts
GROUP BY account_id
"""
ACCOUNT_TIERS_DUCKDB = _duck("accounts") + """
SELECT account_id, list_sort(list(tier) FILTER (WHERE tier IS NOT NULL)) AS tiers,
       CAST(COUNT(*) AS BIGINT) AS n_versions
FROM accounts GROUP BY account_id
"""


def sql_collect(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's tiers over all its versions, as a sorted multiset."""
    return _run(spark, folder, ACCOUNT_TIERS_SQL, "accounts")


PAYMENT_COUNT_DISTRIBUTION_SQL = """
SELECT n_payments, COUNT(*) AS n_accounts
FROM (SELECT account_id, COUNT(*) AS n_payments FROM payments GROUP BY account_id) per_account
GROUP BY n_payments
"""
PAYMENT_COUNT_DISTRIBUTION_DUCKDB = _duck("payments") + PAYMENT_COUNT_DISTRIBUTION_SQL


def sql_nested_agg(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of accounts by their number of payments."""
    return _run(spark, folder, PAYMENT_COUNT_DISTRIBUTION_SQL, "payments")


USER_ACTIVITY_SQL = """
SELECT user_name, ts_us, 'login' AS source FROM logins
UNION ALL
SELECT user_name, ts_us, 'hit' AS source FROM `page-hits`
"""
USER_ACTIVITY_DUCKDB = _duck("logins", "page-hits") + """
SELECT user_name, ts_us, 'login' AS source FROM logins
UNION ALL
SELECT user_name, ts_us, 'hit' AS source FROM page_hits
"""


def sql_union_all(spark: SparkSession, folder: str) -> DataFrame:
    """Login and page-hit users as one activity list (bag union by position)."""
    return _run(spark, folder, USER_ACTIVITY_SQL, "logins", "page-hits")


LOGIN_TEXT_SQL = r"""
SELECT user_name,
       LOWER(TRIM(BOTH ' ' FROM user_name)) AS user_norm,
       CHAR_LENGTH(user_name) AS n_chars,
       SUBSTRING(user_name, 1, 3) AS head3,
       NULLIF(REGEXP_EXTRACT(agent, '\\(([a-z]+)\\)', 1), '') AS agent_os,
       LPAD(ip, 15, '0') AS ip_padded,
       CONCAT_WS('|', user_name, ip) AS label
FROM logins
"""
LOGIN_TEXT_DUCKDB = _duck("logins") + r"""
SELECT user_name, LOWER(TRIM(user_name, ' ')) AS user_norm,
       CAST(LENGTH(user_name) AS INTEGER) AS n_chars, SUBSTRING(user_name, 1, 3) AS head3,
       NULLIF(REGEXP_EXTRACT(agent, '\(([a-z]+)\)', 1), '') AS agent_os,
       LPAD(ip, 15, '0') AS ip_padded, CONCAT_WS('|', user_name, ip) AS label
FROM logins
"""


def sql_string_fns(spark: SparkSession, folder: str) -> DataFrame:
    """SQL string functions applied to login rows."""
    return _run(spark, folder, LOGIN_TEXT_SQL, "logins")


READING_MATH_SQL = """
SELECT device_id,
       ABS(v) AS abs_v,
       ROUND(v, 1) AS r1,
       CAST(FLOOR(v) AS BIGINT) AS fl,
       CAST(CEIL(v) AS BIGINT) AS ce,
       SQRT(ABS(v)) AS sq,
       CASE WHEN v > 0 THEN LN(v) END AS ln_v,
       CASE WHEN v > 0 THEN LOG10(v) END AS log10_v,
       SIGN(v) AS sgn,
       POWER(v, 2) AS sq2,
       SIN(v) AS sin_v,
       seq % 7 AS m7
FROM (SELECT device_id, CAST(value AS DOUBLE) AS v, seq FROM readings) r
"""
READING_MATH_DUCKDB = _duck("readings") + """
SELECT device_id, ABS(v) AS abs_v, ROUND(v, 1) AS r1, CAST(FLOOR(v) AS BIGINT) AS fl,
       CAST(CEIL(v) AS BIGINT) AS ce, SQRT(ABS(v)) AS sq,
       CASE WHEN v > 0 THEN LN(v) END AS ln_v, CASE WHEN v > 0 THEN LOG10(v) END AS log10_v,
       CAST(SIGN(v) AS DOUBLE) AS sgn, POWER(v, 2) AS sq2, SIN(v) AS sin_v,
       CAST(seq % 7 AS INTEGER) AS m7
FROM (SELECT device_id, CAST(value AS DOUBLE) AS v, seq FROM readings) r
"""


def sql_math_fns(spark: SparkSession, folder: str) -> DataFrame:
    """SQL numeric functions applied to sensor values."""
    return _run(spark, folder, READING_MATH_SQL, "readings")


PAYMENT_ACCOUNT_PAIRS_SQL = """
SELECT p.pay_id, p.account_id, p.amount, a.tier, a.risk
FROM payments p JOIN accounts a ON p.account_id = a.account_id
"""
PAYMENT_ACCOUNT_PAIRS_DUCKDB = _duck("payments", "accounts") + PAYMENT_ACCOUNT_PAIRS_SQL


def sql_join_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Payments joined to every account version with the same account id."""
    return _run(spark, folder, PAYMENT_ACCOUNT_PAIRS_SQL, "payments", "accounts")


RISKY_PAYMENT_PAIRS_SQL = """
SELECT p.pay_id, p.account_id, p.amount, a.risk
FROM payments p JOIN accounts a
  ON p.account_id = a.account_id AND p.amount > CAST(a.risk AS INT) * 5
"""
RISKY_PAYMENT_PAIRS_DUCKDB = _duck("payments", "accounts") + """
SELECT p.pay_id, p.account_id, p.amount, a.risk
FROM payments p JOIN accounts a
  ON p.account_id = a.account_id AND p.amount > CAST(CAST(a.risk AS INTEGER) * 5 AS DOUBLE)
"""


def sql_join_residual(spark: SparkSession, folder: str) -> DataFrame:
    """Payments equi-joined to account versions with an added inequality."""
    return _run(spark, folder, RISKY_PAYMENT_PAIRS_SQL, "payments", "accounts")


PAYMENTS_WITH_ACCOUNTS_SQL = """
SELECT p.pay_id, p.account_id, p.amount, a.tier, a.holder
FROM payments p LEFT JOIN accounts a ON p.account_id = a.account_id
"""
PAYMENTS_WITH_ACCOUNTS_DUCKDB = _duck("payments", "accounts") + PAYMENTS_WITH_ACCOUNTS_SQL


def sql_join_outer(spark: SparkSession, folder: str) -> DataFrame:
    """Payments left-joined to account versions; unmatched payments padded with nulls."""
    return _run(spark, folder, PAYMENTS_WITH_ACCOUNTS_SQL, "payments", "accounts")


# The account side is joined as it is: reducing it to distinct keys first would keep Spark from
# splitting the partition of a busy account. Written as LEFT SEMI / LEFT ANTI joins, which is
# what EXISTS / NOT EXISTS with an equality become.
KNOWN_ACCOUNT_PAYMENTS_SQL = """
SELECT p.pay_id, p.account_id, p.amount
FROM payments p
LEFT SEMI JOIN accounts a ON p.account_id = a.account_id
"""
KNOWN_ACCOUNT_PAYMENTS_DUCKDB = _duck("payments", "accounts") + """
SELECT pay_id, account_id, amount
FROM payments p
WHERE EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = p.account_id)
"""


def sql_join_semi(spark: SparkSession, folder: str) -> DataFrame:
    """Payments whose account has at least one account message."""
    return _run(spark, folder, KNOWN_ACCOUNT_PAYMENTS_SQL, "payments", "accounts")


UNKNOWN_ACCOUNT_PAYMENTS_SQL = """
SELECT p.pay_id, p.account_id, p.amount
FROM payments p
LEFT ANTI JOIN accounts a ON p.account_id = a.account_id
"""
UNKNOWN_ACCOUNT_PAYMENTS_DUCKDB = _duck("payments", "accounts") + """
SELECT pay_id, account_id, amount
FROM payments p
WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = p.account_id)
"""


def sql_join_anti(spark: SparkSession, folder: str) -> DataFrame:
    """Payments whose account has no account message yet."""
    return _run(spark, folder, UNKNOWN_ACCOUNT_PAYMENTS_SQL, "payments", "accounts")


AGENT_PIECES_SQL = """
SELECT user_name, pos + 1 AS ordinal, piece
FROM logins LATERAL VIEW posexplode(split(agent, ' ', -1)) pieces AS pos, piece
WHERE agent IS NOT NULL
"""
AGENT_PIECES_DUCKDB = _duck("logins") + """
SELECT user_name, CAST(ordinal AS INTEGER) AS ordinal, piece FROM (
  SELECT user_name, generate_subscripts(string_split(agent, ' '), 1) AS ordinal,
         unnest(string_split(agent, ' ')) AS piece
  FROM logins WHERE agent IS NOT NULL)
"""


def sql_unnest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per space-separated piece of each login's agent text."""
    return _run(spark, folder, AGENT_PIECES_SQL, "logins")


# Calendar fields are computed from the epoch microseconds directly, so they are UTC
# whatever the session time zone. 1773532800000000 is 2026-03-15 00:00:00 UTC.
PAYMENT_CALENDAR_SQL = """
SELECT pay_id,
       CAST(date_from_unix_date(CAST(day_no AS INT)) AS STRING) AS ev_date,
       CAST(pmod(ts_us, 86400000000) DIV 3600000000 AS INT) AS ev_hour,
       timestamp_micros(ts_us - pmod(ts_us, 3600000000)) AS hour_start,
       CAST(pmod(day_no + 3, 7) + 1 AS INT) AS iso_dow,
       (1773532800000000 - ts_us) DIV 1000000 AS secs_to_cutoff
FROM (SELECT pay_id, ts_us, (ts_us - pmod(ts_us, 86400000000)) DIV 86400000000 AS day_no
      FROM payments) p
"""
PAYMENT_CALENDAR_DUCKDB = _duck("payments") + """
SELECT pay_id,
       strftime(make_timestamp(ts_us), '%Y-%m-%d') AS ev_date,
       CAST(hour(make_timestamp(ts_us)) AS INTEGER) AS ev_hour,
       date_trunc('hour', make_timestamp(ts_us)) AS hour_start,
       CAST(isodow(make_timestamp(ts_us)) AS INTEGER) AS iso_dow,
       CAST(trunc((1773532800000000 - ts_us) / 1000000) AS BIGINT) AS secs_to_cutoff
FROM payments
"""


def sql_datetime_fns(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar fields of payment event times, in UTC."""
    return _run(spark, folder, PAYMENT_CALENDAR_SQL, "payments")


PAYMENT_COLLECTIONS_SQL = """
SELECT pay_id,
       array(currency, status, channel) AS tags,
       element_at(array(currency, status, channel), 2) AS second_tag,
       size(array(currency, status, channel)) AS n_tags,
       map('status', status, 'channel', channel) AS attrs,
       named_struct('pay_id', pay_id, 'amount', amount) AS pair
FROM payments
"""


PAYMENT_COLLECTIONS_DUCKDB = _duck("payments") + """
SELECT pay_id, [currency, status, channel] AS tags, [currency, status, channel][2] AS second_tag,
       CAST(len([currency, status, channel]) AS INTEGER) AS n_tags,
       MAP {'status': status, 'channel': channel} AS attrs,
       struct_pack(pay_id := pay_id, amount := amount) AS pair
FROM payments
"""


def sql_collection_fns(spark: SparkSession, folder: str) -> DataFrame:
    """Arrays, maps and rows built from and read back out of payment columns."""
    return _run(spark, folder, PAYMENT_COLLECTIONS_SQL, "payments")


PAYMENT_DIGESTS_SQL = """
SELECT pay_id,
       md5(CAST(pay_id AS STRING)) AS md5_hex,
       sha1(CAST(pay_id AS STRING)) AS sha1_hex,
       sha2(CAST(pay_id AS STRING), 256) AS sha256_hex,
       base64(CAST(channel AS BINARY)) AS channel_b64,
       CAST(unbase64(base64(CAST(channel AS BINARY))) AS STRING) AS channel_back
FROM payments
"""
PAYMENT_DIGESTS_DUCKDB = _duck("payments") + """
SELECT pay_id, md5(CAST(pay_id AS VARCHAR)) AS md5_hex, sha1(CAST(pay_id AS VARCHAR)) AS sha1_hex,
       sha256(CAST(pay_id AS VARCHAR)) AS sha256_hex,
       to_base64(encode(channel)) AS channel_b64,
       decode(from_base64(to_base64(encode(channel)))) AS channel_back
FROM payments
"""


def sql_hash_fns(spark: SparkSession, folder: str) -> DataFrame:
    """Digests and Base64 encodings of payment fields."""
    return _run(spark, folder, PAYMENT_DIGESTS_SQL, "payments")
