"""Sketch-based queries checked against exact answers computed with Spark."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from conftest import data_dir
from rillet.functions.tokenize import tokens
from rillet.operators.topics import typed_topic
from rillet.plans import text_queries as X
from rillet.plans import topic_reports as R
from rillet.sources.tables import read_table


def test_distinct_words_within_two_percent(spark):
    folder = data_dir("sf0.01")
    got = X.approx_distinct_words(spark, folder).first()
    words = read_table(spark, folder, "text_files").select(F.explode(tokens(F.col("body"), "words")).alias("t"))
    exact = words.agg(F.count_distinct("t"), F.count(F.lit(1))).first()
    assert got["n_tokens"] == exact[1]
    assert abs(got["n_distinct_est"] - exact[0]) <= 0.02 * exact[0]


def test_distinct_keys_within_two_percent(spark):
    folder = data_dir("sf0.01")
    log = read_table(spark, folder, "topic_messages")
    exact = {r["topic"]: (r[1], r[2]) for r in log.dropDuplicates(["topic", "msg_partition", "msg_offset"])
             .groupBy("topic").agg(F.count(F.lit(1)), F.count_distinct("msg_key")).collect()}
    for r in R.approx_distinct_keys(spark, folder).collect():
        n, keys = exact[r["topic"]]
        assert r["n_messages"] == n
        assert abs(r["keys_est"] - keys) <= 0.02 * keys


def test_daily_users_within_two_percent(spark):
    folder = data_dir("sf0.01")
    users, logins = {}, {}
    for r in (typed_topic(read_table(spark, folder, "topic_messages"), "logins")
              .where("user_name is not null and ts_us is not null").select("user_name", "ts_us").collect()):
        day = date(1970, 1, 1) + timedelta(days=r["ts_us"] // 86_400_000_000)
        users.setdefault(day, set()).add(r["user_name"].strip(" ").lower())
        logins[day] = logins.get(day, 0) + 1
    got = {r["day"]: r for r in R.approx_daily_users(spark, folder).collect()}
    assert users and got.keys() == users.keys()
    for day, names in users.items():
        assert got[day]["n_logins"] == logins[day]
        assert abs(got[day]["users_est"] - len(names)) <= 0.02 * len(names)


def test_quantile_ranks_within_one_percent(spark):
    folder = data_dir("sf0.01")
    pays = typed_topic(read_table(spark, folder, "topic_messages"), "payments").where(
        F.col("amount").isNotNull())
    amounts = {}
    for r in pays.select(F.upper(F.trim("currency")).alias("c"), "amount").collect():
        amounts.setdefault(r["c"], []).append(r["amount"])
    for r in R.approx_amount_quantiles(spark, folder).collect():
        values = sorted(amounts[r["currency"]])
        n = len(values)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_frequent_words_bounds(spark):
    folder = data_dir("sf0.01")
    counts = {r["token"]: r["n"] for r in X.word_count(spark, folder).collect()}
    total = sum(counts.values())
    got = {r["token"]: r["n_est"] for r in X.frequent_words(spark, folder).collect()}
    for token, n in counts.items():
        if n >= 0.001 * total:
            assert token in got
    for token, est in got.items():
        assert counts[token] >= 0.0009 * total
        assert abs(est - counts[token]) <= 0.0001 * total
