"""Changelog laws over several micro-batches, a restart, and hand-worked examples."""

import json
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.operators.topics import typed_topic
from rillet.plans import topic_sql as Q
from rillet.plans.session_sql import run_sql
from rillet.sources.tables import TOPIC_MESSAGES_SCHEMA, stream_parquet_folder
from rillet.streaming import jobs as J
from rillet.streaming.changelog import (
    Accumulator, ChangelogJob, IncrementalAggregate, add_merge, fold, net_counts, read_changes,
    run_to_end)
from rillet.plans.stream_queries import (
    DISTRIBUTION_SCHEMA, OUTER_JOIN_SCHEMA, PAYMENT_TOTALS_SCHEMA, STATUS_TOTALS_SCHEMA,
    UNMATCHED_SCHEMA)


def _payment(pid, acct, amount, status="settled"):
    body = {"pay_id": pid, "account_id": acct, "amount": amount, "currency": "EUR",
            "status": status, "channel": "card", "ts_us": 1772340000000000 + pid}
    return json.dumps({k: v for k, v in body.items() if v is not None})


def _account(acct, tier):
    return json.dumps({"account_id": acct, "holder": f"h{acct}", "tier": tier, "risk": 5,
                       "opened_us": 1})


# Made-up topic log in four arrival-ordered files: payments before, with and after their
# accounts, a repeated delivery, a producer retry, a malformed message and null keys.
FILES = [
    [("payments", 0, 0, _payment(1, 1, 10.0)), ("payments", 0, 1, _payment(2, 2, 20.0)),
     ("payments", 1, 0, _payment(3, None, 30.0)), ("payments", 1, 1, "{bad")],
    [("accounts", 0, 0, _account(1, "gold")), ("accounts", 0, 1, _account(1, "silver")),
     ("payments", 0, 2, _payment(4, 1, -5.0, "failed")), ("payments", 0, 0, _payment(1, 1, 10.0))],
    [("payments", 0, 3, _payment(5, 2, 7.5)), ("payments", 0, 4, _payment(1, 1, 10.0)),
     ("accounts", 1, 0, _account(None, "basic")), ("payments", 1, 2, _payment(6, 3, 1.0, None))],
    [("accounts", 0, 2, _account(2, "gold")), ("payments", 1, 3, _payment(7, None, None))],
]


def _write_files(spark, folder, files):
    for i, rows in enumerate(files):
        df = spark.createDataFrame(
            [(t, p, o, None, None, v) for t, p, o, v in rows], TOPIC_MESSAGES_SCHEMA)
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))
    # one file per micro-batch, named in arrival order
    for i in range(len(files)):
        src = os.path.join(folder, f"part{i}")
        for name in sorted(os.listdir(src)):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, name), os.path.join(folder, "log", f"{i:04d}.parquet"))


def _log_folder(spark, files):
    root = tempfile.mkdtemp(prefix="rillet-log-")
    os.makedirs(os.path.join(root, "log"))
    _write_files(spark, root, files)
    return root


def _stream(spark, root):
    return stream_parquet_folder(spark, os.path.join(root, "log"), TOPIC_MESSAGES_SCHEMA,
                                 max_files_per_trigger=1)


def _batch_log(spark, root):
    return spark.read.schema(TOPIC_MESSAGES_SCHEMA).parquet(os.path.join(root, "log"))


def _views(spark, log):
    return {"payments": typed_topic(log, "payments"), "accounts": typed_topic(log, "accounts")}


def _check(spark, job, schema, expected_df):
    changes = read_changes(spark, job, schema)
    assert changes.select("batch_id").distinct().count() >= 3
    assert net_counts(changes, schema.fieldNames()).where(F.col("net") < 0).count() == 0
    got = Counter(fold(changes, schema.fieldNames()).collect())
    want = Counter(expected_df.select(*schema.fieldNames()).collect())
    assert got == want


def _job():
    return ChangelogJob(tempfile.mkdtemp(prefix="rillet-job-"))


def test_outer_join_changelog(spark):
    root = _log_folder(spark, FILES)
    job = _job()
    run_to_end(J.payments_with_accounts_changelog(_stream(spark, root), job))
    expected = run_sql(spark, _views(spark, _batch_log(spark, root)), Q.PAYMENTS_WITH_ACCOUNTS_SQL)
    _check(spark, job, OUTER_JOIN_SCHEMA, expected)
    # padded rows are withdrawn when the account's first message arrives
    changes = read_changes(spark, job, OUTER_JOIN_SCHEMA)
    withdrawn = changes.where(~F.col("is_add")).collect()
    assert {(r["pay_id"], r["tier"]) for r in withdrawn} == {(1, None), (2, None), (5, None)}


def test_unmatched_changelog(spark):
    root = _log_folder(spark, FILES)
    job = _job()
    run_to_end(J.unmatched_payments_changelog(_stream(spark, root), job))
    expected = run_sql(spark, _views(spark, _batch_log(spark, root)), Q.UNKNOWN_ACCOUNT_PAYMENTS_SQL)
    _check(spark, job, UNMATCHED_SCHEMA, expected)


def test_global_totals_changelog(spark):
    root = _log_folder(spark, FILES)
    job = _job()
    run_to_end(J.aggregate_changelog(_stream(spark, root), job, "payments",
                                     J.payment_totals_aggregate(), {}))
    expected = run_sql(spark, _views(spark, _batch_log(spark, root)), Q.PAYMENT_TOTALS_SQL)
    _check(spark, job, PAYMENT_TOTALS_SCHEMA, expected)
    changes = read_changes(spark, job, PAYMENT_TOTALS_SCHEMA)
    first = changes.where(F.col("batch_id") == 0).collect()
    assert len(first) == 1 and first[0]["is_add"]


def test_nested_distribution_changelog_with_restart(spark):
    root = _log_folder(spark, FILES[:2])
    job = _job()
    run_to_end(J.payment_count_distribution_changelog(_stream(spark, root), job))
    # more input arrives; the job resumes from its checkpoint
    more = _log_folder(spark, FILES[2:])
    for name in sorted(os.listdir(os.path.join(more, "log"))):
        os.link(os.path.join(more, "log", name),
                os.path.join(root, "log", f"{int(name[:4]) + 2:04d}.parquet"))
    run_to_end(J.payment_count_distribution_changelog(_stream(spark, root), job))
    expected = run_sql(spark, _views(spark, _batch_log(spark, root)), Q.PAYMENT_COUNT_DISTRIBUTION_SQL)
    _check(spark, job, DISTRIBUTION_SCHEMA, expected)
    batches = [r[0] for r in read_changes(spark, job, DISTRIBUTION_SCHEMA)
               .select("batch_id").distinct().collect()]
    assert sorted(batches) == list(range(len(batches)))


def test_status_totals_changelog(spark):
    root = _log_folder(spark, FILES)
    job = _job()
    run_to_end(J.aggregate_changelog(_stream(spark, root), job, "payments",
                                     J.status_totals_aggregate(), {"status": T.StringType()}))
    changes = read_changes(spark, job, STATUS_TOTALS_SCHEMA)
    # no status reaches 20 payments, so nothing ever qualifies
    assert changes.count() == 0


def test_failed_payments_changelog(spark):
    root = _log_folder(spark, FILES)
    job = _job()
    run_to_end(J.failed_payments_changelog(_stream(spark, root), job))
    rows = spark.read.parquet(job.changes).collect()
    assert [(r["is_add"], r["pay_id"]) for r in rows] == [(True, 4)]


def _count_having(having):
    return IncrementalAggregate(
        keys=["k"], accumulators=[Accumulator("n", F.count(F.lit(1)), add_merge, T.LongType())],
        finish=lambda a: {"k": a["k"], "n": a["n"]}, having=having)


def _run_steps(spark, agg, batches):
    state = spark.createDataFrame([], agg.state_schema({"k": T.StringType()}))
    out = []
    for rows in batches:
        delta = agg.batch_delta(spark.createDataFrame([(k,) for k in rows], "k STRING"))
        state, changes = agg.step(state, delta)
        state = spark.createDataFrame(state.collect(), state.schema)
        out.append({(r["is_add"], r["k"], r["n"]) for r in changes.collect()})
    return out


def test_worked_example_group_count(spark):
    batches = [["a", "b"], ["a"], ["a", "a", None]]
    plain = _run_steps(spark, _count_having(None), batches)
    assert plain == [{(True, "a", 1), (True, "b", 1)},
                     {(False, "a", 1), (True, "a", 2)},
                     {(False, "a", 2), (True, "a", 4), (True, None, 1)}]
    having = _run_steps(spark, _count_having(lambda r: r["n"] < 2), batches)
    assert having == [{(True, "a", 1), (True, "b", 1)}, {(False, "a", 1)}, {(True, None, 1)}]


def _query_changelog_folds(spark, sql, feeds, schema, result_key=None):
    root = _log_folder(spark, FILES)
    job = _job()
    run_to_end(J.query_changelog(_stream(spark, root), job, feeds, sql, result_key))
    expected = run_sql(spark, _views(spark, _batch_log(spark, root)), sql)
    _check(spark, job, schema, expected)


def test_keyed_query_changelog_outer_join(spark):
    feeds = {"payments": J.TableFeed("payments", key="account_id"),
             "accounts": J.TableFeed("accounts", key="account_id")}
    _query_changelog_folds(spark, Q.PAYMENTS_WITH_ACCOUNTS_SQL, feeds, OUTER_JOIN_SCHEMA,
                           result_key="account_id")


def test_keyless_query_changelog_nested_aggregate(spark):
    feeds = {"payments": J.TableFeed("payments")}
    _query_changelog_folds(spark, Q.PAYMENT_COUNT_DISTRIBUTION_SQL, feeds, DISTRIBUTION_SCHEMA)


def test_keyed_query_changelog_anti_join(spark):
    feeds = {"payments": J.TableFeed("payments", key="account_id"),
             "accounts": J.TableFeed("accounts", key="account_id")}
    _query_changelog_folds(spark, Q.UNKNOWN_ACCOUNT_PAYMENTS_SQL, feeds, UNMATCHED_SCHEMA,
                           result_key="account_id")


def _append_files(spark, root, files, first_index):
    more = _log_folder(spark, files)
    for name in sorted(os.listdir(os.path.join(more, "log"))):
        os.link(os.path.join(more, "log", name),
                os.path.join(root, "log", f"{int(name[:4]) + first_index:04d}.parquet"))


def test_typed_ingest_resumes_without_loss_or_repeat(spark):
    root = _log_folder(spark, FILES[:2])
    job = _job()
    run_to_end(J.ingest_topic(_stream(spark, root), "payments", job))
    _append_files(spark, root, FILES[2:], 2)
    run_to_end(J.ingest_topic(_stream(spark, root), "payments", job))
    got = J.read_ingested(spark, job, "payments")
    want = typed_topic(_batch_log(spark, root), "payments")
    assert Counter(got.collect()) == Counter(want.collect())
    quarantined = spark.read.parquet(f"{job.root}/quarantine").collect()
    assert [(r["msg_offset"], r["reason"]) for r in quarantined] == [(1, "not_json")]


def test_catalog_stream_resumes(spark):
    from rillet.operators import definitions as D
    from rillet.sources.tables import TABLE_DEFS_SCHEMA

    def defs(rows):
        return spark.createDataFrame([(s, q, None, v) for s, q, v in rows], TABLE_DEFS_SCHEMA)

    # Made-up definition messages: redefinitions, a bad one and a repeated delivery.
    batches = [
        [("s1", 1, '{"tblName":"t","filedNameList":["a"],"filedTypeList":["int"]}'),
         ("s2", 2, '{"tblName":"t","filedNameList":["b"],"filedTypeList":["long"]}')],
        [("s1", 3, '{"tblName":"t","filedNameList":["a","b"],"filedTypeList":["int","string"]}'),
         ("s1", 4, '{"tblName":"u","filedNameList":["a"],"filedTypeList":["boolean"]}')],
        [("s1", 3, '{"tblName":"t","filedNameList":["a","b"],"filedTypeList":["int","string"]}'),
         ("s1", 5, '{"tblName":"T","filedNameList":["x"],"filedTypeList":["Integer"]}')],
    ]
    folder = tempfile.mkdtemp(prefix="rillet-defs-")
    job = _job()
    for i, rows in enumerate(batches):
        defs(rows).coalesce(1).write.parquet(os.path.join(folder, f"b{i}"))
        for name in os.listdir(os.path.join(folder, f"b{i}")):
            if name.endswith(".parquet"):
                os.link(os.path.join(folder, f"b{i}", name), os.path.join(folder, f"{i:04d}.parquet"))
        stream = stream_parquet_folder(spark, folder, TABLE_DEFS_SCHEMA, max_files_per_trigger=1)
        run_to_end(J.maintain_catalog(stream, job))
    got = sorted(J.read_catalog(spark, job).collect())
    whole = defs([r for b in batches for r in b])
    assert got == sorted(D.catalog(D.validate_definitions(whole)).collect())
    bad = spark.read.parquet(f"{job.root}/quarantine").collect()
    assert [(r["seq"], r["error"]) for r in bad] == [(4, "bad_type")]
