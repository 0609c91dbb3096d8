"""Payments with the account of the moment, and messages seen before, over several micro-batches."""

import json
import random

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from frames import diff, rows_of_duckdb, rows_of_spark
from rillet.operators.as_of import with_latest_version
from rillet.plans import stream_queries as ST
from rillet.sources.tables import MESSAGE_ARRIVALS_SCHEMA, TOPIC_MESSAGES_SCHEMA, stream_parquet_folder
from rillet.streaming import deliveries
from rillet.streaming.changelog import ChangelogJob, run_to_end
from rillet.streaming.deliveries import new_messages
from rillet.streaming.ledger import read_ledger, write_ledger


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, scale):
    got = rows_of_spark(ST.payments_with_account(spark, data_dir(scale)))
    want = rows_of_duckdb(ST.PAYMENTS_WITH_ACCOUNT_DUCKDB, data_dir(scale), ["topic_messages", "message_arrivals"])
    assert got and got == want, diff(got, want)


def made_up_messages():
    """Messages in the order of their arrival, some of them delivered again later."""
    rng = random.Random(4)
    sent = []
    for i in range(120):
        if rng.random() < 0.3:
            body = {"account_id": rng.choice((1, 1, 2, 3, None)), "holder": f"h{i}", "tier": rng.choice(("gold", None)), "risk": i % 100}
            sent.append(("accounts", 0, i, json.dumps(body)))
        else:
            body = {"pay_id": i, "account_id": rng.choice((1, 1, 2, 4, None)), "amount": i / 2, "currency": "EUR", "status": "ok"}
            sent.append(("payments", i % 2, i, json.dumps(body) if i % 11 else "{bad"))
        if i % 7 == 0:
            sent.append(rng.choice(sent))
    return sent


def expected(sent):
    current, seen, rows = {}, set(), {}
    for topic, part, offset, value in sent:
        if (topic, part, offset) in seen or value == "{bad":
            continue
        seen.add((topic, part, offset))
        body = json.loads(value)
        if topic == "accounts":
            current[body["account_id"]] = (body["tier"], body["holder"], body["risk"], offset)
        else:
            version = current.get(body["account_id"]) if body["account_id"] is not None else None
            rows[body["pay_id"]] = version or (None,) * 4
    return rows


@pytest.mark.parametrize("cuts", [[], [50], [1, 20, 21, 90]])
def test_ledger_for_any_split_and_after_a_stop(spark, tmp_path, cuts):
    sent = made_up_messages()
    log = spark.createDataFrame([(*m[:3], None, None, m[3]) for m in sent], TOPIC_MESSAGES_SCHEMA)
    job, folder = ChangelogJob(f"{tmp_path}/job"), f"{tmp_path}/arrivals"
    bounds = [0, *cuts, len(sent)]
    for start, stop in zip(bounds[:-1], bounds[1:]):
        rows = [(n, 0, *sent[n][:3]) for n in range(start, stop)]
        spark.createDataFrame(rows, MESSAGE_ARRIVALS_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        if start != 1:  # the second file of a split waits until the job runs again
            run_to_end(write_ledger(stream_parquet_folder(spark, folder, MESSAGE_ARRIVALS_SCHEMA, 1), log, job))
    found = read_ledger(spark, job).collect()
    assert {r.pay_id: (r.tier, r.holder, r.risk, r.account_offset) for r in found} == expected(sent)
    assert len(found) == len(expected(sent))


def test_bucket_width_does_not_matter(spark):
    rng = random.Random(6)
    order = rng.sample(range(1000), 300)
    rows = spark.createDataFrame([(rng.choice((1, 2, None)), n) for n in order[:200]], "k int, n long")
    versions = spark.createDataFrame([(rng.choice((1, 2, None)), n, f"v{n}") for n in order[200:]], "k int, n long, version string")
    known = versions.collect()
    for width in (1, 30, 5000):
        for r in with_latest_version(rows, versions, "k", "n", width).collect():
            before = [v for v in known if v.k is not None and v.k == r.k and v.n < r.n]
            assert r.version == (max(before, key=lambda v: v.n).version if before else None)


def test_messages_seen_before(spark, tmp_path, monkeypatch):
    """Offsets in any order: each message is new once, a batch that runs again gives the same, full blocks lose their bitmap."""
    rng = random.Random(2)
    offsets = [*range(1, 32_769), *rng.sample(range(32_769, 200_000), 3000), 0]
    rng.shuffle(offsets)
    job, seen = ChangelogJob(str(tmp_path)), set()
    for batch_id, start in enumerate(range(0, len(offsets), 9000)):
        here = offsets[start:start + 9000]
        again = rng.sample(offsets[:start], 500) if start else here[:500]
        batch = spark.createDataFrame([("t", 0, o) for o in here + again], "topic string, msg_partition int, msg_offset long")
        for _ in range(2):
            found = [r.msg_offset for r in new_messages(job, batch, batch_id).collect()]
            assert len(found) == len(here) and set(found) == set(here) - seen
        seen |= set(here)
    state = job.read_state(spark, "seen", batch_id + 1, deliveries.SEEN_SCHEMA)
    assert [r.block for r in state.where(F.col("bits").isNull()).collect()] == [1]
