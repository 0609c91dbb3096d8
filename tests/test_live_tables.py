"""Live summaries and account histories over several micro-batches, and tables kept in buckets."""

import json
import math
import random
import statistics
from collections import Counter
from datetime import datetime, timedelta

import pytest

from conftest import data_dir
from frames import diff, rows_of_duckdb, rows_of_spark
from rillet.operators.periods import periods
from rillet.plans import stream_queries as ST
from rillet.sources.tables import TOPIC_MESSAGES_SCHEMA, stream_parquet_folder
from rillet.streaming.changelog import ChangelogJob, read_changes, run_to_end
from rillet.streaming.history import maintain_account_history, read_account_history
from rillet.streaming.summaries import metric_summary_changelog

START = datetime(2026, 3, 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", [(ST.changelog_metric_summary, ST.METRIC_SUMMARY_DUCKDB),
                                        (ST.accounts_history, ST.ACCOUNTS_HISTORY_DUCKDB)])
def test_matches_duckdb(spark, scale, query, sql):
    got, want = rows_of_spark(query(spark, data_dir(scale))), rows_of_duckdb(sql, data_dir(scale), ["topic_messages"])
    assert got and got == want, diff(got, want)


def feed(spark, folder, messages, start_job):
    """Hand each list of (topic, partition, offset, value) to a job that stops after it, and yield after each."""
    for part in messages:
        rows = [(t, p, o, None, START + timedelta(seconds=o), v) for t, p, o, v in part]
        spark.createDataFrame(rows, TOPIC_MESSAGES_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        run_to_end(start_job(stream_parquet_folder(spark, folder, TOPIC_MESSAGES_SCHEMA, 1)))
        yield part


def test_summary_equals_the_query_after_every_batch(spark, tmp_path):
    rng = random.Random(8)
    readings = [{"metric": rng.choice(("heat", "heat", "dust", None)), "device_id": rng.choice((1, 2, 3, None)),
                 "value": rng.choice((None, 1000.5, 1000.25, -3.0, rng.randrange(99)))} for _ in range(60)]
    sent = [("readings", 0, i, json.dumps(r)) for i, r in enumerate(readings)]
    batches = [sent[:1], sent[1:30], sent[20:31] + [("readings", 1, 0, "{bad")], sent[31:]]
    job, so_far = ChangelogJob(f"{tmp_path}/job"), {}
    for part in feed(spark, f"{tmp_path}/log", batches, lambda log: metric_summary_changelog(log, job)):
        so_far.update({o: json.loads(v) for _, p, o, v in part if p == 0})
        folded = Counter()
        for r in read_changes(spark, job, ST.METRIC_SUMMARY_SCHEMA).collect():
            folded[(r.metric, r.n, r.n_devices, r.avg_value, r.stddev_value)] += 1 if r.is_add else -1
        assert min(folded.values()) >= 0
        found = {row[0]: row[1:] for row in (+folded).elements()}
        assert len(found) == (+folded).total() == len({r["metric"] for r in so_far.values()})
        for metric, (n, devices, avg, spread) in found.items():
            here = [r for r in so_far.values() if r["metric"] == metric]
            values = [r["value"] for r in here if r["value"] is not None]
            assert (n, devices) == (len(here), len({r["device_id"] for r in here} - {None}))
            assert avg is None if not values else math.isclose(avg, statistics.mean(values), rel_tol=1e-9)
            assert spread is None if len(values) < 2 else math.isclose(spread, statistics.stdev(values), rel_tol=1e-9, abs_tol=1e-9)


def expected_periods(versions):
    """Periods by hand: {(partition, offset): (account, tier, next offset, versions)}."""
    rows = {}
    for account in {v[0] for v in versions}:
        open_period = None
        for _, offset, part, tier in sorted((v for v in versions if v[0] == account), key=lambda v: v[1:3]):
            if open_period and rows[open_period][1] == tier:
                rows[open_period][3] += 1
                continue
            if open_period:
                rows[open_period][2] = offset
            open_period = (part, offset)
            rows[open_period] = [account, tier, None, 1]
    return rows


def made_up_versions(rng, n):
    return [(rng.choice((1, 1, 1, 2, 3)), i // 2, i % 2, rng.choice(("gold", "basic", None))) for i in range(n)]


def test_history_for_versions_in_any_order(spark, tmp_path):
    rng = random.Random(3)
    versions = made_up_versions(rng, 50)
    sent = [("accounts", part, offset, json.dumps({"account_id": a, "tier": tier})) for a, offset, part, tier in versions]
    rng.shuffle(sent)
    job, seen = ChangelogJob(f"{tmp_path}/job"), set()
    for part in feed(spark, f"{tmp_path}/log", [sent[:20], sent[10:21], sent[21:]], lambda log: maintain_account_history(log, job)):
        seen |= {(p, o) for _, p, o, _ in part}
        found = read_account_history(spark, job).collect()
        assert {(r.msg_partition, r.from_offset): [r.account_id, r.tier, r.to_offset, r.n_versions] for r in found} == \
            expected_periods([v for v in versions if (v[2], v[1]) in seen])
        assert all(r.changed_at == START + timedelta(seconds=r.from_offset) for r in found)


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_periods_do_not_depend_on_the_bucket_width(spark, width):
    versions = made_up_versions(random.Random(5), 80)
    rows = spark.createDataFrame([(a, p, o, START, t) for a, o, p, t in versions],
                                 "id int, msg_partition int, msg_offset long, produced_at timestamp, tier string")
    found = periods(rows, "id", ["tier"], width).collect()
    assert {(r.msg_partition, r.from_offset): [r.id, r.tier, r.to_offset, r.n_versions] for r in found} == expected_periods(versions)
