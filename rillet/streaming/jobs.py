"""Streaming jobs over the topic log and the definition log.

Every job reads its log as a stream with a checkpoint, leaves out repeated deliveries, and hands each micro-batch to ``foreachBatch``. The batch's
typed input is first written under the job's folder and read back, so the rest of the batch
works from stable files (and the same files are the input history later batches join with).
Outputs are written per batch id and overwritten on replay, so a restart from the checkpoint
neither loses nor repeats anything.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rillet.functions.json_decode import decode_json
from rillet.functions.types import Columns, struct_type
from rillet.operators import definitions as D
from rillet.operators.topics import MESSAGE_KEY, TOPIC_COLUMNS
from rillet.streaming.buckets import BucketedTable
from rillet.streaming.deliveries import run_on_messages
from rillet.streaming.changelog import (
    Accumulator, ChangelogJob, IncrementalAggregate, IS_ADD, add_merge, max_merge, min_merge,
    nullable_add_merge, signed_rows)

PAYMENT_KEYS = ["pay_id", "account_id", "amount"]


def typed_rows(messages: DataFrame, topic: str, columns: Columns | None = None) -> DataFrame:
    """Well-formed messages of ``topic`` in a batch of distinct messages, typed."""
    columns = columns if columns is not None else TOPIC_COLUMNS[topic]
    rows = messages.where(F.col("topic") == F.lit(topic))
    decoded = decode_json(rows, columns, keep=["msg_partition", "msg_offset"])
    return decoded.where(F.col("malformed_reason").isNull()).drop("malformed_reason")


def _stage(spark: SparkSession, job: ChangelogJob, rows: DataFrame, name: str,
           batch_id: int) -> DataFrame:
    path = f"{job.state_folder(name)}/batch_id={batch_id}"
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


# ---------------------------------------------------------------- typed topic ingest

def ingest_topic(log_stream: DataFrame, topic: str, job: ChangelogJob,
                 columns: Columns | None = None) -> StreamingQuery:
    """Append the typed rows of ``topic`` to ``<root>/typed`` and its malformed messages,
    with their reason, to ``<root>/quarantine``; one folder per micro-batch."""
    columns = columns if columns is not None else TOPIC_COLUMNS[topic]

    spark = log_stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = _stage(spark, job, decode_json(batch, columns, keep=MESSAGE_KEY,
                                                 raw_as="__message"), "decoded", batch_id)
        (decoded.where(F.col("malformed_reason").isNull())
         .select("msg_partition", "msg_offset", *[c for c, _ in columns])
         .write.mode("overwrite").parquet(f"{job.root}/typed/batch_id={batch_id}"))
        (decoded.where(F.col("malformed_reason").isNotNull())
         .select(*MESSAGE_KEY, F.col("malformed_reason").alias("reason"),
                 F.col("__message").alias("value"))
         .write.mode("overwrite").parquet(f"{job.root}/quarantine/batch_id={batch_id}"))

    return run_on_messages(job, log_stream, [topic], handle)


def read_ingested(spark: SparkSession, job: ChangelogJob, topic: str,
                  columns: Columns | None = None) -> DataFrame:
    columns = columns if columns is not None else TOPIC_COLUMNS[topic]
    schema = T.StructType([T.StructField("msg_partition", T.IntegerType()),
                           T.StructField("msg_offset", T.LongType())]
                          + struct_type(columns).fields
                          + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).parquet(f"{job.root}/typed").drop("batch_id")


def scan_topics(log_stream: DataFrame, job: ChangelogJob) -> StreamingQuery:
    """Raw messages of every topic, each once, in ``<root>/messages``; one folder per micro-batch."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        (batch.select(*MESSAGE_KEY, "value").write.mode("overwrite")
         .parquet(f"{job.root}/messages/batch_id={batch_id}"))

    return run_on_messages(job, log_stream, None, handle)


# ---------------------------------------------------------------- changelogs

def failed_payments_changelog(log_stream: DataFrame, job: ChangelogJob) -> StreamingQuery:
    """Insert-only query (failed payments) as a changelog: every change is an add."""
    return append_changelog(log_stream, job, "payments", lambda payments: payments.where(
        F.col("status") == "failed").select(*PAYMENT_KEYS))


def accumulated(job: ChangelogJob, name: str, agg: IncrementalAggregate, key_types: dict[str, T.DataType]) -> BucketedTable:
    """The accumulators that a job keeps for ``agg``, one row per group."""
    schema = agg.state_schema(key_types)
    return BucketedTable(job.state_folder(name), schema, schema.fieldNames()[:-len(agg.accumulators)])


def merge_delta(state: BucketedTable, agg: IncrementalAggregate, delta: DataFrame, batch_id: int) -> DataFrame:
    """Merge a batch's written accumulators into ``state``, rewriting only their buckets; return the changes."""
    touched = state.buckets_of(delta)
    merged, changes = agg.step(state.before(delta.sparkSession, batch_id, touched), delta)
    state.replace(merged, batch_id, touched)
    return changes


def aggregate_changelog(log_stream: DataFrame, job: ChangelogJob, topic: str,
                        agg: IncrementalAggregate, key_types: dict[str, T.DataType]) -> StreamingQuery:
    """Changelog of a grouped aggregate over typed rows of ``topic``."""
    spark = log_stream.sparkSession
    state = accumulated(job, "accumulators", agg, key_types)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Only the batch's per-key accumulators are written: O(keys touched), not O(rows).
        delta = _stage(spark, job, agg.batch_delta(typed_rows(batch, topic)), "delta", batch_id)
        job.write_changes(merge_delta(state, agg, delta, batch_id), batch_id)

    return run_on_messages(job, log_stream, [topic], handle)


def status_totals_aggregate() -> IncrementalAggregate:
    """Per status: n = COUNT(*), total = SUM(amount) exact in DECIMAL(28,2), as double;
    kept when n >= 20 AND total > 0."""
    dec = T.DecimalType(38, 2)
    return IncrementalAggregate(
        keys=["status"],
        accumulators=[
            Accumulator("n", F.count(F.lit(1)), add_merge, T.LongType()),
            Accumulator("s", F.sum(F.col("amount").cast(T.DecimalType(28, 2))),
                        nullable_add_merge, dec),
        ],
        finish=lambda a: {"status": a["status"], "n": a["n"],
                          "total": a["s"].cast("double")},
        having=lambda r: (r["n"] >= 20) & (r["total"] > 0))


def payment_totals_aggregate() -> IncrementalAggregate:
    """Whole-topic totals: count, non-null amounts, sum, mean, min and max."""
    amount = F.col("amount")
    return IncrementalAggregate(
        keys=[],
        accumulators=[
            Accumulator("n", F.count(F.lit(1)), add_merge, T.LongType()),
            Accumulator("n_amount", F.count(amount), add_merge, T.LongType()),
            Accumulator("s", F.sum(amount), nullable_add_merge, T.DoubleType()),
            Accumulator("mn", F.min(amount), min_merge, T.DoubleType()),
            Accumulator("mx", F.max(amount), max_merge, T.DoubleType()),
        ],
        finish=lambda a: {"n": a["n"], "n_amount": a["n_amount"], "total": a["s"],
                          "avg_amount": F.when(a["n_amount"] > 0, a["s"] / a["n_amount"]),
                          "min_amount": a["mn"], "max_amount": a["mx"]})


def payment_count_distribution_changelog(log_stream: DataFrame, job: ChangelogJob) -> StreamingQuery:
    """Changelog of a nested aggregate: payments per account, then accounts per count.

    The inner aggregate's own changes (old count withdrawn, new count added per touched
    account) are the delta of the outer one, so no level is recomputed from history.
    """
    spark = log_stream.sparkSession
    inner = IncrementalAggregate(
        keys=["account_id"],
        accumulators=[Accumulator("n", F.count(F.lit(1)), add_merge, T.LongType())],
        finish=lambda a: {"account_id": a["account_id"], "n_payments": a["n"]})
    outer = IncrementalAggregate(
        keys=["n_payments"],
        accumulators=[Accumulator("k", F.sum("w"), add_merge, T.LongType())],
        finish=lambda a: {"n_payments": a["n_payments"], "n_accounts": a["k"]},
        having=lambda r: r["n_accounts"] > 0)
    per_account = accumulated(job, "per_account", inner, {"account_id": T.LongType()})
    per_count = accumulated(job, "per_count", outer, {"n_payments": T.LongType()})

    def handle(batch: DataFrame, batch_id: int) -> None:
        delta = _stage(spark, job, inner.batch_delta(typed_rows(batch, "payments")), "delta",
                       batch_id)
        inner_changes = merge_delta(per_account, inner, delta, batch_id)
        weighted = inner_changes.select(
            "n_payments", F.when(F.col(IS_ADD), F.lit(1)).otherwise(F.lit(-1)).alias("w"))
        moved = _stage(spark, job, outer.batch_delta(weighted), "moved_accounts", batch_id)
        job.write_changes(merge_delta(per_count, outer, moved, batch_id), batch_id)

    return run_on_messages(job, log_stream, ["payments"], handle)


def _payments_and_accounts(spark: SparkSession, job: ChangelogJob, batch: DataFrame,
                           batch_id: int) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """This batch's payments and account versions, and those of earlier batches.

    Both topics are staged as one table (``kind`` tells them apart) in one write. Joins read it
    back, so both sides are shuffled by account and a busy account can be split among tasks.
    """
    payments = (typed_rows(batch, "payments").select(*PAYMENT_KEYS)
                .withColumn("kind", F.lit("p")))
    accounts = (typed_rows(batch, "accounts").select("account_id", "tier", "holder")
                .withColumn("kind", F.lit("a")))
    staged = _stage(spark, job, payments.unionByName(accounts, allowMissingColumns=True), "input", batch_id)
    earlier = job.history(spark, "input", batch_id, staged.schema)
    new_p, old_p = (rows.where(F.col("kind") == "p").select(*PAYMENT_KEYS) for rows in (staged, earlier))
    new_a, old_a = (rows.where(F.col("kind") == "a").select("account_id", "tier", "holder")
                    for rows in (staged, earlier))
    return new_p, new_a, old_p, old_a


def _no_longer_unmatched(spark: SparkSession, job: ChangelogJob, batch_id: int, new_a: DataFrame,
                         old_p: DataFrame, old_a: DataFrame) -> DataFrame:
    """Earlier payments of accounts whose first message arrived in this batch."""
    if batch_id == 0:
        return old_p
    first = new_a.select("account_id").join(old_a.select("account_id"), "account_id", "left_anti")
    return old_p.join(_stage(spark, job, first, "first_accounts", batch_id), "account_id", "left_semi").select(*PAYMENT_KEYS)


def payments_with_accounts_changelog(log_stream: DataFrame, job: ChangelogJob) -> StreamingQuery:
    """Changelog of payments LEFT JOIN account versions, maintained by delta joins.

    Per batch: new payments join all account versions, old payments join the new versions,
    new payments without any match are added padded, and old padded rows are withdrawn when
    their account's first message arrives.
    """
    spark = log_stream.sparkSession

    def padded(payments: DataFrame) -> DataFrame:
        missing = F.lit(None).cast("string")
        return payments.select(*PAYMENT_KEYS, missing.alias("tier"), missing.alias("holder"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        new_p, new_a, old_p, old_a = _payments_and_accounts(spark, job, batch, batch_id)
        all_a = old_a.unionByName(new_a)
        cols = [*PAYMENT_KEYS, "tier", "holder"]
        # An outer join pads the new payments without a match.
        joined_new = new_p.join(all_a, "account_id", "left").select(*cols)
        joined_old = old_p.join(new_a, "account_id").select(*cols)
        gone = _no_longer_unmatched(spark, job, batch_id, new_a, old_p, old_a)
        job.write_changes(signed_rows(joined_new.unionByName(joined_old), True)
                          .unionByName(signed_rows(padded(gone), False)), batch_id)

    return run_on_messages(job, log_stream, ["payments", "accounts"], handle)


def unmatched_payments_changelog(log_stream: DataFrame, job: ChangelogJob) -> StreamingQuery:
    """Changelog of payments with no account message yet (NOT EXISTS on account_id)."""
    spark = log_stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        new_p, new_a, old_p, old_a = _payments_and_accounts(spark, job, batch, batch_id)
        known = old_a.select("account_id").unionByName(new_a.select("account_id"))
        added = new_p.join(known, "account_id", "left_anti").select(*PAYMENT_KEYS)
        gone = _no_longer_unmatched(spark, job, batch_id, new_a, old_p, old_a)
        job.write_changes(signed_rows(added, True).unionByName(signed_rows(gone, False)), batch_id)

    return run_on_messages(job, log_stream, ["payments", "accounts"], handle)


# ---------------------------------------------------------------- account table upsert

ACCOUNT_COLUMNS = ["holder", "tier", "country", "risk", "opened_us"]


def accounts_upsert() -> IncrementalAggregate:
    newest = F.struct("msg_offset", *ACCOUNT_COLUMNS)
    newest_type = T.StructType([T.StructField("msg_offset", T.LongType())] + [
        f for f in struct_type(TOPIC_COLUMNS["accounts"]).fields if f.name in ACCOUNT_COLUMNS])
    return IncrementalAggregate(
        keys=["account_id"],
        accumulators=[Accumulator("newest", F.max(newest), max_merge, newest_type),
                      Accumulator("n_versions", F.count(F.lit(1)), add_merge, T.LongType())],
        finish=lambda a: {"account_id": a["account_id"],
                          **{c: a["newest"][c] for c in ACCOUNT_COLUMNS},
                          "msg_offset": a["newest"]["msg_offset"],
                          "n_versions": a["n_versions"]})


def upsert_accounts(log_stream: DataFrame, job: ChangelogJob) -> StreamingQuery:
    """Merge each micro-batch of the accounts topic into a per-account table of the newest
    version (greatest offset) and the number of versions."""
    spark = log_stream.sparkSession
    agg = accounts_upsert()
    accounts = accumulated(job, "accounts", agg, {"account_id": T.LongType()})

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = typed_rows(batch, "accounts").where(F.col("account_id").isNotNull())
        delta = _stage(spark, job, agg.batch_delta(rows), "delta", batch_id)
        merge_delta(accounts, agg, delta, batch_id)

    return run_on_messages(job, log_stream, ["accounts"], handle)


def latest_state(spark: SparkSession, job: ChangelogJob, name: str,
                 schema: T.StructType) -> DataFrame:
    """State written by the last micro-batch."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    states = spark.read.schema(full).parquet(job.state_folder(name))
    last = states.agg(F.max("batch_id")).first()[0]
    return states.where(F.col("batch_id") == F.lit(last)).drop("batch_id")


def read_accounts_table(spark: SparkSession, job: ChangelogJob) -> DataFrame:
    agg = accounts_upsert()
    state = accumulated(job, "accounts", agg, {"account_id": T.LongType()}).latest(spark)
    out = agg.finish({"account_id": F.col("account_id"), "newest": F.col("newest"),
                      "n_versions": F.col("n_versions")})
    return state.select(*[c.alias(n) for n, c in out.items()])


# ---------------------------------------------------------------- session catalog

CATALOG_SCHEMA = T.StructType([
    T.StructField("session", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("namespace", T.StringType()),
    T.StructField("column_names", T.ArrayType(T.StringType())),
    T.StructField("column_types", T.ArrayType(T.StringType())),
])


def maintain_catalog(defs_stream: DataFrame, job: ChangelogJob) -> StreamingQuery:
    """Keep each session's catalog from the definition log.

    Per micro-batch: validate, write bad definitions with their reason to
    ``<root>/quarantine``, and merge valid ones into the catalog (greatest seq wins per
    session and exact table name), written as the state of that batch.
    """
    spark = defs_stream.sparkSession
    stream = defs_stream.dropDuplicates(["seq"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        validated = _stage(spark, job, D.validate_definitions(batch), "validated", batch_id)
        (validated.where(F.col("error").isNotNull())
         .select("session", "seq", "table_name", "error")
         .write.mode("overwrite").parquet(f"{job.root}/quarantine/batch_id={batch_id}"))
        old = job.read_state(spark, "catalog", batch_id, CATALOG_SCHEMA)
        job.write_state(spark, D.merge_catalog(old, validated), "catalog", batch_id)

    return job.run(stream, handle)


def read_catalog(spark: SparkSession, job: ChangelogJob) -> DataFrame:
    return latest_state(spark, job, "catalog", CATALOG_SCHEMA)


# ---------------------------------------------------------------- generic changelogs

def append_changelog(log_stream: DataFrame, job: ChangelogJob, topic: str,
                     query: Callable[[DataFrame], DataFrame]) -> StreamingQuery:
    """Changelog of an insert-only ``query`` (filters, projections, unnest) over the typed rows of
    ``topic``: every result row is an add, and a micro-batch reads its own messages only."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        job.write_changes(signed_rows(query(typed_rows(batch, topic)), True), batch_id)

    return run_on_messages(job, log_stream, [topic], handle)


class TableFeed:
    """A view of a query: the topic it is read from, its declared columns and, for keyed
    changelogs, the column that partitions the query (rows of different keys never meet)."""

    def __init__(self, topic: str, columns: Columns | None = None, key: str | None = None):
        self.topic = topic
        self.columns = columns if columns is not None else TOPIC_COLUMNS[topic]
        self.key = key


def _folder_name(name: str) -> str:
    return "table_" + "".join(ch if ch.isalnum() or ch == "_" else "_" for ch in name)


def query_changelog(log_stream: DataFrame, job: ChangelogJob, tables: dict[str, TableFeed],
                    sql: str, result_key: str | None = None) -> StreamingQuery:
    """Changelog of any query over topic tables: each micro-batch re-evaluates the query and
    diffs it with the previous result (``exceptAll`` both ways).

    Without ``result_key`` every batch recomputes the query over all input so far. With it —
    the output column that carries the partitioning key of every feed — only keys touched by
    the batch are recomputed: inputs and the stored result are restricted to those keys with
    a null-safe semi join, and the rest of the stored result is kept as it is.
    """
    from rillet.plans.session_sql import run_sql

    spark = log_stream.sparkSession
    topics = sorted({feed.topic for feed in tables.values()})
    keyed = result_key is not None

    def handle(batch: DataFrame, batch_id: int) -> None:
        new_rows, history = {}, {}
        for name, feed in tables.items():
            folder = _folder_name(name)
            rows = typed_rows(batch, feed.topic, feed.columns).drop("msg_partition", "msg_offset")
            new_rows[name] = _stage(spark, job, rows, folder, batch_id)
            history[name] = job.history(spark, folder, batch_id + 1, new_rows[name].schema)
        inputs = history
        touched = None
        if keyed:
            keys = [new_rows[n].select(F.col(f.key).alias("__key")) for n, f in tables.items()]
            touched = keys[0]
            for k in keys[1:]:
                touched = touched.unionByName(k)
            touched = _stage(spark, job, touched.distinct(), "touched_keys", batch_id)
            inputs = {n: history[n].join(touched, history[n][f.key].eqNullSafe(touched["__key"]),
                                         "left_semi") for n, f in tables.items()}
        result = run_sql(spark, inputs, sql)
        result = _stage(spark, job, result, "recomputed", batch_id)
        old = job.read_state(spark, "result", batch_id, result.schema)
        if keyed:
            on = old[result_key].eqNullSafe(touched["__key"])
            old_part = old.join(touched, on, "left_semi")
            kept = old.join(touched, on, "left_anti")
            new_result = kept.unionByName(result)
        else:
            old_part, new_result = old, result
        changes = (signed_rows(result.exceptAll(old_part), True)
                   .unionByName(signed_rows(old_part.exceptAll(result), False)))
        job.write_changes(changes, batch_id)
        job.write_state(spark, new_result, "result", batch_id)

    return run_on_messages(job, log_stream, topics, handle)
