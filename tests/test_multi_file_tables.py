"""Streams over tables that consist of several files, and text after a JSON object."""

import os
import shutil

import pytest

from frames import rows_of_spark
from rillet.functions.json_decode import decode_json
from rillet.operators.definitions import decode_definitions
from rillet.plans import stream_queries as Q
from rillet.plans.topic_reports import approx_distinct


@pytest.fixture(scope="module")
def split_folder(spark, sf001, tmp_path_factory):
    """The tables of the streaming queries, each as a folder of four files."""
    folder = str(tmp_path_factory.mktemp("split"))
    for name in ("topic_messages", "table_defs"):
        table = spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
        table.repartition(4).write.parquet(os.path.join(folder, f"{name}.parquet"))
    for name in ("sessions", "sql_requests"):
        shutil.copy(os.path.join(sf001, f"{name}.parquet"), folder)
    return folder


@pytest.mark.parametrize("query", [
    Q.topic_scan, Q.payments_typed, Q.accounts_typed, Q.accounts_latest, Q.register_session_tables,
    Q.changelog_append, Q.changelog_aggregate, Q.changelog_outer_join, Q.changelog_sink_readback,
], ids=lambda q: q.__name__)
def test_stream_reads_every_file(spark, sf001, split_folder, query):
    want = rows_of_spark(query(spark, sf001))
    assert want
    assert rows_of_spark(query(spark, split_folder)) == want


@pytest.mark.parametrize("text, reason", [
    ('{"id":1}', None), ('{"id":1} \n', None), ('{"id":1,"x":{"y":"}"}}', None),
    ('{"id":1} x', "not_json"), ('{"id":1}}', "not_json"), ('{"id":1}{"id":2}', "not_json"),
    ('{"id":1},{"id":2}', "not_json"), ('{"id":1}] {}', "not_json"), ('{"id":"q","id":1}', "bad_field"),
])
def test_text_after_an_object(spark, text, reason):
    rows = spark.createDataFrame([(text,)], "value string")
    assert decode_json(rows, [("id", "INT")]).first()["malformed_reason"] == reason
    log = spark.createDataFrame([("s", 1, None, text)], "session string, seq long, sent_at timestamp, value string")
    assert decode_definitions(log).first()["decodes"] == (reason != "not_json")


def test_distinct_sketch_counts_the_empty_string(spark):
    rows = spark.createDataFrame([("",), ("a",), ("b",), (None,)], "k string")
    assert rows.agg(approx_distinct(rows.k)).first()[0] == 3
