"""Drafted definitions and the fit of declared columns."""

import pytest
from frames import diff
from rillet.operators import definitions as D
from rillet.operators.drafts import declared_fit, draft_columns, draft_definitions, field_counts
from rillet.sources.tables import TOPIC_MESSAGES_SCHEMA

TABLES = ["topic_messages", "table_defs", "sql_requests", "sessions"]


@pytest.fixture
def counts(spark):
    """Made-up messages with odd keys and values, some delivered twice."""
    values = ['{"id":1,"Name":"a","":7,"x":1.5,"deep":{"a":1,"a":2}}', '{"id":2,"id":3,"name":null,"x":1}', '{"id":"4","name":"b"}',
              '{"id":5,"Name":"c","big":18446744073709551616}', '{"id":300} ', '{"id":6},2]', "[1]", "null", "", None, '{"id"']
    rows = [("t", 0, i, None, None, v) for i, v in enumerate(values)]
    return field_counts(spark.createDataFrame(rows + rows[:4] + [("empty", 0, 0, None, None, "{}")], TOPIC_MESSAGES_SCHEMA))


def test_drafted_columns(counts):
    found = {r.column_name: (r.type_name, r.n_values, r.n_misfit) for r in draft_columns(counts, readable=80).collect()}
    assert found == {"id": ("long", 5, 1), "Name": ("string", 2, 0), "x": ("double", 2, 0), "deep": ("string", 1, 0), "big": ("double", 1, 0)}
    assert "id" in {r.column_name for r in draft_columns(counts, filled=100).collect()}


def test_drafted_definitions_are_valid(spark, counts):
    drafted = draft_definitions(draft_columns(counts))
    messages = drafted.select(D.definition_message(drafted).alias("value")).collect()
    log = spark.createDataFrame([("s", i, None, r.value) for i, r in enumerate(messages)], "session string, seq long, sent_at timestamp, value string")
    checked = D.validate_definitions(log).collect()
    assert [(r.table_name, r.error) for r in checked] == [("t", None)]


def test_fit(spark, counts):
    catalog = spark.createDataFrame([("s", "t", ["id", "x", "NAME", None], ["byte", "int", "string", "int"]), ("s", "none", ["a"], ["int"])],
                                    "session string, table_name string, column_names array<string>, column_types array<string>")
    found = {(r.table_name, r.column_name): (r.n_objects, r.n_filled, r.n_misfit) for r in declared_fit(catalog, counts).collect()}
    assert found == {("t", "id"): (5, 5, 2), ("t", "x"): (5, 2, 1), ("t", "NAME"): (5, 0, 0), ("none", "a"): (0, 0, 0)}
