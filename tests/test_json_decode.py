from collections import Counter

from pyspark.sql import functions as F

from rillet.functions.json_decode import decode_json

COLUMNS = [("id", "INT"), ("name", "STRING"), ("b", "TINYINT"), ("d", "DOUBLE")]

# Made-up messages covering each way a payload can be well formed or malformed.
CASES = [
    ('{"id":1,"name":"a"}', (1, "a", None, None), None),
    ('{"id":2}', (2, None, None, None), None),
    ('{"id":null,"name":"c","x":1}', (None, "c", None, None), None),
    ('{"ID":7,"name":{"a":1}}', (None, '{"a":1}', None, None), None),
    ('{"id":1,"d":3}', (1, None, None, 3.0), None),
    ('{"id":1,"b":-128}', (1, None, -128, None), None),
    ('{"id":"4","name":"d"}', None, "bad_field"),
    ('{"id":5.7,"name":6}', None, "bad_field"),
    ('{"id":3000000000,"name":"f"}', None, "bad_field"),
    ('{"id":1,"b":200}', None, "bad_field"),
    ('{"d":"1.5"}', None, "bad_field"),
    ('{"d":"NaN"}', None, "bad_field"),
    ('{"d":NaN}', None, "not_json"),
    ('{bad', None, "not_json"),
    ("{'id':1}", None, "not_json"),
    ("   ", None, "not_json"),
    ('[{"id":1}]', None, "not_object"),
    ("null", None, "not_object"),
    ('"text"', None, "not_object"),
    ('{"id":1,"id":2}', (2, None, None, None), None),
    # Text that closes an array or object put around it.
    ('{"id":1},2]', None, "not_json"),
    ('{"id":1},{"id":2}]', None, "not_json"),
    ('{"id":1},"x":2}', None, "not_json"),
    ("5,6]", None, "not_json"),
    ("", None, "empty"),
    (None, None, "empty"),
]


def test_decode_cases(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _, _) in enumerate(CASES)], "k INT, value STRING")
    out = {r["k"]: r for r in decode_json(df, COLUMNS, keep=["k"]).collect()}
    for i, (value, expected, reason) in enumerate(CASES):
        row = out[i]
        assert row["malformed_reason"] == reason, value
        if expected is not None:
            assert (row["id"], row["name"], row["b"], row["d"]) == expected, value
        else:
            assert (row["id"], row["name"], row["b"], row["d"]) == (None, None, None, None)


def test_tinyint_type(spark):
    df = spark.createDataFrame([('{"b":7}',)], "value STRING")
    out = decode_json(df, [("b", "TINYINT")])
    assert dict(out.dtypes)["b"] == "tinyint"
    assert out.where(F.col("b") == 7).count() == 1


def test_declared_table_error_policies(spark):
    import pytest
    from rillet.operators.topics import declared_table
    from rillet.sources.tables import TOPIC_MESSAGES_SCHEMA
    # Made-up topic log: a good message, a repeated delivery and a malformed one.
    log = spark.createDataFrame([
        ("t", 0, 0, None, None, '{"id":1}'), ("t", 0, 0, None, None, '{"id":1}'),
        ("t", 0, 1, None, None, '{"id":"x"}'), ("other", 0, 0, None, None, '{"id":9}'),
    ], TOPIC_MESSAGES_SCHEMA)
    columns = [("id", "INT")]
    assert [r["id"] for r in declared_table(log, "t", columns).collect()] == [1]
    kept = sorted(declared_table(log, "t", columns, "keep").collect())
    assert [(r["msg_offset"], r["id"], r["malformed_reason"]) for r in kept] == [
        (0, 1, None), (1, None, "bad_field")]
    with pytest.raises(Exception, match="offset 1"):
        declared_table(log, "t", columns, "fail").collect()
    with pytest.raises(ValueError):
        declared_table(log, "t", columns, "ignore")


def test_published_payments_read_back_exactly(spark):
    from conftest import data_dir
    from rillet.operators.topics import PAYMENTS
    from rillet.plans import topic_reports as R
    for scale in ("sf0.01", "odd"):
        folder = data_dir(scale)
        published = R.payments_publish(spark, folder)
        back = decode_json(published, PAYMENTS, keep=["msg_partition", "msg_offset"])
        assert back.where(F.col("malformed_reason").isNotNull()).count() == 0
        typed = R.payments_typed(spark, folder)
        cols = ["msg_partition", "msg_offset"] + [c for c, _ in PAYMENTS]
        assert Counter(back.select(*cols).collect()) == Counter(typed.select(*cols).collect())
