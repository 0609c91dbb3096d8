from rillet.operators import definitions as D


def _log(spark, rows):
    return spark.createDataFrame(
        [(s, q, None, v) for s, q, v in rows],
        "session STRING, seq BIGINT, sent_at TIMESTAMP, value STRING")


def msg(name, names, types, extra=""):
    import json
    body = {"schema": "test", "tblName": name, "filedNameList": names, "filedTypeList": types}
    text = json.dumps(body)
    return text[:-1] + extra + "}" if extra else text


# Made-up definition messages for each validation outcome.
ROWS = [
    ("s1", 1, msg("t", ["id", "name"], ["Integer", "String"])),
    ("s1", 2, msg("all", list("abcdef"), ["INT", "Long", "float", "DOUBLE", "byte", "String"])),
    ("s1", 3, msg("t2", ["a"], ["boolean"])),
    ("s1", 4, msg("t3", ["a"], [" int"])),
    ("s1", 5, msg("t4", ["a", "b"], ["int"])),
    ("s1", 6, msg("", ["a"], ["int"])),
    ("s1", 7, msg("t5", [], [])),
    ("s1", 8, msg("t6", ["a", "A"], ["int", "int"])),
    ("s1", 9, "not json"),
    ("s1", 10, msg("t", ["id"], ["long"])),
    ("s1", 10, msg("t", ["id"], ["long"])),
    ("s1", 11, msg("t", ["x"], ["timestamp"])),
    ("s2", 12, msg("t", ["z"], ["string"], ', "extra": 1')),
    ("s1", 13, None),
    ("s1", 14, '[{"tblName":"t"}]'),
    ("s1", 15, '{"tblName":123,"filedNameList":["a"],"filedTypeList":["int"]}'),
]


def test_validation_reasons(spark):
    got = {r["seq"]: r for r in D.validate_definitions(_log(spark, ROWS)).collect()}
    assert len(got) == 15
    assert got[1]["error"] is None and got[1]["column_types"] == ["int", "string"]
    assert got[2]["column_types"] == ["int", "long", "float", "double", "byte", "string"]
    assert got[3]["error"] == "bad_type"
    assert got[4]["error"] == "bad_type"
    assert got[5]["error"] == "length_mismatch"
    assert got[6]["error"] == "no_table_name"
    assert got[7]["error"] == "no_columns"
    assert got[8]["error"] == "duplicate_column"
    assert got[9]["error"] == "not_json"
    assert got[11]["error"] == "bad_type" and got[11]["column_names"] is None
    assert got[12]["error"] is None
    assert got[13]["error"] == "not_json"
    assert got[14]["error"] == "not_json"
    assert got[15]["error"] == "no_table_name" and got[15]["table_name"] is None


def test_catalog_keeps_last_valid(spark):
    cat = {(r["session"], r["table_name"]): r for r in D.catalog(D.validate_definitions(_log(spark, ROWS))).collect()}
    assert cat[("s1", "t")]["seq"] == 10 and cat[("s1", "t")]["column_types"] == ["long"]
    assert cat[("s2", "t")]["column_names"] == ["z"]
    assert ("s1", "t2") not in cat


def test_text_after_a_definition(spark):
    whole = msg("t", ["a"], ["int"])
    rows = [("s", 1, whole + ",2]"), ("s", 2, whole + "," + whole + "]"), ("s", 3, whole + ',"x":2}'), ("s", 4, whole[:-1] + ',"tblName":"u"}')]
    found = {r["seq"]: r["error"] for r in D.validate_definitions(_log(spark, rows)).collect()}
    assert found == {1: "not_json", 2: "not_json", 3: "not_json", 4: None}


def test_columns_without_a_name_are_not_read(spark):
    rows = [("s", 1, msg("t", [None, "b"], ["int", "string"])), ("s", 2, msg("u", [None], ["int"]))]
    validated = D.validate_definitions(_log(spark, rows))
    assert [r["error"] for r in validated.collect()] == [None, None]
    assert [(r["column_names"], r["column_types"]) for r in D.readable_columns(validated).collect()] == [(["b"], ["string"])]


def test_catalog_merge_matches_whole_log(spark):
    log = _log(spark, ROWS)
    whole = sorted(D.catalog(D.validate_definitions(log)).collect())
    current = spark.createDataFrame([], D.catalog(D.validate_definitions(log)).schema)
    for lo, hi in ((0, 5), (5, 11), (11, 20)):
        part = log.where((log.seq >= lo) & (log.seq < hi))
        current = D.merge_catalog(current, D.validate_definitions(part))
    assert sorted(current.collect()) == whole


def test_decode_rows(spark):
    rows = D.definition_columns(D.decode_definitions(_log(spark, ROWS))).collect()
    by_seq = {}
    for r in rows:
        by_seq.setdefault(r["seq"], []).append(r)
    assert [(r["pos"], r["column_name"], r["type_name"]) for r in sorted(by_seq[5], key=lambda r: r["pos"])] == [
        (0, "a", "int"), (1, "b", None)]
    assert [(r["pos"], r["column_name"]) for r in by_seq[7]] == [(None, None)]
    assert 9 not in by_seq and 13 not in by_seq and 14 not in by_seq


def test_published_messages_validate(spark):
    cat = D.catalog(D.validate_definitions(_log(spark, ROWS)))
    published = cat.select("session", cat.seq, D.definition_message(cat).alias("value"))
    back = D.validate_definitions(published.selectExpr("session", "seq", "CAST(NULL AS TIMESTAMP) AS sent_at", "value"))
    pairs = {(r["seq"]): (r["column_names"], r["column_types"], r["error"]) for r in back.collect()}
    for r in cat.collect():
        assert pairs[r["seq"]] == (r["column_names"], r["column_types"], None)


def test_with_previous_across_buckets(spark):
    rows = [("k", i, f"v{i // 3}") for i in range(20)] + [("j", 5, "x"), ("j", 40, "y")]
    df = spark.createDataFrame(rows, "key STRING, seq BIGINT, value STRING")
    for width in (1, 4, 100):
        got = {(r["key"], r["seq"]): r["previous"]
               for r in D.with_previous(df, ["key"], "seq", "value", width).collect()}
        assert got[("k", 0)] is None and got[("j", 5)] is None
        assert got[("j", 40)] == "x"
        for i in range(1, 20):
            assert got[("k", i)] == f"v{(i - 1) // 3}"
