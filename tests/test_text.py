from rillet.operators import text as X
from rillet.sources.word_index import find_word, read_index, write_index

# Tokenizer cases: text, word tokens, whitespace tokens.
TOKEN_CASES = [
    ("  To be, to_be", ["To", "be", "to_be"], ["To", "be,", "to_be"]),
    ("café don't 3.14", ["caf", "don", "t", "3", "14"], ["café", "don't", "3.14"]),
    ("a\x0bb\xa0c\td", ["a", "b", "c", "d"], ["a\x0bb\xa0c", "d"]),
    ("数据 x", ["x"], ["数据", "x"]),
    ("", [], []),
]


def _tokens(spark, kind):
    lines = spark.createDataFrame([(i, 1, t) for i, (t, _, _) in enumerate(TOKEN_CASES)],
                                  "file_id BIGINT, line_no BIGINT, value STRING")
    got = {}
    for r in X.tokenize_lines(lines, kind, ["file_id", "line_no"]).collect():
        got.setdefault(r["file_id"], []).append((r["pos"], r["token"]))
    return {k: [t for _, t in sorted(v)] for k, v in got.items()}


def test_word_tokens(spark):
    got = _tokens(spark, "words")
    for i, (_, words, _) in enumerate(TOKEN_CASES):
        assert got.get(i, []) == words


def test_whitespace_tokens(spark):
    got = _tokens(spark, "whitespace")
    for i, (_, _, pieces) in enumerate(TOKEN_CASES):
        assert got.get(i, []) == pieces


def test_split_lines(spark):
    files = spark.createDataFrame(
        [(1, "a\r\nb\rc\n\nd"), (2, ""), (3, "x\n"), (4, "y\r\n\r\n"), (5, None)],
        "file_id BIGINT, body STRING")
    got = {}
    for r in X.split_lines(files).collect():
        got.setdefault(r["file_id"], []).append((r["line_no"], r["value"]))
    assert sorted(got[1]) == [(1, "a"), (2, "b"), (3, "c"), (4, ""), (5, "d")]
    assert 2 not in got and 5 not in got
    assert got[3] == [(1, "x")]
    assert sorted(got[4]) == [(1, "y"), (2, "")]


def test_first_line_idempotent(spark):
    files = spark.createDataFrame([(1, "ab\r\ncd"), (2, "x\ry"), (3, "")], "file_id BIGINT, body STRING")
    once = X.first_lines(files)
    assert {r["file_id"]: r["line"] for r in once.collect()} == {1: "ab\r", 2: "x\ry", 3: ""}
    twice = X.first_lines(once.withColumnRenamed("line", "body"))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_counts_match_brute_force(spark):
    import re
    bodies = ["The the THE\nthe, end", "", "x_y 1 2 2\r\n2", "café\x0bcafé"]
    files = spark.createDataFrame(list(enumerate(bodies)), "file_id BIGINT, body STRING")
    for kind, pattern in (("words", r"[A-Za-z0-9_]+"), ("whitespace", r"[^ \t\n\r\f]+")):
        expected = {}
        for b in bodies:
            for t in re.findall(pattern, b):
                expected[t] = expected.get(t, 0) + 1
        got = {r["token"]: r["n"] for r in X.count_tokens(files, kind, "body").collect()}
        assert got == expected


def test_folder_jobs_round_trip(spark, tmp_path):
    import re
    from rillet.plans import text_queries as Q
    # Made-up files: mixed line endings, blank lines, a vertical tab and a no-break space.
    bodies = {"a.txt": "one 1\r\ntwo, 2\rthree\n\nfour", "b.txt": "x\x0by z\xa0w\n", "c.txt": ""}
    src = tmp_path / "in"
    src.mkdir()
    for name, body in bodies.items():
        (src / name).write_bytes(body.encode("utf-8"))
    lines = {(r["path"].rsplit("/", 1)[-1], r["line_no"]): r["value"]
             for r in Q.folder_lines(spark, str(src)).collect()}
    assert lines == {("a.txt", 1): "one 1", ("a.txt", 2): "two, 2", ("a.txt", 3): "three",
                     ("a.txt", 4): "", ("a.txt", 5): "four", ("b.txt", 1): "x\x0by z\xa0w"}
    jobs = (("words", Q.word_count_job, r"[A-Za-z0-9_]+"),
            ("whitespace", Q.token_count_job, r"[^ \t\n\r\f]+"))
    for label, job, pattern in jobs:
        out = tmp_path / f"out-{label}"
        expected = {}
        for body in bodies.values():
            for t in re.findall(pattern, body):
                expected[t] = expected.get(t, 0) + 1
        first = {r["token"]: r["n"] for r in job(spark, str(src), str(out)).collect()}
        again = {r["token"]: r["n"] for r in job(spark, str(src), str(out)).collect()}
        assert first == expected and again == expected


def test_looking_up_a_word_reads_one_folder_of_the_index(spark, tmp_path):
    lines = spark.createDataFrame([(1, 1, "the cat, the dog"), (1, 3, "The cat"), (2, 1, "the end")], "file_id long, line_no long, value string")
    places = X.token_places(X.tokenize_lines(lines, "words", ["file_id", "line_no"]))
    write_index(places, f"{tmp_path}/index")
    assert read_index(spark, f"{tmp_path}/index").count() == 6 == places.count()
    assert sorted(tuple(r) for r in find_word(spark, f"{tmp_path}/index", "the").collect()) == [(1, 2, [1]), (2, 1, [1])]
    assert [tuple(r) for r in find_word(spark, f"{tmp_path}/index", "cat").collect()] == [(1, 2, [1, 3])]
    assert find_word(spark, f"{tmp_path}/index", "bird").count() == 0
    plan = find_word(spark, f"{tmp_path}/index", "the")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(part" in plan and "EqualTo(token,the)" in plan
