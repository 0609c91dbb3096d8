"""Queries and batch jobs over text files.

The ``text_files`` table holds one row per file (``file_id``, ``body``); these queries treat
its rows as the files of a folder. The two ``*_job`` functions work on real folders: they read
every file as lines, count tokens and replace an output folder with ``token<TAB>n`` lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.tokenize import tokens
from rillet.operators import text as X
from rillet.plans.topic_reports import approx_distinct
from rillet.runtime import new_run_folder
from rillet.sources.tables import read_table, write_table
from rillet.sources.text import read_counts, read_text_files, read_text_lines, write_counts
from rillet.sources.word_index import read_index, write_index

# Share of all occurrences that makes a token frequent.
FREQUENT_SHARE = 0.001


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_files").select("file_id", "body")


def text_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line of every file, blank lines kept: file_id, line_no, value."""
    return X.split_lines(_files(spark, folder))


def folder_lines(spark: SparkSession, input_folder: str) -> DataFrame:
    """One row per line of every file in a folder: path, line_no (from 1) and value.

    Each file is read whole so that lines can be numbered within it; lines end at LF, CRLF or
    a lone CR, and blank lines are kept.
    """
    return X.split_lines(read_text_files(spark, input_folder), id_col="path")


def first_line(spark: SparkSession, folder: str) -> DataFrame:
    """Each file's text before its first line feed."""
    return X.first_lines(_files(spark, folder))


def tokenize_words(spark: SparkSession, folder: str) -> DataFrame:
    """Word tokens of every line with their place: file_id, line_no, pos, token."""
    return X.tokenize_lines(text_scan(spark, folder), "words", ["file_id", "line_no"])


def tokenize_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """Whitespace tokens of every line with their place: file_id, line_no, pos, token."""
    return X.tokenize_lines(text_scan(spark, folder), "whitespace", ["file_id", "line_no"])


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each word token over all files (line breaks separate too)."""
    return X.count_tokens(_files(spark, folder), "words", "body")


def token_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each whitespace token over all files."""
    return X.count_tokens(_files(spark, folder), "whitespace", "body")


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct word tokens and exact number of occurrences.

    One global aggregate: each task keeps a HyperLogLog sketch and a count, merged once.
    """
    words = _files(spark, folder).select(F.explode(tokens(F.col("body"), "words")).alias("t"))
    return words.agg(approx_distinct(F.col("t")).alias("n_distinct_est"),
                     F.count(F.lit(1)).alias("n_tokens"))


def frequent_words(spark: SparkSession, folder: str) -> DataFrame:
    """Word tokens that make up at least one in a thousand of all occurrences."""
    return X.frequent_tokens(word_count(spark, folder), FREQUENT_SHARE)


def file_keywords(spark: SparkSession, folder: str, most: int = 10) -> DataFrame:
    """The word tokens that best set each file apart from the others, for labels and search.

    A word's score in a file is its count there times the logarithm of all files over the files
    that hold the word, to six decimals. Returns the ``most`` highest per file, ties by word.
    """
    run = new_run_folder(spark, "file-keywords")
    files = _files(spark, folder)
    words = files.select("file_id", F.explode(tokens(F.col("body"), "words")).alias("token"))
    counts = write_table(words.groupBy("file_id", "token").agg(F.count("*").alias("n")), f"{run}/counts")
    # Read back from a table, so that the join may split a word that most files hold.
    spread = write_table(counts.groupBy("token").agg(F.count("*").alias("files")), f"{run}/spread")
    score = F.round(F.col("n") * F.log(F.lit(float(files.count())) / F.col("files")), 6)
    best_first = Window.partitionBy("file_id").orderBy(F.desc("score"), "token")
    return (counts.join(spread, "token").withColumn("score", score)
            .withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= most)
            .select("file_id", "rank", "token", "n", "score"))


def text_index(spark: SparkSession, folder: str) -> DataFrame:
    """A search index over the files, written and read back: for every word, the files and lines that hold it.

    ``find_word`` looks up a word in an index written this way.
    """
    index = f"{new_run_folder(spark, 'text-index')}/words"
    write_index(X.token_places(tokenize_words(spark, folder)), index)
    return read_index(spark, index)


def count_job(spark: SparkSession, input_folder: str, output_folder: str, kind: str) -> None:
    """Read every file of ``input_folder`` as lines, count ``kind`` tokens, replace the output."""
    lines = read_text_lines(spark, input_folder)
    write_counts(X.count_tokens(lines, kind, "value"), output_folder)


def word_count_job(spark: SparkSession, input_folder: str, output_folder: str) -> DataFrame:
    """Count word tokens of a folder into ``token<TAB>n`` lines; return the output read back."""
    count_job(spark, input_folder, output_folder, "words")
    return read_counts(spark, output_folder)


def token_count_job(spark: SparkSession, input_folder: str, output_folder: str) -> DataFrame:
    """Count whitespace tokens of a folder into ``token<TAB>n`` lines; return them read back."""
    count_job(spark, input_folder, output_folder, "whitespace")
    return read_counts(spark, output_folder)


WORD_COUNT_DUCKDB = """
SELECT token, CAST(COUNT(*) AS BIGINT) AS n
FROM (SELECT unnest(regexp_extract_all(body, '[A-Za-z0-9_]+')) AS token FROM text_files)
GROUP BY token
"""

TOKEN_COUNT_DUCKDB = """
SELECT token, CAST(COUNT(*) AS BIGINT) AS n
FROM (SELECT unnest(regexp_extract_all(body, '[^ \\t\\n\\r\\f]+')) AS token FROM text_files)
GROUP BY token
"""

FILE_KEYWORDS_DUCKDB = """
WITH counts AS (
  SELECT file_id, token, COUNT(*) AS n
  FROM (SELECT file_id, unnest(regexp_extract_all(body, '[A-Za-z0-9_]+')) AS token FROM text_files)
  GROUP BY file_id, token),
scored AS (
  SELECT file_id, token, n, ROUND(n * LN((SELECT COUNT(*) FROM text_files)
         / CAST(COUNT(*) OVER (PARTITION BY token) AS DOUBLE)), 6) AS score FROM counts)
SELECT file_id, CAST(ROW_NUMBER() OVER (PARTITION BY file_id ORDER BY score DESC, token) AS INTEGER) AS rank,
       token, CAST(n AS BIGINT) AS n, score
FROM scored QUALIFY rank <= 10
"""

FIRST_LINE_DUCKDB = """
SELECT file_id, split_part(body, chr(10), 1) AS line FROM text_files
"""

# DuckDB: lines of each file (LF, CRLF or CR; no line after a final break), numbered from 1.
TEXT_SCAN_DUCKDB = r"""
WITH parts AS (
  SELECT file_id, regexp_split_to_array(body, '\r\n|\r|\n') AS p FROM text_files),
numbered AS (
  SELECT file_id, p, generate_series AS i FROM parts, generate_series(1, len(p)))
SELECT file_id, CAST(i AS BIGINT) AS line_no, p[i] AS value FROM numbered
WHERE NOT (i = len(p) AND p[i] = '')
"""


def _tokens_duckdb(pattern: str) -> str:
    """DuckDB: tokens matching ``pattern`` in each line of TEXT_SCAN_DUCKDB, with place."""
    return ("WITH lines AS (" + TEXT_SCAN_DUCKDB + "),\n"
            "toks AS (SELECT file_id, line_no, regexp_extract_all(value, '" + pattern + "') AS t "
            "FROM lines),\n"
            "numbered AS (SELECT file_id, line_no, t, generate_series AS k "
            "FROM toks, generate_series(1, len(t)))\n"
            "SELECT file_id, line_no, CAST(k - 1 AS INTEGER) AS pos, t[k] AS token FROM numbered")


TOKENIZE_WORDS_DUCKDB = _tokens_duckdb(r"[A-Za-z0-9_]+")
TOKENIZE_WHITESPACE_DUCKDB = _tokens_duckdb(r"[^ \t\n\r\f]+")

TEXT_INDEX_DUCKDB = "WITH words AS (" + TOKENIZE_WORDS_DUCKDB + """)
SELECT token, file_id, CAST(COUNT(*) AS BIGINT) AS n, list_sort(list(DISTINCT line_no)) AS lines
FROM words GROUP BY token, file_id
"""
