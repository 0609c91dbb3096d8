"""Text files as lines and tokens, and token counts.

Files are rows of (id, body). Lines carry their 1-based number within the file, so the
line split happens per file inside a task; tokens keep their 0-based place in the line.
Counting is one ``groupBy(token).count()``: Spark combines counts map-side, so a token as
common as "the" travels as one partial count per task, not once per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions.tokenize import first_line, line_parts, tokens


def split_lines(files: DataFrame, id_col: str = "file_id", body_col: str = "body") -> DataFrame:
    """One row per line: ``id_col``, ``line_no`` (from 1) and ``value`` (without its break).

    A break at the very end of a body starts no further line; an empty body has no lines.
    """
    parts = files.select(F.col(id_col), line_parts(F.col(body_col)).alias("parts"))
    exploded = parts.select(id_col, F.size("parts").alias("n_parts"),
                            F.posexplode("parts").alias("pos", "value"))
    last_and_empty = (F.col("pos") == F.col("n_parts") - 1) & (F.col("value") == "")
    return exploded.where(~last_and_empty).select(
        id_col, (F.col("pos") + 1).cast("bigint").alias("line_no"), "value")


def first_lines(files: DataFrame, id_col: str = "file_id", body_col: str = "body") -> DataFrame:
    """Each record's text before its first line feed, as ``line``."""
    return files.select(id_col, first_line(F.col(body_col)).alias("line"))


def tokenize_lines(lines: DataFrame, kind: str, keys: list[str],
                   text_col: str = "value") -> DataFrame:
    """One row per token of each line: ``keys``, ``pos`` (from 0) and ``token``."""
    return lines.select(*keys, F.posexplode(tokens(F.col(text_col), kind)).alias("pos", "token"))


def count_tokens(texts: DataFrame, kind: str, text_col: str) -> DataFrame:
    """``(token, n)``: occurrences of each distinct token (exact, case-sensitive)."""
    exploded = texts.select(F.explode(tokens(F.col(text_col), kind)).alias("token"))
    return exploded.groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def token_places(tokens_of_lines: DataFrame, id_col: str = "file_id") -> DataFrame:
    """Per token and file that holds it: ``n`` occurrences, and the ``lines`` that hold it, ascending."""
    return (tokens_of_lines.groupBy("token", id_col)
            .agg(F.count("*").alias("n"), F.sort_array(F.collect_set("line_no")).alias("lines")))


def frequent_tokens(counts: DataFrame, min_share: float) -> DataFrame:
    """Tokens making up at least ``min_share`` of all occurrences, with their counts.

    The total is a one-row global aggregate joined back to the counts.
    """
    total = counts.agg(F.sum("n").alias("total"))
    return (counts.crossJoin(F.broadcast(total))
            .where(F.col("n") >= F.lit(min_share) * F.col("total"))
            .select("token", F.col("n").alias("n_est")))
