"""Text folders in and out.

``read_text_lines`` reads every file of a folder as lines (LF, CRLF and lone CR all end a
line), which is all counting needs. ``read_text_files`` reads one row per file with its whole
content and path, for jobs that number lines within a file. ``write_counts`` replaces a folder
with ``token<TAB>n`` lines and ``read_counts`` splits them back at the last tab.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every file in ``folder`` as ``value``."""
    return spark.read.option("recursiveFileLookup", "true").text(folder)


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file of ``folder``: ``path`` and its whole content as ``body``."""
    files = spark.read.option("recursiveFileLookup", "true").text(folder, wholetext=True)
    return files.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("body"))


def write_counts(counts: DataFrame, folder: str, key: str = "token", value: str = "n") -> None:
    """Replace ``folder`` with one ``key<TAB>value`` line per row."""
    lines = counts.select(F.concat_ws("\t", F.col(key), F.col(value).cast("string")).alias("value"))
    lines.write.mode("overwrite").text(folder)


def read_counts(spark: SparkSession, folder: str, key: str = "token", value: str = "n") -> DataFrame:
    """Rows of a folder written by ``write_counts``; each line is split at its last tab."""
    lines = spark.read.text(folder)
    pattern = r"(?s)^(.*)\t([0-9]+)\z"
    return lines.select(F.regexp_extract("value", pattern, 1).alias(key),
                        F.regexp_extract("value", pattern, 2).cast("bigint").alias(value))
