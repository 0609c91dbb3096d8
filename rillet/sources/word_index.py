"""A search index on disk: for every word, the files and lines that hold it.

Words are spread over folders by their hash and sorted within the files, so looking up a word reads one
folder and, in it, only the row groups that may hold the word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FOLDERS = 64
INDEX_SCHEMA = "token STRING, file_id BIGINT, n BIGINT, lines ARRAY<BIGINT>"


def _part(word: Column) -> Column:
    return F.pmod(F.hash(word), F.lit(FOLDERS))


def write_index(places: DataFrame, path: str) -> None:
    """Write ``places(token, file_id, n, lines)`` as an index. A word that most files hold is split among tasks."""
    parted = places.select("token", "file_id", "n", "lines", _part(F.col("token")).alias("part"))
    (parted.repartitionByRange("part", "token", "file_id").sortWithinPartitions("part", "token", "file_id")
     .write.partitionBy("part").parquet(path))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{INDEX_SCHEMA}, part INT").parquet(path).drop("part")


def find_word(spark: SparkSession, path: str, word: str) -> DataFrame:
    """Files that hold ``word``, spelled exactly so: file_id, n and lines."""
    rows = spark.read.schema(f"{INDEX_SCHEMA}, part INT").parquet(path)
    return rows.where((F.col("part") == _part(F.lit(word))) & (F.col("token") == word)).select("file_id", "n", "lines")
