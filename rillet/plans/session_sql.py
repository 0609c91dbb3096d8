"""Running SQL text over tables declared in one session.

Each call works in a new session that keeps the caller's settings: temporary views are private to it,
so two sessions may give one table name different schemas. Views are lazy, so tables a
statement does not name are never scanned.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from rillet.functions.types import quote
from rillet.runtime import new_session

TableSource = DataFrame | Callable[[SparkSession], DataFrame]

_TRAILING = re.compile(r"[\s;]+$")


def clean_statement(sql: str) -> str:
    """Statement text without trailing semicolons and blanks."""
    return _TRAILING.sub("", sql)


def as_query(sql: str) -> str:
    """Wrap a statement as a sub-query so only queries (SELECT, WITH, VALUES...) are accepted.

    The line break keeps a trailing ``--`` comment from swallowing the closing parenthesis.
    """
    return f"SELECT * FROM (\n{clean_statement(sql)}\n) AS statement_result"


def _on_session(session: SparkSession, source: TableSource) -> DataFrame:
    if callable(source):
        return source(session)
    if source.sparkSession is session:
        return source
    # A DataFrame belongs to the session that made it; hand its plan over through a
    # uniquely named global view, which every session of the application can read.
    name = f"rillet_{uuid.uuid4().hex}"
    source.createGlobalTempView(name)
    db = session.conf.get("spark.sql.globalTempDatabase", "global_temp")
    return session.table(f"{db}.{name}")


def isolated_session(spark: SparkSession, tables: Mapping[str, TableSource]) -> SparkSession:
    """A new session sharing ``spark``'s context, with ``tables`` as its only temporary views.

    A table is given as a DataFrame or as a function that builds it from a session.
    """
    session = new_session(spark)
    for name, source in tables.items():
        _on_session(session, source).createOrReplaceTempView(quote(name))
    return session


def run_sql(spark: SparkSession, tables: Mapping[str, TableSource], sql: str) -> DataFrame:
    """Result of query ``sql`` over ``tables`` (name to table), in an isolated session."""
    return isolated_session(spark, tables).sql(as_query(sql))
