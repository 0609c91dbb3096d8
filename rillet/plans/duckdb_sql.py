"""DuckDB SQL that restates the typed topic readers, for checking queries against DuckDB.

``typed_topic_cte(topic, columns)`` yields a CTE named after the topic with the same rows as
``rillet.operators.topics.typed_topic``: one row per (partition, offset), malformed messages left
out. Query modules prepend it to their own check SQL.
"""

from __future__ import annotations

from rillet.functions.types import Columns

_INTEGER_TYPES = {"BIGINT": "BIGINT", "INT": "INTEGER", "TINYINT": "TINYINT"}
_NUMBER_JSON_TYPES = "('BIGINT','UBIGINT','DOUBLE')"
_INTEGER_JSON_TYPES = "('BIGINT','UBIGINT')"


def _field_ok(name: str, sql_type: str) -> str:
    path = f"'$.{name}'"
    jt = f"json_type(j, {path})"
    if sql_type in _INTEGER_TYPES:
        cast = f"TRY_CAST(json_extract_string(j, {path}) AS {_INTEGER_TYPES[sql_type]})"
        return f"({jt} IS NULL OR {jt} = 'NULL' OR ({jt} IN {_INTEGER_JSON_TYPES} AND {cast} IS NOT NULL))"
    if sql_type in ("DOUBLE", "FLOAT"):
        return f"({jt} IS NULL OR {jt} = 'NULL' OR {jt} IN {_NUMBER_JSON_TYPES})"
    return "TRUE"


def _field_value(name: str, sql_type: str) -> str:
    path = f"'$.{name}'"
    text = f"json_extract_string(j, {path})"
    if sql_type in _INTEGER_TYPES:
        return f"TRY_CAST({text} AS {_INTEGER_TYPES[sql_type]}) AS {name}"
    if sql_type == "DOUBLE":
        return f"TRY_CAST({text} AS DOUBLE) AS {name}"
    if sql_type == "FLOAT":
        return f"CAST(TRY_CAST({text} AS DOUBLE) AS FLOAT) AS {name}"
    return f"{text} AS {name}"


def typed_topic_cte(topic: str, columns: Columns, name: str | None = None) -> str:
    """``name AS (...)``: typed, de-duplicated, well-formed rows of ``topic``."""
    name = name or topic.replace("-", "_")
    ok = " AND ".join(_field_ok(c, t) for c, t in columns)
    values = ", ".join(_field_value(c, t) for c, t in columns)
    return (
        f"{name}__raw AS (SELECT DISTINCT msg_partition, msg_offset, value FROM topic_messages "
        f"WHERE topic = '{topic}'), "
        f"{name}__obj AS (SELECT msg_partition, msg_offset, CAST(value AS JSON) AS j "
        f"FROM {name}__raw WHERE value IS NOT NULL AND value <> '' AND json_valid(value) "
        f"AND json_type(value) = 'OBJECT'), "
        f"{name} AS (SELECT msg_partition, msg_offset, {values} FROM {name}__obj WHERE {ok})"
    )
