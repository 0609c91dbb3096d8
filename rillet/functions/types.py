"""Column types that a table definition may declare, and their Spark types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import types as T

# Declared type names (compared ignoring case, never trimmed) and the SQL type each becomes.
# "integer" is accepted as another spelling of "int".
DECLARED_TYPES = {
    "int": "INT",
    "integer": "INT",
    "long": "BIGINT",
    "float": "FLOAT",
    "double": "DOUBLE",
    "byte": "TINYINT",
    "string": "STRING",
}

# The normalized name each declared spelling is written back as.
NORMALIZED_NAMES = {name: ("int" if name == "integer" else name) for name in DECLARED_TYPES}

SQL_TO_SPARK = {
    "INT": T.IntegerType(),
    "BIGINT": T.LongType(),
    "FLOAT": T.FloatType(),
    "DOUBLE": T.DoubleType(),
    "TINYINT": T.ByteType(),
    "STRING": T.StringType(),
}

Columns = Sequence[tuple[str, str]]


def sql_type(declared: str) -> str:
    """SQL type of a declared type name; raises ``ValueError`` for names outside the list."""
    try:
        return DECLARED_TYPES[declared.lower()]
    except KeyError:
        raise ValueError(f"unsupported column type {declared!r}") from None


def declared_columns(names: Sequence[str], types: Sequence[str]) -> list[tuple[str, str]]:
    """Pair column names with the SQL types of their declared type names."""
    if len(names) != len(types):
        raise ValueError("column names and types differ in length")
    return [(name, sql_type(t)) for name, t in zip(names, types)]


def struct_type(columns: Columns) -> T.StructType:
    return T.StructType([T.StructField(name, SQL_TO_SPARK[t], True) for name, t in columns])


def quote(name: str) -> str:
    """Back-quote an identifier for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def ddl(columns: Columns) -> str:
    return ", ".join(f"{quote(name)} {t}" for name, t in columns)
