"""Strict decoding of JSON messages under declared columns.

A message is well formed when it is a JSON object whose declared keys (case-sensitive) hold
values of the declared type: numbers for numeric columns (never numbers in quotes), whole numbers
within range for integer columns. Unknown keys are ignored; a missing key or JSON null gives null.
A string column keeps any JSON value as text.

Decoding is one ``from_json`` pass with a corrupt-record column, all JVM-side. Only the rare
rows it flags are parsed a second time to tell the reason apart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions.types import SQL_TO_SPARK, Columns

MALFORMED_REASONS = ("empty", "not_json", "not_object", "bad_field")

_CORRUPT = "__malformed_text"
_PARSED = "__parsed"
_RAW = "__raw"

# Range of a TINYINT column; read as INT first because the JSON reader wraps bytes silently.
_TINYINT_RANGE = (-128, 127)

_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def _parse_schema(columns: Columns) -> T.StructType:
    fields = [
        T.StructField(name, T.IntegerType() if t == "TINYINT" else SQL_TO_SPARK[t], True)
        for name, t in columns
    ]
    return T.StructType(fields + [T.StructField(_CORRUPT, T.StringType(), True)])


def is_one_json_value(raw: Column) -> Column:
    """Whether a text is exactly one JSON value, with nothing after it (repeated keys are fine).

    The JSON reader stops at the end of the first value. Inside an array with a second element,
    or an object with a second field, anything that follows the value shows; a text can close
    one of the two early, but not both.
    """
    elements = F.from_json(F.concat(F.lit("["), raw, F.lit(",0]")), "array<string>", _JSON_OPTIONS)
    fields = F.from_json(F.concat(F.lit('{"value":'), raw, F.lit(',"end":0}')), "end int", _JSON_OPTIONS)
    return F.coalesce((F.size(elements) == 2) & (fields["end"] == 0), F.lit(False))


def text_after_object(raw: Column) -> Column:
    """Whether text follows the JSON object that ``raw`` starts with.

    A text that ends with its only closing brace is known to end with the object; only others
    are parsed again.
    """
    plain = raw.rlike(r"^[^}]*+\}[ \t\r\n]*+$")
    return F.when(plain, F.lit(False)).otherwise(~is_one_json_value(raw))


def malformed_reason(raw: Column, parsed: Column, columns: Columns) -> Column:
    """Reason a message is malformed, or null when it is well formed."""
    out_of_range = F.lit(False)
    for name, t in columns:
        if t == "TINYINT":
            v = parsed.getField(name)
            out_of_range = out_of_range | F.coalesce(
                ~v.between(*_TINYINT_RANGE), F.lit(False))
    flagged = (
        F.when(~is_one_json_value(raw), F.lit("not_json"))
        .when(~raw.rlike(r"^[ \t\r\n]*\{"), F.lit("not_object"))
        .otherwise(F.lit("bad_field"))
    )
    return (
        F.when(raw.isNull() | (raw == ""), F.lit("empty"))
        .when(parsed.isNull(), F.lit("not_json"))
        .when(parsed.getField(_CORRUPT).isNotNull(), flagged)
        .when(text_after_object(raw), F.lit("not_json"))
        .when(out_of_range, F.lit("bad_field"))
    )


def decode_json(df: DataFrame, columns: Columns, value_col: str = "value",
                keep: Sequence[str] = (), reason_col: str = "malformed_reason",
                raw_as: str | None = None) -> DataFrame:
    """Decode ``value_col`` under ``columns``.

    Returns ``keep`` columns, the declared columns (typed; null on malformed rows), the
    malformed reason and, when ``raw_as`` is given, the raw text under that name.
    """
    staged = df.select(*[F.col(c) for c in keep], F.col(value_col).alias(_RAW))
    staged = staged.withColumn(
        _PARSED, F.from_json(F.col(_RAW), _parse_schema(columns), _JSON_OPTIONS))
    parsed = F.col(_PARSED)
    staged = staged.withColumn(reason_col, malformed_reason(F.col(_RAW), parsed, columns))
    well_formed = F.col(reason_col).isNull()
    typed = []
    for name, t in columns:
        v = parsed.getField(name)
        if t == "TINYINT":
            v = F.when(v.between(*_TINYINT_RANGE), v.cast(T.ByteType()))
        typed.append(F.when(well_formed, v).alias(name))
    out = [F.col(c) for c in keep] + typed + [F.col(reason_col)]
    if raw_as:
        out.append(F.col(_RAW).alias(raw_as))
    return staged.select(*out)


def malformed_reason_by_key(df: DataFrame, key_col: str, schemas: dict[str, Columns],
                            value_col: str = "value", reason_col: str = "malformed_reason",
                            unknown: str = "unknown_topic") -> DataFrame:
    """Add the malformed reason of every row, each checked under the columns of its own
    ``key_col`` value (a topic), in a single projection over a single scan.

    Each row is parsed once: the parse of a schema runs only for rows of its key. Rows whose
    key has no schema get ``unknown``.
    """
    key = F.col(key_col)
    parsed_cols = {k: f"__parsed_{i}" for i, k in enumerate(schemas)}
    staged = df.select("*", *[
        F.when(key == F.lit(k), F.from_json(F.col(value_col), _parse_schema(cols), _JSON_OPTIONS))
        .alias(parsed_cols[k]) for k, cols in schemas.items()])
    reason = None
    for k, cols in schemas.items():
        r = malformed_reason(F.col(value_col), F.col(parsed_cols[k]), cols)
        reason = F.when(key == F.lit(k), r) if reason is None else reason.when(key == F.lit(k), r)
    reason = F.lit(unknown) if reason is None else reason.otherwise(F.lit(unknown))
    return staged.select(*df.columns, reason.alias(reason_col))


def decoded_row_json(parsed: Column, reason: Column, columns: Columns) -> Column:
    """The declared columns of a parsed message as one JSON object, null when malformed."""
    typed = []
    for name, t in columns:
        v = parsed.getField(name)
        if t == "TINYINT":
            v = F.when(v.between(*_TINYINT_RANGE), v.cast(T.ByteType()))
        typed.append(v.alias(name))
    return F.when(reason.isNull(), F.to_json(F.struct(*typed)))


def parse_json_column(raw: Column, columns: Columns) -> Column:
    """``from_json`` of ``raw`` under ``columns`` with the strict options of this module."""
    return F.from_json(raw, _parse_schema(columns), _JSON_OPTIONS)
