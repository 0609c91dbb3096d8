"""The table-definition log: decoding, validation and each session's catalog.

A definition message is a JSON object with keys ``schema`` (namespace), ``tblName``,
``filedNameList`` and ``filedTypeList`` (spelled exactly so). Each log row is one delivery;
repeated deliveries share their ``seq`` and are identical, so every reader keeps one row per
seq. A session's catalog holds, per table name (compared exactly), its last valid definition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions.json_decode import is_one_json_value, text_after_object
from rillet.functions.types import DECLARED_TYPES

_CORRUPT = "__malformed_text"

DEFINITION_SCHEMA = T.StructType([
    T.StructField("schema", T.StringType()),
    T.StructField("tblName", T.StringType()),
    T.StructField("filedNameList", T.ArrayType(T.StringType())),
    T.StructField("filedTypeList", T.ArrayType(T.StringType())),
    T.StructField(_CORRUPT, T.StringType()),
])

# Reasons a definition is rejected, in the order the checks run.
DEFINITION_ERRORS = ("not_json", "no_table_name", "no_columns", "length_mismatch",
                     "duplicate_column", "bad_type")

_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT,
                 "allowSingleQuotes": "false"}


def _type_names_literal() -> Column:
    return F.array(*[F.lit(name) for name in DECLARED_TYPES])


def decode_definitions(log: DataFrame) -> DataFrame:
    """One row per seq: session, seq, sent_at, decodes, namespace, table_name, names, types.

    ``decodes`` is true when the message is a JSON object; fields of the wrong JSON type read
    as null without making the message undecodable.
    """
    one_per_seq = log.dropDuplicates(["seq"])
    parsed = F.from_json(F.col("value"), DEFINITION_SCHEMA, _JSON_OPTIONS)
    staged = one_per_seq.select("session", "seq", "sent_at", "value", parsed.alias("d"))
    raw = F.col("value")
    variant = F.try_parse_json(raw)
    is_object = is_one_json_value(raw) & raw.rlike(r"^[ \t\r\n]*\{")
    decodes = (raw.isNotNull() & (raw != "") & F.col("d").isNotNull()
               & F.when(F.col(f"d.{_CORRUPT}").isNull(), ~text_after_object(raw)).otherwise(is_object))
    # The JSON reader turns any scalar into text; a table name must be a JSON string.
    name_type = F.schema_of_variant(F.variant_get(variant, "$.tblName", "variant"))
    name_is_text = name_type.isNull() | (name_type == "STRING")
    return staged.select(
        "session", "seq", "sent_at", decodes.alias("decodes"),
        F.when(decodes, F.col("d.schema")).alias("namespace"),
        F.when(decodes & name_is_text, F.col("d.tblName")).alias("table_name"),
        F.when(decodes, F.col("d.filedNameList")).alias("names"),
        F.when(decodes, F.col("d.filedTypeList")).alias("types"))


def definition_columns(decoded: DataFrame) -> DataFrame:
    """One row per decodable message and list position, the shorter list padded with null.

    A message with both lists empty or missing gives one row with a null position.
    """
    d = decoded.where("decodes")
    empty = F.array().cast("array<string>")
    zipped = F.arrays_zip(F.coalesce("names", empty).alias("n"), F.coalesce("types", empty).alias("t"))
    exploded = d.select("session", "seq", "namespace", "table_name",
                        F.posexplode_outer(zipped).alias("pos", "c"))
    return exploded.select("session", "seq", "namespace", "table_name", "pos",
                           F.col("c.n").alias("column_name"), F.col("c.t").alias("type_name"))


def validation_error(decoded: DataFrame) -> Column:
    """First failing check of a decoded definition, or null when it is valid."""
    names, types = F.col("names"), F.col("types")
    allowed = _type_names_literal()
    duplicate = F.size(F.array_distinct(F.transform(names, lambda n: F.lower(n)))) < F.size(names)
    bad_type = F.exists(types, lambda t: t.isNull() | ~F.array_contains(allowed, F.lower(t)))
    return (F.when(~F.col("decodes"), F.lit("not_json"))
            .when(F.col("table_name").isNull() | (F.col("table_name") == ""), F.lit("no_table_name"))
            .when(names.isNull() | (F.size(names) == 0), F.lit("no_columns"))
            .when(types.isNull() | (F.size(names) != F.size(types)), F.lit("length_mismatch"))
            .when(duplicate, F.lit("duplicate_column"))
            .when(bad_type, F.lit("bad_type")))


def normalized_types(types: Column) -> Column:
    """Type names lower-cased, with ``integer`` written ``int``."""
    return F.transform(types, lambda t: F.when(F.lower(t) == "integer", F.lit("int"))
                       .otherwise(F.lower(t)))


def validate_definitions(log: DataFrame) -> DataFrame:
    """One row per seq: session, seq, sent_at, namespace, table_name, column_names,
    column_types and error (null when valid; names and types are null unless valid)."""
    decoded = decode_definitions(log)
    with_error = decoded.withColumn("error", validation_error(decoded))
    valid = F.col("error").isNull()
    return with_error.select(
        "session", "seq", "sent_at", "namespace", "table_name",
        F.when(valid, F.col("names")).alias("column_names"),
        F.when(valid, normalized_types(F.col("types"))).alias("column_types"),
        "error")


def readable_columns(definitions: DataFrame) -> DataFrame:
    """Valid definitions as topics are read under them.

    A definition may hold a column without a name. It stays in the catalog, but nothing can be read
    into such a column: it is left out here, and so are definitions with no other column.
    """
    pairs = F.arrays_zip(F.col("column_names").alias("name"), F.col("column_types").alias("type"))
    named = F.filter(pairs, lambda c: c["name"].isNotNull())
    return (definitions.withColumn("__named", named).where(F.size("__named") > 0)
            .withColumn("column_names", F.col("__named.name")).withColumn("column_types", F.col("__named.type"))
            .drop("__named"))


def catalog(validated: DataFrame) -> DataFrame:
    """Per (session, table_name): the valid definition with the greatest seq.

    ``max`` over a struct led by seq is algebraic, so a session that redefines one table
    many times is combined map-side.
    """
    latest = (validated.where(F.col("error").isNull())
              .groupBy("session", "table_name")
              .agg(F.max(F.struct("seq", "namespace", "column_names", "column_types"))
                   .alias("d")))
    return latest.select("session", "table_name", F.col("d.seq").alias("seq"),
                         F.col("d.namespace").alias("namespace"),
                         F.col("d.column_names").alias("column_names"),
                         F.col("d.column_types").alias("column_types"))


def merge_catalog(current: DataFrame, validated_batch: DataFrame) -> DataFrame:
    """The catalog after one more batch of the log: later valid definitions replace earlier."""
    batch = catalog(validated_batch)
    both = current.unionByName(batch)
    latest = (both.groupBy("session", "table_name")
              .agg(F.max(F.struct("seq", "namespace", "column_names", "column_types"))
                   .alias("d")))
    return latest.select("session", "table_name", F.col("d.seq").alias("seq"),
                         F.col("d.namespace").alias("namespace"),
                         F.col("d.column_names").alias("column_names"),
                         F.col("d.column_types").alias("column_types"))


def definition_message(cat: DataFrame) -> Column:
    """A catalog entry as a definition message; a null namespace is left out."""
    return F.to_json(F.struct(F.col("namespace").alias("schema"),
                              F.col("table_name").alias("tblName"),
                              F.col("column_names").alias("filedNameList"),
                              F.col("column_types").alias("filedTypeList")))


def case_conflicts(cat: DataFrame) -> DataFrame:
    """Per (session, lower-cased name): catalog names equal only after lower-casing."""
    grouped = (cat.groupBy("session", F.lower("table_name").alias("folded_name"))
               .agg(F.array_sort(F.collect_set("table_name")).alias("names")))
    return grouped.where(F.size("names") >= 2)


def schema_spread(cat: DataFrame) -> DataFrame:
    """Per table name: sessions declaring it, distinct layouts and the widest layout."""
    return (cat.groupBy("table_name")
            .agg(F.count(F.lit(1)).alias("n_sessions"),
                 F.count_distinct(F.struct("column_names", "column_types")).alias("n_layouts"),
                 F.max(F.size("column_names")).alias("max_columns")))


def with_previous(df: DataFrame, keys: list[str], order_col: str, value_col: str,
                  bucket_width: int) -> DataFrame:
    """``df`` plus ``previous``: ``value_col`` of the row just before in ``order_col`` order
    within ``keys`` (null for the first row).

    Two levels, so one busy key is spread over many tasks: rows are ordered only within
    buckets of ``bucket_width`` consecutive order values, and the first row of a bucket takes
    the last value of the key's previous non-empty bucket (one aggregated row per bucket).
    """
    from pyspark.sql import Window

    staged = df.withColumn("__bucket", F.floor(F.col(order_col) / F.lit(bucket_width)))
    last = (staged.groupBy(*keys, "__bucket")
            .agg(F.max_by(value_col, order_col).alias("__last")))
    carry = last.select(*keys, "__bucket", F.lag("__last").over(
        Window.partitionBy(*keys).orderBy("__bucket")).alias("__carry"))
    within = Window.partitionBy(*keys, "__bucket").orderBy(order_col)
    first_in_bucket = F.row_number().over(within) == 1
    joined = staged.join(carry, [*keys, "__bucket"])
    return (joined.withColumn("previous", F.when(first_in_bucket, F.col("__carry"))
                              .otherwise(F.lag(value_col).over(within)))
            .drop("__bucket", "__carry"))
