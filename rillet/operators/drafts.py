"""What the messages of a topic hold, field by field: to draft table definitions and to check them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions.json_decode import is_one_json_value
from rillet.operators.topics import distinct_messages

# Column types from the narrowest to the widest; each also reads the values of those before it.
WIDTHS = ("byte", "int", "long", "double", "string")


def _narrowest_type(value: Column) -> Column:
    """The first of ``WIDTHS`` that reads a variant; null for a JSON null."""
    kind, whole = F.schema_of_variant(value), F.try_variant_get(value, "$", "bigint")
    return (F.when(kind == "BIGINT", F.when(whole.between(-128, 127), "byte").when(whole.between(-2**31, 2**31 - 1), "int")
                   .otherwise("long"))
            .when(kind.rlike("^(DECIMAL|DOUBLE|FLOAT)"), "double").when(kind != "VOID", "string"))


def field_counts(log: DataFrame) -> DataFrame:
    """Values in the JSON objects of each topic by top-level key and narrowest type.

    Returns ``topic``, ``key``, ``n`` and a count for each of ``WIDTHS``. Nulls are no values; a key
    repeated within an object counts once. The row without a key counts the objects of the topic.
    Messages are counted where they are read; only one row per topic and key leaves a task.
    """
    raw = F.col("value")
    objects = (distinct_messages(log).where(raw.rlike(r"^[ \t\r\n]*\{") & is_one_json_value(raw))
               .select("topic", F.from_json(raw, "map<string,variant>").alias("typed"),
                       F.from_json(raw, "map<string,string>").alias("texts")))
    typed = F.transform(F.array_distinct(F.map_keys("typed")), lambda key: F.struct(
        key.alias("key"), _narrowest_type(F.element_at("typed", key)).alias("kind")))
    # An object that repeats a key deeper inside can only be read as text.
    texts = F.transform(F.array_distinct(F.map_keys("texts")), lambda key: F.struct(key.alias("key"), F.when(
        F.element_at("texts", key).isNotNull(),
        F.coalesce(_narrowest_type(F.try_parse_json(F.element_at("texts", key))), F.lit("string"))).alias("kind")))
    whole = F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit("").alias("kind")))
    fields = objects.select("topic", F.explode(F.concat(whole, F.coalesce(typed, texts))).alias("field")).where("field.kind is not null")
    return fields.groupBy("topic", F.col("field.key").alias("key")).agg(
        F.count("*").alias("n"), *(F.count_if(F.col("field.kind") == kind).alias(kind) for kind in WIDTHS))


def _readable(kind: str) -> Column:
    """How many values the type ``kind`` reads."""
    return sum((F.col(k) for k in WIDTHS[1:WIDTHS.index(kind) + 1]), F.col(WIDTHS[0]))


def draft_columns(counts: DataFrame, filled: int = 1, readable: int = 99) -> DataFrame:
    """Columns for each topic, drafted from its ``field_counts``.

    A key becomes a column if at least ``filled`` per cent of the topic's objects have a value for it. Of keys
    that differ in letter case only, the one with most values stays. The type is the first of long, double and
    string that reads ``readable`` per cent of the values. Returns ``topic``, ``column_name``, ``type_name``,
    ``n_values`` and ``n_misfit`` (values that the type can't read).
    """
    objects = counts.where("key is null").select("topic", F.col("n").alias("n_objects"))
    often = counts.where("key != ''").join(objects, "topic").where(F.col("n") * 100 >= F.col("n_objects") * filled)
    alike = Window.partitionBy("topic", F.lower("key")).orderBy(F.desc("n"), "key")
    kind, misfit = F.lit("string"), F.lit(0)
    for name in ("double", "long"):
        fits = _readable(name) * 100 >= F.col("n") * readable
        kind, misfit = F.when(fits, name).otherwise(kind), F.when(fits, F.col("n") - _readable(name)).otherwise(misfit)
    return (often.withColumn("rank", F.row_number().over(alike)).where("rank = 1").select(
        "topic", F.col("key").alias("column_name"), kind.alias("type_name"), F.col("n").alias("n_values"),
        misfit.cast("long").alias("n_misfit")))


def draft_definitions(columns: DataFrame) -> DataFrame:
    """One definition per topic from its drafted columns, ordered by name."""
    listed = columns.where("topic != ''").groupBy("topic").agg(
        F.array_sort(F.collect_list(F.struct("column_name", "type_name"))).alias("c"))
    return listed.select(F.lit(None).cast("string").alias("namespace"), F.col("topic").alias("table_name"),
                         F.col("c.column_name").alias("column_names"), F.col("c.type_name").alias("column_types"))


def declared_fit(catalog: DataFrame, counts: DataFrame) -> DataFrame:
    """How well the columns of each catalog entry fit the messages of the topic with the table's name.

    Returns ``session``, ``table_name``, ``column_name``, ``type_name``, the topic's objects (``n_objects``), those
    with a value for the column (``n_filled``) and those whose value the type can't read (``n_misfit``).
    """
    columns = catalog.select("session", "table_name", F.explode(F.arrays_zip(
        F.col("column_names").alias("name"), F.col("column_types").alias("type"))).alias("c")).where("c.name is not null")
    objects = counts.where("key is null").select(F.col("topic").alias("table_name"), F.col("n").alias("n_objects"))
    fields = counts.where("key is not null").withColumnsRenamed({"topic": "table_name", "key": "column_name", "n": "n_filled"})
    reads = F.lit(0).cast("long")
    for kind in WIDTHS:
        reads = F.when(F.col("type_name") == kind, _readable(kind)).otherwise(reads)
    reads = F.when(F.col("type_name") == "float", _readable("double")).otherwise(reads)
    found = (columns.select("session", "table_name", F.col("c.name").alias("column_name"), F.col("c.type").alias("type_name"))
             .join(objects, "table_name", "left").join(fields, ["table_name", "column_name"], "left"))
    return found.select("session", "table_name", "column_name", "type_name", *(
        F.coalesce(n, F.lit(0)).alias(name) for name, n in (
            ("n_objects", F.col("n_objects")), ("n_filled", F.col("n_filled")), ("n_misfit", F.col("n_filled") - reads))))
