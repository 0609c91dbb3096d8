"""Helpers of rillet.runtime."""

from pyspark.sql import functions as F

from rillet.runtime import empty_frame, new_run_folder, shared_folder


def test_empty_frame_is_known_empty(spark, capsys):
    empty = empty_frame(spark, "k BIGINT, name STRING")
    assert empty.columns == ["k", "name"] and empty.count() == 0
    other = spark.range(5).select(F.col("id").alias("k"), F.lit("x").alias("name"))
    combined = other.unionByName(empty).join(empty, "k", "left_anti")
    combined.explain(mode="extended")
    optimized = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("==")[0]
    assert "Range (0, 1" not in optimized
    assert combined.count() == 5


def test_run_folders_are_unique_and_shared(spark):
    a, b = new_run_folder(spark, "x"), new_run_folder(spark, "x")
    assert a != b and a.startswith(shared_folder(spark))
