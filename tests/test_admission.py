"""Statements of sessions may read declared tables only and call no Java code."""

import pytest
from rillet.plans.session_sql import run_sql

TABLES = {"payments": {"layout": "p", "column_names": ["pay_id"], "column_types": ["long"]},
          "page hits": {"layout": "h", "column_names": ["ms"], "column_types": ["int"]}}


@pytest.fixture(scope="module")
def other_tables(spark, tmp_path_factory):
    """A file, a global view and a table of the shared catalog, none of them declared."""
    path = str(tmp_path_factory.mktemp("undeclared") / "rows")
    spark.range(3).write.option("path", path).saveAsTable("undeclared_rows")
    spark.range(3).createOrReplaceGlobalTempView("undeclared_view")
    yield [f"parquet.`{path}`", "global_temp.undeclared_view", "undeclared_rows", "default.undeclared_rows"]
    spark.sql("DROP TABLE undeclared_rows")


def test_isolated_sessions_keep_settings(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        got = run_sql(spark, {"t": spark.range(1)}, "SELECT * FROM t")
        assert got.sparkSession.conf.get("spark.sql.shuffle.partitions") == "13"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
