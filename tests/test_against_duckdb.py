"""Library queries compared with their DuckDB check SQL at sf0.01 and on the odd tables."""

import pytest

from frames import diff
from rillet.plans import topic_sql as Q

TABLES = ["topic_messages", "table_defs", "sql_requests", "sessions", "text_files"]


def test_unused_columns_are_not_shuffled(spark):
    from conftest import data_dir
    plan = Q.sql_nested_agg(spark, data_dir("sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    distinct = [line for line in plan.splitlines() if "Aggregate [msg_partition" in line]
    assert len(distinct) == 1 and "account_id" in distinct[0] and "note" not in distinct[0]
