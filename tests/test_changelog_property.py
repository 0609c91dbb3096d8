"""Property: for any split of the input into micro-batches, folding the changes after each
batch gives the aggregate over the input so far, and no row is withdrawn more than added."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.streaming.changelog import Accumulator, IncrementalAggregate, add_merge

KEYS = st.sampled_from(["a", "b", "c", None])


def _aggregate(min_count):
    return IncrementalAggregate(
        keys=["k"],
        accumulators=[Accumulator("n", F.count(F.lit(1)), add_merge, T.LongType()),
                      Accumulator("s", F.sum("v"), add_merge, T.LongType())],
        finish=lambda a: {"k": a["k"], "n": a["n"], "s": a["s"]},
        having=lambda r: r["n"] >= min_count)


def _expected(rows, min_count):
    groups = {}
    for k, v in rows:
        n, s = groups.get(k, (0, 0))
        groups[k] = (n + 1, s + v)
    return Counter((k, n, s) for k, (n, s) in groups.items() if n >= min_count)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(batches=st.lists(st.lists(st.tuples(KEYS, st.integers(-5, 5)), min_size=1, max_size=6),
                        min_size=1, max_size=4),
       min_count=st.integers(1, 3))
def test_fold_equals_query_after_every_batch(spark, batches, min_count):
    agg = _aggregate(min_count)
    state = spark.createDataFrame([], agg.state_schema({"k": T.StringType()}))
    folded = Counter()
    seen = []
    for rows in batches:
        seen.extend(rows)
        delta = agg.batch_delta(spark.createDataFrame(rows, "k STRING, v BIGINT"))
        state, changes = agg.step(state, delta)
        state = spark.createDataFrame(state.collect(), state.schema)
        for r in changes.collect():
            folded[(r["k"], r["n"], r["s"])] += 1 if r["is_add"] else -1
        assert all(c >= 0 for c in folded.values())
        assert +folded == _expected(seen, min_count)
