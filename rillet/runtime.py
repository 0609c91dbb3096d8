"""Session settings and shared run folders.

Jobs that keep state (stream checkpoints, changelog state, written tables) need a folder that
every executor can reach. The library never invents one: it reads ``spark.checkpoint.dir`` (or,
if that is unset, ``spark.sql.warehouse.dir``) from the running session and makes a fresh
sub-folder per run inside it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Settings the library's plans are tuned for: adaptive execution (runtime re-planning,
# skew-join splitting, partition coalescing, size-checked broadcast) and UTC session time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "rillet",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def new_session(spark: SparkSession) -> SparkSession:
    """A session with temporary views of its own and the SQL settings made on ``spark``."""
    session = spark.newSession()
    fresh = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if key.startswith("spark.sql.") and fresh.get(key) != value and spark.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def shared_folder(spark: SparkSession) -> str:
    """The folder all executors share: ``spark.checkpoint.dir``, or the warehouse if it is unset."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir")
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/rillet/{label}-{uuid.uuid4().hex[:16]}"


def empty_frame(spark: SparkSession, schema: T.StructType | str) -> DataFrame:
    """A DataFrame with ``schema`` and no rows that the optimizer knows to be empty.

    Unlike ``createDataFrame([], schema)`` (a scan of unknown size), Catalyst folds it into an
    empty local relation, so joins and unions with it are simplified away and size-based
    planning (broadcast choices) is not misled.
    """
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    cols = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    return spark.range(1).select(*cols).where(F.lit(False))
