"""Near-duplicate embeddings by cross-polytope hashing.

A vector is turned by a fast pseudo-random rotation (sign flips and Hadamard transforms) and
hashed to the axis it then points along most. Vectors at a small angle mostly share an axis;
several rotations, and looking at the second-best axis as well, make a miss unlikely. Vectors
that share a bucket are compared exactly, so no wrong pair is linked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.components import connected_components
from rillet.llm.frames import map_grouped, stage, tasks_for

# Hashes that make up a bucket, the same for few and many vectors: which pairs meet depends on them alone.
HASHES = 2
# Vectors of one block of a bucket; vectors sent to one task.
BLOCK, TASK_VECTORS = 2_000, 100_000


def rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Rotate rows at random: three times, flip signs and apply the Hadamard transform."""
    size = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    turned = np.zeros((len(vectors), size))
    turned[:, :vectors.shape[1]] = vectors
    random = np.random.default_rng(seed)
    for _ in range(3):
        turned *= random.choice((-1.0, 1.0), size)
        step = 1
        while step < size:
            pairs = turned.reshape(len(turned), -1, 2, step)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(turned), size)
            step *= 2
        turned /= math.sqrt(size)
    return turned


def axes(vectors: np.ndarray, seed: int) -> np.ndarray:
    """The two signed axes nearest to each row after a rotation."""
    turned = rotate(vectors, seed)
    best = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
    values = np.take_along_axis(turned, best, 1)
    order = np.argsort(-np.abs(values), axis=1, kind="stable")
    return np.take_along_axis(best * 2 + (values > 0), order, 1)


def buckets(vectors: np.ndarray, tables: int, hashes: int) -> np.ndarray:
    """Bucket numbers of each row: per table, the nearest bucket and ``hashes`` neighbours."""
    found = []
    for table in range(tables):
        parts = [axes(vectors, table * hashes + i) for i in range(hashes)]
        for other in range(-1, hashes):
            number = np.full(len(vectors), table)
            for i, part in enumerate(parts):
                number = number * (4 * vectors.shape[1]) + part[:, int(i == other)]
            found.append(number)
    return np.stack(found, 1)


def _links(least: float):
    def run(table: pa.Table) -> list[pa.RecordBatch]:
        ids, copies, block = (table.column(c).to_numpy() for c in ("vec_id", "copies", "block"))
        vectors, codes = (table.column(c).combine_chunks().flatten().to_numpy().reshape(len(ids), -1) for c in ("embedding", "buckets"))
        vectors = vectors.astype(np.float64)
        here = table.column("bucket")[0].as_py()
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        first, second = (np.flatnonzero(block == table.column(c)[0].as_py()) for c in ("first", "second"))
        left, right = np.nonzero(vectors[first] @ vectors[second].T >= least)
        left, right = first[left], second[right]
        same_block = table.column("first")[0].as_py() == table.column("second")[0].as_py()
        keep = left < right if same_block else left != right
        left, right = left[keep], right[keep]
        links, root = np.zeros(len(ids), np.int64), ids.copy()
        for start in range(0, len(left), 100_000):
            a, b = left[start:start + 100_000], right[start:start + 100_000]
            # A pair that shares several buckets is counted in the smallest of them only.
            shared = np.full(len(a), np.iinfo(np.int64).max)
            for i in range(codes.shape[1]):
                own = codes[a, i]
                shared = np.minimum(shared, np.where((codes[b] == own[:, None]).any(1), own, shared))
            once = shared == here
            np.add.at(links, a[once], copies[b[once]])
            np.add.at(links, b[once], copies[a[once]])
        while len(left):
            before = root.copy()
            np.minimum.at(root, left, before[right])
            np.minimum.at(root, right, before[left])
            if (before == root).all():
                break
        return [pa.record_batch({"vec_id": ids, "links": links, "relative": root})]

    return run


def embedding_classes(vectors: DataFrame, least: float = 0.93, tables: int = 5) -> DataFrame:
    """Classes of near-duplicates among ``vectors(vec_id, embedding, label)``.

    Vectors are compared when their labels are equal and not null, and linked when the cosine of
    their angle, in double precision, is at least ``least``. Returns one row per row with
    ``vec_id``, ``n_links`` (other vectors linked to it; copies count) and ``component`` (the
    smallest ``vec_id`` that links lead to, itself included). Vectors that are null, empty or zero or hold nulls,
    NaN or infinity, and those without an id or label, are linked with nothing. Vectors
    of different lengths are not compared. Rows that share a ``vec_id`` are one vector when links
    are followed.

    Every vector is indexed. Whether two vectors are compared depends on these two alone, not on what else
    there is; large buckets are compared block by block.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                          F.col("embedding").cast("array<float>").alias("embedding"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = sound & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    distinct = stage(rows.where(usable).groupBy("label", "embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors")
    count = distinct.count()

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, vectors = (batch.column(batch.schema.get_field_index(c)) for c in ("label", "embedding"))
            labels, sizes = labels.to_pylist(), vectors.value_lengths().to_numpy()
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                codes = buckets(vectors.take(pa.array(at)).flatten().to_numpy().reshape(len(at), -1).astype(np.float64), tables, HASHES)
                salt = np.array([xxhash.xxh64_intdigest(f"{size} {labels[i]}") >> 1 for i in at], np.int64)
                codes = (codes + 1) * 0x9E3779B97F4A7C1 ^ salt[:, None]
                rows = batch.take(pa.array(at)).select(["vec_id", "copies", "embedding"])
                yield rows.append_column("buckets", pa.array(list(codes), pa.list_(pa.int64())))

    coded = stage(distinct.mapInArrow(send, "vec_id long, copies long, embedding array<float>, buckets array<long>"), "buckets")
    blocks = stage(coded.select(F.explode("buckets").alias("bucket")).groupBy("bucket")
                   .agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("n"))
                   .where("n > 1").drop("n"), "bucket-sizes")
    sent = coded.withColumn("bucket", F.explode("buckets"))
    asked = (sent.join(blocks, "bucket").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other"))
             .drop("blocks", "other"))
    tasks = tasks_for(spark, count * tables * (HASHES + 1), TASK_VECTORS)
    links = stage(map_grouped(asked, ["bucket", "first", "second"], tasks, "vec_id long, links long, relative long",
                              _links(least)), "vector-links")
    classes = connected_components(links.select(F.col("vec_id").alias("a"), F.col("relative").alias("b")))
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    known = stage(distinct.join(counts, "vec_id", "left").join(classes, distinct.vec_id == classes.node, "left").select(
        F.col("label").alias("of_label"), F.col("embedding").alias("of"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component")), "vector-classes")
    same = usable & (F.col("label") == F.col("of_label")) & (F.col("embedding") == F.col("of"))
    return rows.join(known, same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component"))
