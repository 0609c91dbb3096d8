"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a codebook.

Vectors are read in chunks. For every part, a chunk is sorted along a Hilbert curve and cut into
flat blocks of close neighbours; a block keeps the box around its members and their sum. An entry
whose distance to the box exceeds the largest distance of another entry can't be nearest to any
member, so most entries are ruled out for a whole block. A block with one entry left is
counted by its sum alone. All arithmetic is on integers, so the result is the same in any order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.frames import stage

BLOCK = 64  # members of a block
SCALE = 256  # integer steps per unit


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """Places of integer points along a Hilbert curve through the box around them."""
    axes = points.shape[1]
    bits = max(1, min(16, 62 // axes))
    low = points.min(0)
    width = max(1, int((points.max(0) - low).max()))
    at = ((points - low) * ((1 << bits) - 1) // width).T[:62].copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for i in range(len(at)):
            swap = np.where(at[i] >> bit & 1, 0, (at[0] ^ at[i]) & below)
            at[0] ^= np.where(at[i] >> bit & 1, below, swap)
            at[i] ^= swap
    for i in range(1, len(at)):
        at[i] ^= at[i - 1]
    turn = np.zeros_like(at[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(at[-1] >> bit & 1, (1 << bit) - 1, 0)
    at ^= turn
    keys = np.zeros_like(at[0])
    for bit in range(bits - 1, -1, -1):
        for axis in at:
            keys = keys << 1 | (axis >> bit & 1)
    return keys


def sorted_blocks(points: np.ndarray) -> tuple[np.ndarray, ...]:
    """Points in Hilbert order: the order, the points, and per block the box and the sum."""
    order = np.argsort(hilbert_keys(points), kind="stable")
    points = points[order]
    starts = np.arange(0, len(points), BLOCK)
    return (order, points, np.minimum.reduceat(points, starts), np.maximum.reduceat(points, starts),
            np.add.reduceat(points, starts))


def shortlists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Per block, which entries may be nearest to a member of its box."""
    below, above = low[:, None] - entries, entries - high[:, None]
    least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(2)
    most = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(2)
    return least <= most.min(1)[:, None]


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry to each point, the first among equals, and the squared distance."""
    distances = np.zeros((len(points), len(entries)), np.int64)
    for axis in range(points.shape[1]):
        distances += (points[:, axis, None] - entries[:, axis]) ** 2
    best = distances.argmin(1)
    return best, distances[np.arange(len(points)), best]


def _stored(batch: pa.RecordBatch, dims: int) -> Iterator[tuple[int, int, list[np.ndarray]]]:
    """Row, part, and the arrays of ``sorted_blocks`` for each part of each chunk."""
    columns = ["order", "points", "low", "high", "total"]
    for row, chunk in enumerate(zip(*(batch.column(c).to_pylist() for c in columns), strict=True)):
        for part, found in enumerate(zip(*chunk, strict=True)):
            arrays = [np.frombuffer(a, np.int32 if i < 2 else np.int64) for i, a in enumerate(found)]
            yield row, part, [arrays[0], *(a.astype(np.int64).reshape(-1, dims) for a in arrays[1:])]


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, list]:
    """Codes of ``vectors(vec_id, embedding, label)`` and the codebooks behind them.

    Components are scaled by 256 and rounded down. The codebook of a part starts with that part of
    the ``entries`` vectors with the smallest ``vec_id`` (of equal ones, the smaller vector first); ``rounds``
    times, each entry moves to the mean, rounded down, of the parts nearest to it, if any.

    Returns one row per vector with ``vec_id``, ``label`` (as text), ``code`` (the entry of each part)
    and ``error`` (the sum of squared distances), and the codebooks as nested lists (part, entry,
    component). Vectors that are null or hold null, NaN or infinity are left out; those whose length differs from
    that of the first vector have a null code and error. Repeated rows are vectors of their own.
    Components so large that distances overflow 64 bits (over 500,000 for 64 components) count
    as that limit. An empty table has no codes and no codebooks. ``parts`` must divide the length of the vectors.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                          F.col("embedding").cast("array<double>").alias("embedding")).where(sound)
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).collect()
    size = len(first[0].embedding) if first else 0
    if size % parts or entries > 256:
        raise ValueError(f"{parts} parts don't divide {size} components, or there are over 256 entries")
    dims = size // parts
    if not dims:
        return rows.select("vec_id", "label", F.lit(None).cast("array<int>").alias("code"), F.lit(None).cast("long").alias("error")), []
    limit = isqrt((1 << 62) // size) // 2

    def whole(values: np.ndarray) -> np.ndarray:
        return np.clip(np.floor(values * SCALE), -limit, limit).astype(np.int64).reshape(-1, parts, dims)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = whole(batch.column("embedding").flatten().to_numpy())
                found = [sorted_blocks(values[:, part]) for part in range(parts)]
                kept = [[a.astype(np.int32 if i < 2 else np.int64).tobytes() for a in column]
                        for i, column in enumerate(zip(*found, strict=True))]
                ids, labels = batch.column("vec_id").to_pylist(), batch.column("label").to_pylist()
                yield pa.record_batch([pa.array([v]) for v in (ids, labels)] + [pa.array([v], pa.list_(pa.binary())) for v in kept],
                                      ["ids", "labels", "order", "points", "low", "high", "total"])

    schema = "ids array<long>, labels array<string>, " + ", ".join(f"{c} array<binary>" for c in ("order", "points", "low", "high", "total"))
    chunks = stage(rows.where(F.size("embedding") == size).mapInArrow(sort, schema), "vector-chunks")
    books = whole(np.array([r.embedding for r in first if len(r.embedding) == size])).transpose(1, 0, 2)

    def total(books: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
            for batch in batches:
                for _, part, (_, points, low, high, block_sums) in _stored(batch, dims):
                    near = shortlists(low, high, books[part])
                    alone = near.sum(1) == 1
                    only = near[alone].argmax(1)
                    np.add.at(sums[part], only, block_sums[alone])
                    np.add.at(counts[part], only, np.minimum(BLOCK, len(points) - np.flatnonzero(alone) * BLOCK))
                    for block in np.flatnonzero(~alone).tolist():
                        listed = np.flatnonzero(near[block])
                        members = points[block * BLOCK:(block + 1) * BLOCK]
                        best = listed[nearest(members, books[part, listed])[0]]
                        np.add.at(sums[part], best, members)
                        np.add.at(counts[part], best, 1)
            part, entry = np.nonzero(counts)
            yield pa.record_batch({"part": part, "entry": entry, "n": counts[part, entry],
                                   "sums": pa.array(list(sums[part, entry]), pa.list_(pa.int64()))})
        return run

    for _ in range(rounds):
        # One row per entry of the codebooks reaches the driver, however many vectors there are.
        moved = (chunks.mapInArrow(total(books), "part long, entry long, n long, sums array<long>").groupBy("part", "entry")
                 .agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[i]) for i in range(dims))).alias("sums")).collect())
        books = books.copy()
        for row in moved:
            books[row.part, row.entry] = [s // row.n for s in row.sums]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = [len(ids) for ids in batch.column("ids")]
            codes = [np.empty((n, parts), np.int32) for n in lengths]
            errors = [np.zeros(n, np.int64) for n in lengths]
            for row, part, (order, points, low, high, _) in _stored(batch, dims):
                near = shortlists(low, high, books[part])
                for block in range(len(low)):
                    listed = np.flatnonzero(near[block])
                    at = slice(block * BLOCK, (block + 1) * BLOCK)
                    best, distance = nearest(points[at], books[part, listed])
                    codes[row][order[at], part] = listed[best]
                    errors[row][order[at]] += distance
            for row, (code, error) in enumerate(zip(codes, errors, strict=True)):
                yield pa.record_batch({"vec_id": batch.column("ids")[row].values, "label": batch.column("labels")[row].values,
                                       "code": pa.array(list(code), pa.list_(pa.int32())), "error": error})

    codes = chunks.mapInArrow(assign, "vec_id long, label string, code array<int>, error long")
    other = rows.where(F.size("embedding") != size).select(
        "vec_id", "label", F.lit(None).cast("array<int>").alias("code"), F.lit(None).cast("long").alias("error"))
    return codes.unionByName(other), books.tolist()


def codebook_digest(books: list) -> str:
    """SHA-256 of all components in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(str(x) for part in books for entry in part for x in entry).encode()).hexdigest()
