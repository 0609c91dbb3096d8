"""Finding the hashes that several documents have in common, without a row per hash.

Tasks pack the hashes of a batch of documents into one binary row for each part of the range of
hashes; the rows of a part meet in one task, which sorts them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rillet.llm.frames import map_grouped

PACKED = "part int, docs binary, hashes binary, kind string"


def _packed(hashes: np.ndarray) -> bytes:
    """All lower halves, then all upper halves, which compress well where they are alike."""
    return hashes.view(np.uint32).reshape(-1, 2).T.tobytes()


def _unpacked(halves: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(halves, np.uint32).reshape(2, -1).T).view(np.int64).ravel()


def pack_hashes(docs: np.ndarray, hashes: np.ndarray, parts: int,
                notes: Sequence[tuple[str, np.ndarray, np.ndarray]] = ()) -> pa.RecordBatch:
    """Rows for the pairs (document, hash) of a batch, each given once; ``notes`` travel along."""
    order = np.argsort(hashes, kind="stable")
    hashes, docs = hashes[order], docs[order]
    new = np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)]
    # Hashes shared within the batch are known to be; one document stands for each from here.
    met = ~new | ~np.append(new[1:], True)[:len(hashes)]
    rows = [(i % parts, a.tobytes(), _packed(b), kind)
            for i, (kind, a, b) in enumerate([*notes, ("shared", docs[met], hashes[met])]) if len(a)]
    hashes, docs = hashes[new], docs[new]
    part = ((hashes >> np.uint64(33)) % np.uint64(parts)).astype(np.int64)
    order = np.lexsort((docs, part))  # runs of equal documents compress well
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    rows += [(i, docs[order[a:b]].tobytes(), _packed(hashes[order[a:b]]), "open")
             for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
    types = (pa.int32(), pa.binary(), pa.binary(), pa.string())
    return pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)],
                           names=["part", "docs", "hashes", "kind"])


def _meet(table: pa.Table) -> Iterator[pa.RecordBatch]:
    docs, hashes = [], []
    for a, b, kind in zip(*(table.column(c).to_pylist() for c in ("docs", "hashes", "kind")), strict=True):
        a, b = np.frombuffer(a, np.int64), _unpacked(b)
        if kind == "open":
            docs.append(a)
            hashes.append(b)
        else:
            yield pa.record_batch([pa.array(a), pa.array(b), pa.array([kind] * len(a))], names=["doc", "value", "kind"])
    if hashes:
        docs, hashes = np.concatenate(docs), np.concatenate(hashes)
        order = np.argsort(hashes, kind="stable")
        hashes, docs = hashes[order], docs[order]
        same = (hashes[1:] == hashes[:-1]) & (docs[1:] != docs[:-1])
        met = np.append(False, same) | np.append(same, False)
        yield pa.record_batch([pa.array(docs[met]), pa.array(hashes[met]), pa.array(["shared"] * int(met.sum()), pa.string())],
                              names=["doc", "value", "kind"])


def shared_hashes(packed: DataFrame, tasks: int) -> DataFrame:
    """``(doc, value, kind)``: the hashes of each document that others have too, as kind
    ``shared`` (some more than once), and the notes."""
    return map_grouped(packed, ["part"], tasks, "doc long, value long, kind string", _meet)
