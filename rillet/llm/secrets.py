"""Secrets in texts: known forms by regular expressions, others by how little they compress.

A random key can't be predicted from what stands around it. Strings in a sensitive context (after
a word such as *key* or *credential*) are therefore compressed together with their surroundings,
with a dictionary of common identifiers at hand: a string that adds nearly as many bytes as it has
random characters is new information, while names, paths and prose cost little.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# In the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
# AKIA[A-Z0-9]+ of 20 characters and [0-9a-f]+ of 24 characters or more
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
SENSITIVE = re.compile(r"key|token|secret|passw|credential|auth|bearer|private|signature", re.IGNORECASE)
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
CONTEXT_CHARS = 200
NEAR_CHARS = 40

# Words that are common in code and configuration, as the compressor's starting knowledge.
IDENTIFIERS = """
import from return function class public private static void const let var def self this null true false
string int float double boolean array object value name index count length size type data result error
request response header content application json xml html text utf-8 http https localhost www com org
user username password token secret api key access auth authorization bearer basic client server session
id uuid config settings environment export path file directory home local bin usr lib include version
database connection host port table select insert update delete where order group limit
get set add remove create update read write open close start stop init main test example default
abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 0123456789abcdef
"""


class Novelty:
    """Bytes that a string adds to the compressed form of its surroundings."""

    def __init__(self) -> None:
        words = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=19, dict_data=words, write_content_size=False)

    def added(self, before: str, found: str, after: str) -> int:
        around = (before + after).encode()
        return len(self.compressor.compress(around + b"\n" + found.encode())) - len(self.compressor.compress(around + b"\n"))


def secret_spans(text: str, novelty: Novelty, share: float) -> list[tuple[int, int, int]]:
    """(start, order of the kind, end) of every secret in a text, sorted."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(*m.span()[:1], 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(*m.span()[:1], 2, m.end()) for m in HEX.finditer(text)]
    known = sorted((start, end) for start, _, end in found)
    at = 0
    for match in CANDIDATE.finditer(text):
        start, end = match.span()
        while at < len(known) and known[at][1] <= start:
            at += 1
        if at < len(known) and known[at][0] < end or not SENSITIVE.search(text, max(0, start - NEAR_CHARS), start):
            continue
        # Random letters and digits carry about three quarters of a byte each.
        added = novelty.added(text[max(0, start - CONTEXT_CHARS):start], match[0], text[end:end + CONTEXT_CHARS])
        if added >= share * (end - start):
            found.append((start, 3, end))
    return sorted(found)


def find_secrets(docs: DataFrame, share: float = 0.7) -> DataFrame:
    """Secrets in every text of ``docs(doc_id, text)``; other columns are ignored.

    Returns one row per row with ``doc_id`` and ``spans``: structs of ``start``, ``end`` (code
    points, end exclusive) and ``kind``, by start and then in the order of ``KINDS``. ``novel``
    spans are strings of 16 characters and more that overlap no other kind, stand shortly after a
    sensitive word and add at least ``share`` bytes per character to their compressed
    surroundings. Null and empty texts have no spans.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = Novelty()
        for batch in batches:
            spans = [[{"start": a, "end": b, "kind": KINDS[k]} for a, k, b in secret_spans(text.as_py() or "", novelty, share)]
                     for text in batch.column(1)]
            yield pa.record_batch({"doc_id": batch.column(0), "spans": pa.array(spans, pa.list_(pa.struct(
                [("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])))})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        find, "doc_id long, spans array<struct<start: long, end: long, kind: string>>")
