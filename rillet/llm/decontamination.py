"""Benchmark passages in training documents, found by spaced seeds.

A seed is a short window of words of which a fixed mask ignores some, so that a passage is
found although words in it were replaced. Seeds of the benchmark are looked up in all windows of
all documents; around each hit, document and benchmark item are laid side by side and the passage
counts if enough words agree.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.words import WordHashes, mix

WORD = re.compile(r"\w+")
MASKS = ("1101001011", "1011100101", "1110001101")
SHORTEST = 5
FILTER_BITS = 22


def seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """One hash for each window of word hashes, of the words that the mask keeps."""
    count = max(0, len(words) - len(mask) + 1)
    total = np.full(count, int(mask, 2), np.uint64)
    for i, used in enumerate(mask):
        if used == "1":
            total *= np.uint64(0x9E3779B97F4A7C15)
            total += words[i:i + count]
    return mix(total)


def words_of(text: str | None, known: WordHashes) -> np.ndarray:
    return known.of(WORD.findall((text or "").lower()))


class Benchmark:
    """The seeds of a set of benchmark items, for lookups by documents."""

    def __init__(self, items: list[tuple[int, str]], similarity: float, stretch: int) -> None:
        known = WordHashes()
        self.similarity, self.stretch = similarity, stretch
        self.ids, self.items = [i for i, _ in items], [words_of(t, known) for _, t in items]
        found: dict[str, list] = {}
        for number, words in enumerate(self.items):
            if len(words) >= SHORTEST:
                # Items shorter than the masks are looked up as they are.
                for mask in MASKS if len(words) >= len(MASKS[0]) else ("1" * len(words),):
                    hashes = seeds(words, mask)
                    found.setdefault(mask, []).append(
                        (hashes, np.full(len(hashes), number), np.arange(len(hashes))))
        self.tables = {}
        for mask, parts in found.items():
            hashes, numbers, places = (np.concatenate(x) for x in zip(*parts, strict=True))
            order = np.argsort(hashes, kind="stable")
            present = np.zeros(1 << FILTER_BITS, bool)
            present[hashes >> np.uint64(64 - FILTER_BITS)] = True
            self.tables[mask] = hashes[order], numbers[order], places[order], present

    def passages(self, words: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(item, first word, end, agreeing words) of the best passage of each item found."""
        aligned = set()
        for mask, (hashes, numbers, places, present) in self.tables.items():
            own = seeds(words, mask)
            hits = np.flatnonzero(present[own >> np.uint64(64 - FILTER_BITS)])
            low, high = np.searchsorted(hashes, own[hits]), np.searchsorted(hashes, own[hits], side="right")
            for at, a, b in zip(hits[high > low], low[high > low], high[high > low], strict=True):
                aligned.update((int(n), int(at - p)) for n, p in zip(numbers[a:b], places[a:b], strict=True))
        best: dict[int, tuple[int, int, int]] = {}
        for number, offset in sorted(aligned):
            item = self.items[number]
            start, end = max(0, offset), min(len(words), offset + len(item))
            agree = np.append(0, np.cumsum(words[start:end] == item[start - offset:end - offset]))
            size = min(self.stretch, len(item))
            if end - start < size:
                continue
            inside = agree[size:] - agree[:-size]
            if inside.max() >= self.similarity * size and agree[-1] > best.get(number, (0, 0, 0))[2]:
                best[number] = (start, end, int(agree[-1]))
        for number, (start, end, agreeing) in best.items():
            yield self.ids[number], start, end, agreeing


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8,
                       stretch: int = 20, block_chars: int = 8_000_000) -> DataFrame:
    """Passages of ``benchmark(item_id, text)`` in ``docs(doc_id, text)``.

    An item is found in a document if, laid side by side, at least ``similarity`` of the words
    in a stretch of ``stretch`` words agree (of the whole item if it is shorter). Case and
    punctuation don't count. Returns a row per document and item with ``doc_id``, ``item_id``,
    ``first_word``, ``end_word`` (the place in the document, counted in words) and
    ``agreeing_words``. Null or empty texts hold and match nothing; items under five words are
    not looked for, as any text may hold them; items without an id are looked for all the same.

    The benchmark is sent to the documents in blocks of about ``block_chars`` characters.
    """
    spark = docs.sparkSession
    benchmark = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    total = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(total // block_chars) + 1
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = None
    for number in range(blocks):
        items = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).distinct().collect()
        shared = spark.sparkContext.broadcast(sorted(((i, t) for i, t in items if t), key=lambda x: (x[0] is None, x)))

        def look(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            wanted, known = Benchmark(shared.value, similarity, stretch), WordHashes()
            for batch in batches:
                rows = [(doc, *passage) for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True)
                        for passage in wanted.passages(words_of(text.as_py(), known))]
                yield pa.record_batch([pa.array([r[i] for r in rows], pa.int64()) for i in range(5)],
                                      names=["doc_id", "item_id", "first_word", "end_word", "agreeing_words"])

        here = docs.mapInArrow(look, "doc_id long, item_id long, first_word long, end_word long, agreeing_words long")
        found = here if found is None else found.union(here)
    return found
