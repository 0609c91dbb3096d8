"""Texts rearranged so that a model learns to fill in their middle.

A text is cut in two places at the ends of lines (or sentences), and its middle is moved to the
end behind markers. The bytes of many texts are classed (line feed, sentence end, inner byte of a character,
other) and indexed together in a wavelet matrix, which counts the bytes of a class before any position.
Such counts give the number of lines, the place where a line ends, and lengths in characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.frames import utf8

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKERS = (PREFIX, SUFFIX, MIDDLE)

OTHER, INNER, LINE_END, SENTENCE_END = range(4)
CLASSES = np.zeros(256, np.uint8)
CLASSES[0x80:0xC0] = INNER
CLASSES[ord("\n")] = LINE_END
CLASSES[[ord(c) for c in ".!?"]] = SENTENCE_END
# The classes that end a unit of text.
UNITS = {"line": (LINE_END,), "sentence": (LINE_END, SENTENCE_END)}


class WaveletMatrix:
    """Counts of each class before any position of a sequence, at two bits a member and a few more."""

    def __init__(self, classes: np.ndarray):
        self.levels = []
        for bit in (1, 0):
            ones = classes >> bit & 1
            words = np.packbits(np.pad(ones, (0, 64 + -len(ones) % 64)), bitorder="little").view(np.uint64)
            before = np.append(0, np.cumsum(np.bitwise_count(words), dtype=np.int64))
            self.levels.append((bit, words, before, len(ones) - int(before[-1])))
            classes = np.concatenate([classes[ones == 0], classes[ones == 1]])

    def count(self, kind: int, position: np.ndarray) -> np.ndarray:
        """How many members before each position are of class ``kind``."""
        start = np.zeros_like(position)
        for bit, words, before, zeros in self.levels:
            ones = [before[at >> 6] + np.bitwise_count(words[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
                    for at in (start, position)]
            if kind >> bit & 1:
                start, position = zeros + ones[0], zeros + ones[1]
            else:
                start, position = start - ones[0], position - ones[1]
        return position - start


class Cuts:
    """Units of texts that lie one after another in ``data``, the last one ending at ``ends[-1]``."""

    def __init__(self, data: np.ndarray, ends: np.ndarray, unit: str):
        self.kinds = UNITS[unit]
        self.matrix = WaveletMatrix(CLASSES[data])
        self.starts, self.ends = np.append(0, ends[:-1]), ends
        self.before = self.boundaries(self.starts)
        self.closed = self.boundaries(ends) - self.before
        last = CLASSES[data[np.maximum(ends - 1, 0)]] if len(data) else np.zeros(len(ends), np.uint8)
        # A text that does not end with the end of a unit has one more.
        self.n = self.closed + ((ends > self.starts) & ~np.isin(last, self.kinds))

    def boundaries(self, position: np.ndarray) -> np.ndarray:
        return sum(self.matrix.count(kind, position) for kind in self.kinds)

    def after(self, units: np.ndarray) -> np.ndarray:
        """Where the first ``units`` units of each text end, by bisection."""
        low, high = self.starts.copy(), self.ends.copy()
        while (low < high).any():
            middle = (low + high) // 2
            enough = self.boundaries(middle) - self.before >= units
            high = np.where(enough, middle, high)
            low = np.where(enough, low, np.minimum(middle + 1, high))
        return low

    def characters(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return stop - start - self.matrix.count(INNER, stop) + self.matrix.count(INNER, start)


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50, unit: str = "line") -> DataFrame:
    """Rearrange ``docs(doc_id, text)`` into prefix, suffix and middle.

    Both cuts fall between units (``line`` or ``sentence``; each includes its end) and depend on ``seed`` and ``doc_id`` alone.
    ``percent`` of the texts are rearranged, ``suffix_first`` percent of these with the suffix in front. Returns
    one row per row with ``doc_id``, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.
    The form is ``psm`` (``<P>`` prefix ``<S>`` suffix ``<M>`` middle), ``spm`` (``<S>`` suffix ``<P>`` prefix
    ``<M>`` middle), or ``plain`` for a text left as it is: one not chosen, an empty or null text (both give empty
    text), and any text that holds a marker. Repeated rows give equal results; a null ``doc_id`` counts as empty.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)]
    rows = docs.select("doc_id", utf8("text").alias("text"), *draws)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            if not texts:
                continue
            data = np.frombuffer(b"".join(texts), np.uint8)
            cuts = Cuts(data, np.cumsum([len(t) for t in texts]), unit)
            draw = [batch.column(f"h{i}").to_numpy() for i in range(1, 5)]
            chosen = np.sort([draw[0] % (cuts.n + 1), draw[1] % (cuts.n + 1)], axis=0)
            first, second = cuts.after(chosen[0]), cuts.after(chosen[1])
            plain = np.array([not t or any(m.encode() in t for m in MARKERS) for t in texts]) | (draw[2] % 100 >= percent)
            form = np.where(plain, "plain", np.where(draw[3] % 100 < suffix_first, "spm", "psm"))
            output = []
            for text, kind, a, b in zip(texts, form.tolist(), (first - cuts.starts).tolist(), (second - cuts.starts).tolist(), strict=True):
                parts = (b"<P>" + text[:a], b"<S>" + text[b:])
                output.append(text if kind == "plain" else b"".join((*(parts if kind == "psm" else parts[::-1]), b"<M>", text[a:b])))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n": cuts.n, "form": form.tolist(),
                "prefix_chars": pa.array(cuts.characters(cuts.starts, first), mask=plain),
                "middle_chars": pa.array(cuts.characters(first, second), mask=plain), "output": pa.array(output, pa.binary())})

    kind = rows.schema["doc_id"].dataType.simpleString()
    found = rows.mapInArrow(run, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output binary")
    return found.withColumn("output", F.col("output").cast("string"))


def restored_text(output: str, form: str) -> Column:
    """The text that ``fill_in_middle`` rearranged, from its columns ``output`` and ``form``."""
    def part(marker: str) -> Column:
        text = F.substring_index(F.col(output), marker, -1)
        for other in MARKERS:
            text = F.substring_index(text, other, 1)
        return text

    return F.when(F.col(form) == "plain", F.col(output)).otherwise(F.concat(part(PREFIX), part(MIDDLE), part(SUFFIX)))
