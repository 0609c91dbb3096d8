"""SentencePiece token ids for vocabularies that merge pairs (byte-pair encoding).

A text starts as single characters. An agenda holds every pair of neighbours whose union is a
piece of the vocabulary, best score first and leftmost first among equals; the first pair is
merged and the pairs with its new neighbours are added, until none is left. Words never merge
with each other, so the short words of many texts are merged together, one pair of each at a time, and
remembered.
"""

from __future__ import annotations

import heapq
import re
import sys
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from rillet.llm.frames import utf8

SPACE = "▁"  # stands for a space in pieces
# Longest word (in characters) that is merged together with others, and how many a task remembers.
SHORT, REMEMBERED = 32, 500_000
# Characters of the texts that are encoded together.
TOGETHER = 1_000_000
# Ids and characters have numbers below this.
NUMBERS = 1 << 31


def packed(ids: Iterable[int]) -> bytes:
    return np.fromiter(ids, np.int32).tobytes()


class PieceEncoder(dict):
    """Word of a normalised text -> its ids (as 32-bit integers in bytes), for the vocabulary of a model file."""

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        if spec.trainer_spec.model_type != spec.trainer_spec.BPE:
            raise ValueError("the vocabulary does not merge pairs")
        if any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in spec.pieces):
            raise ValueError("vocabularies with user-defined or unused pieces are not supported")
        self.library = SentencePieceProcessor(model_proto=model)
        self.pieces = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == kinds.NORMAL}
        self.scores = {p.piece: -p.score for p in spec.pieces if p.type == kinds.NORMAL}  # the best is the smallest
        self.bytes = [self.library.piece_to_id(f"<0x{i:02X}>") for i in range(256)] if spec.trainer_spec.byte_fallback else None
        # Words are apart unless a piece holds a space after another character.
        apart = not any(SPACE in piece.lstrip(SPACE) for piece in self.pieces)
        self.words = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+" if apart else "(?s:.+)").findall
        self.joined = {piece[i:i + 2] for piece in self.pieces for i in range(len(piece) - 1)}
        self.none = len(spec.pieces)
        self.letters = np.arange(sys.maxunicode + 1) + self.none + 1
        self.letters[[ord(p) for p in self.pieces if len(p) == 1]] = [i for p, i in self.pieces.items() if len(p) == 1]
        self.letters[0] = self.none
        # Every pair of symbols that makes a piece; the last entry of the arrays, at -1, is for no pair.
        made = sorted((self.number(piece[:i]) * NUMBERS + self.number(piece[i:]), self.scores[piece], whole)
                      for piece, whole in self.pieces.items() for i in range(1, len(piece))
                      if all(len(part) == 1 or part in self.pieces for part in (piece[:i], piece[i:])))
        self.pairs = pd.Index([m[0] for m in made])
        self.pair_scores = np.array([m[1] for m in made] + [np.inf])
        self.unions = np.array([m[2] for m in made] + [self.none])

    def number(self, symbol: str) -> int:
        """The id of a piece; characters outside the vocabulary have numbers above all ids."""
        return self.pieces[symbol] if symbol in self.pieces else self.none + 1 + ord(symbol)

    def pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Places of pairs of symbols in ``pairs``, or -1."""
        return self.pairs.get_indexer((left * NUMBERS + right).ravel()).reshape(left.shape)

    def learn(self, words: list[str]) -> None:
        """Remember the ids of words of at most ``SHORT`` characters."""
        rows, symbols = np.arange(len(words)), self.letters[np.array(words).view(np.uint32).reshape(len(words), -1)]
        agenda = self.pair(symbols[:, :-1], symbols[:, 1:])
        merged = np.full(symbols.shape, self.none)
        while len(rows):
            if agenda.shape[1]:
                best = self.pair_scores[agenda].argmin(1)
                union = self.unions[np.take_along_axis(agenda, best[:, None], 1)[:, 0]]
            else:
                union = np.full(len(rows), self.none)
            done = union == self.none
            merged[rows[done], :symbols.shape[1]] = symbols[done]
            if done.all():
                break
            rows, symbols, agenda, best, union = (x[~done] for x in (rows, symbols, agenda, best, union))
            at, column = np.arange(len(rows)), np.arange(symbols.shape[1] - 1)
            symbols = np.take_along_axis(symbols, column + (column > best[:, None]), 1)
            symbols[at, best] = union
            agenda = np.take_along_axis(agenda, column[:-1] + (column[:-1] > best[:, None]), 1)
            for side in (best - 1, best):
                row = at[(side >= 0) & (side < agenda.shape[1])]
                side = side[row]
                agenda[row, side] = self.pair(symbols[row, side], symbols[row, side + 1])
        data, width = merged.astype(np.int32).tobytes(), 4 * merged.shape[1]
        stops = (np.arange(len(words)) * width + 4 * (merged != self.none).sum(1)).tolist()
        self.update(zip(words, map(data.__getitem__, map(slice, range(0, len(data), width), stops)), strict=True))
        for i in np.flatnonzero((merged > self.none).any(1)).tolist():
            symbols = merged[i][merged[i] != self.none].tolist()
            self[words[i]] = packed(i for s in symbols for i in (self.ids(chr(s - self.none - 1)) if s > self.none else [s]))

    def merge(self, word: str) -> list[int]:
        """The ids of a word of any length and any characters."""
        symbols = list(word)
        before, after = list(range(-1, len(symbols) - 1)), [*range(1, len(symbols)), -1]
        agenda: list[tuple[float, int, int, int]] = []

        def propose(left: int, right: int) -> None:
            if left >= 0 and right >= 0:
                score = self.scores.get(symbols[left] + symbols[right])
                if score is not None:
                    heapq.heappush(agenda, (score, left, right, len(symbols[left]) + len(symbols[right])))

        for i in range(len(symbols) - 1):
            propose(i, i + 1)
        while agenda:
            _, left, right, length = heapq.heappop(agenda)
            # A pair is out of date once either side has merged with another symbol.
            if not symbols[left] or not symbols[right] or len(symbols[left]) + len(symbols[right]) != length:
                continue
            symbols[left] += symbols[right]
            symbols[right] = ""
            after[left] = after[right]
            if after[left] >= 0:
                before[after[left]] = left
            propose(before[left], left)
            propose(left, after[left])
        return [i for symbol in symbols if symbol for i in self.ids(symbol)]

    def ids(self, symbol: str) -> list[int]:
        """The id of a piece, or those of its bytes if it is not in the vocabulary."""
        if symbol in self.pieces:
            return [self.pieces[symbol]]
        return [self.bytes[b] for b in symbol.encode()] if self.bytes else [self.library.unk_id()]

    def split(self, text: str) -> list[str]:
        """The words of a text. Long ones are cut between characters that no piece holds side by side."""
        words = self.words(self.library.normalize(text))
        if not words or max(map(len, words)) <= SHORT:
            return words
        parts = []
        for word in words:
            start = 0
            if len(word) > SHORT:
                for i, pair in enumerate(map(str.__add__, word, word[1:]), 1):
                    if pair not in self.joined:
                        parts.append(word[start:i])
                        start = i
            parts.append(word[start:])
        return parts

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of whole texts."""
        split = [self.split(text) for text in texts]
        if len(self) > REMEMBERED:
            self.clear()
        new = [word for word in set(chain.from_iterable(split)).difference(self) if len(word) <= SHORT and "\0" not in word]
        new.sort(key=len)
        for _, words in groupby(new, lambda word: (len(word) + 2) // 3):
            self.learn(list(words))
        found = [np.frombuffer(b"".join(map(self.__getitem__, words)), np.int32) for words in split]
        if self.bytes:
            return found
        # Without ids for bytes, neighbouring unknown characters count as one.
        unknown = self.library.unk_id()
        return [ids[(ids != unknown) | np.append(True, ids[:-1] != unknown)[:len(ids)]] for ids in found]

    def __missing__(self, word: str) -> bytes:
        return packed(self.merge(word))


@lru_cache(1)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches with texts of about ``TOGETHER`` bytes; a longer text stands alone."""
    for batch in batches:
        start = size = 0
        for i, text in enumerate(batch.column("text")):
            length = len(text.as_buffer())
            if size + length > TOGETHER and i > start:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += length
        if batch.num_rows:
            yield batch.slice(start)


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """Token ids of ``docs(doc_id, text)`` and the text that they decode to.

    ``model_file`` is the vocabulary, a file of at most a few MB that the driver reads. Returns one
    row per row: ``doc_id``, ``ids`` (without ids for begin and end), ``decoded`` and ``agrees``
    (whether the sentencepiece library gives the same ids). Null counts as empty text, which has
    no ids. Repeated rows, and rows without a ``doc_id``, are treated like any other.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model.value)
        for batch in _portions(batches):
            texts = [t.decode("utf-8", "replace") for t in batch.column("text").to_pylist()]
            found = encoder.encode(texts)
            ids = [i.tolist() for i in found]
            expected = encoder.library.encode(texts, num_threads=1)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "ids": pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)], dtype=np.int32), np.concatenate(found)),
                "decoded": pa.array(encoder.library.decode(ids, num_threads=1), pa.string()),
                "agrees": pa.array([a == b for a, b in zip(ids, expected, strict=True)], pa.bool_())})

    rows = docs.select("doc_id", utf8("text").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, ids array<int>, decoded string, agrees boolean")
