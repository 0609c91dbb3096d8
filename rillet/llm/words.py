"""Words and word shingles as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

# Words that a task remembers, and the longest of them: some 30 MB.
MAX_REMEMBERED, MAX_LENGTH = 200_000, 40


class WordHashes(dict):
    """Word, as text or bytes -> 64-bit hash, remembering short words (emptied when it grows large)."""

    def hash(self, word: str | bytes) -> int:
        return xxhash.xxh64_intdigest(word)

    def __missing__(self, word: str | bytes) -> int:
        value = self.hash(word)
        if len(word) <= MAX_LENGTH:
            if len(self) >= MAX_REMEMBERED:
                self.clear()
            self[word] = value
        return value

    def of(self, words: list[str] | list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that their order is as good as random."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(32))


def combine(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` consecutive word hashes."""
    count = len(hashes) - size + 1
    total = hashes[:count].copy()
    for i in range(1, size):
        total *= np.uint64(0x100000001B3)
        total ^= total >> np.uint64(31)
        total += hashes[i:i + count]
    return mix(total)


def shingles(text: bytes, size: int, hashes: WordHashes) -> np.ndarray:
    """The sorted distinct shingles of ``size`` words of a text, ignoring the case of A-Z.

    Words are runs without ASCII white space. A text of fewer words is one shingle; a text
    without words has none.
    """
    words = hashes.of(text.lower().split())
    if not len(words):
        return words
    found = np.sort(combine(words, min(size, len(words))))
    return found[np.append(True, found[1:] != found[:-1])]
