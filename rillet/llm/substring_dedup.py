"""Removal of long byte strings that earlier documents hold already, by suffix arrays.

Sorting every suffix of a large corpus is not needed to find repeated strings of ``size`` bytes:

1. Each window of ``size`` bytes gets a key from its content alone: the smallest hash of the short
   strings in it. Neighbouring windows mostly have the same key and form a *piece* of text.
2. Of equal texts only that of the smallest document goes on: the others are cut as a whole. Only
   pieces whose key occurs in several different texts can then hold a repeated string. They are dealt
   out by key, so equal windows come to the same shard, and equal pieces are kept once.
3. Each shard sorts the suffixes of its pieces (Larsson and Sadakane: sort by first bytes, then
   refine the groups that are still equal by doubling the length), computes the common prefixes of
   neighbours (Kasai), and so knows the smallest document for each window. A shard too large for
   one suffix array is cut in blocks, which are merged by binary search for their windows.
4. Windows first seen in a smaller document are cut from the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.frames import map_grouped, stage, tasks_for, utf8
from rillet.llm.meeting import PACKED, pack_hashes, shared_hashes
from rillet.llm.words import mix

# Length of the hashed strings; keys and text bytes handled by one task; bytes of a suffix array.
GRAM, TASK_KEYS, SHARD_BYTES, BLOCK_BYTES = 20, 3_000_000, 3_000_000, 2_000_000
# Windows of a piece that stay together; a block is longer than BLOCK_BYTES by one such part at most.
PART_WINDOWS = 10_000
# Windows of occurrences that are looked up at once.
LOOKUP_WINDOWS = 1_000_000


def eight_bytes(text: np.ndarray, order: str = "<u8") -> np.ndarray:
    """The 8 bytes from each position on as one number (zeros follow the end)."""
    padded = np.zeros(-(-(len(text) + 15) // 8) * 8, np.uint8)
    padded[:len(text)] = text
    words = np.empty(len(padded) - 8, np.uint64)
    for i in range(8):
        words[i::8] = padded[i:len(padded) - 8 + i].view(order)
    return words[:len(text)]


def window_keys(text: bytes, size: int) -> np.ndarray:
    """A key for each window of ``size`` bytes: the smallest hash of the strings in it."""
    count = len(text) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    words = eight_bytes(np.frombuffer(text, np.uint8))
    last = len(text) - GRAM + 1
    gram = words[:last] * np.uint64(0x9E3779B97F4A7C15) ^ words[8:last + 8]
    least = mix(gram * np.uint64(0xD6E8FEB86659FD93) ^ words[GRAM - 8:GRAM - 8 + last])
    covered, width = 1, size - GRAM + 1
    while covered < width:
        step = min(covered, width - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    return least


def low_half(keys: np.ndarray) -> np.ndarray:
    """The lower 32 bits, which tell the keys of one task or one text apart well enough to choose pieces."""
    return keys & np.uint64(0xFFFFFFFF)


def runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end position of each run of equal keys."""
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return starts, np.append(starts[1:], len(keys))


def suffix_array(text: np.ndarray) -> np.ndarray:
    """All positions, sorted by what follows them; for texts of up to 2**21 bytes.

    Keys and positions are packed in one number each, as plain sorts are much faster than
    indirect ones.
    """
    bits, mask = np.uint64(21), np.uint64((1 << 21) - 1)
    at = np.arange(len(text), dtype=np.uint64)
    packed = np.sort(eight_bytes(text, ">u8") >> bits << bits | at)  # the first five bytes, and more
    order = (packed & mask).astype(np.int64)
    prefix = packed >> np.uint64(24)
    starts = np.append(True, prefix[1:] != prefix[:-1])
    known = 5
    rank = np.zeros(len(text) + 1, np.uint64)
    while True:
        # A suffix's rank is the place where its group of equal suffixes starts, from 1.
        first = np.maximum.accumulate(np.where(starts, at + np.uint64(1), np.uint64(0)))
        rank[order] = first
        open_ = np.flatnonzero(~(starts & np.append(starts[1:], True)))
        if not len(open_):
            return order
        among = order[open_]
        packed = np.sort((first[open_] - np.uint64(1)) << (bits + bits) | rank[np.minimum(among + known, len(text))] << bits | among.astype(np.uint64))
        order[open_] = (packed & mask).astype(np.int64)
        key = packed >> bits
        starts[open_[1:]] |= key[1:] != key[:-1]
        known *= 2


def common_prefixes(text: np.ndarray, order: np.ndarray, starts: np.ndarray, lengths: np.ndarray, most: int) -> np.ndarray:
    """Common bytes (up to ``most``) of each suffix and the one before it in ``order``.

    A suffix shares at most one byte less with its neighbour than the suffix one place to its left
    did, so counting goes on from there. All pieces of the text are walked side by side.
    """
    padded = np.append(text, np.zeros(2 * most, np.uint8))
    place = np.empty(len(text), np.int64)
    place[order] = np.arange(len(text))
    found = np.zeros(len(text), np.int64)
    by_length = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[by_length], lengths[by_length]
    same = np.zeros(len(starts), np.int64)
    for offset in range(int(lengths[0]) if len(lengths) else 0):
        active = int(np.searchsorted(-lengths, -offset))  # pieces longer than this
        here = starts[:active] + offset
        at = place[here]
        other = order[np.maximum(at - 1, 0)]
        same = np.maximum(same[:active] - 1, 0)
        going = np.flatnonzero(at > 0)
        while len(going):
            more = padded[here[going] + same[going]] == padded[other[going] + same[going]]
            going = going[more]
            same[going] += 1
            going = going[same[going] < most]
        found[here] = np.where(at > 0, same, 0)
    return found[order]


def first_documents(pieces: list[bytes], docs: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all windows in ``pieces`` in turn: the smallest document that holds the window.

    ``docs`` has the smallest document of each piece. Also returns, for merging, the different
    windows in order and their smallest documents.
    """
    text = np.frombuffer(b"".join(pieces), np.uint8)
    lengths = np.array([len(p) for p in pieces])
    starts = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(pieces)), lengths)
    order = suffix_array(text)
    prefixes = common_prefixes(text, order, starts, lengths, size)
    whole = (np.arange(len(text)) - starts[owner] <= lengths[owner] - size)[order]
    group = np.cumsum(prefixes < size) - 1
    least = np.full(group[-1] + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, group[whole], docs[owner[order[whole]]])
    result = np.empty(len(text), np.int64)
    result[order] = least[group]
    keep = np.zeros(len(text), bool)
    keep[order[whole]] = True
    some = np.zeros(len(least), np.int64)
    some[group[whole]] = order[whole]
    used = least < np.iinfo(np.int64).max
    return result[keep], some[used], least[used]


def _strings(windows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(windows).view(f"S{windows.shape[1]}").ravel()


def _merge(blocks: list[tuple[list[bytes], np.ndarray]], size: int) -> list[np.ndarray]:
    """Smallest documents of the windows of each block, over all blocks."""
    found = []
    for pieces, docs in blocks:
        result, some, least = first_documents(pieces, docs, size)
        text = np.frombuffer(b"".join(pieces), np.uint8)
        found.append([result, text, some, least])
    if len(found) > 1:
        strings = [_strings(np.lib.stride_tricks.sliding_window_view(t, size)[s]) for _, t, s, _ in found]
        merged = []
        for i, (_, _, _, least) in enumerate(found):
            best = least.copy()
            for j, other in enumerate(strings):
                if i != j:
                    at = np.minimum(np.searchsorted(other, strings[i]), len(other) - 1)
                    best = np.where(other[at] == strings[i], np.minimum(best, found[j][3][at]), best)
            merged.append(best)
        for i, (pieces, _) in enumerate(blocks):
            windows = np.concatenate([np.lib.stride_tricks.sliding_window_view(np.frombuffer(p, np.uint8), size) for p in pieces])
            at = np.searchsorted(strings[i], _strings(windows))
            found[i][0] = merged[i][at]
    return [f[0] for f in found]


def _first_in_shard(pieces: list[bytes], docs: np.ndarray, size: int) -> np.ndarray:
    """Smallest documents of the windows of all pieces in turn, found in blocks.

    Long pieces are cut into parts that overlap by ``size`` - 1 bytes, so each window is in one part.
    """
    parts, owners = [], []
    for i, piece in enumerate(pieces):
        for a in range(0, len(piece) - size + 1, PART_WINDOWS):
            parts.append(piece[a:a + PART_WINDOWS + size - 1])
            owners.append(i)
    docs, ends = docs[owners], np.cumsum([len(p) for p in parts])
    cuts = np.unique(np.searchsorted(ends, np.arange(0, ends[-1], BLOCK_BYTES), side="right"))
    cuts = np.append(cuts, len(parts))
    return np.concatenate(_merge([(parts[a:b], docs[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)], size))


def _repeated_spans(size: int):
    """Rows (row, start, stop) of bytes that a smaller document holds too, for one shard."""
    def run(table: pa.Table) -> Iterator[pa.RecordBatch]:
        numbers: dict[bytes, int] = {}
        occurrences = []
        unpack = zstandard.ZstdDecompressor().decompress
        for texts, lengths, which, rows, docs, places in zip(*(table.column(c).to_pylist() for c in (
                "texts", "lengths", "which", "rows", "docs", "places")), strict=True):
            texts, ends = unpack(texts), np.cumsum(np.frombuffer(lengths, np.int32))
            own = np.array([numbers.setdefault(texts[a:b], len(numbers)) for a, b in zip([0, *ends[:-1]], ends, strict=True)])
            occurrences.append((own[np.frombuffer(which, np.int32)], np.frombuffer(rows, np.int64),
                                np.frombuffer(docs, np.int64), np.frombuffer(places, np.int64)))
        piece, rows, docs, places = (np.concatenate(x) for x in zip(*occurrences, strict=True))
        pieces = list(numbers)
        smallest = np.full(len(pieces), np.iinfo(np.int64).max)
        np.minimum.at(smallest, piece, docs)
        lengths = np.array([len(p) for p in pieces])
        first = _first_in_shard(pieces, smallest, size)
        windows = lengths - size + 1
        offset = np.cumsum(windows) - windows
        # A passage may occur in very many documents, so their windows are never held all at once.
        cuts = np.flatnonzero(np.diff(np.cumsum(windows[piece]) // LOOKUP_WINDOWS)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(piece)], strict=True):
            yield known_spans(first, windows, offset, piece[a:b], rows[a:b], docs[a:b], places[a:b])

    def known_spans(first, windows, offset, piece, rows, docs, places) -> pa.RecordBatch:
        # All windows of these occurrences, marked if a smaller document has them.
        counts = windows[piece]
        ends = np.cumsum(counts)
        within = np.arange(ends[-1]) - np.repeat(ends - counts, counts)
        owner = np.repeat(np.arange(len(piece)), counts)
        known = first[np.repeat(offset[piece], counts) + within] < docs[owner]
        begin = known & ~np.append(False, known[:-1] & (owner[1:] == owner[:-1]))
        end = known & ~np.append(known[1:] & (owner[1:] == owner[:-1]), False)
        return pa.record_batch({"row": rows[owner[begin]], "start": places[owner[begin]] + within[begin],
                                "stop": places[owner[end]] + within[end] + size})

    return run


def cut_repeats(docs: DataFrame, size: int = 50) -> DataFrame:
    """Cut from ``docs(doc_id, text)`` the bytes that a smaller document holds too.

    A byte of the UTF-8 text is cut if it lies in a string of ``size`` bytes that also starts in a document
    with a smaller ``doc_id``, judged on the texts as given. Returns one row per row with ``doc_id``,
    ``n_bytes``, ``spans`` (structs of ``start`` and ``stop``, in bytes, without gaps between those that
    touch) and ``kept`` (the bytes that are left). Null texts are empty; rows without a
    ``doc_id`` neither lose bytes nor cause others to; rows that share one don't affect each
    other. Cuts may split a character.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    usable = docs.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= size))
    # Two hashes, so that different texts are never taken for equal ones.
    content = ["content", "check"]
    usable = usable.withColumns({"content": F.xxhash64("text"), "check": F.xxhash64(F.lit(1), "text")})
    ids = stage(usable.select("row", "doc_id", *content, F.octet_length("text").cast("long").alias("length")), "text-ids")
    firsts = stage(ids.groupBy(content).agg(F.min(F.struct("doc_id", "row")).alias("first"), F.max("length").alias("length"),
                                            F.max("doc_id").alias("last")), "different-texts")
    total = firsts.agg(F.sum("length")).first()[0] or 0
    keys_per_byte = 2 / (size - GRAM + 2)
    parts = tasks_for(spark, total * keys_per_byte, TASK_KEYS)
    shards = tasks_for(spark, total, SHARD_BYTES)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {}
            for number, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if number not in found:
                    own = window_keys(text.as_py(), size)
                    own = own[runs(own)[0]]
                    part = (own >> np.uint64(33)) % np.uint64(parts)
                    found[number] = np.unique(part << np.uint64(33) | low_half(own))
            if found:
                yield pack_hashes(np.repeat(np.array(list(found)), [len(x) for x in found.values()]),
                                  np.concatenate(list(found.values())), parts)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor().compress
        for batch in batches:
            out: dict[int, tuple] = {}
            for row, doc, text, shared in zip(*(batch.column(batch.schema.get_field_index(c)) for c in ("row", "doc_id", "text", "shared")), strict=True):
                row, doc, text = row.as_py(), doc.as_py(), text.as_py()
                own = window_keys(text, size)
                starts, ends = runs(own)
                hit = np.isin(low_half(own[starts]), shared.values.to_numpy().view(np.uint32))
                shard = (own[starts[hit]] >> np.uint64(7)) % np.uint64(shards)
                for number, a, b in zip(shard.tolist(), starts[hit].tolist(), ends[hit].tolist(), strict=True):
                    texts, which, rows, docs_, places = out.setdefault(number, ({}, [], [], [], []))
                    which.append(texts.setdefault(text[a:b + size - 1], len(texts)))
                    rows.append(row)
                    docs_.append(doc)
                    places.append(a)
            rows = [(n, pack(b"".join(t)), np.array([len(x) for x in t], np.int32).tobytes(), np.array(w, np.int32).tobytes(),
                     *(np.array(x, np.int64).tobytes() for x in rest)) for n, (t, w, *rest) in out.items()]
            names = ["shard", "texts", "lengths", "which", "rows", "docs", "places"]
            yield pa.record_batch([pa.array([r[i] for r in rows], pa.binary() if i else pa.int32()) for i in range(7)], names=names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept = [], []
            for text, found in zip(*(batch.column(batch.schema.get_field_index(c)) for c in ("text", "found")), strict=True):
                text, own, left, at = text.as_py(), [], [], 0
                for start, stop in sorted((f["start"], f["stop"]) for f in found.as_py() or ()):
                    if own and start <= own[-1]["stop"]:
                        own[-1]["stop"] = max(stop, own[-1]["stop"])
                    else:
                        own.append({"start": start, "stop": stop})
                for span in own:
                    left.append(text[at:span["start"]])
                    at = span["stop"]
                spans.append(own)
                kept.append(b"".join([*left, text[at:]]))
            yield pa.record_batch({
                "doc_id": batch.column(batch.schema.get_field_index("doc_id")),
                "n_bytes": pa.array([len(t) for t in batch.column(batch.schema.get_field_index("text")).to_pylist()], pa.int64()),
                "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))), "kept": pa.array(kept, pa.binary())})

    packed = usable.select("content", "text").mapInArrow(keys, PACKED)
    low = F.col("value").bitwiseAND(0xFFFFFFFF)
    signed = F.when(low < 1 << 31, low).otherwise(low - (1 << 32)).cast("int")
    shared = shared_hashes(packed, parts).groupBy(F.col("doc").alias("content")).agg(F.collect_set(signed).alias("shared"))
    shared = stage(shared.join(firsts, "content").select("first.row", "shared"), "shared-keys")
    dealt = docs.join(shared, "row").mapInArrow(pieces, """shard int, texts binary, lengths binary, which binary, rows binary,
                                                docs binary, places binary""")
    found = stage(map_grouped(dealt, ["shard"], shards, "row long, start long, stop long", _repeated_spans(size)), "repeats")
    copies = (ids.join(firsts.where("last > first.doc_id").select(*content, "first"), content)
              .where("doc_id > first.doc_id").select("row", F.lit(0).cast("long").alias("start"), F.col("length").alias("stop")))
    found = found.union(copies).groupBy("row").agg(F.collect_list(F.struct("start", "stop")).alias("found"))
    return docs.join(found, "row", "left").select("doc_id", "text", "found").mapInArrow(
        cut, "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary")
