"""Boilerplate lines, found by a log-template tree, and their removal.

Lines that differ only in a field (a date, a name, a number) are one template. As in a log
parser, a tree of fixed depth sorts lines by their number of words and their leading words;
words with digits count as fields at once. In each leaf, words that are much rarer at their place
than the other words of their line are fields as well, if enough other words are left: short lines
that only start alike are different lines. All of this compares a line with lines like it, so the
result doesn't depend on what else the input holds.

A template is boilerplate if it recurs in many different surroundings: the rest of the document,
without the recurring lines next to it. Copies and near-copies of a document have the same
surroundings, however many they are, and are left for document de-duplication.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.frames import map_grouped, stage, tasks_for
from rillet.llm.words import mix

# Words with digits have an odd hash, and this one in templates.
NUMBER = np.uint64(1)
# A word is a field if it is rarer than this share of what is usual in its line.
SHARE = 0.5
# Words besides the leading ones that lines with different fields must have in common.
COMMON_WORDS = 4
# Hashes that describe a document, signatures made from them, and lines of one block of a leaf.
SKETCH, SIGNATURES, LEAF_LINES = 48, 4, 200_000
# Words of documents that are hashed together, so that their arrays stay small.
WORDS_AT_ONCE = 50_000


NAMES = ["doc", "line", "place", "size", "leaf", "template", "words", "sketch", "owners"]
TYPES = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64(),
         pa.list_(pa.int16()), pa.list_(pa.int64()), pa.list_(pa.int32())]


def _hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hashes of words, odd for words with digits. (Hashing a word again takes less time than looking it up.)"""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    digits = np.frombuffer(b"".join(words), np.uint8) - np.uint8(ord("0")) < 10
    return hashes & ~np.uint64(1) | np.logical_or.reduceat(digits, np.cumsum(sizes) - sizes)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), values)


def _texts_at_once(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[list[list[bytes]]]]]:
    """Ids of some documents and the words of their lines, some ``WORDS_AT_ONCE`` words at a time."""
    for batch in batches:
        docs, texts, words = [], [], 0
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            lines = [line.split() for line in text.as_py().lower().split(b"\n")]
            size = sum(map(len, lines))
            if not size:
                continue
            docs.append(doc)
            texts.append(lines)
            words += size
            if words >= WORDS_AT_ONCE:
                yield docs, texts
                docs, texts, words = [], [], 0
        if docs:
            yield docs, texts


def _parsed_lines(depth: int, min_words: int):
    """A row for each line of ``min_words`` words, and one with a sketch of each document.

    ``place`` counts these lines only. The sketch holds the smallest hashes of three words in a row
    and the places of their lines (-1 for shorter lines). Only lines that may have fields keep their words.
    Many documents are hashed together, as most are too short to be worth numpy calls of their own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _texts_at_once(batches):
            docs = np.array(ids, np.int64)
            n_lines = np.fromiter(map(len, texts), np.int64, len(texts))
            lines = [*chain.from_iterable(texts)]
            sizes = np.fromiter(map(len, lines), np.int64, len(lines))
            hashes = _hashes([*chain.from_iterable(lines)])
            of_doc = np.repeat(np.arange(len(docs)), n_lines)
            numbers = np.arange(len(lines)) - np.repeat(np.cumsum(n_lines) - n_lines, n_lines)
            filled = sizes > 0
            sizes, of_doc, numbers = sizes[filled], of_doc[filled], numbers[filled]
            starts = np.cumsum(sizes) - sizes
            first = np.flatnonzero(np.diff(of_doc, prepend=-1))
            ends = np.append(starts[first[1:]], len(hashes))
            long = sizes >= min_words
            count = np.cumsum(long)
            place = np.where(long, count - 1 - (count[first] - long[first])[of_doc], -1)

            second = np.append(hashes[1:], np.uint64(0))
            second[ends - 1] = 0
            third = np.append(second[1:], np.uint64(0))
            third[ends - 1] = 0
            three = mix(mix(mix(hashes) + second) + third)
            least = [start + np.argsort(three[start:end])[:SKETCH]
                     for start, end in zip(starts[first].tolist(), ends.tolist(), strict=True)]
            sketched = np.fromiter(map(len, least), np.int64, len(least))
            least = np.concatenate(least)
            sketches = three[least].view(np.int64)
            owners = np.repeat(place, sizes)[least].astype(np.int32)

            number = hashes & np.uint64(1) == 1
            words = np.where(number, NUMBER, hashes)
            at = np.arange(len(words)) - np.repeat(starts, sizes)
            placed = mix(words + at.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            template = mix(np.add.reduceat(placed, starts) + sizes.astype(np.uint64)).view(np.int64)
            nth = np.cumsum(~number)
            nth -= np.repeat(nth[starts] - ~number[starts], sizes)
            leading = ~number & (nth <= depth)
            leaf = mix(np.add.reduceat(np.where(leading, mix(words + nth.astype(np.uint64)), np.uint64(0)), starts)
                       + sizes.astype(np.uint64)).view(np.int64)
            # Numbers are 0, leading words negative.
            short = (words >> np.uint64(49)).astype(np.int16)
            short = np.where(number, 0, np.where(leading, -1 - short, np.maximum(short, 1))).astype(np.int16)
            if long.any():
                found = [column[long] for column in (docs[of_doc], numbers, place, sizes, leaf, template)]
                columns = [pa.array(c if t == pa.int64() else c.astype(np.int32), t) for c, t in zip(found, TYPES[:6], strict=True)]
                fields = long & (sizes > depth + COMMON_WORDS)
                kept = _lists(short[np.repeat(fields, sizes)], np.where(fields, sizes, 0)[long])
                yield pa.record_batch([*columns, kept, *(pa.nulls(len(kept), t) for t in TYPES[7:])], names=NAMES)
            yield pa.record_batch([pa.array(docs), *(pa.nulls(len(docs), t) for t in TYPES[1:7]),
                                   _lists(sketches, sketched), _lists(owners, sketched)], names=NAMES)
    return run


def _with_fields(table: pa.Table) -> list[pa.RecordBatch]:
    """For the different lines of a block that have fields: the template they may share with others.

    ``rarest`` tells how many lines of the leaf hold the least frequent word of the template.
    Rows with a place ``at`` count the words that all blocks of a leaf have there.
    """
    totals = table.slice(0, 0)
    if table.column("at").null_count < len(table):
        totals = table.filter(pc.is_valid(table.column("at")))
        table = table.filter(pc.is_null(table.column("at")))
    if not len(table):
        return []
    size = table.column("size")[0].as_py()
    words = table.column("words").combine_chunks().flatten().to_numpy().reshape(-1, size)
    support = np.empty(words.shape, np.int64)
    if len(totals):
        for i, known, counts in zip(*(totals.column(c) for c in ("at", "words", "counts")), strict=True):
            of_word = np.zeros(1 << 16, np.int64)
            of_word[known.values.to_numpy().view(np.uint16)] = counts.values.to_numpy()
            support[:, i.as_py()] = of_word[words[:, i.as_py()].view(np.uint16)]
    else:
        # Small blocks are counted at all places in one go, large ones place by place.
        step = max(1, WORDS_AT_ONCE // len(words))
        for i in range(0, size, step):
            placed = words[:, i:i + step] + (np.arange(len(words[0, i:i + step])) << 16)
            _, which, counts = np.unique(placed.ravel(), return_inverse=True, return_counts=True)
            support[:, i:i + step] = counts[which].reshape(placed.shape)
    inner = words > 0
    ranked = -np.sort(-np.where(inner, support, 0), axis=1)
    usual = ranked[np.arange(len(words)), np.maximum(-(-inner.sum(1) // 2) - 1, 0)]
    field = inner & (support < SHARE * usual[:, None])
    common = inner & ~field
    at = np.arange(size, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    leaf = np.int64(table.column("leaf")[0].as_py()).view(np.uint64)
    shared = mix(np.where(field, np.uint64(0), mix(words.astype(np.uint64) + at)).sum(1, dtype=np.uint64) + leaf)
    rarest = np.where(common, support, np.iinfo(np.int64).max).min(1)
    found = field.any(1) & (common.sum(1) >= COMMON_WORDS)
    return [pa.record_batch({"template": table.column("template").to_numpy()[found], "shared": shared[found].view(np.int64),
                             "rarest": rarest[found]})]


def _shared_templates(different: DataFrame, tasks: int) -> DataFrame:
    """``(template, shared)`` for ``different(leaf, blocks, template, size, words)``, the different lines of leaves.

    A leaf may be cut into any number of blocks: words and templates are counted over all of them.
    """
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    totals = (different.where("blocks > 1").select("leaf", "blocks", "size", F.posexplode("words").alias("at", "word"))
              .groupBy("leaf", "blocks", "size", "at", "word").agg(F.count("*").alias("n"))
              .groupBy("leaf", "blocks", "size", "at").agg(F.collect_list(F.struct("word", "n")).alias("seen"))
              .select("leaf", every, F.lit(None).cast("long").alias("template"), "size", F.col("seen.word").alias("words"),
                      "at", F.col("seen.n").alias("counts")))
    lines = different.select("leaf", F.pmod(F.xxhash64("template"), "blocks").cast("int").alias("block"), "template", "size",
                             "words", F.lit(None).cast("int").alias("at"), F.lit(None).cast("array<long>").alias("counts"))
    found = stage(map_grouped(lines.union(totals), ["leaf", "block"], tasks, "template long, shared long, rarest long",
                              _with_fields), "templates")
    # Words that are frequent each for itself, but seldom together, are no template.
    together = (found.groupBy("shared").agg(F.count("*").alias("n"), F.min("rarest").alias("rarest"))
                .where(F.col("n") >= SHARE * F.col("rarest")).select("shared"))
    return found.join(together, "shared").select("template", "shared")


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Signatures of what surrounds each recurring line in its document."""
    for batch in batches:
        found, sketches, owned = (batch.column(batch.schema.get_field_index(c)) for c in ("found", "sketch", "owners"))
        lines = found.flatten()
        all_places, templates = (lines.field(c).to_numpy() for c in ("place", "template"))
        signatures = np.empty((len(lines), SIGNATURES), np.int64)
        sketch_values, owner_values = sketches.flatten().to_numpy(), owned.flatten().to_numpy()
        ends, sketch_ends = (np.cumsum(c.value_lengths().to_numpy()).tolist() for c in (found, sketches))
        start = sketch_start = 0
        for end, sketch_end in zip(ends, sketch_ends, strict=True):
            sketch, owners = sketch_values[sketch_start:sketch_end], owner_values[sketch_start:sketch_end]
            # Lines next to one another share their surroundings.
            order = np.argsort(all_places[start:end], kind="stable") + start
            places = all_places[order].tolist()
            cuts = [0, *(i for i in range(1, len(places)) if places[i] - places[i - 1] > 1), len(places)]
            for first, last in pairwise(cuts):
                rest = sketch[(owners < places[first]) | (owners > places[last - 1])]
                # Documents with little else are compared whole, or one changed line would set copies apart.
                if len(rest) * 5 < len(sketch):
                    rest = sketch
                kind = rest & (SIGNATURES - 1)
                signatures[order[first:last]] = [rest[(kind == i).argmax()] for i in range(SIGNATURES)]
            start, sketch_start = end, sketch_end
        yield pa.record_batch([pa.array(templates), *(pa.array(signatures[:, i]) for i in range(SIGNATURES))],
                              names=["template", *(f"s{i}" for i in range(SIGNATURES))])


def _needed(min_docs: int) -> Column:
    """Surroundings that make a line of ``size`` words boilerplate: fewer for lines of over ten words."""
    return F.least(F.lit(min_docs), F.greatest(F.lit(3), F.ceil(F.lit(10 * min_docs) / F.col("size"))))


def boilerplate_lines(docs: DataFrame, min_docs: int = 10, depth: int = 3, min_words: int = 4) -> DataFrame:
    """Lines of ``docs(doc long, text binary)`` whose template is boilerplate.

    A template needs ``min_docs`` different surroundings; those of over ten words need fewer, down
    to three. Returns ``doc`` and ``lines``, the line numbers from 0. Lines under ``min_words``
    words are too short to tell templates apart and are kept.
    """
    parsed = stage(docs.mapInArrow(_parsed_lines(depth, min_words), """
        doc long, line int, place int, size int, leaf long, template long, words array<short>,
        sketch array<long>, owners array<int>"""), "lines")
    lines = parsed.where("line is not null")
    different = (lines.where(F.col("size") > depth + COMMON_WORDS).groupBy("leaf", "template")
                 .agg(F.first("size").alias("size"), F.first("words").alias("words")))
    leaves = (lines.where(F.col("size") > depth + COMMON_WORDS).groupBy("leaf")
              .agg(F.count("*").alias("n"), F.min("template").alias("a"), F.max("template").alias("b"))
              .where("n >= 3 and a < b").select("leaf", "n"))
    blocks = F.ceil(F.col("n") / LEAF_LINES).cast("int").alias("blocks")
    different = stage(different.join(stage(leaves, "leaves"), "leaf").select("leaf", blocks, "template", "size", "words"), "different-lines")
    shared = _shared_templates(different, tasks_for(docs.sparkSession, 0, 1))
    own = lines.select("doc", "line", "place", "size", "template")
    lines = own.union(own.join(shared, "template").select("doc", "line", "place", "size", F.col("shared").alias("template")))
    often = (lines.groupBy("template").agg(F.count("*").alias("n"), F.max("size").alias("size"))
             .withColumn("needed", _needed(min_docs)).where("n >= needed").select("template", "needed"))
    often = stage(often, "recurring-templates")
    lines = stage(lines.join(often, "template").select("doc", "line", "place", "template"), "recurring-lines")
    found = lines.groupBy("doc").agg(F.collect_list(F.struct("place", "template")).alias("found"))
    kinds = [f"s{i}" for i in range(SIGNATURES)]
    around = (parsed.where("line is null").select("doc", "sketch", "owners").join(found, "doc")
              .mapInArrow(_surroundings, "template long, " + ", ".join(f"{k} long" for k in kinds)))
    # Near-copies agree in most signatures: one stands for all that agree in any of them.
    for i, kind in enumerate(kinds[:-1]):
        around = (around.groupBy("template", kind).agg(F.min(F.struct(kinds[i + 1:])).alias("rest"))
                  .select("template", "rest.*"))
    counts = around.distinct().groupBy("template").agg(F.count("*").alias("n"))
    boilerplate = stage(counts.join(often, "template").where("n >= needed").select("template"), "boilerplate")
    return lines.join(boilerplate, "template").groupBy("doc").agg(F.collect_set("line").alias("lines"))


def drop_boilerplate(docs: DataFrame, min_docs: int = 10, depth: int = 3, min_words: int = 4) -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text``; ``doc_id`` and ``text`` are needed.

    Returns one struct column ``row`` with the columns of ``docs`` and their values, ``text``
    changed where lines were cut, and ``n_dropped``, the number of lines cut. No row is
    dropped. Null and empty texts stay as they are. Equal rows are treated alike and count as
    one document.
    """
    packed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("doc"))
    texts = docs.where("text is not null").select(
        F.xxhash64("doc_id", "text").alias("doc"), F.col("text").cast("binary").alias("text"))
    found = stage(boilerplate_lines(texts, min_docs, depth, min_words), "boilerplate-lines")
    kept = F.filter(F.split("row.text", "\n"), lambda _, i: ~F.array_contains("lines", i))
    # A sort-merge join at every size: the lines cut grow with the documents.
    return packed.join(found.hint("merge"), "doc", "left").select(
        F.when(F.col("lines").isNull(), F.col("row"))
        .otherwise(F.col("row").withField("text", F.array_join(kept, "\n"))).alias("row"),
        F.coalesce(F.size("lines"), F.lit(0)).alias("n_dropped"))
