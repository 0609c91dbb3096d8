"""Near-copies of documents: a Jaccard join of word n-gram sets through prefix trees.

Two documents are linked when their sets of word n-grams overlap by a given share. The join is
exact and never writes out the pairs of a group:

1. Documents with equal sets are put together and stand for one another from then on.
2. Every set is cut into slots by hash, half as many again as two linked sets can differ in
   elements. Linked sets therefore agree in a third of their slots. Documents that share fewer
   slots with any others have no link. Of the ``n`` slots that a document must share with each
   partner, the ``n - 1`` most frequent ones can be left out: one of the rest is still shared. So a
   passage that many documents hold doesn't tie them together. The documents are joined into
   *families* by the slots left. Everything that may be linked is in one family.
3. In each family the sets, ordered by one global order, are stored in a prefix tree. All sets
   go down the tree at once: the overlap with the path to a node is counted once for all sets
   below it, and a set leaves a subtree when the elements left there cannot make up the overlap
   it needs. Large families are cut into blocks, and each pair of blocks is a task of its own.
4. Links give each document its number of links and its class.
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
from rillet.llm.frames import map_grouped, stage, tasks_for, utf8
from rillet.llm.meeting import PACKED, pack_hashes, shared_hashes
from rillet.llm.words import WordHashes, mix, shingles

# Set sizes that share a number of slots; each range reaches this much further than the last.
SIZE_STEP = 1.4
# N-grams of one block of a family, and slots handled by one task.
BLOCK_NGRAMS, TASK_SLOTS = 1_000_000, 1_000_000
# Documents whose slots a task packs at a time.
PACKED_DOCS = 4_000


def needed_overlap(a, b, percent: int):
    """Smallest intersection with which sets of sizes ``a`` and ``b`` are linked."""
    return -(-percent * (a + b) // (100 + percent))


def size_ranges(size: int, percent: int) -> list[tuple[int, int, int]]:
    """(number, slots, slots that linked sets agree in) of the size ranges of a set's partners.

    A pair meets in the range of its larger set.
    """
    found = []
    number = int(math.log(size, SIZE_STEP))
    largest = size * 100 // percent
    for i in (number - 1, number, number + 1, number + 2):
        low, high = math.ceil(SIZE_STEP ** i), math.ceil(SIZE_STEP ** (i + 1)) - 1
        if low <= largest and high >= size:
            differ = 2 * high * (100 - percent) // (100 + percent)
            found.append((i, differ + 1 + differ // 2, 1 + differ // 2))
    return found


def slot_hashes(ngrams: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a set's slots by kind (their last three bits), and how many of a kind linked sets share.

    Each size range is a kind; a linked set shares that many in one of the kinds at least. The second array
    holds these numbers times 8, plus the kind.
    """
    found, shared = [], []
    for number, slots, agree in size_ranges(len(ngrams), percent):
        slot = ((ngrams >> np.uint64(32)) * np.uint64(slots) >> np.uint64(32)).astype(np.int64)
        # The n-grams are sorted, so those of a slot are neighbours.
        starts = np.flatnonzero(np.append(True, slot[1:] != slot[:-1]))
        content = np.add.reduceat(mix(ngrams), starts)
        found.append(_of_kind(mix(content + np.uint64(number + 2)), number % 4))
        # Empty slots may be among those that agree.
        shared.append((agree - (slots - len(starts)), number % 4))
    if min(shared)[0] < 1:
        # All slots that agree may be empty. Linked sets also share one of their first elements; a
        # smaller partner may hold only ``percent`` per cent of this set.
        first = ngrams[:len(ngrams) - -(-percent * len(ngrams) // 100) + 1]
        found.append(_of_kind(mix(first ^ np.uint64(0x5555555555555555)), 4))
        shared.append((1, 4))
    return np.concatenate(found), np.array([max(1, n) * 8 + kind for n, kind in shared], np.int64)


def _of_kind(hashes: np.ndarray, kind: int) -> np.ndarray:
    return hashes & ~np.uint64(7) | np.uint64(kind)


def _families(docs: DataFrame, words: int, percent: int, parts: int, tasks: int) -> DataFrame:
    """``(node, component)``: documents that share enough slots, directly or through others."""
    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in (b.slice(i, PACKED_DOCS) for b in batches for i in range(0, b.num_rows, PACKED_DOCS)):
            seen, ids, found, shared = {}, [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ngrams = shingles(text.as_py(), words, known)
                if not len(ngrams):
                    continue
                # The smallest document stands for those with equal sets.
                at = seen.setdefault(xxhash.xxh128_digest(ngrams), len(ids))
                if at < len(ids):
                    ids[at] = min(ids[at], doc)
                else:
                    ids.append(doc)
                    hashes, needed = slot_hashes(ngrams, percent)
                    found.append(hashes)
                    shared.append(needed)
            if not found:
                continue
            yield pack_hashes(np.repeat(np.array(ids, np.int64), [len(x) for x in found]), np.concatenate(found), parts,
                              [("needed", np.repeat(np.array(ids, np.int64), [len(x) for x in shared]), np.concatenate(shared))])

    slots_met = stage(shared_hashes(docs.mapInArrow(slots, PACKED), tasks), "shared-slots")
    kind = F.col("value").bitwiseAND(7).alias("slots_of")
    possible = (slots_met.distinct().groupBy("doc", kind).agg(
        F.count_if(F.expr("kind = 'shared'")).alias("shared"),
        F.min(F.when(F.col("kind") == "needed", F.shiftright("value", 3))).alias("needed")).where("shared >= needed"))
    slots_met = stage(slots_met.where("kind = 'shared'").select("doc", kind, F.col("value").alias("slot")).distinct()
                      .join(stage(possible.drop("shared"), "possible"), ["doc", "slots_of"]).select("doc", "slot", "needed"), "slots")
    often = stage(slots_met.groupBy("slot").agg(F.count("*").alias("n")).where("n > 1"), "slot-counts")
    rare = (slots_met.join(often, "slot").groupBy("doc", F.col("slot").bitwiseAND(7), "needed")
            .agg(F.sort_array(F.collect_list(F.struct("n", "slot"))).alias("slots")).where("size(slots) >= needed")
            .select("doc", F.explode(F.expr("slice(slots.slot, 1, size(slots) - int(needed) + 1)")).alias("slot")))
    rare = stage(rare, "rare-slots")
    hubs = stage(rare.groupBy("slot").agg(F.min("doc").alias("hub"), F.max("doc").alias("last"))
                 .where("hub < last").select("slot", "hub"), "slot-hubs")
    return connected_components(rare.join(hubs, "slot").select(F.col("doc").alias("a"), F.col("hub").alias("b")))


class Postings:
    """For each n-gram, the sets that hold it."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(s) for s in sets])
        ngrams = np.concatenate(sets)
        order = np.argsort(ngrams, kind="stable")
        ngrams = ngrams[order]
        self.starts = np.flatnonzero(np.append(True, ngrams[1:] != ngrams[:-1]))
        self.ngrams = ngrams[self.starts]
        self.counts = np.diff(np.append(self.starts, len(ngrams)))
        self.owners = np.repeat(np.arange(len(sets)), self.sizes)[order]

    def overlaps(self, label: np.ndarray) -> np.ndarray:
        """How many n-grams of ``label`` each set holds."""
        at = np.minimum(np.searchsorted(self.ngrams, label), len(self.ngrams) - 1)
        at = at[self.ngrams[at] == label]
        counts = self.counts[at]
        ends = np.cumsum(counts)
        rows = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[at] - ends + counts, counts)
        return np.bincount(self.owners[rows], minlength=len(self.sizes))


def tree_join(stored: list[np.ndarray], asked: list[np.ndarray], percent: int
              ) -> Iterator[tuple[int, np.ndarray]]:
    """For each set in ``stored`` (sorted n-grams), the positions in ``asked`` it is linked to."""
    order = sorted(range(len(stored)), key=lambda i: stored[i].astype(">u8").tobytes())
    sets = [stored[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    shared = np.zeros(len(sets), np.int64)  # common first n-grams with the set before
    for i in range(1, len(sets)):
        n = min(sizes[i - 1], sizes[i])
        differ = sets[i - 1][:n] != sets[i][:n]
        shared[i] = differ.argmax() if differ.any() else n
    postings = Postings(asked)
    todo = [(0, len(sets), 0, np.zeros(len(asked), np.int64), np.arange(len(asked)))]
    while todo:
        low, high, depth, overlap, active = todo.pop()
        leaf = high - low == 1
        end = sizes[low] if leaf else shared[low + 1:high].min()
        if end > depth:
            overlap = overlap + postings.overlaps(sets[low][depth:end])
        left = sizes[low:high].max() - end
        asked_sizes = postings.sizes[active]
        reachable = overlap[active] + np.minimum(left, asked_sizes - overlap[active])
        active = active[reachable >= needed_overlap(asked_sizes, sizes[low:high].min(), percent)]
        if not len(active):
            continue
        if leaf:
            yield order[low], active
            continue
        cuts = [low, *(low + 1 + np.flatnonzero(shared[low + 1:high] == end)), high]
        todo += [(a, b, end, overlap, active) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def _links(words: int, percent: int):
    """The links of one pair of blocks: per document its linked copies and a smaller relative."""
    def run(table: pa.Table) -> list[pa.RecordBatch]:
        known, found = WordHashes(), {}
        for doc, text, copies, block in zip(*(table.column(c).to_pylist() for c in (
                "doc_id", "text", "copies", "block")), strict=True):
            ngrams = shingles(text, words, known)
            found.setdefault((doc, ngrams.tobytes()), (doc, ngrams, copies, block))
        ids, sets, copies, blocks = (list(x) for x in zip(*found.values(), strict=True))
        ids, copies = np.array(ids, np.int64), np.array(copies, np.int64)
        first, second = table.column("first")[0].as_py(), table.column("second")[0].as_py()
        stored = [i for i, b in enumerate(blocks) if b == first]
        asked = np.array([i for i, b in enumerate(blocks) if b == second], np.int64)
        if not stored or not len(asked):
            return []
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for i, partners in tree_join([sets[i] for i in stored], [sets[i] for i in asked], percent):
            me, partners = stored[i], asked[partners]
            partners = partners[ids[partners] != ids[me]]
            links[me] += copies[partners].sum()
            if first != second:
                links[partners] += copies[me]
            roots = np.unique(np.append(root[partners], root[me]))
            if len(roots) > 1:
                root[np.isin(root, roots)] = roots[0]
        smallest = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(smallest, root, ids)
        return [pa.record_batch({"doc_id": ids, "links": links, "relative": smallest[root]})]

    return run


def ngram_classes(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Classes of near-copies among ``docs(doc_id, text)``; other columns are ignored.

    A document's set holds its distinct runs of ``words`` words (ignoring the case of A-Z; the
    whole text if it is shorter). Two documents are linked when their sets share at least
    ``percent`` per cent of their union. Returns one row per row of ``docs``:

    * ``doc_id``, ``n_ngrams``: size of the set; 0 for null text or text without words;
    * ``n_links``: other documents linked to it; every copy counts;
    * ``component``: smallest ``doc_id`` that links lead to, itself included.

    Rows with an empty set are linked with nothing. Rows that share a ``doc_id`` are taken for
    one document when links are followed. Rows without a ``doc_id`` are linked with nothing
    and have no component.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            # One text's n-grams are held at a time.
            each = (shingles(text.as_py(), words, known) for text in batch.column(1))
            found = [(len(x), xxhash.xxh128_digest(x) if len(x) else None) for x in each]
            yield pa.record_batch({
                "doc_id": batch.column(0), "n_ngrams": pa.array([n for n, _ in found], pa.int64()),
                "ngrams": pa.array([digest for _, digest in found], pa.binary())})

    own = stage(docs.mapInArrow(sets, "doc_id long, n_ngrams long, ngrams binary"), "ngram-sets")
    total = own.agg(F.sum("n_ngrams")).first()[0] or 0
    usable = docs.where("doc_id is not null")
    slots = total * 2 * (100 - percent) / (100 + percent) * 1.6
    parts = tasks_for(spark, slots, TASK_SLOTS)
    families = stage(_families(usable, words, percent, parts, parts), "families")

    distinct = stage(own.where("ngrams is not null and doc_id is not null").groupBy("ngrams")
                     .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"),
                          F.first("n_ngrams").alias("size")), "distinct-sets")
    members = stage(families.join(distinct, families.node == distinct.first_id)
                    .select("first_id", "copies", "size", F.col("component").alias("family")), "members")
    shape = members.groupBy("family").agg(
        F.ceil(F.greatest(F.sum("size") / BLOCK_NGRAMS, F.count("*") / 3000)).cast("int").alias("blocks"),
        F.count("*").alias("n")).where("n > 1")
    members = (members.join(shape, "family")
               .groupBy("first_id", "family", "blocks").agg(F.max("copies").alias("copies"))
               .withColumn("block", F.pmod(F.xxhash64("first_id"), "blocks").cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    # A sort-merge join at every size: the members grow with the documents.
    asked = (usable.join(members.hint("merge"), usable.doc_id == members.first_id)
             .select("doc_id", "text", "copies", "block", "family",
                     F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")))
    links = stage(map_grouped(asked, ["family", "first", "second"], parts,
                              "doc_id long, links long, relative long", _links(words, percent)), "links")
    classes = connected_components(links.select(F.col("doc_id").alias("a"), F.col("relative").alias("b")))
    counts = links.groupBy("doc_id").agg(F.sum("links").alias("links"))
    known = stage(distinct.join(counts, distinct.first_id == counts.doc_id, "left")
                  .join(classes, distinct.first_id == classes.node, "left")
                  .select("ngrams", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                          F.coalesce("component", "first_id").alias("component")), "classes")
    return (own.join(known, "ngrams", "left")
            .select("doc_id", "n_ngrams",
                    F.when(F.col("doc_id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).alias("n_links"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component")))
