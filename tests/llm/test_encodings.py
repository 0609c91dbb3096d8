"""Token ids, vector codes and rearranged texts against plain versions, on rows made up for the tests."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from rillet.llm import pieces
from rillet.llm.fill_middle import fill_in_middle, restored_text
from rillet.llm.pieces import PieceEncoder, encode_texts
from rillet.llm.queries import documents_fill_middle, embedding_codes
from rillet.llm.vector_codes import codebook_digest, compress_vectors, hilbert_keys

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
DOCS = "doc_id long, text string, output string, ids int"  # with names that the operators use inside
PARTS = ["the", "ing", " ", "  ", "\n", "▁", "é", "中文", "🙂", "\0", "\t", ".", "a", "B", "==", "<s>", "<0x41>", "<P>", "한", "​", "7"]


def odd_texts(count):
    rng = random.Random(3)
    texts = [None, "", "\n", "\n\n", "one line", "one\n", "<M>", "a\n<S", "a" * 5000, "=" * 70 + "\n", "中" * 400, "line\n" * 900]
    return texts + ["".join(rng.choice(PARTS) for _ in range(rng.randrange(60))) for _ in range(count)]


def frame(spark, texts):
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1], (None, "no id\n", "x", 1)], DOCS)


def test_token_ids(spark, monkeypatch):
    monkeypatch.setattr(pieces, "TOGETHER", 3000)
    texts = odd_texts(400)
    library = SentencePieceProcessor(model_file=MODEL)
    found = encode_texts(frame(spark, texts), MODEL).collect()
    assert len(found) == len(texts) + 2
    for row in found:
        text = "no id\n" if row.doc_id is None else texts[row.doc_id] or ""
        assert row.agrees and row.ids == library.encode(text)
        assert row.decoded == library.decode(row.ids)
    assert encode_texts(frame(spark, texts).where("false"), MODEL).count() == 0


def test_ids_without_bytes():
    """A vocabulary without ids for bytes: neighbouring unknown characters are one."""
    spec = pieces.sentencepiece_model_pb2.ModelProto.FromString(open(MODEL, "rb").read())
    spec.trainer_spec.byte_fallback = False
    kept = [p for p in spec.pieces if p.type != p.BYTE]
    del spec.pieces[:]
    spec.pieces.extend(kept)
    encoder = PieceEncoder(spec.SerializeToString())
    texts = [t or "" for t in odd_texts(300)]
    assert [i.tolist() for i in encoder.encode(texts)] == encoder.library.encode(texts)


def test_hilbert_keys_follow_a_curve():
    for axes, side in ((2, 16), (3, 8)):
        grid = np.stack(np.meshgrid(*[np.arange(side)] * axes), -1).reshape(-1, axes)
        path = grid[np.argsort(hilbert_keys(grid))]
        assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def plain_codes(rows, parts, entries, rounds):
    """Codes by comparing every part with every entry, in Python integers."""
    rows = sorted((r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: (r[0], r[1]))
    split = [[[int(np.floor(256 * x)) for x in v[i::1][:len(v) // parts]] for i in range(0, len(v), len(v) // parts)] for _, v, _ in rows]
    books = [[v[p] for v in split[:entries]] for p in range(parts)]

    def nearest(part, book):
        distances = [sum((a - b) ** 2 for a, b in zip(part, entry)) for entry in book]
        return distances.index(min(distances)), min(distances)

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for v in split:
                members.setdefault(nearest(v[p], book)[0], []).append(v[p])
            books[p] = [[sum(c) // len(members[e]) for c in zip(*members[e])] if e in members else book[e] for e in range(len(book))]
    found = [[nearest(v[p], books[p]) for p in range(parts)] for v in split]
    return sorted((r[0], [e for e, _ in f], sum(d for _, d in f)) for r, f in zip(rows, found)), books


@pytest.mark.parametrize("entries, count", [(64, 900), (7, 300), (64, 20)])
def test_vector_codes(spark, entries, count):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    rows = [(i, np.round(centres[i % 6] + rng.normal(size=8) * 0.2, 2).tolist(), i % 3) for i in range(count)]
    rows += [(5000, None, 1), (5001, [1.0] * 7 + [None], 1), (5002, [float("nan")] * 8, 1), (5003, [float("inf")] * 8, None),
             (5004, [0.0] * 8, None), (5005, [900.0] * 8, None), rows[3], rows[4], (5006, rows[3][1], 2)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, code string").repartition(3)
    rows = [(i, v if v is None else [None if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows]
    found, books = compress_vectors(vectors, parts=4, entries=entries)
    wanted, wanted_books = plain_codes(rows, 4, entries, 2)
    assert sorted((r.vec_id, r.code, r.error) for r in found.collect()) == wanted
    assert books == wanted_books


def test_vectors_of_other_lengths_and_none(spark):
    vectors = spark.createDataFrame([(1, [1.0] * 4, 1), (2, [1.0] * 3, 1), (3, [], 1)], "vec_id long, embedding array<double>, label int")
    assert sorted((r.vec_id, r.code, r.error) for r in compress_vectors(vectors, parts=2)[0].collect()) == [(1, [0, 0], 0), (2, None, None), (3, None, None)]
    assert compress_vectors(vectors.where("false"))[0].count() == 0
    assert codebook_digest([[[1, -2]], [[3, 4]]]) == hashlib.sha256(b"1,-2,3,4").hexdigest()


def test_label_errors(spark, tmp_path):
    rng = np.random.default_rng(8)
    rows = [(i, rng.normal(size=32).tolist(), None if i % 4 == 0 else i % 4) for i in range(200)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    labels = {i: label for i, _, label in rows}
    found = embedding_codes(spark, str(tmp_path)).collect()
    totals = {}
    for r in found:
        totals[labels[r.vec_id]] = totals.get(labels[r.vec_id], 0) + r.error
    assert len(found) == 200 and all(re.fullmatch("[0-9a-f]{32}", r.code) for r in found)
    assert all(r.label_error == totals[labels[r.vec_id]] for r in found)


def plain_middle(doc_id, text, seed, percent, suffix_first, pattern):
    text = text or ""
    units = re.findall(pattern, text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    if h[3] % 100 < suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("percent, unit, pattern", [(100, "line", r"[^\n]*\n|[^\n]+"), (60, "sentence", r"[^\n.!?]*[\n.!?]|[^\n.!?]+")])
def test_fill_in_middle(spark, percent, unit, pattern):
    texts = odd_texts(500)
    found = fill_in_middle(frame(spark, texts), percent=percent, unit=unit)
    rows = found.withColumn("restored", restored_text("output", "form")).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        text = "no id\n" if r.doc_id is None else texts[r.doc_id]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_middle(r.doc_id, text, 7, percent, 50, pattern)
        assert r.restored == (text or "")
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert fill_in_middle(frame(spark, texts).where("false")).count() == 0


def test_digests_of_rearranged_documents(spark, tmp_path):
    frame(spark, odd_texts(50)).write.parquet(f"{tmp_path}/documents.parquet")
    texts = {i: t or "" for i, t in enumerate(odd_texts(50))} | {None: "no id\n"}
    for r in documents_fill_middle(spark, str(tmp_path)).collect():
        assert r.restored_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
