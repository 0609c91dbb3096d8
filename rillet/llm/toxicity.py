"""Toxicity of documents, learnt from document labels by multiple-instance learning.

Only whole documents are labelled, but a few sentences make a document toxic. The model
therefore scores sentences: a sentence's log-odds are the sum of its words' weights, a word's
weight comes from the word and its stems (so that unseen forms of a known word count), and the
document's score is the noisy-or of its sentences: the chance that at least one is toxic.
Sentences with hardly any evidence don't add up, or every very long text would be toxic. The
likelihood of the document labels trains the sentence scores, which then show where the
offending sentences are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.llm.words import MAX_LENGTH, MAX_REMEMBERED

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W_]+")
BUCKETS = 1 << 18
# Documents that a task scores and hands back at a time.
SCORED_DOCS = 1_000
# Sentences less likely toxic than this count only by the likeliest of them.
LEAST_EVIDENCE = 0.1


def word_features(word: str) -> list[int]:
    """Buckets of a whole word and of its beginnings, of 3 letters and more, that go on."""
    parts = [word[:60] + ">"] + [word[:n] for n in range(3, min(len(word), 12))]
    return [xxhash.xxh32_intdigest(part) % BUCKETS for part in parts]


class SentenceScorer(dict):
    """Word -> its weight in a sentence's log-odds, remembering short words (emptied when it grows large)."""

    def __init__(self, weights: np.ndarray, bias: float) -> None:
        super().__init__()
        self.weights, self.bias = weights, bias

    def __missing__(self, word: str) -> float:
        features = word_features(word)
        value = float(self.weights[features].sum()) / len(features) ** 0.5
        if len(word) <= MAX_LENGTH:
            if len(self) >= MAX_REMEMBERED:
                self.clear()
            self[word] = value
        return value

    def log_odds(self, sentence: str) -> float:
        return self.bias + sum(map(self.__getitem__, set(WORD.findall(sentence))))


def fit(texts: list[str], labels: np.ndarray, steps: int = 100, rate: float = 0.15,
        min_docs: float = 0.5) -> tuple[np.ndarray, float]:
    """Maximum-likelihood word and stem weights and bias for document labels (0 or 1).

    A word or stem gets weight only if it explains the labels of more than ``min_docs`` documents
    (an L1 penalty): others would only learn single documents by heart.
    """
    words: dict[str, int] = {}
    features, feature_counts, members, sentence_sizes, doc_sizes = [], [], [], [], []
    for text in texts:
        sentences = [s for s in (set(WORD.findall(m)) for m in SENTENCE.findall(text.lower())) if s]
        doc_sizes.append(max(1, len(sentences)))
        for sentence in sentences or [set()]:
            sentence_sizes.append(len(sentence))
            for word in sorted(sentence):
                if word not in words:
                    words[word] = len(words)
                    found = word_features(word)
                    features += found
                    feature_counts.append(len(found))
                members.append(words[word])
    weights, bias = np.zeros(BUCKETS), -4.0
    if not words or len(set(labels.tolist())) < 2:
        # Nothing to tell apart: every document gets the same low or high score.
        return weights, 5.0 if len(labels) and labels.min() == 1 else -20.0
    features, members = np.array(features, np.int32), np.array(members, np.int32)
    feature_counts = np.array(feature_counts)
    feature_word = np.repeat(np.arange(len(words), dtype=np.int32), feature_counts)
    scale = 1 / np.sqrt(feature_counts)
    member_sentence = np.repeat(np.arange(len(sentence_sizes), dtype=np.int32), sentence_sizes)
    sentence_doc = np.repeat(np.arange(len(doc_sizes)), doc_sizes)
    first, second = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    random = np.random.default_rng(0)
    for step in range(1, steps + 1):
        # Half of the words are hidden in each step, or one insult would explain a document
        # and the others in it would learn nothing.
        seen = scale * (random.random(len(words)) < 0.5)
        word = np.bincount(feature_word, weights[features], len(words)) * seen
        odds = bias + np.bincount(member_sentence, word[members], len(sentence_sizes))
        clean = np.bincount(sentence_doc, np.logaddexp(0, odds), len(doc_sizes))  # -log P(clean)
        # Derivative of the loss by clean: 1 for label 0, -P(clean) / P(toxic) for label 1.
        slope = np.where(labels == 1, -1 / np.expm1(np.maximum(clean, 1e-6)), 1.0)[sentence_doc]
        slope = slope / (1 + np.exp(-odds)) / len(labels)
        by_word = np.bincount(members, slope[member_sentence], len(words)) * seen
        gradient = np.append(np.bincount(features, by_word[feature_word], BUCKETS) + min_docs / len(labels),
                             slope.sum())
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        change = rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        # Words only ever add evidence, so clean words around an insult can't hide it.
        weights = np.maximum(0, weights - change[:-1])
        bias -= change[-1]
    return weights, float(bias)


def toxicity_model(docs: DataFrame, labels: DataFrame, max_docs: int = 8_000,
                   max_chars: int = 20_000) -> tuple[np.ndarray, float]:
    """Fit on at most ``max_docs`` labelled documents, taken in the order of a hash of their id.

    ``docs(doc_id, text)``, ``labels(doc_id, toxic)``. Documents over ``max_chars`` characters
    are left out of the fit (they are scored like all others), so the sample's size is bounded.
    A document labelled more than once counts as toxic if any label says so; null labels and
    null texts are not learnt from.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null")
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs))
    rows = (docs.select("doc_id", "text").where(F.length("text") <= max_chars)
            .join(F.broadcast(chosen), "doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(max_docs).select("text", "toxic").toArrow())
    toxic = rows.column("toxic").to_numpy().astype(np.int64)
    return fit(rows.column("text").to_pylist(), (toxic > 0).astype(np.int64))


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, float], threshold: float = 0.5) -> DataFrame:
    """Score every document of ``docs(doc_id, text)`` whole.

    Returns one row per row with ``doc_id``, ``row`` (a struct of all columns of ``docs``), ``score`` (0 to 1; null and empty texts get the
    score of a text without any sentence, 0) and ``sentences``: the sentences that score at
    least ``threshold`` on their own, as ``start`` and ``end`` in code points and ``score``.
    """
    docs = docs.withColumn("text", F.col("text").cast("string"))
    text_at = docs.columns.index("text")
    shared = docs.sparkSession.sparkContext.broadcast((model[0].astype(np.float32), model[1]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = SentenceScorer(*shared.value)
        limit = np.log(threshold / (1 - threshold))
        for batch in (b.slice(i, SCORED_DOCS) for b in batches for i in range(0, b.num_rows, SCORED_DOCS)):
            scores, found = [], []
            for text in batch.column(1).field(text_at):
                text = text.as_py() or ""
                lowered = text.lower()
                if len(lowered) != len(text):  # some capitals have two-character small forms
                    lowered = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
                spans = [m.span() for m in SENTENCE.finditer(lowered)]
                odds = np.fromiter((scorer.log_odds(lowered[a:b]) for a, b in spans), float, len(spans))
                toxic = np.logaddexp(0, odds)  # -log P(clean)
                evidence = toxic[toxic >= -np.log1p(-LEAST_EVIDENCE)].sum()
                scores.append(float(-np.expm1(-max(evidence, toxic.max(initial=0)))))
                found.append([{"start": spans[i][0], "end": spans[i][1], "score": float(1 / (1 + np.exp(-odds[i])))}
                              for i in np.flatnonzero(odds >= limit)])
            yield pa.record_batch({
                "doc_id": batch.column(0), "row": batch.column(1), "score": pa.array(scores, pa.float64()),
                "sentences": pa.array(found, pa.list_(pa.struct(
                    [("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])))})

    # The text goes to Python once, inside its row.
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.struct("*").alias("row"))
    return rows.mapInArrow(score, T.StructType([
        T.StructField("doc_id", T.LongType()), rows.schema["row"], T.StructField("score", T.DoubleType()),
        T.StructField("sentences", T.ArrayType(T.StructType([
            T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
            T.StructField("score", T.DoubleType())])))]))
