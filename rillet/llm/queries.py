"""Queries over the tables of a folder, one per operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.decontamination import benchmark_passages
from rillet.llm.embedding_links import embedding_classes
from rillet.llm.fill_middle import fill_in_middle, restored_text
from rillet.llm.frames import stage
from rillet.llm.line_templates import drop_boilerplate
from rillet.llm.mixing import mix_sources, word_count
from rillet.llm.ngram_join import ngram_classes
from rillet.llm.personal_data import find_personal_data, listed
from rillet.llm.pieces import encode_texts
from rillet.llm.secrets import find_secrets
from rillet.llm.substring_dedup import cut_repeats
from rillet.llm.toxicity import score_toxicity, toxicity_model
from rillet.llm.vector_codes import codebook_digest, compress_vectors
from rillet.llm.warc import read_warc, write_warc
from rillet.runtime import new_run_folder
from rillet.sources.tables import read_table


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copies by 3-word shingles at a Jaccard similarity of 0.9, for all documents."""
    found = ngram_classes(read_table(spark, folder, "documents"), words=3, percent=90)
    return found.select("doc_id", F.col("n_ngrams").alias("n_shingles"),
                        F.col("component").alias("component_id"), "n_links")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, with a fifth of the documents held out of the training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = toxicity_model(docs, labels.where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"), "sentences")


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines whose template recurs across documents."""
    found = drop_boilerplate(read_table(spark, folder, "documents"))
    return found.select("row.doc_id", "row.text", "n_dropped")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of benchmark items in all documents."""
    return benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def quality_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling weight of labelled documents: good ones count four times as much as poor ones."""
    return (read_table(spark, folder, "labels").where("doc_id is not null and quality is not null")
            .groupBy("doc_id").agg(F.when(F.max("quality") > 0, 2.0).otherwise(0.5).alias("weight")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half times all words takes from each document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", word_count("text").alias("size"))
    mix = mix_sources(docs.join(quality_weights(spark, folder), "doc_id", "left"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "source")


def _span_digest(found: DataFrame, base: tuple[str, ...], *more: Column) -> DataFrame:
    """Counts per base kind, a digest of the base spans, and all spans as text."""
    known = F.filter("spans", lambda s: s["kind"].isin(*base))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"), *more)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents."""
    return _span_digest(find_secrets(read_table(spark, folder, "documents")), ("assign", "access", "hex"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents; ``n_likely`` counts the spans that a checksum or the words before them support."""
    likely = F.size(F.filter("spans", lambda s: s["score"] >= 0.6)).cast("long").alias("n_likely")
    return _span_digest(find_personal_data(read_table(spark, folder, "documents")), ("email", "ip", "card", "phone"), likely)


def embedding_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates of the same label among all embeddings."""
    found = embedding_classes(read_table(spark, folder, "embeddings"))
    return found.select("vec_id", "n_links", F.col("component").alias("component_id"),
                        (F.col("vec_id") == F.col("component")).alias("kept"))


def pages_in_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All web pages written to WARC archives and read back."""
    archive = new_run_folder(spark, "warc")
    write_warc(read_table(spark, folder, "pages"), archive)
    return read_warc(spark, archive).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all documents without the 50-byte strings that earlier ones hold."""
    length = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return cut_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", length.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """All documents encoded with the vocabulary ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``, and decoded again."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = encode_texts(read_table(spark, folder, "documents"), model)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"), "agrees")


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings as 16 one-byte codes, with the error of each and of its label."""
    found, books = compress_vectors(read_table(spark, folder, "embeddings"))
    codes = stage(found, "vector-codes")
    largest = F.lit((1 << 63) - 1).cast("decimal(38,0)")
    errors = codes.groupBy(F.col("label").alias("of")).agg(
        F.least(F.sum(F.col("error").cast("decimal(38,0)")), largest).cast("long").alias("label_error"))
    code = F.array_join(F.transform("code", lambda i: F.lower(F.lpad(F.hex(i), 2, "0"))), "")
    return codes.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))


def documents_fill_middle(spark: SparkSession, folder: str) -> DataFrame:
    """All documents rearranged for filling in the middle, and restored."""
    found = fill_in_middle(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored_text("output", "form"), 256).alias("restored_sha256"))
