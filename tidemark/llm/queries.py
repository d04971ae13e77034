"""Ready-to-run queries over the tables documents, labels and conversations.

Each function takes a session and the folder of the tables, reads whole tables and returns one row
per document or piece, with digests in place of texts where these would be long.
"""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import fingerprints, line_dedup, lm_scoring, mixing, ngram_join, packing, quality_classifier, quality_rules, substring_dedup, warc


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _remainder(parts: int) -> Column:
    """A fixed share of documents, by id; those without an id are in none."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(-1))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_dedup.dedup_lines(_table(spark, tables_dir, "documents"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.mix_documents(_table(spark, tables_dir, "documents")).select("doc_id", "source", "size", "source_size", "target", "copies", "taken")


def byte_bpe(folder: str | None = None) -> partial:
    """What makes the tokenizer in a task, from the files in ``folder`` (default: TOKENIZER_DIR)."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return partial(packing.byte_bpe_encoder, f"{folder}/byte_bpe_50k.json", f"{folder}/byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    pieces = packing.pack_documents(_table(spark, tables_dir, "documents"), byte_bpe())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents by a model that never saw the held-out third of ids."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels").where(_remainder(3) != 1)
    model = quality_classifier.train_quality_model(docs, labels)
    scored = quality_classifier.score_quality(docs, model)
    return scored.select("doc_id", (_remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of all documents by a language model that never saw the held-out fifth."""
    scored = lm_scoring.score_texts(_table(spark, tables_dir, "documents"), "coalesce(crc32(cast(doc_id AS string)) % 5, 0) != 1")
    return scored.withColumn("held_out", ~F.col("trains")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of each document and whether the quality rules keep it."""
    judged = quality_rules.judge_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"), keep_text=False)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules")


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each document without passages of 100 bytes or more that came before."""
    cleaned = substring_dedup.dedup_passages(_table(spark, tables_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by shared 3-word shingles: nine tenths of both sets together."""
    linked = ngram_join.link_documents(_table(spark, tables_dir, "documents"), width=3, percent=90)
    return linked.select("doc_id", "n_shingles", "component_id")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each document and of a half-replaced version, and how near these are."""
    versions = fingerprints.half_replaced(fingerprints.with_next_text(_table(spark, tables_dir, "documents")))
    return fingerprints.compare_versions(versions).select(
        "doc_id", "n_chars", F.sha2(F.col("edited_text").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as the records of newly written web archives tell of it."""
    archives = warc.write_archives(_table(spark, tables_dir, "pages"))
    return warc.read_archives(archives, with_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
