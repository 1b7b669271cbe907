"""The corpus operators applied to the tables of a corpus folder, whole tables and whole texts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import (bit_planes, block_names, byte_pieces, curriculum, divergence, interpolation, merkle, packing,
                          parity_join, suffix_dedup, toxicity, url_rules, warc)
from landfall.llm.common import fold
from landfall.plans.tables import read_table, run_folder

# Given host rules; the longest one that fits an address decides.
HOST_RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
              ("com/fr/", "allow"), ("com/de/", "block"))


def tokenizer_path() -> str:
    """The word-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def ranks_path() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, and its offending sentences; one fold of three is never learnt from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 3) == 1
    labels = read_table(spark, folder, "labels").filter(~held_out & F.col("toxic").isNotNull())
    labelled = docs.withColumn("n_bytes", F.octet_length("text")).join(labels.select("doc_id", "toxic"), "doc_id")
    model = toxicity.fitted(toxicity.sampled(labelled, size_col="n_bytes"))
    return toxicity.toxicity_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "sentences")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have equal texts, and which of them stays."""
    return block_names.exact_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes of each document, and when."""
    plan = curriculum.mix_plan(read_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "positions")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word, line and symbol counts of each document and whether it reads like language."""
    return divergence.quality_verdicts(read_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page into WARC archives, copies as revisits, and list what the archives hold."""
    path = run_folder(spark, "archives")
    # Long pages span several records, as they do in archives whose records have a size limit.
    warc.write_archives(read_table(spark, folder, "pages"), path, segment_bytes=16_384)
    return warc.read_archives(spark, path).select(
        F.col("page_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "intact")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by its address; a page shares the label of the document with its id."""
    pages = read_table(spark, folder, "pages")
    labels = read_table(spark, folder, "labels").select(
        F.col("doc_id").alias("page_id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    mined = url_rules.mined_rules(pages.select("page_id", "url").join(labels, "page_id"))
    return url_rules.judged_urls(pages, mined, HOST_RULES)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4,096 tokens."""
    return packing.packed_sequences(read_table(spark, folder, "documents"), tokenizer_path())


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a model of the corpus; one fold of ten is never learnt from."""
    own_fold = fold(F.col("doc_id"), 10)
    return interpolation.language_model_scores(read_table(spark, folder, "documents"), own_fold == 0, own_fold == 1)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    return parity_join.near_duplicates(read_table(spark, folder, "documents"), k=4, percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes that occur more than once."""
    return suffix_dedup.repeated_passages(read_table(spark, folder, "documents")).drop("kept")


def tamper_check(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents still match the dataset's manifest after a third of them were lower-cased."""
    docs = read_table(spark, folder, "documents")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    tampered = F.when(fold(F.col("doc_id"), 3) == 0, F.translate("text", upper, lower)).otherwise(F.col("text"))
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    return merkle.manifest(docs.select("doc_id", "lang", merkle.row_digest(*fields, F.col("text")).alias("leaf"),
                                       merkle.row_digest(*fields, tampered).alias("shown")))


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's byte-level token ids and of what they decode to."""
    found = byte_pieces.tokenised(read_table(spark, folder, "documents"), ranks_path())
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen clusters of the embeddings, with exact distances to their centroids."""
    found = bit_planes.clustered(read_table(spark, folder, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
