"""The corpus operators applied to a folder of stored tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulae.llm import decontamination, license_scan, line_dedup, near_duplicates, quality_classifier, quality_rules, repeated_spans, secret_scan, sequence_packing, source_mix
from tabulae.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near duplicates: (doc_id, class_id)."""
    return near_duplicates.with_class(read_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "class_id")


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without any passage of 400 bytes that occurs twice.

    Passages of 50 words that occur twice are often shorter; n_repeated_words counts their words.
    """
    rest = repeated_spans.without_repeats(read_table(spark, folder, "documents").select("doc_id", "text"), keep_first=False, passage_words=50)
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), "n_repeated_words")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in ten-word windows of benchmark items."""
    found = decontamination.find_contamination(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("bigint").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences of 2048 tokens, by the byte-level BPE in ``TOKENIZER_DIR``."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return sequence_packing.pack_documents(read_table(spark, folder, "documents"), tokenizer)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without lines that an earlier document has, up to one word."""
    return line_dedup.without_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality by the scorer learnt from heuristic labellers."""
    return quality_classifier.with_quality(read_table(spark, folder, "documents").select("doc_id", "text"))


def rule_based_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and whether the calibrated quality rules keep it."""
    return quality_rules.apply_rules(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Places of secrets in every document: counts by known form, a digest of these, and all spans."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents"))
    counts = [secret_scan.count_kind("known", kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    digest = F.sha2(secret_scan.written("known").cast("binary"), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), secret_scan.written("spans").alias("spans"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of every document: places of the plain phrases, all labels, and how sure they are."""
    found = license_scan.find_licences(read_table(spark, folder, "documents"))

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("bigint").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        joined(F.col("places.label")).alias("base_labels"),
        joined(F.concat("places.label", "detections.label")).alias("labels"),
        F.coalesce(F.array_max("detections.score"), F.when(F.size("places") > 0, 0.5), F.lit(0.0)).alias("score"),
    )


def documents_mixed_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes that weighs sources 5, 2 and 1 in turn and repeats none more than twice."""
    mix = source_mix.with_copies(read_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
