"""Every operator on NULLs, empty and very long texts, repeated rows, empty tables and clashing columns."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tabulae.llm import (
    chat_format, decontamination, license_scan, line_dedup, near_duplicates, quality_classifier, quality_rules, repeated_spans, secret_scan, sequence_packing,
)
from tests.llm.corpus import documents, odd_texts

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def _benchmark(docs):
    return docs.select(F.col("doc_id").alias("item_id"), "text").where("doc_id = 10")


def _labels(docs):
    return docs.select("doc_id", F.lit(1).alias("quality"))


KEEPS_ROWS = {
    "near duplicates": near_duplicates.with_class,
    "line dedup": line_dedup.without_repeated_lines,
    "quality": quality_classifier.with_quality,
    "contamination": lambda d: decontamination.find_contamination(d, _benchmark(d)),
    "rules": lambda d: quality_rules.apply_rules(d, _labels(d)),
    "licences": license_scan.find_licences,
    "secrets": secret_scan.find_secrets,
    "repeated passages": repeated_spans.without_repeats,
}


@pytest.mark.parametrize("name", KEEPS_ROWS)
def test_one_result_for_each_row(spark, name):
    texts = odd_texts()
    ids = [*range(len(texts)), 7, None]
    docs = documents(spark, [*texts, texts[7], "no id"], ids)
    got = sorted((r.doc_id is not None, r.doc_id) for r in KEEPS_ROWS[name](docs).select("doc_id").collect())
    assert got == sorted((i is not None, i) for i in ids)
    assert KEEPS_ROWS[name](docs.limit(0)).count() == 0


def test_filters_keep_columns(spark):
    docs = documents(spark, odd_texts())
    kept = near_duplicates.keep_one_of_each(docs.union(docs))
    assert kept.columns == docs.columns
    # NULL texts are nobody's duplicates and stay, each row; 6 and 7 are equal.
    assert sorted(r.doc_id for r in kept.collect()) == [0, 0, 1, 2, 3, 4, 5, 6, 8, 9, 9, 10]
    clean = decontamination.without_contaminated(docs, _benchmark(docs))
    assert clean.columns == docs.columns and clean.count() == docs.count() - 1


def test_packing_odd_rows(spark):
    docs = documents(spark, odd_texts())
    packed = sequence_packing.pack_documents(docs.union(docs), TOKENIZER, 64).collect()
    assert {r.doc_id for r in packed} == set(range(11))
    assert sum(r.length for r in packed if r.doc_id in (0, 1)) == 4
    assert sequence_packing.pack_documents(docs.limit(0), TOKENIZER).count() == 0


def test_empty_conversations(spark):
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert chat_format.conversation_digests(turns).count() == 0
