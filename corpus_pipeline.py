"""From raw documents to packed training sequences, one stored table per stage.

Each stage takes what the one before it kept.  All stages but the last return
documents with their own columns; a failed run can go on from the last stored
stage.  ``TOKENIZER_DIR`` names the folder with the tokenizer file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulae.llm.decontamination import without_contaminated
from tabulae.llm.line_dedup import without_repeated_lines
from tabulae.llm.near_duplicates import keep_one_of_each
from tabulae.llm.quality_classifier import with_quality
from tabulae.llm.sequence_packing import pack_documents
from tabulae.llm.stored import stored
from tabulae.sources.tables import read_table


def accept_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier accepts.

    Texts without words, NULL included, go.  Repeated rows stay or go together.
    """
    return with_quality(docs).where("accepted").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines of earlier ones; those of which no word is left go.

    NULL and empty texts stay as they are.  Repeated rows lose the same lines.
    """
    rest = without_repeated_lines(docs).where(r"n_lines_removed = 0 or text rlike '[^\\s]'")
    return rest.withColumn("n_chars", F.when(F.col("n_lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each class of near duplicates.

    All documents with NULL text stay, one with an empty text, and one of repeated rows.
    """
    return keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages.

    NULL and empty texts have none.  Repeated rows stay or go together.
    """
    return without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of the documents' tokens in training sequences.

    A NULL or empty text is its end mark alone.  Repeated rows are packed as often as they occur.
    """
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", accept_quality),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("sequence packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``; returns the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
