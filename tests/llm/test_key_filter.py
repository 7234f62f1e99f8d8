"""Rows that a join needs pass the filter, whatever else does."""

from __future__ import annotations

from pyspark.sql import functions as F

from tabulae.llm.key_filter import probably_among


def test_every_row_with_a_key_passes_and_few_others(spark):
    rows = spark.range(200_000).select(F.col("id").alias("k"), F.lit("x").alias("place"), F.lit("y").alias("bitmap"))
    keys = rows.where("k % 50 = 7").select("k")
    passed = probably_among(rows, keys, "k")
    assert passed.columns == rows.columns
    assert passed.where("k % 50 = 7").count() == 4000
    assert passed.count() < 4000 + 200_000 * 0.08


def test_null_and_missing_keys(spark):
    rows = spark.createDataFrame([(None, 1), ("a", 2), ("a", 3), ("b", 4)], "k string, n int")
    assert {r.n for r in probably_among(rows, rows.where("n < 3").select("k"), "k").collect()} >= {2, 3}
    assert probably_among(rows, rows.where("false"), "k").count() == 0
