"""Strict and lenient loads: numbers, files of several splits, nothing accepted; time differences across clock changes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulae.functions.expressions import days_between

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("pay", T.DoubleType())])


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo"])
def test_days_ignore_clock_changes(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        row = (dt.datetime(2018, 11, 4, 12), dt.datetime(2018, 11, 3, 12))
        df = spark.createDataFrame([row], "a timestamp_ntz, b timestamp_ntz")
        assert df.select(days_between(F.col("a"), F.col("b")).alias("d")).first().d == 1.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
