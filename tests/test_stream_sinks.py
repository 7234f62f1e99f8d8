"""Reading what a stream has written: nothing yet is an empty table, broken files are an error."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from tabulae.streaming.changes import merge_report
from tabulae.streaming.orders import appended_rows
from tabulae.streaming.sinks import append_batches, latest_rows, rows_so_far


def test_nothing_written_yet(spark, tmp_path):
    schema = spark.createDataFrame([], "k int, v long").schema
    (tmp_path / "empty").mkdir()
    for folder in (tmp_path / "missing", tmp_path / "empty"):
        for found in (latest_rows(spark, str(folder), ["k"], schema), appended_rows(spark, str(folder), schema)):
            assert found.schema == schema and found.count() == 0
        assert merge_report(spark, str(folder)).count() == 0


def test_latest_batch_wins_and_replays_do_not_count(spark, tmp_path):
    write = append_batches(str(tmp_path / "sink"))
    for number, rows in ((0, [(1, 10), (2, 5)]), (1, [(1, 20)]), (1, [(1, 20)])):
        write(spark.createDataFrame(rows, "k int, v long"), number)
    schema = spark.createDataFrame([], "k int, v long").schema
    assert sorted(map(tuple, latest_rows(spark, str(tmp_path / "sink"), ["k"], schema).collect())) == [(1, 20), (2, 5)]


def test_other_errors_are_raised(spark, tmp_path):
    path = str(tmp_path / "clash")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        spark.createDataFrame([(1, 2)], "v int, V int").write.parquet(path)
    finally:
        spark.conf.unset("spark.sql.caseSensitive")
    with pytest.raises(AnalysisException):
        rows_so_far(spark, path, "v int")
