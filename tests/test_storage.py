"""The shared storage root: fresh locations, no overwriting, views on stored rows."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from tabulae.sources.storage import new_location, save_as_view, storage_root, write_table


def test_locations_are_fresh_and_under_the_checkpoint_folder(spark):
    root = storage_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    first, second = new_location(spark, "kind"), new_location(spark, "kind")
    assert first != second and first.startswith(root.rstrip("/")) and second.startswith(root.rstrip("/"))


def test_stored_tables_are_never_overwritten(spark):
    path = new_location(spark, "once")
    df = spark.range(3)
    assert write_table(df, path).count() == 3
    with pytest.raises(AnalysisException):
        write_table(spark.range(5), path)
    assert spark.read.parquet(path).count() == 3


def test_view_points_at_the_stored_rows(spark):
    stored = save_as_view(spark.range(4).withColumnRenamed("id", "k"), "views", "stored_numbers")
    assert spark.sql("SELECT sum(k) FROM stored_numbers").first()[0] == 6
    assert stored.columns == ["k"]
