"""Stored tables: one Parquet dataset per table name inside a folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (local path or URI)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``.  Column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def register_tables(spark: SparkSession, folder: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Read several tables and name each one as a temporary view for SQL."""
    frames = {}
    for name in names:
        df = read_table(spark, folder, name)
        df.createOrReplaceTempView(name)
        frames[name] = df
    return frames
