"""Versioned tables: found by other sessions, changed safely by several writers, extended without copying."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from tabulae.plans import hr_changes as ch
from tabulae.sources.storage import new_location
from tabulae.sources.tables import table_path
from tabulae.sources.versions import ChangedMeanwhile, VersionedTable

from .conftest import assert_same_rows, data_folder, rows_of

READ_ELSEWHERE = """
import sys
from pyspark.sql import SparkSession
from tabulae.sources.versions import VersionedTable
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
table = VersionedTable(spark, sys.argv[1], "employees")
print("found", table.version().number, table.read().count())
"""


def test_another_process_finds_the_last_version(spark):
    folder, source = new_location(spark, "versions"), data_folder("sf0.001")
    table = ch.run_script_in_versions(spark, table_path(source, "employees"), folder)
    expected = rows_of(ch.employee_lesson_changes(spark, source))
    assert table.version().number == 5
    assert table.read().schema == spark.read.parquet(table_path(source, "employees")).schema
    found = VersionedTable(spark.newSession(), folder, "employees")
    assert_same_rows(rows_of(found.read()), expected)
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    said = subprocess.run([sys.executable, "-c", READ_ELSEWHERE, folder], env=os.environ | {"PYTHONPATH": root}, capture_output=True, text=True, timeout=300)
    assert f"found 5 {len(expected)}" in said.stdout, said.stderr[-2000:]


def test_a_change_based_on_an_old_version_is_refused(spark):
    table = VersionedTable(spark, new_location(spark, "versions"), "numbers")
    first = table.replace(spark.range(3))
    table.append(spark.range(1), after=first)
    with pytest.raises(ChangedMeanwhile):
        table.append(spark.range(100), after=first)
    assert table.version().number == 1 and table.read().count() == 4
    assert table.read(0).count() == 3


def test_added_rows_are_written_alone_and_cast(spark):
    table = VersionedTable(spark, new_location(spark, "versions"), "numbers")
    assert table.version() is None
    with pytest.raises(LookupError):
        table.read()
    before = table.replace(spark.range(5).withColumn("note", F.lit("a")))
    after = table.append(spark.createDataFrame([("b", 7)], "note string, id int"))
    assert after.datasets[:-1] == before.datasets
    assert spark.read.parquet(after.datasets[-1]).count() == 1
    assert sorted(rows_of(table.read())) == [(0, "a"), (1, "a"), (2, "a"), (3, "a"), (4, "a"), (7, "b")]


def test_hires_follow_the_largest_id_each_time(spark):
    source = data_folder("sf0.001")
    table = VersionedTable(spark, new_location(spark, "versions"), "employees")
    table.adopt(table_path(source, "employees"))
    hires = ch.new_hires(spark.read.parquet(table_path(source, "employee_changes")))
    count, largest = hires.count(), table.read().agg(F.max("employee_id")).first()[0]
    ch.hire(table, hires)
    ids = {r.employee_id for r in ch.hire(table, hires).select("employee_id").collect()}
    assert set(range(largest + 1, largest + 2 * count + 1)) <= ids and max(ids) == largest + 2 * count
    empty = VersionedTable(spark, new_location(spark, "versions"), "employees")
    empty.replace(table.read().limit(0))
    assert sorted(r.employee_id for r in ch.hire(empty, hires).collect()) == list(range(1, count + 1))
