"""The stored order table: refreshes that can be repeated, tables written by the split, repairs that stay."""

from __future__ import annotations

import csv

from tabulae.operators.relational import first_known
from tabulae.plans import order_tables as ot
from tabulae.sources.storage import new_location

from .conftest import assert_same_rows, data_folder, rows_of


def _written(row: dict) -> list[str]:
    """The fields of a row as an export file has them."""
    return ["" if v is None else str(v) for v in row.values()]


def test_split_writes_tables_that_join_back(spark):
    folder = new_location(spark, "split")
    orders = spark.read.parquet(f"{data_folder('sf0.001')}/order_lines.parquet")
    sizes = {r.table_name: r.row_count for r in ot.split_orders(orders, folder).collect()}
    written = {name: spark.read.parquet(f"{folder}/{name}.parquet") for name in ot.RELATED_TABLES}
    assert {name: t.count() for name, t in written.items()} == sizes
    assert all(t.columns == [*keys, *values] for t, (keys, values) in zip(written.values(), ot.RELATED_TABLES.values()))
    assert written["order_items"].join(written["orders"], "order_id", "left_anti").count() == 0


def test_first_known_value_and_conflicts(spark):
    rows = [("a", 2, "x", None), ("a", 1, None, 5), ("a", 3, "y", 5), ("b", 1, None, None), (None, 1, "z", 1)]
    found = first_known(spark.createDataFrame(rows, "k string, at int, v string, n int"), ["k"], ["v", "n"], "at")
    assert sorted(rows_of(found)) == [("a", "x", 5, True), ("b", None, None, False)]


def test_repair_is_stable_and_quarantines_with_reasons(spark):
    orders = spark.read.parquet(f"{data_folder('odd')}/order_lines.parquet")
    repaired, quarantined = ot.repair_orders(orders)
    again, none = ot.repair_orders(repaired)
    assert_same_rows(rows_of(again), rows_of(repaired))
    assert none.count() == 0 and repaired.count() + quarantined.count() == orders.distinct().count()
    assert quarantined.where("price < 0 AND NOT array_contains(broken_rules, 'negative_price')").count() == 0
