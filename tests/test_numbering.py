"""Row numbers and following rows against a plain sort, with keys that repeat for most of the table."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tabulae.operators.numbering import number_rows, with_following

from .conftest import rows_of


def _events(count: int) -> list[tuple]:
    rng = random.Random(4)
    return [(rng.choice([None, "busy", "busy", "busy", f"k{rng.randint(0, 50)}"]), k, rng.choice([None, 1, 2])) for k in range(count)]


def _in_order(events: list[tuple]) -> list[tuple]:
    return sorted(events, key=lambda e: (e[0] is not None, e[0] or "", e[1]))


def test_numbers_have_no_gaps_whatever_the_partitions(spark):
    events = _events(3000)
    table = spark.createDataFrame(events, "key string, id int, stretch int").repartition(13)
    numbered = number_rows(table, ["key", "id"], "number")
    assert numbered.columns == ["key", "id", "stretch", "number"]
    assert sorted(rows_of(numbered), key=lambda r: r[3]) == [(*e, k + 1) for k, e in enumerate(_in_order(events))]


def test_numbers_of_equal_rows_differ(spark):
    numbered = number_rows(spark.range(500).select(F.lit(1).alias("x")), ["x"])
    assert sorted(r.row_number for r in numbered.collect()) == list(range(1, 501))


def test_following_row_crosses_tasks(spark):
    events = _events(2000)
    found = with_following(spark.createDataFrame(events, "key string, id int, place int"), ["key", "id"], ["key", "id"])
    order = _in_order(events)
    after = {e[1]: (f[0], f[1]) for e, f in zip(order, order[1:])}
    assert {r.id: r.following and tuple(r.following) for r in found.collect()} == {e[1]: after.get(e[1]) for e in events}


def test_empty_table(spark):
    nothing = spark.createDataFrame([], "key string, id int")
    assert rows_of(number_rows(nothing, ["key"])) == []
    assert rows_of(with_following(nothing, ["key"], ["id"])) == []
