"""Row numbers and neighbouring rows over a whole table, without one task that sorts it all.

Rows are sorted by range: every task holds one stretch of the order, however
often a key repeats, as long as the order ends in a column that tells rows
apart.  What crosses from one task to the next is one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulae.sources.storage import new_location, write_table


def free_names(rows: DataFrame, *wanted: str) -> list[str]:
    """``wanted`` as names that no column of ``rows`` has yet."""
    taken, names = {c.lower() for c in rows.columns}, []
    for name in wanted:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        names.append(name)
    return names


def _stored_in_order(rows: DataFrame, order: Sequence[Column | str], stretch: str, place: str) -> DataFrame:
    """The rows written in order, with their task (ascending) and their place (ascending, gapless within a task)."""
    placed = (
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns({stretch: F.spark_partition_id(), place: F.monotonically_increasing_id()})
    )
    return write_table(placed, new_location(rows.sparkSession, "ordered_rows"))


def number_rows(rows: DataFrame, order: Sequence[Column | str], name: str = "row_number") -> DataFrame:
    """``rows`` with their number in ``order``, from 1 and without gaps, in the new column ``name``.

    Rows that ``order`` doesn't tell apart get different numbers in any order.
    ``rows`` is read twice (Spark samples it to cut the ranges), so costly columns
    should be stored before.  An empty table stays empty.
    """
    stretch, place, first, before = free_names(rows, "stretch", "place", "first", "before")
    placed = _stored_in_order(rows, order, stretch, place)
    earlier = Window.orderBy(stretch).rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task of the sort: small enough for one window and for every executor.
    offsets = (
        placed.groupBy(stretch)
        .agg(F.min(place).alias(first), F.count(F.lit(1)).alias(before))
        .select(stretch, first, F.coalesce(F.sum(before).over(earlier), F.lit(0)).alias(before))
    )
    number = F.col(before) + F.col(place) - F.col(first) + 1
    return placed.join(F.broadcast(offsets), stretch).select(*[F.col(f"`{c}`") for c in rows.columns], number.alias(name))


def with_following(rows: DataFrame, order: Sequence[Column | str], columns: Sequence[str], name: str = "following") -> DataFrame:
    """``rows`` with ``columns`` of the next row in ``order`` as the struct ``name``, NULL for the last row."""
    stretch, place, first = free_names(rows, "stretch", "place", "first")
    placed = _stored_in_order(rows, order, stretch, place)
    taken = F.struct(*[F.col(f"`{c}`") for c in columns])
    heads = placed.groupBy(stretch).agg(F.min_by(taken, place).alias(first))
    heads = heads.select(stretch, F.lead(first).over(Window.orderBy(stretch)).alias(first))
    within = placed.withColumn(name, F.lead(taken).over(Window.partitionBy(stretch).orderBy(place)))
    found = F.coalesce(F.col(name), F.col(first)).alias(name)
    return within.join(F.broadcast(heads), stretch).select(*[F.col(f"`{c}`") for c in rows.columns], found)
