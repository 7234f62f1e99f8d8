"""Row-level changes to file-backed tables: insert, update, delete, truncate
and change-feed merges.

Parquet files cannot be changed in place, so every change is a lazy
``DataFrame -> DataFrame`` step; a chain of steps is one plan, and saving
writes the new contents to a new location and points the table name at it
(``tabulae.sources.storage.save_as_view``).  The input files are never
overwritten, so a failed write leaves the previous version intact.

Semantics follow SQL:

* an UPDATE evaluates every assignment against the row as it was before the
  statement, in a single projection;
* a row is updated or deleted only when its condition is true; a NULL
  condition leaves the row alone (``WHERE NOT p`` would drop it, which is the
  wrong DELETE);
* an INSERT may omit columns, which become NULL, and its values are cast to
  the table's column types.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _holds(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))


def insert_rows(table: DataFrame, rows: Sequence[Mapping[str, Any]] | DataFrame) -> DataFrame:
    """Append rows that name some or all of the table's columns.

    Given values are cast to the column types (a date may be given as
    ``yyyy-MM-dd`` text); omitted columns are NULL.
    """
    spark = table.sparkSession
    if isinstance(rows, DataFrame):
        incoming = rows
    else:
        names = [f.name for f in table.schema.fields]
        unknown = {k for r in rows for k in r} - set(names)
        if unknown:
            raise ValueError(f"unknown columns: {sorted(unknown)}")
        incoming = spark.createDataFrame(
            [tuple(None if r.get(n) is None else str(r.get(n)) for n in names) for r in rows],
            ", ".join(f"`{n}` string" for n in names),
        )
    typed = incoming.select(
        *[
            (F.col(f"`{f.name}`").cast(f.dataType) if f.name in incoming.columns else F.lit(None).cast(f.dataType)).alias(
                f.name
            )
            for f in table.schema.fields
        ]
    )
    return table.unionByName(typed)


def update_where(table: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """``UPDATE table SET col = expr, ... WHERE condition``.

    All assignments and the condition read the old values; column order and
    types are kept.
    """
    hit = _holds(condition)
    out = []
    for f in table.schema.fields:
        col = F.col(f"`{f.name}`")
        if f.name in assignments:
            col = F.when(hit, assignments[f.name].cast(f.dataType)).otherwise(col)
        out.append(col.alias(f.name))
    return table.select(*out)


def delete_where(table: DataFrame, condition: Column) -> DataFrame:
    """``DELETE FROM table WHERE condition``: rows where the condition is NULL stay."""
    return table.where(~_holds(condition))


def delete_all(table: DataFrame, confirm: bool = False) -> DataFrame:
    """``DELETE FROM table`` with no condition: the same columns and no rows.

    Refuses unless ``confirm`` is true, because it empties the whole table.
    """
    if not confirm:
        raise PermissionError("emptying a whole table needs an explicit confirm=True")
    return table.limit(0)


def latest_events(
    changes: DataFrame,
    key: str,
    order: Sequence[str],
    op_col: str,
    value_cols: Sequence[str],
    ops: Sequence[str] = ("insert", "update", "delete"),
) -> DataFrame:
    """The winning event per key: the largest by ``order`` among events whose
    operation, trimmed and lower-cased, is one of ``ops``.

    The winner is ``max(struct(order..., op, values...))``: Spark keeps one
    running maximum per key in every task and merges those after the shuffle,
    so a key that changes very often is never gathered in one place, and an
    event delivered twice cannot change the outcome.
    """
    op = F.lower(F.trim(F.col(op_col)))
    best = F.max(F.struct(*[F.col(c) for c in order], op.alias("_op"), *[F.col(c) for c in value_cols]))
    return (
        changes.where(op.isin(list(ops)))
        .groupBy(key)
        .agg(best.alias("_w"))
        .select(key, F.col("_w._op").alias("_op"), *[F.col(f"_w.`{c}`").alias(c) for c in value_cols])
    )


def apply_latest(table: DataFrame, winners: DataFrame, key: str, delete_op: str = "delete") -> DataFrame:
    """Upsert winning events into ``table``: keys with a winning delete
    disappear, keys with an insert or update take the event's values, and
    keys without events keep their row."""
    columns = [f.name for f in table.schema.fields]
    kept = table.join(winners.select(key), key, "left_anti")
    upserts = winners.where(F.col("_op") != delete_op).select(
        *[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in table.schema.fields]
    )
    return kept.select(*columns).unionByName(upserts)
