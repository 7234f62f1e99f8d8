"""Relational helpers: top-k, scalar-subquery filters and keyed lookups.

Scalar subqueries use ``DataFrame.scalar()``: Spark runs the inner aggregate as
its own small job and feeds the single value to the outer filter, so nothing
passes through Python and the outer scan can still be pruned.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows by ``order``.  Include a unique tie-break in ``order``
    for a deterministic answer.  Planned as a per-partition bounded heap."""
    return df.orderBy(*order).limit(k)


def rows_above_average(df: DataFrame, value: str) -> DataFrame:
    """Rows whose ``value`` is strictly above the mean of the non-NULL values."""
    mean = df.agg(F.avg(value)).scalar()
    return df.where(F.col(value) > mean)


def rows_at_maximum(df: DataFrame, value: str) -> DataFrame:
    """Rows whose ``value`` equals the largest non-NULL value; all ties kept."""
    top = df.agg(F.max(value)).scalar()
    return df.where(F.col(value) == top)


def rows_of_top_group(df: DataFrame, key: str, value: str) -> DataFrame:
    """Rows of the group with the largest sum of ``value``.

    Ties go to the smallest key.  The winning key is compared with ``=``, so if
    the NULL group wins no row qualifies.  The grouped sums are small (one row
    per key) and the ordered limit keeps only one of them.
    """
    totals = df.groupBy(key).agg(F.sum(value).alias("_total"))
    winner = (
        totals.orderBy(F.col("_total").desc_nulls_last(), F.col(key).asc_nulls_last())
        .limit(1)
        .select(key)
        .scalar()
    )
    return df.where(F.col(key) == winner)


def first_known(df: DataFrame, keys: Sequence[str], values: Sequence[str], order: str) -> DataFrame:
    """One row per key: each value as the non-NULL one that comes first by ``order``, NULL if there is none.

    The boolean ``conflicting`` says whether any value has two different non-NULL
    forms.  Keys with a NULL part are left out.  Every value is folded on its own,
    so tasks send one row per key however many rows it has.
    """
    known = df.where(" AND ".join(f"`{k}` IS NOT NULL" for k in keys))
    firsts = [F.min_by(v, F.when(F.col(v).isNotNull(), F.col(order))).alias(v) for v in values]
    differs = [F.coalesce(F.min(v) != F.max(v), F.lit(False)) for v in values]
    return known.groupBy(*keys).agg(*firsts, reduce(or_, differs).alias("conflicting"))
