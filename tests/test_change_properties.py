"""Invariants of the table changes on random small tables (NULLs included)."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabulae.operators.changes import delete_where, update_where
from tabulae.operators.quality import dedup_rows

ROWS = st.lists(
    st.tuples(st.integers(0, 5), st.one_of(st.none(), st.integers(0, 3)), st.one_of(st.none(), st.floats(0, 100))),
    max_size=12,
)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=ROWS, target=st.integers(0, 3))
def test_kept_plus_deleted_is_the_table(spark, rows, target):
    df = spark.createDataFrame(rows, "k int, d int, v double")
    kept = [tuple(r) for r in delete_where(df, F.col("d") == target).collect()]
    deleted = [r for r in rows if r[1] is not None and r[1] == target]
    assert Counter(kept) + Counter(deleted) == Counter(rows)


@SETTINGS
@given(rows=ROWS, target=st.integers(0, 3))
def test_update_keeps_rows_and_types(spark, rows, target):
    df = spark.createDataFrame(rows, "k int, d int, v double")
    out = update_where(df, F.col("d") == target, {"v": F.col("v") * 2, "d": F.col("k")})
    assert out.schema == df.schema
    got = Counter(tuple(r) for r in out.collect())
    want = Counter(
        (k, k, None if v is None else v * 2) if d is not None and d == target else (k, d, v) for k, d, v in rows
    )
    assert got == want


@SETTINGS
@given(rows=ROWS)
def test_dedup_is_idempotent_and_keeps_one_of_each(spark, rows):
    df = spark.createDataFrame(rows, "k int, d int, v double")
    once = dedup_rows(df)
    assert Counter(tuple(r) for r in once.collect()) == Counter(set(rows))
    assert dedup_rows(once).count() == once.count()
