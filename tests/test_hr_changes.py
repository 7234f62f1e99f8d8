"""Table changes: SQL statements, NULL handling, invariants and refusals."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabulae.operators.changes import delete_all, delete_where, insert_rows, update_where
from tabulae.plans import hr_changes as ch

from .conftest import assert_same_rows, data_folder, duck, rows_of


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "query,sql",
    [
        (ch.employee_lesson_changes, ch.EMPLOYEE_LESSON_CHANGES_SQL),
        (ch.employee_change_merge, ch.EMPLOYEE_CHANGE_MERGE_SQL),
        (ch.employee_table_truncate, ch.EMPLOYEE_TABLE_TRUNCATE_SQL),
        (ch.employee_insert, ch.EMPLOYEE_INSERT_SQL),
        (ch.employee_salary_raise, ch.EMPLOYEE_SALARY_RAISE_SQL),
        (ch.employee_department_move, ch.EMPLOYEE_DEPARTMENT_MOVE_SQL),
        (ch.employee_delete_by_id, ch.EMPLOYEE_DELETE_BY_ID_SQL),
        (ch.employee_delete_department, ch.EMPLOYEE_DELETE_DEPARTMENT_SQL),
        (ch.employee_versioned_changes, ch.EMPLOYEE_VERSIONED_CHANGES_SQL),
        (ch.employee_bulk_hire, ch.EMPLOYEE_BULK_HIRE_SQL),
        (ch.employee_history, ch.EMPLOYEE_HISTORY_SQL),
    ],
    ids=["lesson_changes", "change_merge", "truncate", "insert", "raise", "move", "delete_id", "delete_dept", "versions", "bulk_hire", "history"],
)
def test_matches_sql(spark, dataset, query, sql):
    folder = data_folder(dataset)
    expected = duck(folder).execute(sql).fetchall()
    assert_same_rows(rows_of(query(spark, folder)), expected)


def test_scripted_changes_keep_types_and_view(spark):
    folder = data_folder("sf0.01")
    original = spark.read.parquet(f"{folder}/employees.parquet")
    stored = ch.employee_lesson_changes(spark, folder)
    assert stored.schema == original.schema
    assert spark.table("employees").count() == stored.count()


def test_merge_is_idempotent(spark):
    folder = data_folder("odd")
    changes = spark.read.parquet(f"{folder}/employee_changes.parquet")
    once = ch.merge_change_feed(spark.read.parquet(f"{folder}/employees.parquet"), changes)
    twice = ch.merge_change_feed(once, changes)
    assert_same_rows(rows_of(twice), rows_of(once))


def test_update_reads_old_values_and_skips_null_conditions(spark):
    df = spark.createDataFrame([(1, 10, 20), (2, None, 5), (3, 7, None)], "k int, a int, b int")
    swapped = update_where(df, F.col("a") > 0, {"a": F.col("b"), "b": F.col("a")})
    assert sorted(rows_of(swapped)) == [(1, 20, 10), (2, None, 5), (3, None, 7)]


def test_delete_keeps_null_condition_rows_and_partitions_whole(spark):
    df = spark.createDataFrame([(1, 10), (2, None), (3, 20)], "k int, d int")
    kept = delete_where(df, F.col("d") == 10)
    deleted = df.where(F.col("d") == 10)
    assert sorted(rows_of(kept)) == [(2, None), (3, 20)]
    assert kept.count() + deleted.count() == df.count()
    assert rows_of(delete_where(df, F.col("k") == 99)) == rows_of(df)


def test_insert_casts_and_fills(spark):
    df = spark.createDataFrame([], "id bigint, day date, amount double, note string")
    out = insert_rows(df, [{"day": "2024-01-15", "amount": 7.5}])
    assert out.schema == df.schema
    row = out.collect()[0]
    assert row.id is None and str(row.day) == "2024-01-15" and row.amount == 7.5 and row.note is None


def test_delete_all_needs_confirm(spark):
    df = spark.createDataFrame([(1,)], "k int")
    with pytest.raises(PermissionError):
        delete_all(df)
    with pytest.raises(PermissionError):
        ch.truncate_employees(spark, data_folder("sf0.001"))
    emptied = delete_all(df, confirm=True)
    assert emptied.count() == 0 and emptied.schema == df.schema


def test_open_states_of_the_history_are_the_merged_table(spark):
    folder = data_folder("odd")
    merged = rows_of(ch.employee_change_merge(spark, folder))
    history = ch.employee_history(spark, folder)
    assert_same_rows(rows_of(history.where("valid_to IS NULL").drop("valid_from", "valid_to")), merged)
