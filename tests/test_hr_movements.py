"""Monthly staff movements: the SQL that compares all staff at every month's ends, and small made-up feeds."""

from __future__ import annotations

import datetime as dt

import pytest

from tabulae.plans import hr_movements as mv

from .conftest import assert_same_rows, data_folder, duck, rows_of

EVENT = "change_id long, employee_id long, op string, changed_at timestamp_ntz, department_id long"


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_matches_sql(spark, dataset):
    folder = data_folder(dataset)
    expected = duck(folder).execute(mv.DEPARTMENT_MONTHLY_MOVEMENTS_SQL).fetchall()
    assert len(expected) > 0
    assert_same_rows(rows_of(mv.department_monthly_movements(spark, folder)), expected)


def test_quiet_months_and_undone_changes(spark):
    staff = spark.createDataFrame([(1, 10), (2, None)], "employee_id long, department_id long")
    at = lambda month, day: dt.datetime(2024, month, day)
    feed = [
        (1, 1, "update", at(1, 5), 20), (2, 1, "update", at(1, 6), 10),  # moved and moved back
        (3, 3, "insert", at(1, 7), 10), (3, 3, "insert", at(1, 7), 10),  # delivered twice
        (4, 2, " Delete", at(3, 1), None), (5, 3, "promote", at(4, 1), 99),  # the last one means nothing
    ]
    found = rows_of(mv.monthly_movements(staff, spark.createDataFrame(feed, EVENT)))
    expected = [
        ("2024-01", 10, 1, 1, 0, 0, 0, 2), ("2024-02", 10, 2, 0, 0, 0, 0, 2), ("2024-03", 10, 2, 0, 0, 0, 0, 2), ("2024-04", 10, 2, 0, 0, 0, 0, 2),
        ("2024-01", None, 1, 0, 0, 0, 0, 1), ("2024-02", None, 1, 0, 0, 0, 0, 1), ("2024-03", None, 1, 0, 1, 0, 0, 0),
    ]
    assert_same_rows(found, expected)


def test_no_changes_no_months(spark):
    staff = spark.createDataFrame([(1, 10)], "employee_id long, department_id long")
    assert rows_of(mv.monthly_movements(staff, spark.createDataFrame([], EVENT))) == []
