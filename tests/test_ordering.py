"""Sorted outputs come back in the promised order (the SQL comparisons
elsewhere ignore row order)."""

from __future__ import annotations

import pytest

from tabulae.plans import hr_aggregates as agg
from tabulae.plans import hr_joins as joins
from tabulae.plans import hr_sorting as srt
from tabulae.plans import commerce_reports as rep

from .conftest import data_folder


def _key(value, descending: bool, nulls_first: bool):
    """Sort key for one value; smaller keys come first."""
    if value is None:
        return (0,) if nulls_first else (2,)
    return (1, _neg(value) if descending else value)


def _neg(value):
    if isinstance(value, str):
        return tuple(-ord(c) for c in value) + (1,)
    if hasattr(value, "toordinal"):
        return -value.toordinal()
    return -value


def assert_sorted(rows, spec):
    """spec: list of (column, descending, nulls_first)."""
    keys = [tuple(_key(r[c], d, n) for c, d, n in spec) for r in rows]
    assert all(a <= b for a, b in zip(keys, keys[1:]))


CASES = [
    (srt.employees_by_hire_date, [("hire_date", False, True)]),
    (srt.employees_by_salary_desc, [("salary", True, False)]),
    (srt.employees_by_department_then_salary, [("department_id", False, True), ("salary", True, False)]),
    (srt.top_ten_salaries, [("salary", True, False), ("employee_id", False, True)]),
    (agg.headcount_by_job, [("employee_count", True, False)]),
    (agg.distinct_cities_sorted, [("city", False, True)]),
    (agg.hire_date_count_per_employee, [("total_hire_date", False, True)]),
    (joins.departments_with_employees, [("department_name", False, True)]),
    (joins.hr_full_report, [("salary", True, False)]),
    (rep.top_sellers_by_revenue, [("revenue", True, False), ("seller_id", False, True)]),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,spec", CASES, ids=[c[0].__name__ for c in CASES])
def test_rows_come_back_sorted(spark, dataset, job, spec):
    rows = job(spark, data_folder(dataset)).collect()
    assert rows
    assert_sorted(rows, spec)


def test_sorted_result_does_not_depend_on_partitioning(spark):
    folder = data_folder("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = [tuple(r) for r in srt.top_ten_salaries(spark, folder).collect()]
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = [tuple(r) for r in srt.top_ten_salaries(spark, folder).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many
