"""Jobs on tables that hold no rows: counts are 0, sums and means are NULL,
metric reports list every metric with 0."""

from __future__ import annotations

import tempfile

import pytest

from tabulae.plans import commerce_audit as audit
from tabulae.plans import hr_aggregates as agg
from tabulae.plans import hr_changes as chg
from tabulae.plans import hr_hierarchy as tree
from tabulae.plans import hr_joins as joins
from tabulae.plans import hr_quality as hrq

from .conftest import TABLES, data_folder


@pytest.fixture(scope="module")
def empty_folder(spark):
    folder = tempfile.mkdtemp(prefix="empty-tables-")
    source = data_folder("sf0.001")
    for name in TABLES:
        spark.read.parquet(f"{source}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _one(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == 1
    return rows[0]


def test_counts_are_zero_and_sums_null(spark, empty_folder):
    assert _one(agg.employee_count(spark, empty_folder)) == (0,)
    assert _one(agg.employee_threshold_counts(spark, empty_folder)) == (0, 0)
    assert _one(agg.average_salary(spark, empty_folder)) == (None,)
    assert _one(agg.total_payroll(spark, empty_folder)) == (None,)
    assert _one(agg.salary_min_max(spark, empty_folder)) == (None, None)
    assert _one(audit.order_null_counts(spark, empty_folder)) == (None,) * 7
    assert _one(audit.order_missing_milestones(spark, empty_folder)) == (None,) * 3
    assert _one(audit.order_key_audit(spark, empty_folder)) == (0, 0)


@pytest.mark.parametrize(
    "job,metrics",
    [(audit.order_quality_report, 14), (hrq.employee_reference_audit, 9), (hrq.employee_change_feed_audit, 8)],
)
def test_metric_reports_are_zero(spark, empty_folder, job, metrics):
    rows = job(spark, empty_folder).collect()
    assert len(rows) == metrics and all(r.value == 0 for r in rows)


def test_row_jobs_are_empty(spark, empty_folder):
    for job in (joins.hr_full_report, joins.employees_with_top_salary, joins.employees_above_average_salary,
                joins.employees_of_top_payroll_department, tree.employee_management_depth, tree.reporting_tree_size):
        assert job(spark, empty_folder).count() == 0
    departments = joins.department_payroll_summary(spark, empty_folder).collect()
    assert departments == []


def test_truncate_and_merge_on_empty(spark, empty_folder):
    assert _one(chg.employee_table_truncate(spark, empty_folder)) == (0, 0)
    assert chg.employee_change_merge(spark, empty_folder).count() == 0
