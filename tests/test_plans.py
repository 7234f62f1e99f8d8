"""Physical plans: no Python evaluation, no Cartesian or nested-loop joins,
top-k without a full sort, predicates and column pruning reaching the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from tabulae.plans import commerce_audit as audit
from tabulae.plans import commerce_reports as rep
from tabulae.plans import hr_aggregates as agg
from tabulae.plans import hr_derived as der
from tabulae.plans import hr_joins as joins
from tabulae.plans import hr_quality as hrq
from tabulae.plans import hr_selections as sel
from tabulae.plans import hr_sorting as srt

from .conftest import data_folder

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

JOBS = [
    sel.employees_salary_above, sel.employees_with_last_name, sel.employees_not_in_department,
    der.employees_hired_after_1988, der.salary_bands, srt.top_ten_salaries, srt.employees_by_salary_desc,
    agg.headcount_by_department, agg.hire_date_count_per_employee, agg.approx_salary_quartiles_by_department,
    joins.hr_full_report, joins.department_payroll_summary, joins.departments_with_employees,
    joins.employees_in_cities, joins.employees_of_top_payroll_department, joins.direct_reports_per_manager,
    hrq.employee_reference_audit, hrq.employee_change_feed_audit,
    audit.order_quality_report, audit.order_null_counts, rep.monthly_order_revenue, rep.top_sellers_by_revenue,
    rep.city_spelling_variants, rep.order_lifecycle_violations, rep.late_arriving_rows, rep.frequent_sellers,
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_or_cartesian(spark, job):
    text = plan_text(job(spark, data_folder("sf0.01")))
    for name in FORBIDDEN:
        assert name not in text, name


@pytest.mark.parametrize("job", [srt.top_ten_salaries, agg.hire_date_count_per_employee, rep.top_sellers_by_revenue])
def test_top_k_is_bounded_heap(spark, job):
    text = plan_text(job(spark, data_folder("sf0.01")))
    assert "TakeOrderedAndProject" in text


@pytest.mark.parametrize(
    "job,pushed",
    [
        (sel.employees_salary_above, "GreaterThan(salary"),
        (sel.employees_in_department_list, "In(department_id"),
        (der.employees_hired_after_1988, "GreaterThanOrEqual(hire_date"),
        (der.employees_hired_in_1980s, "LessThan(hire_date"),
        (sel.employees_without_manager, "IsNull(manager_id)"),
    ],
)
def test_filters_reach_the_scan(spark, job, pushed):
    text = plan_text(job(spark, data_folder("sf0.01")))
    assert "PushedFilters" in text and pushed in text


def test_audit_reads_only_needed_columns(spark):
    text = plan_text(audit.order_null_counts(spark, data_folder("sf0.01")))
    assert "ReadSchema: struct<order_id:string,customer_id:string,product_id:string,seller_id:string," in text
    assert "customer_city" not in text
