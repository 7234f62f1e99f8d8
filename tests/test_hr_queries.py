"""HR queries against their SQL statements, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from tabulae.plans import hr_aggregates as agg
from tabulae.plans import hr_derived as der
from tabulae.plans import hr_joins as joins
from tabulae.plans import hr_selections as sel
from tabulae.plans import hr_sorting as srt

from .conftest import assert_same_rows, data_folder, duck, rows_of

CASES = [
    (sel.all_employees, sel.ALL_EMPLOYEES_SQL),
    (sel.employee_names_and_pay, sel.EMPLOYEE_NAMES_AND_PAY_SQL),
    (sel.employees_salary_above, sel.EMPLOYEES_SALARY_ABOVE_SQL),
    (sel.employees_in_department, sel.EMPLOYEES_IN_DEPARTMENT_SQL),
    (sel.employees_with_last_name, sel.EMPLOYEES_WITH_LAST_NAME_SQL),
    (sel.employees_salary_range_and, sel.EMPLOYEES_SALARY_RANGE_AND_SQL),
    (sel.employees_in_either_department, sel.EMPLOYEES_IN_EITHER_DEPARTMENT_SQL),
    (sel.employees_not_in_department, sel.EMPLOYEES_NOT_IN_DEPARTMENT_SQL),
    (sel.employees_salary_between, sel.EMPLOYEES_SALARY_BETWEEN_SQL),
    (sel.employees_hired_between, sel.EMPLOYEES_HIRED_BETWEEN_SQL),
    (sel.employees_in_department_list, sel.EMPLOYEES_IN_DEPARTMENT_LIST_SQL),
    (sel.employees_first_name_prefix, sel.EMPLOYEES_FIRST_NAME_PREFIX_SQL),
    (sel.employees_last_name_suffix, sel.EMPLOYEES_LAST_NAME_SUFFIX_SQL),
    (sel.employees_name_contains, sel.EMPLOYEES_NAME_CONTAINS_SQL),
    (sel.employees_phone_contains, sel.EMPLOYEES_PHONE_CONTAINS_SQL),
    (sel.employees_without_manager, sel.EMPLOYEES_WITHOUT_MANAGER_SQL),
    (sel.employees_with_manager, sel.EMPLOYEES_WITH_MANAGER_SQL),
    (sel.departments_without_location, sel.DEPARTMENTS_WITHOUT_LOCATION_SQL),
    (der.salary_bands, der.SALARY_BANDS_SQL),
    (der.emails_upper, der.EMAILS_UPPER_SQL),
    (der.full_names, der.FULL_NAMES_SQL),
    (der.annual_salaries, der.ANNUAL_SALARIES_SQL),
    (der.employees_hired_after_1988, der.EMPLOYEES_HIRED_AFTER_1988_SQL),
    (der.employees_hired_in_1980s, der.EMPLOYEES_HIRED_IN_1980S_SQL),
    (srt.employees_by_hire_date, srt.EMPLOYEES_BY_HIRE_DATE_SQL),
    (srt.employees_by_salary_desc, srt.EMPLOYEES_BY_SALARY_DESC_SQL),
    (srt.employees_by_department_then_salary, srt.EMPLOYEES_BY_DEPARTMENT_THEN_SALARY_SQL),
    (srt.top_ten_salaries, srt.TOP_TEN_SALARIES_SQL),
    (agg.employee_count, agg.EMPLOYEE_COUNT_SQL),
    (agg.employee_threshold_counts, agg.EMPLOYEE_THRESHOLD_COUNTS_SQL),
    (agg.average_salary, agg.AVERAGE_SALARY_SQL),
    (agg.salary_min_max, agg.SALARY_MIN_MAX_SQL),
    (agg.total_payroll, agg.TOTAL_PAYROLL_SQL),
    (agg.distinct_job_count, agg.DISTINCT_JOB_COUNT_SQL),
    (agg.headcount_by_department, agg.HEADCOUNT_BY_DEPARTMENT_SQL),
    (agg.average_salary_by_department, agg.AVERAGE_SALARY_BY_DEPARTMENT_SQL),
    (agg.departments_over_five_people, agg.DEPARTMENTS_OVER_FIVE_PEOPLE_SQL),
    (agg.departments_average_salary_above, agg.DEPARTMENTS_AVERAGE_SALARY_ABOVE_SQL),
    (agg.distinct_department_ids, agg.DISTINCT_DEPARTMENT_IDS_SQL),
    (agg.distinct_cities_sorted, agg.DISTINCT_CITIES_SORTED_SQL),
    (agg.headcount_by_job, agg.HEADCOUNT_BY_JOB_SQL),
    (agg.salary_bands_by_department, agg.SALARY_BANDS_BY_DEPARTMENT_SQL),
    (joins.employees_with_department_name, joins.EMPLOYEES_WITH_DEPARTMENT_NAME_SQL),
    (joins.employees_with_job_title, joins.EMPLOYEES_WITH_JOB_TITLE_SQL),
    (joins.departments_with_employees, joins.DEPARTMENTS_WITH_EMPLOYEES_SQL),
    (joins.employees_in_cities, joins.EMPLOYEES_IN_CITIES_SQL),
    (joins.hr_full_report, joins.HR_FULL_REPORT_SQL),
    (joins.department_payroll_summary, joins.DEPARTMENT_PAYROLL_SUMMARY_SQL),
    (joins.salary_outside_job_range, joins.SALARY_OUTSIDE_JOB_RANGE_SQL),
    (joins.direct_reports_per_manager, joins.DIRECT_REPORTS_PER_MANAGER_SQL),
    (joins.employees_above_average_salary, joins.EMPLOYEES_ABOVE_AVERAGE_SALARY_SQL),
    (joins.employees_of_top_payroll_department, joins.EMPLOYEES_OF_TOP_PAYROLL_DEPARTMENT_SQL),
    (joins.employees_with_top_salary, joins.EMPLOYEES_WITH_TOP_SALARY_SQL),
    (joins.payroll_by_region, joins.PAYROLL_BY_REGION_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, dataset, query, sql):
    folder = data_folder(dataset)
    result = query(spark, folder)
    expected = duck(folder).execute(sql).fetchall()
    assert_same_rows(rows_of(result), expected)


def test_preview_has_five_distinct_rows(spark):
    rows = rows_of(srt.employee_preview(spark, data_folder("odd")))
    assert len(rows) == 5 and len({r[0] for r in rows}) == 5


def test_registered_views_answer_sql(spark):
    from tabulae.sources.tables import register_tables

    folder = data_folder("odd")
    register_tables(spark, folder, ["employees", "departments"])
    got = rows_of(spark.sql(
        "SELECT d.department_name, count(*) FROM employees e JOIN departments d USING (department_id) GROUP BY 1"
    ))
    expected = duck(folder).execute(
        "SELECT d.department_name, count(*) FROM employees e JOIN departments d USING (department_id) GROUP BY 1"
    ).fetchall()
    assert_same_rows(got, expected)
