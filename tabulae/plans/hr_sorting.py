"""Ordered listings, previews and top-k over employees.

Full listings sort with a range exchange (no single-partition step); top-k and
previews keep sort and limit adjacent so Spark plans a bounded per-task heap
(``TakeOrderedAndProject``) instead of a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulae.operators.relational import top_k
from tabulae.sources.tables import read_table

NAMES = ["employee_id", "first_name", "last_name"]


def employees_by_hire_date(spark: SparkSession, folder: str) -> DataFrame:
    """All employees, earliest hire date first, unknown hire dates first of all."""
    return (
        read_table(spark, folder, "employees")
        .select(*NAMES, "hire_date")
        .orderBy(F.col("hire_date").asc_nulls_first())
    )


EMPLOYEES_BY_HIRE_DATE_SQL = """
SELECT employee_id, first_name, last_name, hire_date FROM employees ORDER BY hire_date ASC NULLS FIRST
"""


def employees_by_salary_desc(spark: SparkSession, folder: str) -> DataFrame:
    """All employees, highest salary first, unknown salaries last."""
    return (
        read_table(spark, folder, "employees")
        .select(*NAMES, "salary")
        .orderBy(F.col("salary").desc_nulls_last())
    )


EMPLOYEES_BY_SALARY_DESC_SQL = """
SELECT employee_id, first_name, last_name, salary FROM employees ORDER BY salary DESC NULLS LAST
"""


def employees_by_department_then_salary(spark: SparkSession, folder: str) -> DataFrame:
    """Department ascending (unknown first), then salary descending (unknown last)."""
    return (
        read_table(spark, folder, "employees")
        .select(*NAMES, "department_id", "salary")
        .orderBy(F.col("department_id").asc_nulls_first(), F.col("salary").desc_nulls_last())
    )


EMPLOYEES_BY_DEPARTMENT_THEN_SALARY_SQL = """
SELECT employee_id, first_name, last_name, department_id, salary FROM employees
ORDER BY department_id ASC NULLS FIRST, salary DESC NULLS LAST
"""


def employee_preview(spark: SparkSession, folder: str, rows: int = 5) -> DataFrame:
    """Any ``rows`` employees' names, as a quick look at the table."""
    return read_table(spark, folder, "employees").select(*NAMES).limit(rows)


def top_ten_salaries(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` highest salaries, unknown salaries last, ties by employee id."""
    emp = read_table(spark, folder, "employees").select(*NAMES, "salary")
    return top_k(emp, [F.col("salary").desc_nulls_last(), F.col("employee_id").asc()], k)


TOP_TEN_SALARIES_SQL = """
SELECT employee_id, first_name, last_name, salary FROM employees
ORDER BY salary DESC NULLS LAST, employee_id ASC LIMIT 10
"""
