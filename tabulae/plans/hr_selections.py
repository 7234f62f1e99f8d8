"""Projections and row filters over the employees table.

Each job is one scan with a pushed-down predicate and a pruned column list;
none of them shuffles.  The ``*_SQL`` constants state the same result in SQL
over tables named as views, and the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulae.sources.tables import read_table

NAMES = ["employee_id", "first_name", "last_name"]


def _employees(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "employees")


def employee_names_and_pay(spark: SparkSession, folder: str) -> DataFrame:
    """Chosen columns in order: names, e-mail and salary; every row, NULLs kept."""
    return _employees(spark, folder).select(*NAMES, "email", "salary")


EMPLOYEE_NAMES_AND_PAY_SQL = "SELECT employee_id, first_name, last_name, email, salary FROM employees"


def employees_salary_above(spark: SparkSession, folder: str, threshold: float = 10000.0) -> DataFrame:
    """Employees earning more than ``threshold``; a NULL salary never qualifies."""
    return _employees(spark, folder).where(F.col("salary") > threshold).select(*NAMES, "salary")


EMPLOYEES_SALARY_ABOVE_SQL = (
    "SELECT employee_id, first_name, last_name, salary FROM employees WHERE salary > 10000"
)


def employees_in_department(spark: SparkSession, folder: str, department_id: int = 50) -> DataFrame:
    """Employees of one department, by numeric equality."""
    return (
        _employees(spark, folder)
        .where(F.col("department_id") == department_id)
        .select(*NAMES, "department_id")
    )


EMPLOYEES_IN_DEPARTMENT_SQL = (
    "SELECT employee_id, first_name, last_name, department_id FROM employees WHERE department_id = 50"
)


def employees_with_last_name(spark: SparkSession, folder: str) -> DataFrame:
    """Employees sharing, exactly, the surname of the employee with the smallest id.

    The surname is an uncorrelated scalar subquery: it runs once as its own job
    and its single value feeds the filter.
    """
    emp = _employees(spark, folder)
    surname = emp.agg(F.min_by("last_name", "employee_id")).scalar()
    return emp.where(F.col("last_name") == surname).select(*NAMES, "email")


EMPLOYEES_WITH_LAST_NAME_SQL = """
SELECT employee_id, first_name, last_name, email FROM employees
WHERE last_name = (SELECT last_name FROM employees ORDER BY employee_id LIMIT 1)
"""


def employees_salary_range_and(
    spark: SparkSession, folder: str, low: float = 5000.0, high: float = 10000.0
) -> DataFrame:
    """Employees with ``low <= salary <= high``, written as a conjunction."""
    salary = F.col("salary")
    return _employees(spark, folder).where((salary >= low) & (salary <= high)).select(*NAMES, "salary")


EMPLOYEES_SALARY_RANGE_AND_SQL = """
SELECT employee_id, first_name, last_name, salary FROM employees
WHERE salary >= 5000 AND salary <= 10000
"""


def employees_in_either_department(
    spark: SparkSession, folder: str, first: int = 50, second: int = 60
) -> DataFrame:
    """Employees of one department or another, written as a disjunction."""
    dept = F.col("department_id")
    return _employees(spark, folder).where((dept == first) | (dept == second)).select(*NAMES, "department_id")


EMPLOYEES_IN_EITHER_DEPARTMENT_SQL = """
SELECT employee_id, first_name, last_name, department_id FROM employees
WHERE department_id = 50 OR department_id = 60
"""


def employees_not_in_department(spark: SparkSession, folder: str, department_id: int = 50) -> DataFrame:
    """Employees not in a department.  ``NOT (NULL = 50)`` is NULL, so rows with
    an unknown department drop out as well."""
    return (
        _employees(spark, folder)
        .where(~(F.col("department_id") == department_id))
        .select(*NAMES, "department_id")
    )


EMPLOYEES_NOT_IN_DEPARTMENT_SQL = """
SELECT employee_id, first_name, last_name, department_id FROM employees
WHERE NOT department_id = 50
"""


def employees_salary_between(
    spark: SparkSession, folder: str, low: float = 5000.0, high: float = 10000.0
) -> DataFrame:
    """Employees whose salary lies in ``[low, high]``."""
    return _employees(spark, folder).where(F.col("salary").between(low, high)).select(*NAMES, "salary")


EMPLOYEES_SALARY_BETWEEN_SQL = """
SELECT employee_id, first_name, last_name, salary FROM employees
WHERE salary BETWEEN 5000 AND 10000
"""


def employees_hired_between(
    spark: SparkSession, folder: str, first_day: str = "1970-01-01", last_day: str = "2020-12-31"
) -> DataFrame:
    """Employees hired between two days given as ``yyyy-MM-dd`` text, both included.

    The bounds become date literals, so the comparison is on dates (a
    timestamp column would need a half-open range instead).
    """
    low, high = dt.date.fromisoformat(first_day), dt.date.fromisoformat(last_day)
    return (
        _employees(spark, folder)
        .where(F.col("hire_date").between(F.lit(low), F.lit(high)))
        .select(*NAMES, "hire_date")
    )


EMPLOYEES_HIRED_BETWEEN_SQL = """
SELECT employee_id, first_name, last_name, hire_date FROM employees
WHERE hire_date BETWEEN DATE '1970-01-01' AND DATE '2020-12-31'
"""


def employees_in_department_list(
    spark: SparkSession, folder: str, department_ids: tuple[int, ...] = (10, 20, 30)
) -> DataFrame:
    """Employees whose department is in a literal list."""
    return (
        _employees(spark, folder)
        .where(F.col("department_id").isin(list(department_ids)))
        .select(*NAMES, "department_id")
    )


EMPLOYEES_IN_DEPARTMENT_LIST_SQL = """
SELECT employee_id, first_name, last_name, department_id FROM employees
WHERE department_id IN (10, 20, 30)
"""


def employees_first_name_prefix(spark: SparkSession, folder: str, prefix: str = "J") -> DataFrame:
    """Employees whose first name starts with ``prefix``, case-sensitive."""
    return _employees(spark, folder).where(F.col("first_name").startswith(prefix)).select(*NAMES)


EMPLOYEES_FIRST_NAME_PREFIX_SQL = """
SELECT employee_id, first_name, last_name FROM employees WHERE first_name LIKE 'J%'
"""


def employees_last_name_suffix(spark: SparkSession, folder: str, suffix: str = "ção") -> DataFrame:
    """Employees whose surname ends with ``suffix``; case and accents count."""
    return _employees(spark, folder).where(F.col("last_name").endswith(suffix)).select(*NAMES)


EMPLOYEES_LAST_NAME_SUFFIX_SQL = """
SELECT employee_id, first_name, last_name FROM employees WHERE last_name LIKE '%ção'
"""


def employees_name_contains(spark: SparkSession, folder: str, text: str = "an") -> DataFrame:
    """Employees whose first name contains ``text`` anywhere, case-sensitive."""
    return _employees(spark, folder).where(F.col("first_name").contains(text)).select(*NAMES)


EMPLOYEES_NAME_CONTAINS_SQL = """
SELECT employee_id, first_name, last_name FROM employees WHERE first_name LIKE '%an%'
"""


def employees_phone_contains(spark: SparkSession, folder: str, digits: str = "123") -> DataFrame:
    """Employees whose phone number contains ``digits``."""
    return (
        _employees(spark, folder)
        .where(F.col("phone_number").contains(digits))
        .select(*NAMES, "phone_number")
    )


EMPLOYEES_PHONE_CONTAINS_SQL = """
SELECT employee_id, first_name, last_name, phone_number FROM employees WHERE phone_number LIKE '%123%'
"""


def employees_without_manager(spark: SparkSession, folder: str) -> DataFrame:
    """Employees with no manager recorded (a manager id naming nobody is still recorded)."""
    return _employees(spark, folder).where(F.col("manager_id").isNull()).select(*NAMES, "manager_id")


EMPLOYEES_WITHOUT_MANAGER_SQL = """
SELECT employee_id, first_name, last_name, manager_id FROM employees WHERE manager_id IS NULL
"""


def employees_with_manager(spark: SparkSession, folder: str) -> DataFrame:
    """Employees with a manager recorded, whether or not that manager exists."""
    return _employees(spark, folder).where(F.col("manager_id").isNotNull()).select(*NAMES, "manager_id")


EMPLOYEES_WITH_MANAGER_SQL = """
SELECT employee_id, first_name, last_name, manager_id FROM employees WHERE manager_id IS NOT NULL
"""


def departments_without_location(spark: SparkSession, folder: str) -> DataFrame:
    """Departments with no location recorded; an unknown location id does not qualify."""
    return (
        read_table(spark, folder, "departments")
        .where(F.col("location_id").isNull())
        .select("department_id", "department_name")
    )


DEPARTMENTS_WITHOUT_LOCATION_SQL = """
SELECT department_id, department_name FROM departments WHERE location_id IS NULL
"""


def all_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Every employee row with every column, as stored."""
    return _employees(spark, folder).select("*")


ALL_EMPLOYEES_SQL = "SELECT * FROM employees"
