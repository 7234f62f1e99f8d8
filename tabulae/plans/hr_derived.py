"""Per-row derived columns and date-range filters over employees.

All are single projections or pushed-down range filters: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulae.functions.expressions import full_name, hired_after_year, hired_in_decade, salary_band
from tabulae.sources.tables import read_table

NAMES = ["employee_id", "first_name", "last_name"]


def salary_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Each employee's salary band ('nivel'); a NULL salary falls to the last band."""
    return read_table(spark, folder, "employees").select(
        *NAMES, "salary", salary_band(F.col("salary")).alias("nivel")
    )


SALARY_BANDS_SQL = """
SELECT employee_id, first_name, last_name, salary,
       CASE WHEN salary < 5000 THEN 'Júnior' WHEN salary < 10000 THEN 'Pleno' ELSE 'Sênior' END AS nivel
FROM employees
"""


def emails_upper(spark: SparkSession, folder: str) -> DataFrame:
    """Employees' e-mail addresses in capitals; NULL stays NULL."""
    return read_table(spark, folder, "employees").select(*NAMES, F.upper("email").alias("email_upper"))


EMAILS_UPPER_SQL = "SELECT employee_id, first_name, last_name, upper(email) AS email_upper FROM employees"


def full_names(spark: SparkSession, folder: str) -> DataFrame:
    """First name and surname joined by a space (NULL parts skipped), with salary."""
    return read_table(spark, folder, "employees").select(
        *NAMES, full_name(F.col("first_name"), F.col("last_name")).alias("full_name"), "salary"
    )


FULL_NAMES_SQL = """
SELECT employee_id, first_name, last_name, concat_ws(' ', first_name, last_name) AS full_name, salary
FROM employees
"""


def annual_salaries(spark: SparkSession, folder: str, months: int = 12) -> DataFrame:
    """Monthly salary times ``months``, unrounded."""
    return read_table(spark, folder, "employees").select(
        *NAMES, "salary", (F.col("salary") * F.lit(float(months))).alias("annual_salary")
    )


ANNUAL_SALARIES_SQL = """
SELECT employee_id, first_name, last_name, salary, salary * 12.0 AS annual_salary FROM employees
"""


def employees_hired_after_1988(spark: SparkSession, folder: str, year: int = 1988) -> DataFrame:
    """Employees hired after ``year``, i.e. from 1 January of the next year."""
    return (
        read_table(spark, folder, "employees")
        .where(hired_after_year(F.col("hire_date"), year))
        .select(*NAMES, "hire_date")
    )


EMPLOYEES_HIRED_AFTER_1988_SQL = """
SELECT employee_id, first_name, last_name, hire_date FROM employees WHERE year(hire_date) > 1988
"""


def employees_hired_in_1980s(spark: SparkSession, folder: str, first_year: int = 1980) -> DataFrame:
    """Employees hired in the decade starting with ``first_year``."""
    return (
        read_table(spark, folder, "employees")
        .where(hired_in_decade(F.col("hire_date"), first_year))
        .select(*NAMES, "hire_date")
    )


EMPLOYEES_HIRED_IN_1980S_SQL = """
SELECT employee_id, first_name, last_name, hire_date FROM employees
WHERE year(hire_date) BETWEEN 1980 AND 1989
"""
