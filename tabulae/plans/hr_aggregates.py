"""Aggregates over employees and locations.

Global aggregates are one scan with a partial aggregate per task and a final
merge of one row per task.  Grouped aggregates combine map-side before the
shuffle, so a department holding a third of all people still sends one partial
row per task, not its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulae.functions.expressions import salary_band
from tabulae.operators.relational import top_k
from tabulae.sources.tables import read_table


def _employees(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "employees")


def employee_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of employee rows."""
    return _employees(spark, folder).agg(F.count(F.lit(1)).alias("total_employees"))


EMPLOYEE_COUNT_SQL = "SELECT count(*) AS total_employees FROM employees"


def employee_threshold_counts(spark: SparkSession, folder: str, threshold: float = 20000.0) -> DataFrame:
    """Employees earning above ``threshold`` and employees with no manager, in one pass."""
    return _employees(spark, folder).agg(
        F.count_if(F.col("salary") > threshold).alias("above_20000"),
        F.count_if(F.col("manager_id").isNull()).alias("without_manager"),
    )


EMPLOYEE_THRESHOLD_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE salary > 20000) AS above_20000,
       count(*) FILTER (WHERE manager_id IS NULL) AS without_manager
FROM employees
"""


def average_salary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of the known salaries."""
    return _employees(spark, folder).agg(F.avg("salary").alias("average_salary"))


AVERAGE_SALARY_SQL = "SELECT avg(salary) AS average_salary FROM employees"


def salary_min_max(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest and highest known salary in one pass."""
    return _employees(spark, folder).agg(
        F.min("salary").alias("lowest_salary"), F.max("salary").alias("highest_salary")
    )


SALARY_MIN_MAX_SQL = "SELECT min(salary) AS lowest_salary, max(salary) AS highest_salary FROM employees"


def total_payroll(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of the known salaries."""
    return _employees(spark, folder).agg(F.sum("salary").alias("total_payroll"))


TOTAL_PAYROLL_SQL = "SELECT sum(salary) AS total_payroll FROM employees"


def distinct_job_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of different job codes as stored (' 7' and '07' count apart)."""
    return _employees(spark, folder).agg(F.count_distinct("job_id").alias("job_count"))


DISTINCT_JOB_COUNT_SQL = "SELECT count(DISTINCT job_id) AS job_count FROM employees"


def headcount_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Employees per department; the unknown department is its own group."""
    return _employees(spark, folder).groupBy("department_id").agg(F.count(F.lit(1)).alias("total"))


HEADCOUNT_BY_DEPARTMENT_SQL = (
    "SELECT department_id, count(*) AS total FROM employees GROUP BY department_id"
)


def average_salary_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Mean known salary per department, NULL department included."""
    return _employees(spark, folder).groupBy("department_id").agg(F.avg("salary").alias("avg_salary"))


AVERAGE_SALARY_BY_DEPARTMENT_SQL = (
    "SELECT department_id, avg(salary) AS avg_salary FROM employees GROUP BY department_id"
)


def departments_over_five_people(spark: SparkSession, folder: str, minimum: int = 5) -> DataFrame:
    """Departments with more than ``minimum`` employees (a HAVING filter)."""
    return (
        _employees(spark, folder)
        .groupBy("department_id")
        .agg(F.count(F.lit(1)).alias("total"))
        .where(F.col("total") > minimum)
    )


DEPARTMENTS_OVER_FIVE_PEOPLE_SQL = """
SELECT department_id, count(*) AS total FROM employees GROUP BY department_id HAVING count(*) > 5
"""


def departments_average_salary_above(spark: SparkSession, folder: str, threshold: float = 8000.0) -> DataFrame:
    """Departments whose mean known salary exceeds ``threshold``."""
    return (
        _employees(spark, folder)
        .groupBy("department_id")
        .agg(F.avg("salary").alias("avg_salary"))
        .where(F.col("avg_salary") > threshold)
    )


DEPARTMENTS_AVERAGE_SALARY_ABOVE_SQL = """
SELECT department_id, avg(salary) AS avg_salary FROM employees GROUP BY department_id
HAVING avg(salary) > 8000
"""


def distinct_department_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Different department ids in use, NULL once, unknown ids included."""
    return _employees(spark, folder).select("department_id").distinct()


DISTINCT_DEPARTMENT_IDS_SQL = "SELECT DISTINCT department_id FROM employees"


def distinct_cities_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Different city spellings of locations in code-point order, NULL first."""
    return (
        read_table(spark, folder, "locations")
        .select("city")
        .distinct()
        .orderBy(F.col("city").asc_nulls_first())
    )


DISTINCT_CITIES_SORTED_SQL = "SELECT DISTINCT city FROM locations ORDER BY city ASC NULLS FIRST"


def headcount_by_job(spark: SparkSession, folder: str) -> DataFrame:
    """Employees per job code as stored, most common first."""
    return (
        _employees(spark, folder)
        .groupBy("job_id")
        .agg(F.count(F.lit(1)).alias("employee_count"))
        .orderBy(F.col("employee_count").desc())
    )


HEADCOUNT_BY_JOB_SQL = """
SELECT job_id, count(*) AS employee_count FROM employees GROUP BY job_id ORDER BY employee_count DESC
"""


def hire_date_count_per_employee(spark: SparkSession, folder: str, rows: int = 100) -> DataFrame:
    """Known hire dates per (id, first name, surname), lowest counts first, first ``rows``.

    ``count(hire_date)`` skips NULLs, unlike ``count(*)``.
    """
    grouped = (
        _employees(spark, folder)
        .groupBy("employee_id", "first_name", "last_name")
        .agg(F.count("hire_date").alias("total_hire_date"))
    )
    return top_k(grouped, [F.col("total_hire_date").asc(), F.col("employee_id").asc()], rows)


HIRE_DATE_COUNT_PER_EMPLOYEE_SQL = """
SELECT employee_id, first_name, last_name, count(hire_date) AS total_hire_date FROM employees
GROUP BY employee_id, first_name, last_name ORDER BY total_hire_date ASC, employee_id ASC LIMIT 100
"""


def salary_bands_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Employees per (department, salary band) pair that occurs."""
    return (
        _employees(spark, folder)
        .groupBy("department_id", salary_band(F.col("salary")).alias("nivel"))
        .agg(F.count(F.lit(1)).alias("employees"))
    )


SALARY_BANDS_BY_DEPARTMENT_SQL = """
SELECT department_id,
       CASE WHEN salary < 5000 THEN 'Júnior' WHEN salary < 10000 THEN 'Pleno' ELSE 'Sênior' END AS nivel,
       count(*) AS employees
FROM employees GROUP BY ALL
"""


def approx_salary_quartiles_by_department(
    spark: SparkSession, folder: str, accuracy: int = 10_000
) -> DataFrame:
    """Approximate 25th, 50th, 75th and 90th salary percentiles per department.

    ``percentile_approx`` keeps a bounded sketch per group and task, so memory
    does not grow with a department's size; each result is an actual salary
    whose rank is within ``n / accuracy`` of the exact one.
    """
    pct = F.percentile_approx("salary", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (
        _employees(spark, folder)
        .where(F.col("salary").isNotNull())
        .groupBy("department_id")
        .agg(pct.alias("_p"))
        .select(
            "department_id",
            F.col("_p")[0].alias("p25"),
            F.col("_p")[1].alias("p50"),
            F.col("_p")[2].alias("p75"),
            F.col("_p")[3].alias("p90"),
        )
    )
