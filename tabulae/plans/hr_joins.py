"""Reports that join employees with the HR dimensions, and scalar-subquery filters.

Plan shape: the dimension tables (departments, jobs, locations, countries,
regions) are joined among themselves first, which is cheap because they are
small.  Where the employees table meets the dimensions it joins each stored
dimension in turn: Spark broadcasts a stored table when its file size is
under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise falls back to a
shuffle join, so no broadcast is forced and the employees are not shuffled.
Aggregates over employees run before any join, so only one row per key meets
the dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulae.functions.expressions import job_key
from tabulae.operators.relational import rows_above_average, rows_at_maximum, rows_of_top_group
from tabulae.sources.tables import read_table

NAMES = ["employee_id", "first_name", "last_name"]

# Job codes are text; a code names job N when, trimmed, it is the digits of N.
JOB_KEY_SQL = "CASE WHEN regexp_full_match(trim(e.job_id), '[0-9]+') THEN TRY_CAST(trim(e.job_id) AS BIGINT) END"


def _with_job_key(employees: DataFrame) -> DataFrame:
    return employees.withColumn("_job_key", job_key(F.col("job_id")))


def department_locations(spark: SparkSession, folder: str, how: str = "inner") -> DataFrame:
    """Departments with city, country and region names (dimension-only joins).

    ``how='inner'`` keeps departments whose whole chain resolves; ``'left'``
    keeps every department with NULL names where a key is NULL or unknown.
    """
    departments = read_table(spark, folder, "departments").select("department_id", "department_name", "location_id")
    locations = read_table(spark, folder, "locations").select("location_id", "city", "country_id")
    countries = read_table(spark, folder, "countries").select("country_id", "country_name", "region_id")
    regions = read_table(spark, folder, "regions").select("region_id", "region_name")
    return (
        departments.join(locations, "location_id", how)
        .join(countries, "country_id", how)
        .join(regions, "region_id", how)
        .select("department_id", "department_name", "city", "country_name", "region_name")
    )


def employees_with_department_name(spark: SparkSession, folder: str) -> DataFrame:
    """Employees with their department's name; NULL and unknown departments drop."""
    employees = read_table(spark, folder, "employees").select(*NAMES, "department_id")
    departments = read_table(spark, folder, "departments").select("department_id", "department_name")
    return employees.join(departments, "department_id").select(*NAMES, "department_name")


EMPLOYEES_WITH_DEPARTMENT_NAME_SQL = """
SELECT e.employee_id, e.first_name, e.last_name, d.department_name
FROM employees e INNER JOIN departments d ON e.department_id = d.department_id
"""


def employees_with_job_title(spark: SparkSession, folder: str) -> DataFrame:
    """Employees with job title and salary; the text job code is matched to the
    numeric job id, and codes that are not whole numbers match nothing."""
    employees = _with_job_key(read_table(spark, folder, "employees").select(*NAMES, "salary", "job_id"))
    jobs = read_table(spark, folder, "jobs").select(F.col("job_id").alias("_job_key"), "job_title")
    return employees.join(jobs, "_job_key").select(*NAMES, "job_title", "salary")


EMPLOYEES_WITH_JOB_TITLE_SQL = f"""
SELECT e.employee_id, e.first_name, e.last_name, j.job_title, e.salary
FROM employees e INNER JOIN jobs j ON j.job_id = {JOB_KEY_SQL}
"""


def departments_with_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Every department with its employees, by department name; a department
    without employees appears once with NULL employee columns.

    Written as matched pairs plus the unmatched departments, so the large
    employees side never has to be the build side of an outer join: the
    unmatched departments come from an anti join against the distinct
    department ids in use, a set as small as the departments themselves.
    """
    employees = read_table(spark, folder, "employees").select(*NAMES, "department_id")
    departments = read_table(spark, folder, "departments").select("department_id", "department_name")
    matched = employees.join(departments, "department_id")
    in_use = employees.where(F.col("department_id").isNotNull()).select("department_id").distinct()
    unmatched = departments.join(in_use, "department_id", "left_anti").select(
        "department_id",
        "department_name",
        F.lit(None).cast("bigint").alias("employee_id"),
        F.lit(None).cast("string").alias("first_name"),
        F.lit(None).cast("string").alias("last_name"),
    )
    columns = ["department_id", "department_name", *NAMES]
    return matched.select(*columns).unionByName(unmatched).orderBy(F.col("department_name").asc_nulls_first())


DEPARTMENTS_WITH_EMPLOYEES_SQL = """
SELECT d.department_id, d.department_name, e.employee_id, e.first_name, e.last_name
FROM departments d LEFT JOIN employees e ON d.department_id = e.department_id
ORDER BY d.department_name
"""


def employees_in_cities(
    spark: SparkSession, folder: str, location_ids: tuple[int, ...] = (1000, 1100, 1200)
) -> DataFrame:
    """Employees working in a list of cities, through their department's location.

    The list is the city names of the given locations, compared exactly; every
    location carrying one of those names counts.
    """
    locations = read_table(spark, folder, "locations").select("location_id", "city")
    cities = locations.where(F.col("location_id").isin(list(location_ids))).select("city").distinct()
    chosen = locations.join(cities, "city", "left_semi")
    departments = read_table(spark, folder, "departments").select("department_id", "location_id")
    employees = read_table(spark, folder, "employees").select(*NAMES, "department_id")
    return employees.join(departments, "department_id").join(chosen, "location_id").select("city", *NAMES)


EMPLOYEES_IN_CITIES_SQL = """
SELECT l.city, e.employee_id, e.first_name, e.last_name
FROM employees e
JOIN departments d ON e.department_id = d.department_id
JOIN locations l ON d.location_id = l.location_id
WHERE l.city IN (SELECT city FROM locations WHERE location_id IN (1000, 1100, 1200))
"""


def hr_full_report(spark: SparkSession, folder: str) -> DataFrame:
    """Name, job title, salary, department, city, country and region of each
    employee whose whole chain of keys resolves, highest salary first.

    Employees meet each stored dimension in turn; every dimension is small
    enough for Spark to broadcast on its file size, so the employees are
    scanned once and never shuffled before the final sort.
    """
    employees = _with_job_key(
        read_table(spark, folder, "employees").select(*NAMES, "salary", "job_id", "department_id")
    )
    jobs = read_table(spark, folder, "jobs").select(F.col("job_id").alias("_job_key"), "job_title")
    departments = read_table(spark, folder, "departments").select("department_id", "department_name", "location_id")
    locations = read_table(spark, folder, "locations").select("location_id", "city", "country_id")
    countries = read_table(spark, folder, "countries").select("country_id", "country_name", "region_id")
    regions = read_table(spark, folder, "regions").select("region_id", "region_name")
    return (
        employees.join(jobs, "_job_key")
        .join(departments, "department_id")
        .join(locations, "location_id")
        .join(countries, "country_id")
        .join(regions, "region_id")
        .select(*NAMES, "job_title", "salary", "department_name", "city", "country_name", "region_name")
        .orderBy(F.col("salary").desc_nulls_last())
    )


HR_FULL_REPORT_SQL = f"""
SELECT e.employee_id, e.first_name, e.last_name, j.job_title, e.salary, d.department_name,
       l.city, c.country_name, r.region_name
FROM employees e
JOIN jobs j ON j.job_id = {JOB_KEY_SQL}
JOIN departments d ON e.department_id = d.department_id
JOIN locations l ON d.location_id = l.location_id
JOIN countries c ON l.country_id = c.country_id
JOIN regions r ON c.region_id = r.region_id
ORDER BY e.salary DESC NULLS LAST
"""


def department_payroll_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per department: city, country, region, headcount and salary statistics.

    Employees are aggregated by department first (partial aggregation before
    the shuffle), so the join meets one row per department id.
    """
    stats = (
        read_table(spark, folder, "employees")
        .where(F.col("department_id").isNotNull())
        .groupBy("department_id")
        .agg(
            F.count(F.lit(1)).alias("headcount"),
            F.sum("salary").alias("payroll"),
            F.avg("salary").alias("avg_salary"),
            F.min("salary").alias("min_salary"),
            F.max("salary").alias("max_salary"),
        )
    )
    return (
        department_locations(spark, folder, "left")
        .join(stats, "department_id", "left")
        .select(
            "department_id",
            "department_name",
            "city",
            "country_name",
            "region_name",
            F.coalesce(F.col("headcount"), F.lit(0)).alias("headcount"),
            "payroll",
            "avg_salary",
            "min_salary",
            "max_salary",
        )
    )


DEPARTMENT_PAYROLL_SUMMARY_SQL = """
SELECT d.department_id, d.department_name, l.city, c.country_name, r.region_name,
       count(e.employee_id) AS headcount, sum(e.salary) AS payroll, avg(e.salary) AS avg_salary,
       min(e.salary) AS min_salary, max(e.salary) AS max_salary
FROM departments d
LEFT JOIN locations l ON d.location_id = l.location_id
LEFT JOIN countries c ON l.country_id = c.country_id
LEFT JOIN regions r ON c.region_id = r.region_id
LEFT JOIN employees e ON e.department_id = d.department_id
GROUP BY d.department_id, d.department_name, l.city, c.country_name, r.region_name
"""


def salary_outside_job_range(spark: SparkSession, folder: str) -> DataFrame:
    """Employees paid below their job's minimum or above its maximum."""
    employees = _with_job_key(read_table(spark, folder, "employees").select("employee_id", "salary", "job_id"))
    jobs = read_table(spark, folder, "jobs").select(
        F.col("job_id").alias("_job_key"), "job_title", "min_salary", "max_salary"
    )
    issue = F.when(F.col("salary") < F.col("min_salary"), F.lit("below")).when(
        F.col("salary") > F.col("max_salary"), F.lit("above")
    )
    return (
        employees.join(jobs, "_job_key")
        .select("employee_id", "job_title", "salary", "min_salary", "max_salary", issue.alias("issue"))
        .where(F.col("issue").isNotNull())
    )


SALARY_OUTSIDE_JOB_RANGE_SQL = f"""
SELECT * FROM (
  SELECT e.employee_id, j.job_title, e.salary, j.min_salary, j.max_salary,
         CASE WHEN e.salary < j.min_salary THEN 'below' WHEN e.salary > j.max_salary THEN 'above' END AS issue
  FROM employees e JOIN jobs j ON j.job_id = {JOB_KEY_SQL}
) WHERE issue IS NOT NULL
"""


def direct_reports_per_manager(spark: SparkSession, folder: str) -> DataFrame:
    """Direct reports per manager id, flagging ids that name no employee.

    Reports are counted before the existence check, so a manager with a huge
    team contributes one row to the join, not one per report.
    """
    employees = read_table(spark, folder, "employees")
    reports = (
        employees.where(F.col("manager_id").isNotNull())
        .groupBy("manager_id")
        .agg(F.count(F.lit(1)).alias("direct_reports"))
    )
    ids = employees.select(F.col("employee_id").alias("manager_id"), F.lit(True).alias("manager_exists"))
    return reports.join(ids, "manager_id", "left").select(
        "manager_id", "direct_reports", F.coalesce(F.col("manager_exists"), F.lit(False)).alias("manager_exists")
    )


DIRECT_REPORTS_PER_MANAGER_SQL = """
SELECT e.manager_id, count(*) AS direct_reports,
       bool_or(m.employee_id IS NOT NULL) AS manager_exists
FROM employees e LEFT JOIN (SELECT DISTINCT employee_id FROM employees) m ON e.manager_id = m.employee_id
WHERE e.manager_id IS NOT NULL GROUP BY e.manager_id
"""


def employees_above_average_salary(spark: SparkSession, folder: str) -> DataFrame:
    """Employees earning more than the mean known salary of the whole table."""
    employees = read_table(spark, folder, "employees").select(*NAMES, "salary")
    return rows_above_average(employees, "salary")


EMPLOYEES_ABOVE_AVERAGE_SALARY_SQL = """
SELECT employee_id, first_name, last_name, salary FROM employees
WHERE salary > (SELECT avg(salary) FROM employees)
"""


def employees_of_top_payroll_department(spark: SparkSession, folder: str) -> DataFrame:
    """Members of the department with the largest total salary (ties to the
    smaller id; nobody if the unknown department wins)."""
    employees = read_table(spark, folder, "employees").select(*NAMES, "department_id", "salary")
    return rows_of_top_group(employees, "department_id", "salary").select(*NAMES, "department_id")


EMPLOYEES_OF_TOP_PAYROLL_DEPARTMENT_SQL = """
SELECT employee_id, first_name, last_name, department_id FROM employees
WHERE department_id = (
  SELECT department_id FROM employees GROUP BY department_id
  ORDER BY sum(salary) DESC NULLS LAST, department_id ASC NULLS LAST LIMIT 1)
"""


def employees_with_top_salary(spark: SparkSession, folder: str) -> DataFrame:
    """Whoever earns the highest salary, all ties kept."""
    employees = read_table(spark, folder, "employees").select(*NAMES, "salary")
    return rows_at_maximum(employees, "salary")


EMPLOYEES_WITH_TOP_SALARY_SQL = """
SELECT employee_id, first_name, last_name, salary FROM employees
WHERE salary = (SELECT max(salary) FROM employees)
"""


def payroll_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Headcount, payroll and mean salary per region, over employees whose
    department, location, country and region all resolve.

    Employees are first summed per department (map-side), so only one row
    per department meets the dimension chain, and the per-region totals are
    sums of those few rows.
    """
    per_department = (
        read_table(spark, folder, "employees")
        .where(F.col("department_id").isNotNull())
        .groupBy("department_id")
        .agg(
            F.count(F.lit(1)).alias("_headcount"),
            F.sum("salary").alias("_payroll"),
            F.count("salary").alias("_paid"),
        )
    )
    departments = read_table(spark, folder, "departments").select("department_id", "location_id")
    locations = read_table(spark, folder, "locations").select("location_id", "country_id")
    countries = read_table(spark, folder, "countries").select("country_id", "region_id")
    regions = read_table(spark, folder, "regions").select("region_id", "region_name")
    return (
        per_department.join(departments, "department_id")
        .join(locations, "location_id")
        .join(countries, "country_id")
        .join(regions, "region_id")
        .groupBy("region_name")
        .agg(
            F.sum("_headcount").alias("headcount"),
            F.sum("_payroll").alias("payroll"),
            F.try_divide(F.sum("_payroll"), F.sum("_paid")).alias("avg_salary"),
        )
    )


PAYROLL_BY_REGION_SQL = """
SELECT r.region_name, count(*) AS headcount, sum(e.salary) AS payroll, avg(e.salary) AS avg_salary
FROM employees e
JOIN departments d ON e.department_id = d.department_id
JOIN locations l ON d.location_id = l.location_id
JOIN countries c ON l.country_id = c.country_id
JOIN regions r ON c.region_id = r.region_id
GROUP BY r.region_name
"""
