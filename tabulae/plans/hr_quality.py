"""Data-quality report on the employees table: missing and unresolved
references and shared e-mail addresses.

Each check is an aggregate that folds rows map-side.  Reference checks
against another large key set (manager ids against employee ids) first reduce
the referencing side to one row per distinct key with its row count, so a
manager with a huge team contributes one row to the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulae.functions.expressions import job_key, normalised_email
from tabulae.operators.quality import metric_rows
from tabulae.sources.tables import read_table


def employee_reference_audit(spark: SparkSession, folder: str) -> DataFrame:
    """(metric, value) rows: total_rows, null_department, unknown_department,
    null_job, unknown_job, null_manager, unknown_manager, null_salary and
    shared_email.  All 0 on an empty table."""
    employees = read_table(spark, folder, "employees")
    departments = read_table(spark, folder, "departments").select(
        "department_id", F.lit(True).alias("_dept_known")
    )
    jobs = read_table(spark, folder, "jobs").select(F.col("job_id").alias("_job_key"), F.lit(True).alias("_job_known"))

    flagged = (
        employees.select("department_id", "job_id", "manager_id", "salary")
        .withColumn("_job_key", job_key(F.col("job_id")))
        .join(departments, "department_id", "left")
        .join(jobs, "_job_key", "left")
    )
    base = flagged.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("department_id").isNull()).alias("null_department"),
        F.count_if(F.col("department_id").isNotNull() & F.col("_dept_known").isNull()).alias("unknown_department"),
        F.count_if(F.col("job_id").isNull()).alias("null_job"),
        F.count_if(F.col("job_id").isNotNull() & F.col("_job_known").isNull()).alias("unknown_job"),
        F.count_if(F.col("manager_id").isNull()).alias("null_manager"),
        F.count_if(F.col("salary").isNull()).alias("null_salary"),
    )

    managers = (
        employees.where(F.col("manager_id").isNotNull())
        .groupBy("manager_id")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    ids = employees.select(F.col("employee_id").alias("manager_id"))
    unknown_manager = managers.join(ids, "manager_id", "left_anti").agg(F.sum("_rows").alias("unknown_manager"))

    shared = (
        employees.select(normalised_email(F.col("email")).alias("_email"))
        .where(F.col("_email").isNotNull())
        .groupBy("_email")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") >= 2)
        .agg(F.sum("_rows").alias("shared_email"))
    )
    names = ["total_rows", "null_department", "unknown_department", "null_job", "unknown_job", "null_manager", "null_salary"]
    return (
        metric_rows(base, names)
        .unionByName(metric_rows(unknown_manager, ["unknown_manager"]))
        .unionByName(metric_rows(shared, ["shared_email"]))
    )


EMPLOYEE_REFERENCE_AUDIT_SQL = """
WITH e AS (
  SELECT *, CASE WHEN regexp_full_match(trim(job_id), '[0-9]+') THEN TRY_CAST(trim(job_id) AS BIGINT) END AS jk,
         lower(trim(email)) AS em
  FROM employees),
m AS (
  SELECT count(*) AS total_rows,
         count(*) FILTER (WHERE department_id IS NULL) AS null_department,
         count(*) FILTER (WHERE department_id IS NOT NULL
                          AND department_id NOT IN (SELECT department_id FROM departments)) AS unknown_department,
         count(*) FILTER (WHERE job_id IS NULL) AS null_job,
         count(*) FILTER (WHERE job_id IS NOT NULL
                          AND (jk IS NULL OR jk NOT IN (SELECT job_id FROM jobs))) AS unknown_job,
         count(*) FILTER (WHERE manager_id IS NULL) AS null_manager,
         count(*) FILTER (WHERE manager_id IS NOT NULL
                          AND manager_id NOT IN (SELECT employee_id FROM employees)) AS unknown_manager,
         count(*) FILTER (WHERE salary IS NULL) AS null_salary,
         count(*) FILTER (WHERE em IS NOT NULL
                          AND em IN (SELECT em FROM e WHERE em IS NOT NULL GROUP BY em HAVING count(*) >= 2))
           AS shared_email
  FROM e)
SELECT metric, value::BIGINT AS value FROM m UNPIVOT (value FOR metric IN (COLUMNS(*)))
"""


def employee_change_feed_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Checks on the HR change feed before merging, as (metric, value) rows:
    events (rows), distinct_events (different change_id), inserts, updates,
    deletes and unknown_ops (distinct events by operation, trimmed and
    lower-cased), insert_existing (inserts naming an existing employee) and
    change_missing (updates or deletes naming no employee).  0 when empty.

    The feed is read once.  Events are reduced to one row per (employee,
    operation) with its counts before they meet the employee ids, so the join
    sees each key once.
    """
    changes = read_table(spark, folder, "employee_changes")
    op = F.lower(F.trim(F.col("op")))
    kind = F.when(op.isin("insert", "update", "delete"), op).otherwise(F.lit("unknown"))
    # Rows with the same change_id are copies of one event, so one group per
    # change_id gives the event and how often it was delivered.
    events = changes.groupBy("change_id").agg(
        F.first("employee_id").alias("employee_id"), F.first(kind).alias("kind"), F.count(F.lit(1)).alias("_copies")
    )
    per_key = events.groupBy("employee_id", "kind").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_copies").alias("_rows")
    )
    ids = read_table(spark, folder, "employees").select("employee_id", F.lit(True).alias("_exists"))
    flagged = per_key.join(ids, "employee_id", "left")
    exists = F.coalesce(F.col("_exists"), F.lit(False))

    def total(cond, column="_n"):
        return F.coalesce(F.sum(F.when(cond, F.col(column))), F.lit(0)).cast("long")

    counts = flagged.agg(
        total(F.lit(True), "_rows").alias("events"),
        total(F.lit(True)).alias("distinct_events"),
        total(F.col("kind") == "insert").alias("inserts"),
        total(F.col("kind") == "update").alias("updates"),
        total(F.col("kind") == "delete").alias("deletes"),
        total(F.col("kind") == "unknown").alias("unknown_ops"),
        total((F.col("kind") == "insert") & exists).alias("insert_existing"),
        total(F.col("kind").isin("update", "delete") & ~exists).alias("change_missing"),
    )
    names = [
        "events", "distinct_events", "inserts", "updates", "deletes", "unknown_ops", "insert_existing", "change_missing",
    ]
    return metric_rows(counts, names)


EMPLOYEE_CHANGE_FEED_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT change_id, employee_id, lower(trim(op)) AS op FROM employee_changes),
m AS (
  SELECT (SELECT count(*) FROM employee_changes) AS events,
         count(*) AS distinct_events,
         count(*) FILTER (WHERE op = 'insert') AS inserts,
         count(*) FILTER (WHERE op = 'update') AS updates,
         count(*) FILTER (WHERE op = 'delete') AS deletes,
         count(*) FILTER (WHERE op NOT IN ('insert', 'update', 'delete')) AS unknown_ops,
         count(*) FILTER (WHERE op = 'insert' AND employee_id IN (SELECT employee_id FROM employees))
           AS insert_existing,
         count(*) FILTER (WHERE op IN ('update', 'delete')
                          AND employee_id NOT IN (SELECT employee_id FROM employees)) AS change_missing
  FROM d)
SELECT metric, value::BIGINT AS value FROM m UNPIVOT (value FOR metric IN (COLUMNS(*)))
"""
