"""Staff movements per department and month, from the HR table and its change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulae.operators.changes import latest_events
from tabulae.sources.tables import read_table

FLOWS = ["joined", "left_company", "moved_in", "moved_out"]


def monthly_movements(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Per month and department: headcount at start and end, and who came and went between.

    The months run from that of the first to that of the last change, whatever
    its operation.  Only the state in which an employee ends a month counts, so what
    is undone within it leaves no trace.  An unknown department is one of its own.
    An empty change feed gives no rows.

    Events are reduced to one per employee and month before anything is put in
    order, so an employee who changes very often is as cheap as any other.
    """
    month = F.trunc("changed_at", "month")
    first = changes.agg(F.min(month)).scalar()
    last = changes.agg(F.max(month)).scalar()
    keyed = changes.withColumn("person_month", F.struct("employee_id", month.alias("month")))
    ends = latest_events(keyed, "person_month", ["changed_at", "change_id"], "op", ["department_id"])
    ends = ends.select("person_month.*", (F.col("_op") != "delete").alias("staff"), "department_id")
    # Whoever the table lists joined before the first month.
    before = employees.select("employee_id", F.add_months(first, -1).alias("month"), F.lit(True).alias("staff"), "department_id")
    person = Window.partitionBy("employee_id").orderBy("month")
    steps = before.unionByName(ends).withColumns(
        {"was_staff": F.coalesce(F.lag("staff").over(person), F.lit(False)), "old": F.lag("department_id").over(person)}
    )
    changed = ~F.col("department_id").eqNullSafe(F.col("old"))

    def side(department: str, **flows: Column) -> Column:
        counts = [F.coalesce(flows.get(name, F.lit(False)), F.lit(False)).cast("long").alias(name) for name in FLOWS]
        return F.struct(F.col(department).alias("department_id"), *counts)

    stays = F.col("staff") & F.col("was_staff")
    arrivals = side("department_id", joined=F.col("staff") & ~F.col("was_staff"), moved_in=stays & changed)
    departures = side("old", left_company=F.col("was_staff") & ~F.col("staff"), moved_out=stays & changed)
    flows = steps.select("month", F.inline(F.array(arrivals, departures))).where(" + ".join(FLOWS) + " > 0")
    totals = flows.groupBy("department_id", "month").agg(*[F.sum(name).alias(name) for name in FLOWS])

    # A department's headcount stays as it is until the next month in which somebody comes or goes.
    in_order = Window.partitionBy("department_id").orderBy("month")
    net = F.col("joined") + F.col("moved_in") - F.col("left_company") - F.col("moved_out")
    until = F.add_months(F.coalesce(F.lead("month").over(in_order), F.add_months(last, 1)), -1)
    levels = totals.withColumns({"net": net, "headcount_end": F.sum(net).over(in_order), "until": until})
    every = levels.withColumn("at", F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))))
    here = F.col("at") == F.col("month")
    return (
        every.select(
            F.col("at"),
            "department_id",
            (F.col("headcount_end") - F.when(here, F.col("net")).otherwise(0)).alias("headcount_start"),
            *[F.when(here, F.col(name)).otherwise(F.lit(0)).cast("long").alias(name) for name in FLOWS],
            "headcount_end",
        )
        .where((F.col("at") >= first) & ((F.col("headcount_start") > 0) | (F.col("headcount_end") > 0)))
        .select(F.date_format("at", "yyyy-MM").alias("month"), "department_id", "headcount_start", *FLOWS, "headcount_end")
    )


def department_monthly_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Headcount, joiners, leavers and moves of every department in every month of the change feed."""
    return monthly_movements(read_table(spark, folder, "employees"), read_table(spark, folder, "employee_changes"))


DEPARTMENT_MONTHLY_MOVEMENTS_SQL = """
WITH events AS (
  SELECT DISTINCT * FROM employee_changes WHERE lower(trim(op)) IN ('insert', 'update', 'delete')),
months AS (
  SELECT unnest(generate_series(date_trunc('month', min(changed_at)), date_trunc('month', max(changed_at)) + INTERVAL 1 MONTH,
                                INTERVAL 1 MONTH)) AS instant
  FROM employee_changes),
latest AS (
  SELECT instant, employee_id, lower(trim(op)) AS op, department_id
  FROM months JOIN events ON changed_at < instant
  QUALIFY row_number() OVER (PARTITION BY instant, employee_id ORDER BY changed_at DESC, change_id DESC) = 1),
staff AS (
  SELECT instant, employee_id, department_id FROM latest WHERE op <> 'delete'
  UNION ALL
  SELECT instant, employee_id, department_id FROM months CROSS JOIN employees
  WHERE NOT EXISTS (FROM latest l WHERE l.instant = months.instant AND l.employee_id = employees.employee_id)),
both_ends AS (
  SELECT coalesce(a.instant, b.instant - INTERVAL 1 MONTH) AS start, a.employee_id AS before, b.employee_id AS after,
         a.department_id AS old, b.department_id AS new
  FROM staff a FULL JOIN staff b ON b.employee_id = a.employee_id AND b.instant = a.instant + INTERVAL 1 MONTH),
sides AS (
  SELECT start, old AS department_id, 1 AS s, 0 AS j, (after IS NULL)::INT AS l, 0 AS i,
         (after IS NOT NULL AND old IS DISTINCT FROM new)::INT AS o, 0 AS e
  FROM both_ends WHERE before IS NOT NULL
  UNION ALL
  SELECT start, new, 0, (before IS NULL)::INT, 0, (before IS NOT NULL AND old IS DISTINCT FROM new)::INT, 0, 1
  FROM both_ends WHERE after IS NOT NULL)
SELECT strftime(start, '%Y-%m') AS month, department_id, sum(s)::BIGINT AS headcount_start, sum(j)::BIGINT AS joined,
       sum(l)::BIGINT AS left_company, sum(i)::BIGINT AS moved_in, sum(o)::BIGINT AS moved_out, sum(e)::BIGINT AS headcount_end
FROM sides
WHERE start >= (SELECT min(instant) FROM months) AND start < (SELECT max(instant) FROM months)
GROUP BY ALL
"""
