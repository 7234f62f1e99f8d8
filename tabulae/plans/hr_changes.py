"""Changes to the stored employees table: a scripted insert, two updates and
two deletes, a change-feed merge, and emptying the table on request.

The input tables are never written to.  Each job writes the new contents to
a new location under the shared storage root, points the view ``employees``
at it and returns the stored rows (re-read, with the original column types).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulae.operators.changes import apply_latest, delete_all, delete_where, insert_rows, latest_events, update_where
from tabulae.operators.numbering import number_rows, with_following
from tabulae.sources.storage import new_location, save_as_view, write_table
from tabulae.sources.tables import read_table, table_path
from tabulae.sources.versions import VersionedTable

# The row the change script inserts.  employee_id and manager_id are omitted,
# and the hire date is given as text, as in the script's INSERT statement.
NEW_EMPLOYEE = {
    "first_name": "Lia",
    "last_name": "Morvan",
    "email": "lia.morvan@corp.example",
    "phone_number": "555-010-2030",
    "hire_date": "2024-01-15",
    "job_id": "5",
    "salary": 7500.0,
    "department_id": 30,
}

EMPLOYEE_VALUE_COLUMNS = [
    "first_name", "last_name", "email", "phone_number", "hire_date", "job_id", "salary", "manager_id", "department_id",
]


def insert_new_employee(employees: DataFrame) -> DataFrame:
    """INSERT of the scripted new employee (key and manager omitted, so NULL)."""
    return insert_rows(employees, [NEW_EMPLOYEE])


def raise_salary(employees: DataFrame, employee_id: int = 100, factor: float = 1.10) -> DataFrame:
    """UPDATE: the employee's new salary derived from the old one, unrounded."""
    return update_where(employees, F.col("employee_id") == employee_id, {"salary": F.col("salary") * F.lit(factor)})


def move_high_earners(
    employees: DataFrame, source: int = 30, target: int = 50, threshold: float = 8000.0
) -> DataFrame:
    """UPDATE: earners above ``threshold`` in department ``source`` move to
    ``target``; the condition reads the column being assigned."""
    dept = F.col("department_id")
    return update_where(employees, (dept == source) & (F.col("salary") > threshold), {"department_id": F.lit(target)})


def delete_employee(employees: DataFrame, employee_id: int = 99) -> DataFrame:
    """DELETE by key; a key that matches nobody changes nothing."""
    return delete_where(employees, F.col("employee_id") == employee_id)


def delete_department(employees: DataFrame, department_id: int = 100) -> DataFrame:
    """DELETE by a condition; rows whose department is unknown stay."""
    return delete_where(employees, F.col("department_id") == department_id)


def _store(spark: SparkSession, folder: str, change) -> DataFrame:
    return save_as_view(change(read_table(spark, folder, "employees")), "employees_versions", "employees")


def employee_insert(spark: SparkSession, folder: str) -> DataFrame:
    """The employees table after the scripted INSERT alone, stored."""
    return _store(spark, folder, insert_new_employee)


EMPLOYEE_INSERT_SQL = """
SELECT * FROM employees
UNION ALL SELECT NULL, 'Lia', 'Morvan', 'lia.morvan@corp.example', '555-010-2030', DATE '2024-01-15', '5',
                 7500.0, NULL, 30
"""


def employee_salary_raise(spark: SparkSession, folder: str) -> DataFrame:
    """The employees table after raising employee 100's salary by 10%, stored."""
    return _store(spark, folder, raise_salary)


EMPLOYEE_SALARY_RAISE_SQL = """
SELECT * REPLACE (CASE WHEN employee_id = 100 THEN salary * 1.10 ELSE salary END AS salary) FROM employees
"""


def employee_department_move(spark: SparkSession, folder: str) -> DataFrame:
    """The employees table after moving department 30's earners above 8000 to 50, stored."""
    return _store(spark, folder, move_high_earners)


EMPLOYEE_DEPARTMENT_MOVE_SQL = """
SELECT * REPLACE (CASE WHEN department_id = 30 AND salary > 8000 THEN 50 ELSE department_id END AS department_id)
FROM employees
"""


def employee_delete_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """The employees table after deleting employee 99 (nobody), stored."""
    return _store(spark, folder, delete_employee)


EMPLOYEE_DELETE_BY_ID_SQL = "SELECT * FROM employees WHERE NOT coalesce(employee_id = 99, false)"


def employee_delete_department(spark: SparkSession, folder: str) -> DataFrame:
    """The employees table after deleting department 100, stored."""
    return _store(spark, folder, delete_department)


EMPLOYEE_DELETE_DEPARTMENT_SQL = "SELECT * FROM employees WHERE NOT coalesce(department_id = 100, false)"


#: The change script's statements, in order.
SCRIPT = (insert_new_employee, raise_salary, move_high_earners, delete_employee, delete_department)


def scripted_changes(employees: DataFrame) -> DataFrame:
    """The change script's statements in order, as one lazy plan:

    1. insert the new employee;
    2. raise employee 100's salary by 10% (unrounded);
    3. move department 30's earners above 8000 to department 50;
    4. delete employee 99 (which matches nobody);
    5. delete department 100 (rows with an unknown department stay).
    """
    changed = employees
    for step in SCRIPT:
        changed = step(changed)
    return changed


def employee_lesson_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the change script to employees and store the new contents."""
    return save_as_view(scripted_changes(read_table(spark, folder, "employees")), "employees_versions", "employees")


EMPLOYEE_LESSON_CHANGES_SQL = """
WITH s1 AS (
  SELECT * FROM employees
  UNION ALL SELECT NULL, 'Lia', 'Morvan', 'lia.morvan@corp.example', '555-010-2030', DATE '2024-01-15', '5',
                   7500.0, NULL, 30),
s2 AS (SELECT * REPLACE (CASE WHEN employee_id = 100 THEN salary * 1.10 ELSE salary END AS salary) FROM s1),
s3 AS (SELECT * REPLACE (CASE WHEN department_id = 30 AND salary > 8000 THEN 50 ELSE department_id END
                         AS department_id) FROM s2)
SELECT * FROM s3
WHERE NOT coalesce(employee_id = 99, false) AND NOT coalesce(department_id = 100, false)
"""


def run_script_in_versions(spark: SparkSession, employees: str, folder: str) -> VersionedTable:
    """The change script as separate saved runs on the table ``employees`` under ``folder``.

    The dataset at the path ``employees`` becomes the first version as it is.
    Every statement then starts from what the latest version holds and is saved
    before the next one begins, also if it changes no row.
    """
    table = VersionedTable(spark, folder, "employees")
    table.adopt(employees)
    for change in SCRIPT:
        latest = table.version()
        table.replace(change(table.read(latest)), after=latest)
    return table


def employee_versioned_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Headcount and payroll per department after each statement of the change script.

    One row for each version (0: before the script) and department; an unknown
    department is a group of its own.
    """
    table = run_script_in_versions(spark, table_path(folder, "employees"), new_location(spark, "employee_versions"))
    report = None
    for number in range(len(SCRIPT) + 1):
        by_department = table.read(number).groupBy("department_id").agg(F.count(F.lit(1)).alias("employees"), F.sum("salary").alias("payroll"))
        rows = by_department.select(F.lit(number).alias("version"), "department_id", "employees", "payroll")
        report = rows if report is None else report.unionAll(rows)
    return report


EMPLOYEE_VERSIONED_CHANGES_SQL = """
WITH v0 AS (SELECT * FROM employees),
v1 AS (
  SELECT * FROM v0
  UNION ALL SELECT NULL, 'Lia', 'Morvan', 'lia.morvan@corp.example', '555-010-2030', DATE '2024-01-15', '5',
                   7500.0, NULL, 30),
v2 AS (SELECT * REPLACE (CASE WHEN employee_id = 100 THEN salary * 1.10 ELSE salary END AS salary) FROM v1),
v3 AS (SELECT * REPLACE (CASE WHEN department_id = 30 AND salary > 8000 THEN 50 ELSE department_id END
                         AS department_id) FROM v2),
v4 AS (SELECT * FROM v3 WHERE NOT coalesce(employee_id = 99, false)),
v5 AS (SELECT * FROM v4 WHERE NOT coalesce(department_id = 100, false)),
every AS (
  SELECT 0 AS version, * FROM v0 UNION ALL SELECT 1, * FROM v1 UNION ALL SELECT 2, * FROM v2
  UNION ALL SELECT 3, * FROM v3 UNION ALL SELECT 4, * FROM v4 UNION ALL SELECT 5, * FROM v5)
SELECT version, department_id, count(*) AS employees, sum(salary) AS payroll FROM every GROUP BY ALL
"""


def new_hires(changes: DataFrame) -> DataFrame:
    """The inserts of a change feed, each event once, with the values it gives and without the id it names."""
    inserts = changes.where(F.lower(F.trim("op")) == "insert").dropDuplicates(["change_id"])
    return inserts.select("change_id", *EMPLOYEE_VALUE_COLUMNS)


def hire(table: VersionedTable, hires: DataFrame) -> DataFrame:
    """Add ``hires`` to the stored employees table, numbered on from its largest id in order of ``change_id``.

    Only the new rows are written.  If another change is saved meanwhile, this one
    fails and can be run again, so no id is given twice.
    """
    latest = table.version()
    largest = table.read(latest).agg(F.coalesce(F.max("employee_id"), F.lit(0))).first()[0]
    numbered = number_rows(hires, ["change_id"], "employee_id").withColumn("employee_id", F.col("employee_id") + largest)
    return table.read(table.append(numbered, after=latest))


def employee_bulk_hire(spark: SparkSession, folder: str) -> DataFrame:
    """The employees table after hiring everyone whom the change feed inserts, with new ids without gaps."""
    table = VersionedTable(spark, new_location(spark, "employee_versions"), "employees")
    table.adopt(table_path(folder, "employees"))
    return hire(table, new_hires(read_table(spark, folder, "employee_changes")))


EMPLOYEE_BULK_HIRE_SQL = """
WITH hires AS (SELECT DISTINCT * FROM employee_changes WHERE lower(trim(op)) = 'insert')
SELECT * FROM employees
UNION ALL
SELECT (SELECT coalesce(max(employee_id), 0) FROM employees) + row_number() OVER (ORDER BY change_id),
       first_name, last_name, email, phone_number, hire_date, job_id, salary, manager_id, department_id
FROM hires
"""


def merge_change_feed(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the HR change feed into employees: per employee the newest event
    (latest changed_at, then larger change_id) wins; deletes remove; events
    with an unknown operation are ignored; replays change nothing."""
    winners = latest_events(
        changes, "employee_id", ["changed_at", "change_id"], "op", EMPLOYEE_VALUE_COLUMNS
    )
    return apply_latest(employees, winners, "employee_id")


def employee_change_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge ``employee_changes`` into ``employees`` and store the result."""
    merged = merge_change_feed(read_table(spark, folder, "employees"), read_table(spark, folder, "employee_changes"))
    return save_as_view(merged, "employees_versions", "employees")


EMPLOYEE_CHANGE_MERGE_SQL = """
WITH v AS (
  SELECT DISTINCT * FROM employee_changes WHERE lower(trim(op)) IN ('insert', 'update', 'delete')),
w AS (
  SELECT *, lower(trim(op)) AS nop FROM v
  QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT * FROM employees WHERE employee_id NOT IN (SELECT employee_id FROM w)
UNION ALL
SELECT employee_id, first_name, last_name, email, phone_number, hire_date, job_id, salary, manager_id, department_id
FROM w WHERE nop <> 'delete'
"""


def employment_history(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Every state of every employee with the time in which it held: from ``valid_from`` up to ``valid_to``.

    A row of ``employees`` holds from an unknown start (NULL).  Every insert or
    update begins a state, every event ends the one before, and the state that
    still holds has no end.  Events are ordered by ``changed_at``, then ``change_id``;
    replays count once, unknown operations never, and states that ended the
    moment they began are left out.  An employee who changes very often is
    spread over tasks.
    """
    op = F.lower(F.trim("op"))
    events = changes.where(op.isin("insert", "update", "delete")).dropDuplicates(["change_id"])
    columns = ["employee_id", "valid_from", "change_id", "op", *EMPLOYEE_VALUE_COLUMNS]
    events = events.withColumns({"valid_from": F.col("changed_at"), "op": op}).select(columns)
    unknown = {name: F.lit(None).cast(events.schema[name].dataType) for name in ("valid_from", "change_id")}
    states = events.unionByName(employees.withColumns({**unknown, "op": F.lit("insert")}).select(columns))
    in_order = with_following(states, ["employee_id", "valid_from", "change_id"], ["employee_id", "valid_from"])
    ends = F.when(F.col("following.employee_id") == F.col("employee_id"), F.col("following.valid_from"))
    spans = in_order.withColumn("valid_to", ends).where((F.col("op") != "delete") & ~F.coalesce(F.col("valid_from") == F.col("valid_to"), F.lit(False)))
    return spans.select("employee_id", "valid_from", "valid_to", *EMPLOYEE_VALUE_COLUMNS)


def employee_history(spark: SparkSession, folder: str) -> DataFrame:
    """The employees table and its change feed as one history of states."""
    return employment_history(read_table(spark, folder, "employees"), read_table(spark, folder, "employee_changes"))


EMPLOYEE_HISTORY_SQL = """
WITH states AS (
  SELECT DISTINCT employee_id, changed_at AS valid_from, change_id, lower(trim(op)) AS op, first_name, last_name, email,
         phone_number, hire_date, job_id, salary, manager_id, department_id
  FROM employee_changes WHERE lower(trim(op)) IN ('insert', 'update', 'delete')
  UNION ALL
  SELECT employee_id, NULL, NULL, 'insert', first_name, last_name, email, phone_number, hire_date, job_id, salary,
         manager_id, department_id
  FROM employees),
spans AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY employee_id ORDER BY valid_from NULLS FIRST, change_id) AS valid_to
  FROM states)
SELECT employee_id, valid_from, valid_to, first_name, last_name, email, phone_number, hire_date, job_id, salary,
       manager_id, department_id
FROM spans WHERE op <> 'delete' AND valid_from IS DISTINCT FROM valid_to OR op <> 'delete' AND valid_to IS NULL
"""


def truncate_employees(spark: SparkSession, folder: str, confirm: bool = False) -> DataFrame:
    """Empty the employees table, keeping its columns and types.

    Refuses without ``confirm=True``.  Returns one row: rows_deleted (the row
    count before) and rows_remaining (the row count of the stored result).
    """
    employees = read_table(spark, folder, "employees")
    emptied = delete_all(employees, confirm=confirm)
    stored = write_table(emptied, new_location(spark, "employees_versions"))
    stored.createOrReplaceTempView("employees")
    remaining = stored.agg(F.count(F.lit(1))).scalar()
    return employees.agg(F.count(F.lit(1)).alias("rows_deleted")).select(
        "rows_deleted", remaining.alias("rows_remaining")
    )


def employee_table_truncate(spark: SparkSession, folder: str) -> DataFrame:
    """The scheduled 'empty the employees table' step: the explicit opt-in is
    given here, in the job that is meant to empty the table."""
    return truncate_employees(spark, folder, confirm=True)


EMPLOYEE_TABLE_TRUNCATE_SQL = "SELECT count(*) AS rows_deleted, 0::BIGINT AS rows_remaining FROM employees"
