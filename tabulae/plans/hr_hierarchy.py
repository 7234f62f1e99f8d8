"""Jobs over the reporting hierarchy held in ``employees.manager_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabulae.operators.hierarchy import management_chains, subordinate_counts
from tabulae.sources.tables import read_table


def employee_management_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Each employee's distance to the top of the hierarchy and who that top
    is, with 'dangling' and 'loop' marking broken chains."""
    return management_chains(read_table(spark, folder, "employees").select("employee_id", "manager_id"))


def reporting_tree_size(spark: SparkSession, folder: str) -> DataFrame:
    """For each employee, how many people report to them directly or indirectly."""
    return subordinate_counts(read_table(spark, folder, "employees").select("employee_id", "manager_id"))
