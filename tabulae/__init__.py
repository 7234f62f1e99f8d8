"""tabulae: everyday table analytics expressed as Spark DataFrame plans.

The library covers typed CSV ingestion, relational reporting over an HR
schema and a wide commerce table, data-quality auditing and cleaning,
row-level table changes on file-backed tables, change-feed merges and
streaming versions of the audits.  Every job is a composition of Spark's
DataFrame and SQL operators so that Catalyst and adaptive execution choose
the physical plan; nothing is evaluated row by row in Python.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
