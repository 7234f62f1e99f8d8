"""Apply the HR change feed to a stored employees table as a stream.

State: a streaming aggregate keeps, per employee, the newest event seen so
far (latest ``changed_at``, then larger ``change_id``) in the checkpointed
state store.  An older event that arrives after a newer one cannot displace
it, and a replayed event changes nothing.

Table: a folder with one sub-folder of rows per version, ``_version=-1`` for
the starting contents and ``_version=<batch id>`` for each micro-batch.  A
micro-batch writes only its own employees' winning events, deletes included,
and readers take each employee's row of the latest version.  No other version
is ever touched, so a micro-batch that stops halfway loses nobody: its replay
writes its own folder again.  ``compact`` writes the live rows as the start of
a new table when many versions have gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tabulae.operators.changes import latest_events
from tabulae.sources.storage import storage_root
from tabulae.streaming.sinks import rows_so_far

VERSION = "_version"
DELETED = "_deleted"
START = -1
AVAILABLE_NOW = {"availableNow": True}


def create_versioned_table(employees: DataFrame, path: str) -> None:
    """Write the starting contents of the table; they may be empty."""
    employees.withColumn(DELETED, F.lit(False)).write.mode("errorifexists").parquet(f"{path}/{VERSION}={START}")


def _newest_rows(spark: SparkSession, path: str, key: str, before: int | None = None) -> DataFrame:
    """Live rows by the versions earlier than ``before`` (all by default).

    Starting rows without a later version stay as they are, those that repeat
    or have no key included; only the changes are grouped.
    """
    start = spark.read.parquet(f"{path}/{VERSION}={START}")
    schema = StructType([*start.schema, StructField(VERSION, LongType())])
    changes = spark.read.schema(schema).parquet(path).where(F.col(VERSION) > START)
    if before is not None:
        changes = changes.where(F.col(VERSION) < before)
    newest = changes.groupBy(key).agg(F.max_by(F.struct(*start.columns), VERSION).alias("_row")).select("_row.*")
    return start.join(newest, key, "left_anti").select(start.columns).union(newest).where(~F.col(DELETED)).drop(DELETED)


def live_rows(spark: SparkSession, path: str, key: str = "employee_id") -> DataFrame:
    """The table as readers see it: live rows, without bookkeeping columns."""
    return _newest_rows(spark, path, key)


def compact(spark: SparkSession, path: str, new_path: str, key: str = "employee_id") -> None:
    """Write the live rows as the start of a new table at ``new_path``.

    Do this while no merge runs, and start the next one on ``new_path`` with the
    same checkpoint; the old table stays readable until its owner removes it.
    """
    create_versioned_table(live_rows(spark, path, key), new_path)


REPORT_SCHEMA = "batch_id bigint, inserted bigint, updated bigint, deleted bigint, unchanged bigint"


def _batch_report(current: DataFrame, winners: DataFrame, key: str, columns: list[str], batch_id: int) -> DataFrame:
    """One row counting what a micro-batch did to the table: employees added,
    changed, removed, and those whose winning event left them as they were
    (an older or replayed event, or a delete of someone absent)."""
    values = [c for c in columns if c != key]
    before = current.select(key, F.lit(True).alias("_was"), F.struct(*[F.col(c) for c in values]).alias("_old"))
    after = winners.select(key, F.col("_op"), F.struct(*[F.col(c) for c in values]).alias("_new"))
    joined = after.join(before, key, "left")
    was = F.coalesce(F.col("_was"), F.lit(False))
    delete = F.col("_op") == "delete"
    same = F.col("_old").eqNullSafe(F.col("_new"))
    return joined.agg(
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        F.count_if(~delete & ~was).alias("inserted"),
        F.count_if(~delete & was & ~same).alias("updated"),
        F.count_if(delete & was).alias("deleted"),
        F.count_if((delete & ~was) | (~delete & was & same)).alias("unchanged"),
    )


def _apply_batch(path: str, key: str, columns: list[str], report: str | None = None):
    def apply(winners: DataFrame, batch_id: int) -> None:
        spark = winners.sparkSession
        if report is not None:
            # Used twice; the checkpoint spares a second pass over the stream's state.
            storage_root(spark)
            winners = winners.checkpoint(eager=True)
        changed = winners.select(*columns, (F.col("_op") == "delete").alias(DELETED))
        changed.write.mode("overwrite").parquet(f"{path}/{VERSION}={batch_id}")
        if report is not None:
            current = _newest_rows(spark, path, key, before=batch_id)
            _batch_report(current, winners, key, columns, batch_id).write.mode("overwrite").parquet(f"{report}/batch={batch_id}")

    return apply


def start_change_merge(
    changes: DataFrame,
    table: str,
    checkpoint: str,
    columns: list[str],
    key: str = "employee_id",
    order: tuple[str, ...] = ("changed_at", "change_id"),
    trigger: dict | None = None,
    report: str | None = None,
) -> StreamingQuery:
    """Start merging a stream of change events into the versioned table at ``table``.

    ``columns`` are the table's columns in order (the key among them); the
    events carry the key, ``op``, the ``order`` columns and the other columns'
    new values.  With ``report``, every micro-batch also records how many employees it
    inserted, updated, deleted or left unchanged (read with ``merge_report``).
    """
    values = [c for c in columns if c != key]
    winners = latest_events(changes, key, list(order), "op", values)
    return (
        winners.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .foreachBatch(_apply_batch(table, key, columns, report))
        .start()
    )


def merge_report(spark: SparkSession, report: str) -> DataFrame:
    """The per-micro-batch counts recorded by ``start_change_merge``."""
    return rows_so_far(spark, report, REPORT_SCHEMA).select("batch_id", "inserted", "updated", "deleted", "unchanged")
