"""Durable sinks for streaming aggregates.

An aggregate in update mode emits, per micro-batch, the groups whose values
changed.  ``append_batches`` appends those rows, tagged with the micro-batch
id, to a Parquet folder; ``latest_rows`` reads the folder back and keeps, per
group, the row of the latest micro-batch.  Nothing is ever overwritten, so a
micro-batch that is replayed after a failure only appends an identical copy
of rows that ``latest_rows`` already collapses.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

BATCH = "_batch"
#: Spark's names for a folder that doesn't exist yet, or holds no file yet.
NOTHING_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def append_batches(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each micro-batch's rows to ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    return write


def rows_so_far(spark: SparkSession, path: str, schema: T.StructType | str, declared: bool = False) -> DataFrame:
    """The rows that a stream has written to ``path``; empty with ``schema`` while there are none.

    With ``declared`` they are read as ``schema`` says, else with the columns that the
    files have.  Any other trouble with the path or its files is raised.
    """
    reader = spark.read.schema(schema) if declared else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in NOTHING_WRITTEN:
            raise
        return spark.createDataFrame([], schema)


def latest_rows(spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """Per key, the values of the latest micro-batch; empty with ``schema``
    when no micro-batch has written yet."""
    written = rows_so_far(spark, path, T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())]))
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col(BATCH)).alias("_v")
    return (
        written.groupBy(*keys)
        .agg(latest)
        .select(*[F.col(k) for k in keys], *[F.col(f"_v.{v}").alias(v) for v in values])
        .select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    )
