"""Where jobs write their tables and checkpoints.

Everything a job stores goes under the shared folder that the cluster names in
``spark.checkpoint.dir``; that folder is visible to every executor and outlives
any one of them.  A fresh sub-folder is taken for every write, so nothing that
was written earlier is ever overwritten in place.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def storage_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A local session without one gets a fresh private folder (local mode keeps
    all executors on this machine).  A cluster session must name one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tabulae-"))
    return sc.getCheckpointDir()


def new_location(spark: SparkSession, kind: str) -> str:
    """A fresh, unused folder under the storage root for one write of ``kind``."""
    return f"{storage_root(spark).rstrip('/')}/{kind}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and return the stored rows.

    Reading back cuts the lineage: later stages start from the files, so a lost
    executor never forces the whole job to be recomputed.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_as_view(df: DataFrame, kind: str, view: str) -> DataFrame:
    """Store ``df`` at a new location and point the view ``view`` at the stored rows."""
    stored = write_table(df, new_location(df.sparkSession, kind))
    stored.createOrReplaceTempView(view)
    return stored
