"""Intermediate results as files in the shared storage folder, and names for extra columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabulae.sources.storage import new_location


def stored(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back with its own schema.

    Later steps start from the files, so a lost executor costs no more than its
    own tasks, and Spark knows the size when it chooses how to join.
    """
    path = new_location(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_names(df: DataFrame, *wanted: str) -> list[str]:
    """``wanted`` as names that no column of ``df`` has yet, underscores added where needed."""
    taken = {c.lower() for c in df.columns}
    names = []
    for name in wanted:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        names.append(name)
    return names


#: Texts handed to Python at once: Spark's 10,000 can be hundreds of megabytes.
BATCH_TEXTS = 500


def in_small_batches(texts: DataFrame) -> DataFrame:
    """``texts``, and from now on its session hands Python no more than ``BATCH_TEXTS`` rows at once."""
    conf, key = texts.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(key)) <= BATCH_TEXTS:
        conf.set(key, str(BATCH_TEXTS))
    return texts
