"""Tables that are changed in steps, each step saved as a version of its own.

A table is a folder.  ``data`` holds written rows; nothing in it is ever
changed.  ``versions`` holds one small record for each version, naming the
datasets that make it up, so that added rows are written alone and the rest is
not copied.  A record is written last, in one commit: readers see the version
before or the one after, and a change that fails halfway leaves no trace but
unused files.  Any session that knows the folder finds the latest version.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD = "version int, datasets array<string>, columns string, writer string"


class ChangedMeanwhile(RuntimeError):
    """Another writer has saved a version since the change began; start the change again."""


@dataclass(frozen=True)
class Version:
    """One saved state of a table."""

    number: int
    datasets: tuple[str, ...]
    schema: T.StructType


class VersionedTable:
    """The table ``name`` under ``folder``, which every executor can reach."""

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self._spark, self._path = spark, f"{folder.rstrip('/')}/{name}"

    def _records(self) -> DataFrame:
        return self._spark.read.schema(RECORD).parquet(f"{self._path}/versions")

    def version(self, number: int | None = None) -> Version | None:
        """Version ``number``, or the latest one; None if there is none."""
        try:
            records = self._records()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        if number is not None:
            records = records.where(F.col("version") == number)
        found = records.orderBy(F.desc("version")).first()
        return found and Version(found.version, tuple(found.datasets), T.StructType.fromJson(json.loads(found.columns)))

    def read(self, version: Version | int | None = None) -> DataFrame:
        """Rows of ``version`` (default: the latest)."""
        found = version if isinstance(version, Version) else self.version(version)
        if found is None:
            raise LookupError(f"no such version of {self._path}")
        return self._spark.read.schema(found.schema).parquet(*found.datasets)

    def adopt(self, dataset: str) -> Version:
        """Make the stored Parquet ``dataset`` the next version as it is, without copying it."""
        return self._save(self.version(), (dataset,), self._spark.read.parquet(dataset).schema)

    def replace(self, rows: DataFrame, after: Version | None = None) -> Version:
        """Save ``rows`` as the whole table.  ``after`` is the version they were made from (default: the latest)."""
        before = after or self.version()
        return self._save(before, (self._write(rows),), rows.schema)

    def append(self, rows: DataFrame, after: Version | None = None) -> Version:
        """Save the latest version with ``rows`` added; only these are written.

        Columns are matched by name and cast to the table's types.
        """
        before = after or self.version()
        if before is None:
            return self.replace(rows)
        typed = rows.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in before.schema.fields])
        return self._save(before, (*before.datasets, self._write(typed)), before.schema)

    def _write(self, rows: DataFrame) -> str:
        path = f"{self._path}/data/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return path

    def _save(self, before: Version | None, datasets: tuple[str, ...], schema: T.StructType) -> Version:
        number, writer = before.number + 1 if before else 0, uuid.uuid4().hex
        record = self._spark.createDataFrame([(list(datasets), json.dumps(schema.jsonValue()), writer)], "datasets array<string>, columns string, writer string")
        try:
            record.coalesce(1).write.mode("errorifexists").parquet(f"{self._path}/versions/version={number}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_ALREADY_EXISTS":
                raise
            raise ChangedMeanwhile(f"version {number} of {self._path} exists already") from error
        # Two writers can both have found the place free: the one with the smaller name has it.
        first = self._records().where(F.col("version") == number).agg(F.min("writer")).first()[0]
        if first != writer:
            raise ChangedMeanwhile(f"version {number} of {self._path} was saved by another writer")
        return Version(number, datasets, schema)
