"""The command-line runner lists the jobs and runs one into a new folder."""

from __future__ import annotations

import tempfile

from tabulae.__main__ import main

from .conftest import data_folder


def test_runs_a_job_into_a_new_folder(spark):
    target = f"{tempfile.mkdtemp(prefix='cli-')}/report"
    main(["run", "headcount_by_department", data_folder("sf0.01"), "--output", target])
    written = spark.read.parquet(target)
    assert written.columns == ["department_id", "total"]
    assert written.agg({"total": "sum"}).first()[0] == spark.read.parquet(f"{data_folder('sf0.01')}/employees.parquet").count()
