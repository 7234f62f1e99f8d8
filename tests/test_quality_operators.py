"""Quality operators on small hand-made frames, and the approximate salary
percentiles against exact ranks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from tabulae.operators.quality import cast_timestamps, dedup_rows, null_counts, quality_report
from tabulae.plans.hr_aggregates import approx_salary_quartiles_by_department

from .conftest import data_folder, duck


def test_text_timestamps_cast_leniently(spark):
    # Made-up lifecycle values: one valid, one malformed, one impossible date.
    df = spark.createDataFrame(
        [(1, "2018-03-04 10:22:00"), (2, "04/03/2018 10:22"), (3, "2019-02-30 10:00:00"), (4, None)],
        "index int, shipped string",
    )
    out = {r["index"]: r["shipped"] for r in cast_timestamps(df, ["shipped"]).collect()}
    assert out == {1: dt.datetime(2018, 3, 4, 10, 22), 2: None, 3: None, 4: None}
    assert cast_timestamps(df, ["shipped"]).schema["shipped"].dataType.typeName() == "timestamp"
    assert cast_timestamps(df, ["shipped"]).columns == ["index", "shipped"]


def test_text_timestamps_strict_raises(spark):
    df = spark.createDataFrame([("2018-03-04T25:61:00",)], "shipped string")
    with pytest.raises(PySparkException):
        cast_timestamps(df, ["shipped"], strict=True).collect()


def test_dedup_keeps_rows_differing_anywhere_and_is_idempotent(spark):
    df = spark.createDataFrame(
        [("a", 1, None), ("a", 1, None), ("a", 2, None), (None, None, None), (None, None, None)],
        "k string, v int, w string",
    )
    once = dedup_rows(df)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted([("a", 1, None), ("a", 2, None), (None, None, None)], key=repr)
    assert dedup_rows(once).count() == once.count()


def test_report_on_hand_made_rows(spark):
    df = spark.createDataFrame(
        [("k1", -1.0), ("k1", 0.0), (None, None), (None, None), ("k2", 5.0)], "key string, price double"
    )
    metrics = dict(quality_report(df, ["key", "price"], "key", "price").collect())
    assert metrics == {
        "total_rows": 5, "null_key": 2, "null_price": 2, "distinct_key": 2,
        "distinct_rows": 4, "negative_price_rows": 1,
    }
    assert tuple(null_counts(df.limit(0), {"n": "key"}).first()) == (None,)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_salary_quartiles_within_rank_tolerance(spark, dataset):
    folder = data_folder(dataset)
    groups: dict = {}
    for dept, salary in duck(folder).execute(
        "SELECT department_id, salary FROM employees WHERE salary IS NOT NULL"
    ).fetchall():
        groups.setdefault(dept, []).append(salary)
    got = approx_salary_quartiles_by_department(spark, folder).collect()
    assert {r.department_id for r in got} == set(groups)
    for r in got:
        values = sorted(groups[r.department_id])
        n = len(values)
        for q, picked in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            ranks = [i + 1 for i, v in enumerate(values) if v == picked]
            assert ranks, (r.department_id, q, picked)
            slack = max(1.0, 0.01 * n)
            assert min(ranks) - slack <= q * n <= max(ranks) + slack, (r.department_id, q)
