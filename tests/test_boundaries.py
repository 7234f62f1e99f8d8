"""Values exactly on range, band and decade boundaries, and ties in the
subquery filters, on small hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tabulae.functions.expressions import hired_after_year, hired_in_decade, job_key, salary_band, city_key
from tabulae.operators.relational import rows_above_average, rows_at_maximum, rows_of_top_group


def test_band_edges_and_null(spark):
    df = spark.createDataFrame([(4999.99,), (5000.0,), (9999.99,), (10000.0,), (None,)], "salary double")
    got = [r.band for r in df.select(salary_band(F.col("salary")).alias("band")).collect()]
    assert got == ["Júnior", "Pleno", "Pleno", "Sênior", "Sênior"]
    labelled = df.select(salary_band(F.col("salary"), null_label="sem salário").alias("band")).collect()
    assert labelled[-1].band == "sem salário"


def test_year_and_decade_edges(spark):
    days = [dt.date(1979, 12, 31), dt.date(1980, 1, 1), dt.date(1988, 12, 31), dt.date(1989, 1, 1),
            dt.date(1989, 12, 31), dt.date(1990, 1, 1), None]
    df = spark.createDataFrame([(d,) for d in days], "hire_date date")
    after = [r.hire_date for r in df.where(hired_after_year(F.col("hire_date"), 1988)).collect()]
    assert after == [dt.date(1989, 1, 1), dt.date(1989, 12, 31), dt.date(1990, 1, 1)]
    decade = [r.hire_date for r in df.where(hired_in_decade(F.col("hire_date"), 1980)).collect()]
    assert decade == [dt.date(1980, 1, 1), dt.date(1988, 12, 31), dt.date(1989, 1, 1), dt.date(1989, 12, 31)]


def test_between_includes_both_ends(spark):
    df = spark.createDataFrame([(4999.0,), (5000.0,), (10000.0,), (10001.0,), (None,)], "salary double")
    assert [r.salary for r in df.where(F.col("salary").between(5000, 10000)).collect()] == [5000.0, 10000.0]


def test_job_codes(spark):
    # Made-up job codes: padded, zero-led, legacy text, signs, overflow, NULL.
    codes = [" 7", "07", "7", "A-12", "+7", "-7", "99999999999999999999999", "", None]
    df = spark.createDataFrame([(c,) for c in codes], "job_id string")
    got = [r.k for r in df.select(job_key(F.col("job_id")).alias("k")).collect()]
    assert got == [7, 7, 7, None, None, None, None, None, None]


def test_city_keys_ignore_case_accents_and_spaces(spark):
    # Made-up spellings of one city.
    names = ["São Paulo", "SAO PAULO", " são paulo ", "São Paulo", "São Paulo\t"]
    df = spark.createDataFrame([(n,) for n in names], "city string")
    assert {r.k for r in df.select(city_key(F.col("city")).alias("k")).collect()} == {"sao paulo"}


def test_city_keys_cover_all_alphabets(spark):
    for names, key in [(["Αθήνα", "\u00a0Αθηνα"], "αθηνα"), (["Йошкар", "Иошкар\u2003"], "иошкар")]:
        df = spark.createDataFrame([(n,) for n in names], "city string")
        assert {r.k for r in df.select(city_key(F.col("city")).alias("k")).collect()} == {key}


def test_top_group_ties_and_null_winner(spark):
    tied = spark.createDataFrame([(1, 10, 100.0), (2, 20, 100.0), (3, 20, None)], "id int, dept int, salary double")
    assert sorted(r.id for r in rows_of_top_group(tied, "dept", "salary").collect()) == [1]
    null_wins = spark.createDataFrame([(1, None, 500.0), (2, 20, 100.0)], "id int, dept int, salary double")
    assert rows_of_top_group(null_wins, "dept", "salary").count() == 0


def test_maximum_keeps_ties_and_average_skips_nulls(spark):
    df = spark.createDataFrame([(1, 48000.0), (2, 48000.0), (3, 100.0), (4, None)], "id int, salary double")
    assert sorted(r.id for r in rows_at_maximum(df, "salary").collect()) == [1, 2]
    assert sorted(r.id for r in rows_above_average(df, "salary").collect()) == [1, 2]
    empty = spark.createDataFrame([(1, None)], "id int, salary double")
    assert rows_above_average(empty, "salary").count() == 0 and rows_at_maximum(empty, "salary").count() == 0
