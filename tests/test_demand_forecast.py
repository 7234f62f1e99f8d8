"""Category forecasts on held-out months: better than repeating the last month, and blind to what came later."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tabulae.plans.demand_forecast import category_demand_forecast, forecast_items

from .conftest import data_folder, duck

ACTUAL_SQL = """
WITH items AS (
  SELECT product_category_name AS category, date_trunc('month', order_purchase_timestamp) AS month
  FROM (SELECT DISTINCT * FROM order_lines) WHERE payment_sequential = 1 AND product_category_name IS NOT NULL),
held AS (SELECT unnest([max(month), max(month) - INTERVAL 1 MONTH, max(month) - INTERVAL 2 MONTH]) AS month FROM items),
known AS (SELECT category, count(*) FILTER (month = (SELECT min(month) FROM held) - INTERVAL 1 MONTH) AS repeated
          FROM items WHERE month < (SELECT min(month) FROM held) GROUP BY category)
SELECT strftime(held.month, '%Y-%m'), known.category, count(items.month), any_value(repeated)
FROM known CROSS JOIN held LEFT JOIN items ON items.category = known.category AND items.month = held.month
GROUP BY ALL
"""


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1", "odd"])
def test_items_are_exact_and_forecasts_beat_the_last_month(spark, dataset):
    folder = data_folder(dataset)
    actual = {(month, category): (items, repeated) for month, category, items, repeated in duck(folder).execute(ACTUAL_SQL).fetchall()}
    found = {(r.purchase_month, r.product_category_name): r for r in category_demand_forecast(spark, folder).collect()}
    assert {key: row["items"] for key, row in found.items()} == {key: items for key, (items, _) in actual.items()}
    assert all(row.forecast >= 0 for row in found.values())
    error = sum(abs(row.forecast - row["items"]) for row in found.values())
    naive = sum(abs(repeated - items) for items, repeated in actual.values())
    print(dataset, error, naive, sum(items for items, _ in actual.values()))
    if sum(items for items, _ in actual.values()) >= 300:
        assert error <= 0.9 * naive


def test_later_sales_change_no_forecast(spark, tmp_path):
    orders = spark.read.parquet(f"{data_folder('sf0.001')}/order_lines.parquet")
    newest = orders.agg(F.max("order_purchase_timestamp")).first()[0]
    start = dt.datetime(newest.year, newest.month, 1)
    # Made up: half of the newest month's rows go to one category.
    later = (F.col("order_purchase_timestamp") >= F.lit(start)) & (F.col("index") % 2 == 0)
    changed = orders.withColumn("product_category_name", F.when(later, F.lit("toys")).otherwise(F.col("product_category_name")))
    changed.write.parquet(f"{tmp_path}/order_lines.parquet")
    forecasts = lambda folder: {(r.purchase_month, r.product_category_name): r.forecast for r in category_demand_forecast(spark, folder).collect()}
    assert forecasts(str(tmp_path)) == forecasts(data_folder("sf0.001"))


def test_learns_seasons_and_levels(spark):
    # Made-up sales: two categories of steady level that double every twelfth month.
    rows = [(name, month, level * (2 if month % 12 == 11 else 1), 46) for name, level in (("a", 40), ("b", 400)) for month in range(47)]
    found = {(r.product_category_name, r.month): r.forecast for r in forecast_items(spark.createDataFrame(rows, "product_category_name string, month int, items long, last int")).collect()}
    assert set(found) == {(name, month) for name in "ab" for month in (47, 48, 49)}
    for name, level in (("a", 40), ("b", 400)):
        assert found[name, 47] > 1.5 * level > found[name, 48]


def test_one_month_or_none(spark):
    schema = "product_category_name string, month int, items long, last int"
    assert forecast_items(spark.createDataFrame([], schema)).count() == 0
    once = forecast_items(spark.createDataFrame([("a", 5, 7, 5)], schema), ahead=2)
    assert sorted(map(tuple, once.collect())) == [("a", 6, 7.0), ("a", 7, 7.0)]
