"""How many items of each product category will sell per month, learnt from past months.

Sales are reduced to one count per category and month first; all that follows
is as small as that.  A linear model predicts a category's items in a month from
its recent and long-run means and from last year's season.  It learns from every past
month as if the months after it were still unknown.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulae.plans.commerce_reports import item_rows
from tabulae.sources.storage import new_location, write_table
from tabulae.sources.tables import read_table

#: Months forecast at once.
AHEAD = 3
#: Months in the recent means.
WINDOWS = (3, 12)
#: Decimals kept, so that the order in which tasks add up doesn't show.
DECIMALS = 6


def month_number(day: Column) -> Column:
    """Months since the year 0, so that neighbouring months differ by one."""
    return F.year(day) * 12 + F.month(day) - 1


def monthly_items(items: DataFrame) -> DataFrame:
    """Items per category and month number; rows without category or purchase time are left out."""
    known = items.where("product_category_name IS NOT NULL AND order_purchase_timestamp IS NOT NULL")
    return known.groupBy("product_category_name", month_number(F.col("order_purchase_timestamp")).alias("month")).agg(F.count(F.lit(1)).alias("items"))


def _mean(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x) / F.greatest(F.size(values), F.lit(1))


def _last(values: Column, known: Column, count: int) -> Column:
    """The last ``count`` of the first ``known`` values, or all of them if fewer."""
    start = F.greatest(known - count, F.lit(0))
    return F.slice(values, start + 1, known - start)


def _features(series: DataFrame) -> DataFrame:
    """What is known about month ``known + ahead`` after ``known`` months of ``sold`` and of ``total``, all categories' sales."""
    known, year_ago = F.col("known"), F.col("known") + F.col("ahead") - 12
    year = _mean(_last(F.col("sold"), known, 12))
    all_year = _mean(_last(F.col("total"), known, 12))
    # How much that month of last year stood out among all sales; 1 where there was none.
    season = F.when((year_ago >= 1) & (all_year > 0), F.try_element_at("total", year_ago) / all_year).otherwise(1.0)
    means = {f"mean_{n}": _mean(_last(F.col("sold"), known, n)) for n in WINDOWS}
    return series.withColumns({**means, "mean_all": _mean(F.slice("sold", F.lit(1), known)), "seasonal": year * season})


def forecast_items(counts: DataFrame, ahead: int = AHEAD) -> DataFrame:
    """Forecasts for the ``ahead`` months after those of ``counts`` up to ``last``: (product_category_name, month, forecast).

    ``counts`` has product_category_name, month, items, and ``last`` in every row, the
    last month that is known; a month without a row sold nothing.  With a single
    known month there is nothing to learn from, and its sales are the forecast.
    No forecast is negative.  No rows give no forecast.
    """
    spark = counts.sparkSession
    bounds = counts.agg(F.min("month").alias("first"), F.max("last").alias("last")).first()
    if bounds["first"] is None:
        return spark.createDataFrame([], f"product_category_name string, month int, forecast double")
    first, months = bounds["first"], bounds["last"] - bounds["first"] + 1

    def filled(rows: DataFrame, *keys: str) -> DataFrame:
        """One array of monthly sales for each key, zeros included."""
        by_month = F.map_from_entries(F.collect_list(F.struct("month", "items")))
        listed = F.transform(F.sequence(F.lit(first), F.lit(first + months - 1)), lambda m: F.coalesce(F.try_element_at("sold", m), F.lit(0)).cast("double"))
        return rows.groupBy(*keys).agg(by_month.alias("sold")).withColumn("sold", listed)

    total = filled(counts.groupBy("month").agg(F.sum("items").alias("items"))).scalar()
    series = write_table(filled(counts, "product_category_name").withColumn("total", total), new_location(spark, "monthly_sales"))
    steps = series.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(ahead))))
    names = [*[f"mean_{n}" for n in WINDOWS], "mean_all", "seasonal"]
    wanted = _features(steps.withColumn("known", F.lit(months)))
    if months == 1:
        predicted = wanted.withColumn("prediction", F.col("mean_all"))
    else:
        past = steps.withColumn("known", F.explode(F.sequence(F.lit(1), F.lit(months - 1)))).where(F.col("known") + F.col("ahead") <= months)
        # The more months were known, the more a past forecast is like the one wanted.
        past = _features(past).select(*names, F.col("known").cast("double").alias("weight"), F.element_at("sold", F.col("known") + F.col("ahead")).alias("label"))
        assembler = VectorAssembler(inputCols=names, outputCol="features")
        model = LinearRegression(weightCol="weight", regParam=0.1, solver="normal").fit(assembler.transform(past))
        predicted = model.transform(assembler.transform(wanted))
    forecast = F.round(F.greatest("prediction", F.lit(0.0)), DECIMALS)
    return predicted.select("product_category_name", (F.lit(first + months - 1) + F.col("ahead")).alias("month"), forecast.alias("forecast"))


def category_demand_forecast(spark: SparkSession, folder: str, held_out: int = AHEAD) -> DataFrame:
    """Forecast and actual items per category in the last ``held_out`` months, learnt from the months before.

    Categories that sold nothing before those months have no forecast and no row.
    """
    items = item_rows(read_table(spark, folder, "order_lines"), "product_category_name", "order_purchase_timestamp")
    counts = write_table(monthly_items(items), new_location(spark, "monthly_items"))
    last = F.col("newest") - held_out
    dated = counts.withColumn("newest", counts.agg(F.max("month")).scalar())
    past = dated.where(F.col("month") <= last).select("product_category_name", "month", "items", last.alias("last"))
    found = forecast_items(past, held_out).join(counts, ["product_category_name", "month"], "left")
    name = F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1)
    return found.select(name.alias("purchase_month"), "product_category_name", F.coalesce("items", F.lit(0)).alias("items"), "forecast")
