"""Sales, delivery and customer reports over the wide order table.

Item rows: the export repeats each item once per payment and sometimes
repeats whole rows, so item-level reports keep ``payment_sequential = 1`` and
drop repeated rows.  The table promises that rows with equal ``index`` are
copies, so de-duplicating the few projected columns together with ``index``
is exact and only those columns are read and shuffled.

Grouped reports aggregate map-side before their shuffle; a seller holding a
tenth of all rows therefore sends one partial row per task.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulae.functions.expressions import city_key, days_between, normalised_status, seconds_between
from tabulae.operators.relational import top_k
from tabulae.sources.tables import read_table


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_lines")


def item_rows(orders: DataFrame, *columns: str) -> DataFrame:
    """Distinct item rows (first payment record of each item), projected to ``columns``."""
    return orders.where(F.col("payment_sequential") == 1).select("index", *columns).distinct()


ITEM_ROWS_SQL = "(SELECT DISTINCT * FROM order_lines WHERE payment_sequential = 1)"


def monthly_order_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, items and item revenue per purchase month (``yyyy-MM``)."""
    items = item_rows(_orders(spark, folder), "order_id", "price", "order_purchase_timestamp")
    return (
        items.where(F.col("order_purchase_timestamp").isNotNull())
        .groupBy(F.date_format("order_purchase_timestamp", "yyyy-MM").alias("purchase_month"))
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.count(F.lit(1)).alias("items"),
            F.sum("price").alias("revenue"),
        )
    )


MONTHLY_ORDER_REVENUE_SQL = f"""
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month,
       count(DISTINCT order_id) AS orders, count(*) AS items, sum(price) AS revenue
FROM {ITEM_ROWS_SQL} WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1
"""


def top_sellers_by_revenue(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` sellers with the highest item revenue, ties by seller id."""
    items = item_rows(_orders(spark, folder), "seller_id", "price")
    per_seller = (
        items.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue"))
    )
    return top_k(per_seller, [F.col("revenue").desc_nulls_last(), F.col("seller_id").asc()], k)


TOP_SELLERS_BY_REVENUE_SQL = f"""
SELECT seller_id, count(*) AS items, sum(price) AS revenue
FROM {ITEM_ROWS_SQL} WHERE seller_id IS NOT NULL GROUP BY seller_id
ORDER BY revenue DESC NULLS LAST, seller_id ASC LIMIT 10
"""


def category_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Items, revenue and mean price per product category (NULL is a category)."""
    items = item_rows(_orders(spark, folder), "product_category_name", "price")
    return items.groupBy("product_category_name").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue"), F.avg("price").alias("avg_price")
    )


CATEGORY_SALES_SUMMARY_SQL = f"""
SELECT product_category_name, count(*) AS items, sum(price) AS revenue, avg(price) AS avg_price
FROM {ITEM_ROWS_SQL} GROUP BY product_category_name
"""


def payment_type_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Payments and amount paid per payment type.

    A payment is a distinct (order, sequence, type, installments, value)
    tuple; the item rows that repeat it count once.
    """
    payments = (
        _orders(spark, folder)
        .where(F.col("order_id").isNotNull())
        .select("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value")
        .distinct()
    )
    return payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("payment_value").alias("total_value"),
        F.avg("payment_installments").alias("avg_installments"),
    )


PAYMENT_TYPE_SUMMARY_SQL = """
SELECT payment_type, count(*) AS payments, sum(payment_value) AS total_value,
       avg(payment_installments) AS avg_installments
FROM (SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments, payment_value
      FROM order_lines WHERE order_id IS NOT NULL)
GROUP BY payment_type
"""


def order_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Different orders per status, with case and surrounding spaces ignored."""
    return (
        _orders(spark, folder)
        .groupBy(normalised_status(F.col("order_status")).alias("order_status"))
        .agg(F.count_distinct("order_id").alias("orders"))
    )


ORDER_STATUS_COUNTS_SQL = r"""
SELECT lower(regexp_replace(order_status, '^\s+|\s+$', '', 'g')) AS order_status,
       count(DISTINCT order_id) AS orders
FROM order_lines GROUP BY 1
"""


def delivery_delay_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer state: delivered orders, how many arrived after the
    estimate, and the mean delay against the estimate in fractional days."""
    delivered, estimated = "order_delivered_customer_date", "order_estimated_delivery_date"
    orders = (
        _orders(spark, folder)
        .select("order_id", "customer_state", delivered, estimated)
        .where(F.col("order_id").isNotNull() & F.col("customer_state").isNotNull())
        .where(F.col(delivered).isNotNull() & F.col(estimated).isNotNull())
        .distinct()
    )
    return orders.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col(delivered) > F.col(estimated)).alias("late_orders"),
        F.avg(days_between(F.col(delivered), F.col(estimated))).alias("avg_delay_days"),
    )


DELIVERY_DELAY_BY_STATE_SQL = """
SELECT customer_state, count(*) AS orders,
       count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date) AS late_orders,
       avg(epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) / 86400000000.0
         AS avg_delay_days
FROM (SELECT DISTINCT order_id, customer_state, order_delivered_customer_date, order_estimated_delivery_date
      FROM order_lines
      WHERE order_id IS NOT NULL AND customer_state IS NOT NULL
        AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL)
GROUP BY customer_state
"""


def repeat_customers(spark: SparkSession, folder: str, minimum_orders: int = 2) -> DataFrame:
    """Customers (persons) with at least ``minimum_orders`` different orders,
    with their first and last purchase time."""
    return (
        _orders(spark, folder)
        .where(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.min("order_purchase_timestamp").alias("first_purchase"),
            F.max("order_purchase_timestamp").alias("last_purchase"),
        )
        .where(F.col("orders") >= minimum_orders)
    )


REPEAT_CUSTOMERS_SQL = """
SELECT customer_unique_id, count(DISTINCT order_id) AS orders,
       min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase
FROM order_lines WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id
HAVING count(DISTINCT order_id) >= 2
"""


def city_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Customer city names differing only in case, accents or surrounding
    spaces, grouped under one normalised key.

    Rows are first counted per raw spelling (map-side combined), so the list
    of variants is built from one row per spelling, never from raw rows.
    """
    per_spelling = (
        _orders(spark, folder)
        .where(F.col("customer_city").isNotNull())
        .groupBy("customer_city")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("city_key", city_key(F.col("customer_city")))
    )
    return (
        per_spelling.groupBy("city_key")
        .agg(
            F.sort_array(F.collect_list("customer_city")).alias("variants"),
            F.sum("_rows").alias("rows"),
        )
        .where(F.size("variants") >= 2)
    )


CITY_SPELLING_VARIANTS_SQL = r"""
SELECT city_key, list_sort(list(DISTINCT customer_city)) AS variants, count(*) AS rows
FROM (SELECT customer_city,
             strip_accents(lower(regexp_replace(customer_city, '^\s+|\s+$', '', 'g'))) AS city_key
      FROM order_lines WHERE customer_city IS NOT NULL)
GROUP BY city_key HAVING count(DISTINCT customer_city) >= 2
"""

# Lifecycle rules: name, earlier column, later column.  A rule is broken when
# the later event is recorded before the earlier one.
LIFECYCLE_RULES = [
    ("approved_before_purchase", "order_purchase_timestamp", "order_approved_at"),
    ("carrier_before_approval", "order_approved_at", "order_delivered_carrier_date"),
    ("delivered_before_purchase", "order_purchase_timestamp", "order_delivered_customer_date"),
]


def order_lifecycle_violations(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (distinct order row, broken lifecycle rule).

    Rules are evaluated first, so only violating rows are de-duplicated and
    shuffled; a rule with a NULL operand is not broken.
    """
    broken = F.array(
        *[F.when(F.col(later) < F.col(earlier), F.lit(name)) for name, earlier, later in LIFECYCLE_RULES]
    )
    return (
        _orders(spark, folder)
        .select("index", "order_id", F.explode(F.array_compact(broken)).alias("rule"))
        .distinct()
    )


ORDER_LIFECYCLE_VIOLATIONS_SQL = """
SELECT DISTINCT index, order_id, rule FROM (
  SELECT index, order_id, 'approved_before_purchase' AS rule FROM order_lines
    WHERE order_approved_at < order_purchase_timestamp
  UNION ALL
  SELECT index, order_id, 'carrier_before_approval' FROM order_lines
    WHERE order_delivered_carrier_date < order_approved_at
  UNION ALL
  SELECT index, order_id, 'delivered_before_purchase' FROM order_lines
    WHERE order_delivered_customer_date < order_purchase_timestamp)
"""


def range_buckets(df: DataFrame, column: str, buckets: int) -> DataFrame:
    """``df`` with ``_bucket``: the number of the contiguous range of ``column``
    a row falls in, ranges cut at approximate quantiles so that each holds
    about the same number of rows.

    The cut values (at most ``buckets - 1`` numbers) are computed by one
    aggregate and looked up per row by binary search on the JVM.
    """
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.agg(F.percentile_approx(column, probs, 10_000)).first()[0] or []
    splits = [-math.inf, *sorted({float(c) for c in cuts}), math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol="_bucket_key", outputCol="_bucket", handleInvalid="keep")
    keyed = df.withColumn("_bucket_key", F.col(column).cast("double"))
    return bucketizer.transform(keyed).drop("_bucket_key").withColumn("_bucket", F.col("_bucket").cast("int"))


def late_arriving_rows(
    spark: SparkSession, folder: str, tolerance_seconds: int = 86_400, buckets: int | None = None
) -> DataFrame:
    """Rows whose purchase time is more than ``tolerance_seconds`` before the
    latest purchase time seen earlier in file order (ascending ``index``).

    The running maximum avoids a single-partition window: ``index`` is cut into
    contiguous ranges holding about the same number of rows, each range's
    maximum is taken, a prefix maximum over those few range rows gives what
    each range has seen before it, and a window within each range supplies
    the rest.
    """
    ts = "order_purchase_timestamp"
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = _orders(spark, folder).select("index", "order_id", ts).distinct()
    ranged = range_buckets(rows, "index", n)
    bucket_max = ranged.groupBy("_bucket").agg(F.max(ts).alias("_bucket_max"))
    # At most n rows: a prefix maximum over the buckets before each one.
    before = bucket_max.select(
        "_bucket",
        F.max("_bucket_max")
        .over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before"),
    )
    within = Window.partitionBy("_bucket").orderBy("index").rowsBetween(Window.unboundedPreceding, -1)
    # A left join keeps Spark from pushing a join-key filter into one branch
    # only, so both branches share the de-duplicated rows.
    seen = ranged.withColumn("_within", F.max(ts).over(within)).join(F.broadcast(before), "_bucket", "left")
    seen_max = F.greatest(F.col("_within"), F.col("_before"))
    return (
        seen.where(seconds_between(seen_max, F.col(ts)) > tolerance_seconds)
        .select("index", "order_id", ts, seconds_between(seen_max, F.col(ts)).cast("bigint").alias("lateness_seconds"))
    )


LATE_ARRIVING_ROWS_SQL = """
SELECT index, order_id, order_purchase_timestamp,
       (epoch_us(seen_max) - epoch_us(order_purchase_timestamp)) // 1000000 AS lateness_seconds
FROM (SELECT index, order_id, order_purchase_timestamp,
             max(order_purchase_timestamp) OVER (ORDER BY index ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS seen_max
      FROM (SELECT DISTINCT index, order_id, order_purchase_timestamp FROM order_lines))
WHERE epoch_us(seen_max) - epoch_us(order_purchase_timestamp) > 86400000000
"""


def approx_distinct_customers_by_state(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate number of different customers (persons) per customer state.

    A HyperLogLog++ sketch per group and task keeps memory fixed however many
    customers a state has; ``rsd`` is the relative standard deviation.
    """
    return (
        _orders(spark, folder)
        .groupBy("customer_state")
        .agg(F.approx_count_distinct("customer_unique_id", rsd).cast("double").alias("customers"))
    )


def approx_price_median_by_category(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of item price per category."""
    items = item_rows(_orders(spark, folder), "product_category_name", "price")
    pct = F.percentile_approx("price", [0.5, 0.95], accuracy)
    return (
        items.where(F.col("price").isNotNull())
        .groupBy("product_category_name")
        .agg(pct.alias("_p"))
        .select("product_category_name", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"))
    )


def frequent_sellers(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Sellers holding at least ``min_share`` of all order rows with a seller.

    Counts per seller are exact (map-side combined); the total is the sum of
    those counts, computed by a scalar subquery over the same aggregate.
    """
    per_seller = (
        _orders(spark, folder)
        .where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    total = per_seller.agg(F.sum("_rows")).scalar()
    return per_seller.select("seller_id", (F.col("_rows") / total).alias("share")).where(
        F.col("share") >= min_share
    )


FREQUENT_SELLERS_SQL = """
SELECT seller_id, count(*) / (SELECT count(*) FROM order_lines WHERE seller_id IS NOT NULL) AS share
FROM order_lines WHERE seller_id IS NOT NULL GROUP BY seller_id
HAVING count(*) / (SELECT count(*) FROM order_lines WHERE seller_id IS NOT NULL) >= 0.01
"""


def seller_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller: items, revenue, cancellations, days from approval to carrier, and how often limits were missed.

    Means and shares cover the item rows where both times are known.
    """
    approved, shipped, limit = F.col("order_approved_at"), F.col("order_delivered_carrier_date"), F.col("shipping_limit_date")
    delivered, estimated = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    columns = ["seller_id", "price", "order_status", "order_approved_at", "order_delivered_carrier_date", "shipping_limit_date", "order_delivered_customer_date", "order_estimated_delivery_date"]
    items = item_rows(_orders(spark, folder).where("seller_id IS NOT NULL"), *columns)
    return items.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("price").alias("revenue"),
        F.avg(F.coalesce(normalised_status(F.col("order_status")) == "canceled", F.lit(False)).cast("double")).alias("canceled_share"),
        F.avg(days_between(shipped, approved)).alias("handling_days"),
        F.avg((shipped > limit).cast("double")).alias("late_shipping_share"),
        F.avg((delivered > estimated).cast("double")).alias("late_delivery_share"),
    )


SELLER_SCORECARD_SQL = f"""
SELECT seller_id, count(*) AS items, sum(price) AS revenue,
       avg((lower(trim(order_status)) = 'canceled')::INT) AS canceled_share,
       avg(epoch_us(order_delivered_carrier_date - order_approved_at) / 86400e6) AS handling_days,
       avg((order_delivered_carrier_date > shipping_limit_date)::INT) AS late_shipping_share,
       avg((order_delivered_customer_date > order_estimated_delivery_date)::INT) AS late_delivery_share
FROM {ITEM_ROWS_SQL} WHERE seller_id IS NOT NULL GROUP BY 1
"""


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each month of first purchase buy again, by months since then.

    A customer is folded to the set of months with a purchase, so one who buys
    all the time is one short row like any other.
    """
    bought = F.col("order_purchase_timestamp")
    month = F.year(bought) * 12 + F.month(bought) - 1
    months = (
        _orders(spark, folder)
        .where(F.col("customer_unique_id").isNotNull() & bought.isNotNull())
        .groupBy("customer_unique_id")
        .agg(F.min(month).alias("cohort"), F.collect_set(month).alias("months"))
    )
    seen = months.select("cohort", F.explode("months").alias("month")).groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("customers"))
    # One row for each pair of months; everyone in a cohort bought in its first month.
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("customers"))).over(Window.partitionBy("cohort"))
    name = F.date_format(F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)), "yyyy-MM")
    return seen.select(name.alias("cohort_month"), (F.col("month") - F.col("cohort")).alias("months_since"), "customers", (F.col("customers") / size).alias("share"))


CUSTOMER_COHORT_RETENTION_SQL = """
WITH p AS (
  SELECT DISTINCT customer_unique_id, date_trunc('month', order_purchase_timestamp) AS month
  FROM order_lines WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
c AS (SELECT customer_unique_id, min(month) AS cohort FROM p GROUP BY 1),
s AS (SELECT cohort, count(*) AS size FROM c GROUP BY 1)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, month) AS months_since,
       count(*) AS customers, count(*) / any_value(size) AS share
FROM p JOIN c USING (customer_unique_id) JOIN s USING (cohort) GROUP BY cohort, month
"""
