"""Customer segmentation and a late-delivery model over the wide order table.

Both start from per-customer or per-order aggregates computed map-side, so
the rows that reach the scoring or training steps number one per customer or
order, never one per raw row.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulae.functions.expressions import days_between
from tabulae.plans.commerce_reports import item_rows
from tabulae.sources.storage import new_location, write_table
from tabulae.sources.tables import read_table

SCORE_LEVELS = 5

# Segment names by recency score and the mean of frequency and amount scores.
SEGMENT_RULES = [
    ("champions", lambda r, fm: (r >= 4) & (fm >= 4)),
    ("loyal", lambda r, fm: (r >= 3) & (fm >= 3)),
    ("new", lambda r, fm: (r >= 4) & (fm <= 2)),
    ("at_risk", lambda r, fm: (r <= 2) & (fm >= 3)),
    ("hibernating", lambda r, fm: (r <= 2) & (fm <= 2)),
]
DEFAULT_SEGMENT = "needs_attention"


def _score(value: Column, cuts: Column, higher_is_better: bool = True) -> Column:
    """1..SCORE_LEVELS by how many quantile cuts lie below the value."""
    rank = F.size(F.filter(cuts, lambda c: c < value)) + 1
    return rank if higher_is_better else F.lit(SCORE_LEVELS + 1) - rank


def customer_rfm(orders: DataFrame) -> DataFrame:
    """Per person (customer_unique_id): days since the last purchase, counted
    from the day after the latest purchase in the table; number of different
    orders; and amount spent, the sum of item prices over distinct item rows."""
    items = item_rows(orders, "customer_unique_id", "order_id", "price", "order_purchase_timestamp").where(
        F.col("customer_unique_id").isNotNull()
    )
    per_customer = items.groupBy("customer_unique_id").agg(
        F.max("order_purchase_timestamp").alias("last_purchase"),
        F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("amount"),
    )
    reference = orders.agg(F.max("order_purchase_timestamp")).scalar()
    return per_customer.withColumn(
        "recency_days",
        F.floor(days_between(F.date_add(F.to_date(reference), 1).cast("timestamp_ntz"), F.col("last_purchase"))),
    )


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and amount scores (1 to 5, quintiles over all
    customers) and a named segment per customer."""
    rfm = customer_rfm(read_table(spark, folder, "order_lines"))
    probs = [i / SCORE_LEVELS for i in range(1, SCORE_LEVELS)]
    cuts = rfm.agg(
        F.percentile_approx("recency_days", probs, 10_000).alias("r"),
        F.percentile_approx("orders", probs, 10_000).alias("f"),
        F.percentile_approx("amount", probs, 10_000).alias("m"),
    )
    # One scalar subquery for all three cut lists.
    scored = rfm.withColumn("_cuts", cuts.select(F.struct("r", "f", "m")).scalar()).select(
        "customer_unique_id",
        "recency_days",
        "orders",
        "amount",
        _score(F.col("recency_days"), F.col("_cuts.r"), higher_is_better=False).alias("r_score"),
        _score(F.col("orders"), F.col("_cuts.f")).alias("f_score"),
        _score(F.col("amount"), F.col("_cuts.m")).alias("m_score"),
    )
    r, fm = F.col("r_score"), (F.col("f_score") + F.col("m_score")) / 2
    segment = None
    for name, rule in SEGMENT_RULES:
        segment = F.when(rule(r, fm), F.lit(name)) if segment is None else segment.when(rule(r, fm), F.lit(name))
    return scored.withColumn("segment", segment.otherwise(F.lit(DEFAULT_SEGMENT)))


CATEGORICAL_FEATURES = ["customer_state", "seller_state", "payment_type"]
NUMERIC_FEATURES = [
    "purchase_hour", "purchase_weekday", "purchase_month", "promised_days", "items", "several_sellers",
    "order_price", "order_freight", "installments", "same_state",
]


def order_features(orders: DataFrame) -> DataFrame:
    """One row per order with what is known at purchase time, and whether the
    order arrived after its estimated date (NULL if not yet delivered).
    Repeated rows (equal in ``index``) count once."""
    purchase = F.col("order_purchase_timestamp")
    return (
        orders.where(F.col("order_id").isNotNull() & purchase.isNotNull())
        .dropDuplicates(["index", "order_id"])
        .groupBy("order_id")
        .agg(
            F.min(purchase).alias("purchased"),
            F.max("order_estimated_delivery_date").alias("estimated"),
            F.max("order_delivered_customer_date").alias("delivered"),
            # Items are numbered 1..n within an order; several sellers show as
            # different smallest and largest seller ids.  Neither needs a
            # distinct aggregate, which would expand every row.
            F.max("order_item_id").alias("items"),
            (F.min("seller_id") != F.max("seller_id")).alias("several_sellers"),
            F.sum(F.when(F.col("payment_sequential") == 1, F.col("price"))).alias("order_price"),
            F.sum(F.when(F.col("payment_sequential") == 1, F.col("freight_value"))).alias("order_freight"),
            F.max("payment_installments").alias("installments"),
            F.max("customer_state").alias("customer_state"),
            F.max("seller_state").alias("seller_state"),
            F.min_by("payment_type", "payment_sequential").alias("payment_type"),
        )
        .where(F.col("estimated").isNotNull())
        .select(
            "order_id",
            F.hour("purchased").cast("double").alias("purchase_hour"),
            F.dayofweek("purchased").cast("double").alias("purchase_weekday"),
            F.month("purchased").cast("double").alias("purchase_month"),
            days_between(F.col("estimated"), F.col("purchased")).alias("promised_days"),
            F.coalesce(F.col("items").cast("double"), F.lit(0.0)).alias("items"),
            F.coalesce(F.col("several_sellers").cast("double"), F.lit(0.0)).alias("several_sellers"),
            F.coalesce("order_price", F.lit(0.0)).alias("order_price"),
            F.coalesce("order_freight", F.lit(0.0)).alias("order_freight"),
            F.coalesce(F.col("installments").cast("double"), F.lit(0.0)).alias("installments"),
            (F.col("customer_state") == F.col("seller_state")).cast("double").alias("same_state"),
            F.coalesce("customer_state", F.lit("?")).alias("customer_state"),
            F.coalesce("seller_state", F.lit("?")).alias("seller_state"),
            F.coalesce("payment_type", F.lit("?")).alias("payment_type"),
            F.when(F.col("delivered").isNotNull(), (F.col("delivered") > F.col("estimated")).cast("double")).alias(
                "late"
            ),
        )
        .fillna(0.0, subset=["same_state"])
    )


def holdout_flag(key: Column, share: float) -> Column:
    """True for a stable ``share`` of keys: the key's 64-bit hash, mapped
    linearly onto [0, 1), falls below ``share``."""
    unit = (F.xxhash64(key).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return unit < F.lit(share)


def late_delivery_classifier(spark: SparkSession, folder: str, holdout: float = 0.2, seed: int = 7) -> DataFrame:
    """Train a gradient-boosted tree model on delivered orders to predict
    late arrival from what is known at purchase, and score the held-out
    delivered orders: order_id, late (actual), late_probability, predicted_late.

    Orders are split by a hash of the order id, so the split is stable across
    runs and never depends on partitioning.  Categories are one-hot encoded, so
    there may be any number of them.
    """
    features = order_features(read_table(spark, folder, "order_lines")).where(F.col("late").isNotNull())
    features = write_table(features, new_location(spark, "order_features"))
    features = features.withColumn("_holdout", holdout_flag(F.col("order_id"), holdout))
    train = features.where(~F.col("_holdout"))
    test = features.where(F.col("_holdout"))
    indexed, encoded = ([f"{c}_{kind}" for c in CATEGORICAL_FEATURES] for kind in ("ix", "hot"))
    stages = [
        StringIndexer(inputCols=CATEGORICAL_FEATURES, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=NUMERIC_FEATURES + encoded, outputCol="features"),
        GBTClassifier(labelCol="late", featuresCol="features", maxIter=30, maxDepth=4, maxBins=64, seed=seed),
    ]
    fitted = Pipeline(stages=stages).fit(train)
    return fitted.transform(test).select(
        "order_id",
        F.col("late").cast("boolean").alias("late"),
        vector_to_array("probability")[1].alias("late_probability"),
        (F.col("prediction") == 1.0).alias("predicted_late"),
    )
