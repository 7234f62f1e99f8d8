"""Customer segments against exact per-customer figures, and the late-delivery
model on held-out orders."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tabulae.plans.commerce_analytics import DEFAULT_SEGMENT, SEGMENT_RULES, customer_segments, late_delivery_classifier

from .conftest import data_folder, duck

EXACT_RFM_SQL = """
WITH items AS (SELECT DISTINCT index, customer_unique_id, order_id, price, order_purchase_timestamp
               FROM order_lines WHERE payment_sequential = 1 AND customer_unique_id IS NOT NULL),
ref AS (SELECT CAST(max(order_purchase_timestamp) AS DATE) + 1 AS d FROM order_lines)
SELECT customer_unique_id, count(DISTINCT order_id), coalesce(sum(price), 0.0),
       floor((epoch_us(CAST((SELECT d FROM ref) AS TIMESTAMP)) - epoch_us(max(order_purchase_timestamp))) / 86400000000.0)
FROM items GROUP BY customer_unique_id
"""




def _segment(r, f, m):
    fm = (f + m) / 2
    for name, rule in SEGMENT_RULES:
        if rule(r, fm):
            return name
    return DEFAULT_SEGMENT


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_segments_match_exact_figures(spark, dataset):
    folder = data_folder(dataset)
    got = {r.customer_unique_id: r for r in customer_segments(spark, folder).collect()}
    exact = {r[0]: r[1:] for r in duck(folder).execute(EXACT_RFM_SQL).fetchall()}
    assert set(got) == set(exact)
    for key, (orders, amount, recency) in exact.items():
        row = got[key]
        assert row.orders == orders and math.isclose(row.amount, amount, rel_tol=1e-9, abs_tol=1e-9)
        assert row.recency_days == recency
        assert all(1 <= s <= 5 for s in (row.r_score, row.f_score, row.m_score))
        assert row.segment == _segment(row.r_score, row.f_score, row.m_score)


def test_more_recent_never_scores_lower(spark):
    rows = customer_segments(spark, data_folder("sf0.01")).select("recency_days", "r_score").collect()
    best = {}
    for r in rows:
        best.setdefault(r.recency_days, set()).add(r.r_score)
    days = sorted(best)
    for a, b in zip(days, days[1:]):
        assert min(best[a]) >= max(best[b])


def test_classifier_beats_chance_on_held_out_orders(spark):
    folder = data_folder("sf0.01")
    scored = late_delivery_classifier(spark, folder).cache()
    n = scored.count()
    assert n == scored.select("order_id").distinct().count() > 100
    auc = BinaryClassificationEvaluator(rawPredictionCol="late_probability", labelCol="label").evaluate(
        scored.select(F.col("late").cast("double").alias("label"), "late_probability")
    )
    assert auc > 0.7, auc


def test_classifier_takes_any_number_of_categories(spark, tmp_path):
    orders = spark.read.parquet(f"{data_folder('sf0.001')}/order_lines.parquet")
    # Made-up seller states, over a hundred of them.
    orders.withColumn("seller_state", F.concat(F.lit("S"), F.pmod(F.hash("order_id"), F.lit(120)))).write.parquet(
        f"{tmp_path}/order_lines.parquet"
    )
    assert late_delivery_classifier(spark, str(tmp_path)).where("late_probability is null").count() == 0
