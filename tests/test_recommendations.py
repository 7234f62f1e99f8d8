"""Suggestions on made-up purchases: customers of different tastes, and customers who buy at random."""

from __future__ import annotations

import collections
import random

import numpy as np

from tabulae.plans import recommendations
from tabulae.plans.recommendations import product_recommendations, suggest_products

from .conftest import data_folder

PURCHASES = "customer_id string, product_id string"


def _purchases(seed: int, tastes: int) -> list[tuple[str, str]]:
    """Each customer buys eight products, nearly all from the range of one taste."""
    rng, rows = random.Random(seed), []
    for c in range(400):
        taste = c % tastes
        for _ in range(8):
            low = 0 if rng.random() < 0.1 else taste * 120 // tastes
            high = 120 if low == 0 and taste else low + 120 // tastes
            rows.append((f"c{c}", f"p{int(low + (high - low) * rng.random() ** 2)}"))
    return rows


def test_tastes_are_found_and_beat_the_most_popular_products(spark):
    rows = _purchases(1, 6)
    rng = random.Random(2)
    later = {c: p for c, p in rng.sample(rows, len(rows))}
    past = [(c, p) for c, p in rows if later[c] != p]
    result = suggest_products(spark.createDataFrame(past, PURCHASES))
    suggested = collections.defaultdict(set)
    for r in result.rows.collect():
        suggested[r.customer_id].add(r.product_id)
    had, sold = collections.defaultdict(set), collections.Counter(p for _, p in past)
    for c, p in past:
        had[c].add(p)
    assert all(len(s) == 5 and not s & had[c] for c, s in suggested.items())
    popular = {c: {p for p in [p for p, _ in sold.most_common() if p not in had[c]][:5]} for c in later}
    hits, usual = (sum(p in s[c] for c, p in later.items()) for s in (suggested, popular))
    assert result.own_share > 0 and hits > 1.5 * usual


def test_few_or_no_purchases(spark):
    one = suggest_products(spark.createDataFrame([("a", "x"), ("b", "y"), ("a", None), (None, "x")], PURCHASES))
    assert {(r.customer_id, r.product_id) for r in one.rows.collect()} <= {("a", "y"), ("b", "x")}
    assert suggest_products(spark.createDataFrame([], PURCHASES)).rows.count() == 0


def test_ranking_takes_whole_batches(spark):
    """Ranking costs little for each customer only if it handles many at once, not number by number."""
    result = suggest_products(spark.createDataFrame(_purchases(1, 6), PURCHASES))
    plan = result.rows._jdf.queryExecution().toString()
    assert "ArrowEvalPython" in plan and "lambdafunction" not in plan


def test_best_products_match_a_plain_ranking(spark):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-2, 3, (300, recommendations.FACTORS)).astype(np.float32)  # small whole numbers: many equal fits
    tastes = rng.integers(-2, 3, (40, recommendations.FACTORS)).astype(np.float32)
    products = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "product int, features array<float>").repartition(7)
    lists = recommendations._listed(products, tastes[:3].astype(float))
    ranked = lambda taste, among: sorted(among, key=lambda p: (-float(vectors[p] @ taste), p))
    assert [set(listed.tolist()) for listed, _ in lists] == [set(ranked(t, range(300))[: recommendations.LISTED]) for t in tastes[:3]]

    bought = [[int(p) for p in lists[c % 3][0][: c % 4 * 33]] + [299] for c in range(40)]
    rows = spark.createDataFrame([(c, t.tolist(), c % 3, bought[c]) for c, t in enumerate(tastes)], "customer int, taste array<float>, nearest int, bought array<int>")
    best = recommendations._suggested(lists, np.zeros(recommendations.FACTORS), 1.0, 5)
    for r in rows.select("customer", best("taste", "nearest", "bought").alias("s")).collect():
        new = set(lists[r.customer % 3][0].tolist()) - set(bought[r.customer])
        want = ranked(tastes[r.customer], new)[:5]
        assert [(s["product"], s.score) for s in r.s] == [(p, float(vectors[p] @ tastes[r.customer])) for p in want]


def test_order_table(spark):
    rows = product_recommendations(spark, data_folder("sf0.001")).collect()
    assert rows and {r["rank"] for r in rows} == {1, 2, 3, 4, 5}
    assert len({(r.customer_unique_id, r.product_id) for r in rows}) == len(rows)
