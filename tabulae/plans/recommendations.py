"""Which products to suggest to each customer, learnt from past purchases.

Purchases are factorised: customers and products become short vectors whose
product says how well they fit.  No customer is compared with all products.
A few customers drawn at random stand for the tastes there are, each with a short
list of fitting products; the best of the list of the one most like them is
suggested to everyone else.

Where purchases say little about taste, a customer's vector is mostly noise.  So it
is drawn towards the mean customer, who likes what sells best, as far as that finds
more of the purchases that were held back from learning.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulae.operators.numbering import number_rows
from tabulae.sources.storage import new_location, write_table
from tabulae.sources.tables import read_table

#: Length of the vectors; customers that stand for a taste; products on the list of each.
FACTORS, GROUPS, LISTED = 16, 64, 100
#: How much of a customer's own taste may count; 0 suggests the same to everyone.
OWN_SHARES = (0.0, 0.25, 0.5, 1.0)
HELD_BACK = 0.1


@dataclass(frozen=True)
class Suggestions:
    """The suggestions, the share of own taste in them, and hits among held-back purchases by share."""

    rows: DataFrame
    own_share: float
    hits: dict[float, int]


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), FACTORS)


def _fits(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How well each row of ``left`` fits each row of ``right``; added up in one order, so that equal vectors fit equally."""
    total = np.zeros((len(left), len(right)))
    for k in range(FACTORS):
        total += np.multiply.outer(left[:, k].astype(float), right[:, k].astype(float))
    return total


def _drawn(tastes: np.ndarray, mean: np.ndarray, own_share: float) -> np.ndarray:
    """Tastes drawn towards the mean customer."""
    return tastes * own_share + mean * (1 - own_share)


def _nearest(middles: np.ndarray) -> Callable[[Column | str], Column]:
    """Of a taste: the number of the one among ``middles`` that it fits best."""

    @F.arrow_udf("int")
    def nearest(taste: pa.Array) -> pa.Array:
        fits = _fits(_matrix(taste), middles)
        return pa.array((len(middles) - 1 - np.argmax(fits[:, ::-1], axis=1)).astype(np.int32))

    return nearest


def _best_of_batches(batches: Iterator[pa.RecordBatch], tastes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(taste, product, fit): of every batch of products the LISTED best for each of ``tastes``."""
    for batch in batches:
        order = np.argsort(batch.column("product").to_numpy())
        products, vectors = batch.column("product").to_numpy()[order], _matrix(batch.column("features"))[order]
        for number, taste in enumerate(tastes):
            fit = _fits(taste[None], vectors)[0]
            close = np.flatnonzero(fit >= np.partition(fit, -LISTED)[-LISTED]) if len(fit) > LISTED else np.arange(len(fit))
            best = close[np.argsort(-fit[close], kind="stable")[:LISTED]]
            columns = [np.full(len(best), number, np.int32), products[best], fit[best]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["taste", "product", "fit"])


def _listed(products: DataFrame, tastes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each of ``tastes`` the LISTED products that fit it best, ascending, and their vectors."""
    place = F.row_number().over(Window.partitionBy("taste").orderBy(F.desc("fit"), "product"))
    best = products.mapInArrow(partial(_best_of_batches, tastes=tastes), "taste int, product int, fit double")
    best = best.withColumn("place", place).where(F.col("place") <= LISTED).select("taste", "product")
    # At most LISTED rows for each taste, however many products there are.
    found = products.join(F.broadcast(best), "product").select("taste", "product", "features").toArrow().combine_chunks()
    taste, product = found["taste"].to_numpy(), found["product"].to_numpy()
    vectors = _matrix(pa.concat_arrays(found["features"].chunks))
    order = np.lexsort((product, taste))
    cuts = np.searchsorted(taste[order], np.arange(1, len(tastes)))
    return list(zip(np.split(product[order], cuts), np.split(vectors[order], cuts)))


def _suggested(lists: list[tuple[np.ndarray, np.ndarray]], mean: np.ndarray, own_share: float, count: int) -> Callable[..., Column]:
    """Of a taste, the number of its list and the products bought: the ``count`` best others on the list, best first."""

    @F.arrow_udf("array<struct<product: int, score: double>>")
    def suggested(taste: pa.Array, nearest: pa.Array, bought: pa.Array) -> pa.Array:
        tastes, groups = _drawn(_matrix(taste), mean, own_share), nearest.to_numpy()
        owner = np.repeat(np.arange(len(groups)), bought.value_lengths().to_numpy())
        had = bought.flatten().to_numpy()
        products, scores = np.zeros((len(groups), count), np.int32), np.full((len(groups), count), -np.inf)
        for group in np.unique(groups):
            rows, (listed, vectors) = np.flatnonzero(groups == group), lists[group]
            fits = _fits(tastes[rows], vectors)
            theirs = groups[owner] == group
            place = np.minimum(np.searchsorted(listed, had[theirs]), len(listed) - 1)
            known = listed[place] == had[theirs]
            fits[np.searchsorted(rows, owner[theirs][known]), place[known]] = -np.inf
            best = np.argsort(-fits, axis=1, kind="stable")[:, :count]
            products[rows, : best.shape[1]] = listed[best]
            scores[rows, : best.shape[1]] = np.take_along_axis(fits, best, axis=1)
        new = scores > -np.inf
        ends = np.concatenate([[0], np.cumsum(new.sum(axis=1))]).astype(np.int32)
        return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([pa.array(products[new]), pa.array(scores[new])], ["product", "score"]))

    return suggested


def _numbers(spark: SparkSession, lists: list[tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """The different products on the lists."""
    return spark.createDataFrame(pa.table({"product": np.unique(np.concatenate([products for products, _ in lists]))}))


def suggest_products(purchases: DataFrame, count: int = 5, seed: int = 11) -> Suggestions:
    """The ``count`` best new products for each customer: (customer_id, rank, product_id, score).

    ``purchases`` has customer_id and product_id; NULLs are left out and
    repeated purchases weigh more.  Customers whose few purchases were all held back
    get no row, nor does anyone if nothing was bought.
    """
    spark = purchases.sparkSession
    keep = lambda df, kind: write_table(df, new_location(spark, kind))
    counted = keep(purchases.where("customer_id IS NOT NULL AND product_id IS NOT NULL").groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).cast("float").alias("times")), "purchases")
    if counted.isEmpty():
        return Suggestions(spark.createDataFrame([], f"customer_id {purchases.schema['customer_id'].dataType.simpleString()}, rank int, product_id {purchases.schema['product_id'].dataType.simpleString()}, score double"), 0.0, {})
    numbers = {}
    for side in ("customer", "product"):
        numbered = number_rows(counted.select(f"{side}_id").distinct(), [f"{side}_id"], side)
        numbers[side] = keep(numbered.withColumn(side, F.col(side).cast("int")), f"{side}_numbers")
    bought = counted.join(numbers["product"], "product_id").join(numbers["customer"], "customer_id").select("customer", "product", "times")
    hidden = F.pmod(F.xxhash64("customer", "product", F.lit(seed)), F.lit(1000)) < int(1000 * HELD_BACK)
    bought = keep(bought.withColumn("hidden", hidden), "numbered_purchases")

    if bought.where("NOT hidden").isEmpty():
        bought = bought.withColumn("hidden", F.lit(False))
    model = ALS(rank=FACTORS, maxIter=8, regParam=0.1, implicitPrefs=True, alpha=10.0, userCol="customer", itemCol="product", ratingCol="times", seed=seed).fit(bought.where("NOT hidden"))
    products = keep(model.itemFactors.select(F.col("id").alias("product"), "features"), "product_factors")
    tastes = keep(model.userFactors.select(F.col("id").alias("customer"), F.col("features").alias("taste")), "customer_factors")
    drawn = tastes.orderBy(F.xxhash64("customer", F.lit(seed)), "customer").limit(GROUPS).select("taste").collect()
    middles = np.array([[x / (math.hypot(*r.taste) or 1.0) for x in r.taste] for r in drawn])
    mean = np.array(tastes.agg(*[F.avg(F.col("taste")[k]) for k in range(FACTORS)]).first())

    # Each customer's different products, and those among them that were held back.
    baskets = bought.groupBy("customer").agg(F.collect_set("product").alias("bought"), F.collect_set(F.when(F.col("hidden"), F.col("product"))).alias("missing"))
    customers = tastes.withColumn("nearest", _nearest(middles)("taste")).join(baskets, "customer").join(numbers["customer"], "customer")
    customers = keep(customers.select("customer_id", "taste", "nearest", "bought", "missing"), "customers")
    lists = _listed(products, np.concatenate([_drawn(middles, mean, share) for share in OWN_SHARES]))
    suggested = {share: _suggested(lists[k * len(middles) : (k + 1) * len(middles)], mean, share, count) for k, share in enumerate(OWN_SHARES)}

    known = F.array_except("bought", "missing")
    found = [F.size(F.array_intersect(suggested[share]("taste", "nearest", known)["product"], "missing")) for share in OWN_SHARES]
    tried = customers.where(F.size("missing") > 0).select(*[n.alias(f"found_{k}") for k, n in enumerate(found)])
    hits = dict(zip(OWN_SHARES, tried.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in tried.columns]).first()))
    best = max(OWN_SHARES, key=lambda share: (hits[share], -share))

    ranked = customers.select("customer_id", F.posexplode(suggested[best]("taste", "nearest", "bought")).alias("place", "s"))
    # No more products are ever suggested than the lists hold.
    names = numbers["product"].join(F.broadcast(_numbers(spark, lists)), "product")
    named = ranked.join(F.broadcast(names), F.col("s.product") == names["product"]).select("customer_id", (F.col("place") + 1).alias("rank"), "product_id", F.col("s.score").alias("score"))
    return Suggestions(named, best, hits)


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Five products for every customer of the order table that they haven't bought yet."""
    lines = read_table(spark, folder, "order_lines")
    # An item counts once, however many payments or copies its order has.
    items = lines.select(F.col("customer_unique_id").alias("customer_id"), "order_id", "order_item_id", "product_id").distinct()
    return suggest_products(items).rows.withColumnRenamed("customer_id", "customer_unique_id")
