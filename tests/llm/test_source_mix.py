"""Targets of a mix against filling sources step by step, and what the mix takes."""

from __future__ import annotations

import collections
import random

import pytest
from pyspark.sql import functions as F

from tabulae.llm import source_mix
from tests.llm.corpus import documents, odd_texts, prose


def _filled(sizes: dict, weights: dict, total: float, most: float) -> dict:
    """Share by weight; full sources stop, the others share again, until none is above its limit."""
    full: set = set()
    while True:
        rest, weight = total - sum(most * sizes[k] for k in full), sum(weights[k] for k in sizes if k not in full)
        wanted = {k: most * sizes[k] if k in full else rest * weights[k] / weight for k in sizes}
        over = {k for k in sizes if k not in full and wanted[k] > most * sizes[k]}
        if not over:
            return wanted
        full |= over


@pytest.mark.parametrize("seed", range(4))
def test_targets(spark, seed):
    rng = random.Random(seed)
    sizes = {name: rng.choice([0, 5, 90, 1000, 20000]) + rng.randint(0, 9) for name in [None, "a", "B", "é", "z", "zz", "b"][: 3 + seed]}
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weights = {name: (5, 2, 1)[k % 3] for k, name in enumerate(names)}
    found = source_mix.targets(spark.createDataFrame(list(sizes.items()), "source string, size bigint"), (5, 2, 1), 1.5, 2)
    assert {r.source: r.target for r in found.collect()} == pytest.approx(_filled(sizes, weights, 1.5 * sum(sizes.values()), 2))


def test_mix_comes_near_its_targets_and_repeats_itself(spark):
    rng = random.Random(2)
    texts = [prose(k, rng.choice([5, 20, 60, 200])) for k in range(600)]
    sources = [None if k % 9 == 0 else "hot" if k % 3 else f"s{k % 5}" for k in range(600)]
    rows = spark.createDataFrame([(k, t, s, "x") for k, (t, s) in enumerate(zip(texts, sources))], "doc_id bigint, text string, source string, copies string")
    found = source_mix.with_copies(rows).collect()
    assert sorted(found) == sorted(source_mix.with_copies(rows.repartition(7)).collect())
    assert {r.doc_id: r.size for r in found} == {k: len(t.split()) for k, t in enumerate(texts)}
    assert {r.copies for r in found} <= {0, 1, 2}
    taken, target, longest = collections.Counter(), {}, collections.Counter()
    for r in found:
        taken[r.source] += r.copies * r.size
        target[r.source], longest[r.source] = r.target, max(longest[r.source], r.size)
    assert all(abs(taken[s] - target[s]) <= longest[s] for s in target)
    mixed = source_mix.mixed(rows)
    assert mixed.columns == rows.columns
    assert collections.Counter(r.doc_id for r in mixed.collect()) == {r.doc_id: r.copies for r in found if r.copies}


def test_odd_rows(spark):
    rows = documents(spark, [*odd_texts(), "no id"], [*range(11), None]).withColumn("source", F.lit(None).cast("string"))
    found = source_mix.with_copies(rows.union(rows)).collect()
    assert len(found) == 24 and all(r["size"] == 0 for r in found if r.doc_id in (0, 1, 2, 9))
    assert source_mix.with_copies(rows.limit(0)).count() == 0
    wordless = source_mix.with_copies(rows.where("doc_id < 3")).collect()
    assert [(r.target, r.copies) for r in wordless] == [(0.0, 0)] * 3
