"""Hard negatives against scoring every pair, with ties, equal vectors and rows that take no part."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulae.llm import hard_negatives as hn

VECTORS = "vec_id bigint, embedding array<float>, label int, anchor_id string"


def _by_hand(rows: list[tuple], every: int) -> list[tuple]:
    usable = [(i, l, [math.floor(256 * x) for x in v]) for i, v, l, _ in rows if i is not None and l is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, label, vector in usable:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, l) for i, l, v in usable if i != anchor)
        for s, positive, _ in [x for x in scored if x[2] == label][:5]:
            band = [(i, -n) for n, i, l in scored if l != label and -30 * s <= -100 * n <= -90 * s][:10]
            out += [(anchor, positive, k + 1, i, -s, n) for k, (i, n) in enumerate(band)]
    return sorted(out)


def _rows(count: int, width: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 0.2) for _ in range(width)] for _ in range(6)]
    common = [rng.gauss(0, 0.3) for _ in range(width)]
    rows = [(k, common if k % 3 == 0 else [x + rng.gauss(0, 0.1) for x in rng.choice(centres)], rng.randrange(4), "x") for k in range(count)]
    odd = [None, [None] * width, [float("nan")] * width, [float("inf")] * width, [0.0] * width, common[:2], []]
    return rows + [(count + k, v, 1, "x") for k, v in enumerate(odd)] + [(count + 20, common, None, "x"), (None, common, 1, "x")]


@pytest.mark.parametrize("slice_bytes,block_bytes", [(64 << 20, 32 << 20), (5000, 1000)], ids=["one block", "many blocks"])
def test_every_pair_scored_by_hand(spark, monkeypatch, slice_bytes, block_bytes):
    monkeypatch.setattr(hn, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(hn, "BLOCK_BYTES", block_bytes)
    rows = _rows(300, 8, 3)
    found = hn.hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in found.collect()) == _by_hand(rows, 10)


def test_few_or_no_rows(spark):
    rows = _rows(4, 3, 1)
    few = hn.hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 2 == 0)
    assert sorted(tuple(r) for r in few.collect()) == _by_hand(rows, 2)
    assert hn.hard_negatives(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0
    assert hn.hard_negatives(spark.createDataFrame(rows, VECTORS), F.lit(False)).count() == 0


def test_lists_are_left_early_without_losing_anything():
    """One group of anchors far from most candidates scores only a part of them."""
    rng = np.random.default_rng(1)
    near, far = rng.normal(size=(500, 6)) * 0.05 + 1, rng.normal(size=(20_000, 6)) * 0.05 - 1
    vectors = np.floor(256 * np.concatenate([far, near]))
    labels, ids = np.zeros(len(vectors), int), np.arange(len(vectors))
    seen = []

    class Counted(hn._Best):
        def add(self, scores, ids):
            seen.append(len(scores))
            super().add(scores, ids)

    anchors = [(int(k), 0, [Counted(-math.inf, math.inf, 5)]) for k in ids[-3:]]
    hn._walk(anchors, vectors[-3:], (ids, labels, vectors, *hn._units(vectors)), True)
    assert sum(seen) < 3 * 3000
    for anchor, _, (best,) in anchors:
        scores = vectors @ vectors[anchor]
        scores[anchor] = -math.inf
        assert best.ids.tolist() == np.lexsort((ids, -scores))[:5].tolist()
