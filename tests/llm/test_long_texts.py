"""Scans of texts with very many or very long matches: right, and without time that grows with their square."""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from tabulae.llm import license_scan, secret_scan
from tabulae.llm.word_columns import character_pairs, matches


def test_places_of_many_matches(spark):
    rng = random.Random(3)
    texts = ["", "none", "ab", *["".join(rng.choice("ab ñ") for _ in range(n)) for n in (300, 700, 5000)], "a " * 256, "a " * 512]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = rows.select("id", matches(F.col("text"), "a+b?").alias("m"), character_pairs(F.col("text")).alias("pairs")).collect()
    for r in found:
        assert [tuple(m) for m in r.m] == [(*m.span(), m[0]) for m in re.finditer("a+b?", texts[r.id])]
        assert r.pairs == [texts[r.id][k : k + 2] for k in range(len(texts[r.id]) - 1)]


def test_a_megabyte_takes_seconds(spark):
    rng = random.Random(5)
    # Made-up identifiers, licence mentions and one long run of letters and digits.
    names = " ".join("".join(rng.choice("abcdefgh_") for _ in range(14)) for _ in range(40_000))
    licences = "released under the MIT License and the Apache License 2.0. " * 12_000
    blob = "".join(rng.choice("ABCdef0123") for _ in range(400_000))
    rows = spark.createDataFrame([(1, names), (2, licences), (3, blob)], "doc_id int, text string")
    started = time.monotonic()
    found = {r.doc_id: len(r.detections) for r in license_scan.find_licences(rows).collect()}
    assert found[2] >= 24_000 and found[1] == 0
    spans = {r.doc_id: len(r.spans) for r in secret_scan.find_secrets(rows).collect()}
    assert set(spans) == {1, 2, 3}
    assert time.monotonic() - started < 240
