"""Secrets in texts: known forms, and strings that look random to character models.

Two Markov models over pairs of neighbouring characters are compared: one of
random strings over the alphabets that keys are written in, one of all words and
identifiers of the corpus.  A string is a secret when the first explains it so
much better than the second that their log-likelihood ratio passes a threshold.
"""

from __future__ import annotations

from random import Random
from string import ascii_letters, ascii_uppercase, digits

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulae.llm.stored import stored
from tabulae.llm.word_columns import character_pairs, matches

ASSIGNED = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Runs of the stated characters are taken whole, so a least length can stand in the pattern.
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEXADECIMAL = r"(?<![0-9a-f])[0-9a-f]{32,}"
#: Strings that the models judge: all but plain words.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?![A-Z]?[a-z]+(?![A-Za-z0-9+/_-]))[A-Za-z0-9+/_-]{12,}"
#: Words and identifiers, which teach ordinary writing.
WORD = r"[A-Za-z0-9+/_-]{2,}"
#: Words from this length on count once, so that a key in many texts doesn't become ordinary.
LONG_WORD = 12
#: Hexadecimal in either case, base32, base62 and both kinds of base64.
ALPHABETS = (digits + "abcdef", digits + "ABCDEF", ascii_uppercase + "234567", ascii_letters + digits, ascii_letters + digits + "+/", ascii_letters + digits + "-_")
KINDS = ("assign", "access", "hex", "random")
#: Natural logarithm of how many times likelier the random model must be.
LEAST_RATIO = 12.0
_CHARACTERS = 128


def _spans(text: Column, pattern: str, kind: str) -> Column:
    """Matches as (start, order, end, found), only looked for where there is one."""
    none = F.expr("cast(array() as array<struct<start:int,end:int,found:string>>)")
    found = F.when(text.rlike(pattern), matches(text, pattern)).otherwise(none)
    return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("order"), m["end"].alias("end"), m["found"].alias("found")))


def sample_keys(of_each: int = 2000, length: int = 40, seed: int = 17) -> list[str]:
    """Strings known to be random, drawn from every alphabet; the corpus's own words are the samples of ordinary ones."""
    draw = Random(seed)
    return ["".join(draw.choices(alphabet, k=length)) for alphabet in ALPHABETS for _ in range(of_each)]


def _model(text: Column, docs: DataFrame) -> np.ndarray:
    """Log ratio of both models for each pair of characters, by first * 128 + second."""
    rest = F.when(text.rlike(ASSIGNED), F.regexp_replace(text, ASSIGNED, " ")).otherwise(text)
    words = docs.select(F.explode(F.regexp_extract_all(rest, F.lit(WORD), F.lit(0))).alias("word")).groupBy("word").count()
    words = words.where(~F.col("word").rlike(f"{ACCESS_KEY}|{HEXADECIMAL}")).withColumn("count", F.when(F.length("word") >= LONG_WORD, 1).otherwise(F.col("count")))
    pairs = words.select("count", F.explode(character_pairs(F.col("word"))).alias("pair"))
    ordinary = np.zeros((_CHARACTERS, _CHARACTERS))
    for row in pairs.groupBy("pair").agg(F.sum("count").alias("n")).collect():  # at most 66 ** 2 rows
        ordinary[ord(row.pair[0]), ord(row.pair[1])] = row.n
    random = np.zeros_like(ordinary)
    for key in sample_keys():
        codes = np.frombuffer(key.encode(), np.uint8)
        np.add.at(random, (codes[:-1], codes[1:]), 1)
    chances = [np.log((counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)) for counts in (ordinary, random)]
    return (chances[1] - chances[0]).ravel()


def _log_ratio(value: Column, model: Column) -> Column:
    return F.aggregate(character_pairs(value), F.lit(0.0), lambda total, pair: total + F.get(model, F.ascii(pair) * _CHARACTERS + F.ascii(F.substring(pair, 2, 1))))


def find_secrets(docs: DataFrame, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """Secrets of every row of ``docs`` (doc_id, text): ``known`` and ``spans``, arrays of (start, order, end).

    ``known`` has the places of the known forms, ``spans`` also those that the
    models found outside them; ``order`` is the place of the kind in ``KINDS``.
    Places are characters, the end exclusive; spans are sorted by start, then kind.
    NULL and empty texts have none.  Repeated rows get equal results.
    """
    text = F.coalesce("text", F.lit(""))
    assigned = F.filter(_spans(text, ASSIGNED, "assign"), lambda s: F.length(F.regexp_extract(s["found"], ASSIGNED, 2)) >= 8)
    known = F.array_sort(F.concat(assigned, _spans(text, ACCESS_KEY, "access"), _spans(text, HEXADECIMAL, "hex")))
    scanned = stored(docs.select("doc_id", known.alias("known"), _spans(text, CANDIDATE, "random").alias("candidates")), "possible_secrets")
    model = F.lit(_model(text, docs))

    def looks_random(s: Column) -> Column:
        inside = F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
        return ~inside & (_log_ratio(s["found"], model) >= least_ratio)

    def places(spans: Column | str) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["order"].alias("order"), s["end"].alias("end")))

    found = F.array_sort(F.concat("known", F.filter("candidates", looks_random)))
    return scanned.select("doc_id", places("known").alias("known"), places(found).alias("spans"))


def written(spans: Column | str) -> Column:
    """Spans as kind:start:end, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["order"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(spans: Column | str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["order"] == KINDS.index(kind))).cast("bigint")
