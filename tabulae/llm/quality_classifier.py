"""Text quality from heuristic labellers whose accuracies are estimated, not assumed.

Each labeller looks at one signal and says good, bad or nothing.  Expectation
maximisation over how often each combination of votes occurs finds how reliable
each labeller is, and from that the probability that a text is good.  These
probabilities train a linear scorer on hashed character trigrams and the signals,
which also judges texts on which the labellers are silent.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from tabulae.llm import text_arrays as ta
from tabulae.llm.stored import free_names, in_small_batches, stored

#: signal: (good up to, bad from).  Between the two a labeller says nothing.
LABELLERS = {
    "symbols": (0.01, 0.05),
    "capitals": (0.15, 0.5),
    "marks": (0.06, 0.15),
    "repeats": (0.3, 0.6),
    "doubled_words": (0.02, 0.1),
    "odd_word_ends": (0.02, 0.15),
}
HASHED = 512
#: Texts that the scorer is fitted on, at most about this many; the labellers see all.
TRAINING_TEXTS = 10_000

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>~^=_{}[]\\@"))
_CAPITALS = np.array([65 <= b <= 90 for b in range(256)])
_LETTERS = np.array([65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)])
_NOT_SPACE = np.array([b not in b" \t\n\r\v\f" for b in range(256)])
_MARKS = _NOT_SPACE & ~_LETTERS & ~_SYMBOLS & ~np.isin(np.arange(256), list(b"0123456789"))


def signals(column: pa.Array) -> np.ndarray:
    """Shares between 0 and 1, a column for each labeller; NaN where a text has no words."""
    data, offsets = ta.utf8(column)
    starts, ends, first = ta.word_ranges(data, offsets, _NOT_SPACE)
    text = np.repeat(np.arange(len(column)), np.diff(first))
    words, size = np.diff(first).astype(float), np.diff(offsets).astype(float)

    def share(flags: np.ndarray, of: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets]) / of

    symbol, letter = _SYMBOLS[data], _LETTERS[data]
    with np.errstate(divide="ignore", invalid="ignore"):
        word = ta.byte_hasher(data, fold_case=True)(starts, ends)
        doubled = np.concatenate([[False], (word[1:] == word[:-1]) & (text[1:] == text[:-1])])[: len(word)]
        keys = np.sort((text.astype(np.uint64) << np.uint64(44)) | (word >> np.uint64(20)))
        distinct = np.bincount((keys[np.diff(keys, prepend=~keys[:1]) != 0] >> np.uint64(44)).astype(np.int64), minlength=len(column))
        # Texts repeat common words as they grow, about with the square root of their length.
        expected = np.minimum(words, 4 * np.sqrt(words))
        last = data[ends - 1]
        ends_oddly = np.bincount(text, _SYMBOLS[last] | (last == 33), len(column))
        found = [
            share(symbol, size),
            share(_CAPITALS[data], np.maximum(share(letter, 1), 1)),
            share(_MARKS[data], size),
            np.clip(1 - distinct / expected, 0, 1),
            np.bincount(text, doubled, len(column)) / words,
            ends_oddly / words,
        ]
        return np.where(words[:, None] > 0, np.stack(found, axis=1), np.nan)


def votes(found: np.ndarray) -> np.ndarray:
    """1 good, -1 bad, 0 nothing."""
    good, bad = np.array(list(LABELLERS.values())).T
    return (found <= good).astype(np.int64) - (found >= bad)


def features(column: pa.Array) -> np.ndarray:
    """Shares of hashed byte trigrams, scaled, and the signals; a row for each text."""
    data, offsets = ta.utf8(column)
    folded = np.where(_CAPITALS[data], 65, np.where(_LETTERS[data], 97, data)).astype(np.uint64)
    text = np.repeat(np.arange(len(column)), np.diff(offsets))
    counts = np.zeros((len(column), HASHED))
    if len(data) > 2:
        grams = folded[:-2] << np.uint64(16) | folded[1:-1] << np.uint64(8) | folded[2:]
        inside = text[:-2] == text[2:]
        slots = text[:-2] * HASHED + (ta.mix(grams) % np.uint64(HASHED)).astype(np.int64)
        counts = np.bincount(slots[inside], minlength=counts.size).reshape(counts.shape)
    shares = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
    return np.hstack([shares, np.nan_to_num(signals(column))])


def _by_slices(column: pa.Array, function) -> list[np.ndarray]:
    batch = pa.RecordBatch.from_arrays([column], ["text"])
    return [function(part.column(0)) for part in ta.slices([batch])]


@F.arrow_udf(IntegerType())
def vote_code(column: pa.Array) -> pa.Array:
    """All labellers' votes as one number in base 3; NULL for texts without words."""
    found = np.concatenate([np.zeros((0, len(LABELLERS))), *_by_slices(column, signals)])
    codes = (votes(found) + 1) @ 3 ** np.arange(len(LABELLERS))
    return pa.array(codes.astype(np.int32), mask=np.isnan(found[:, 0]))


# Filters on this column then use it as it is; otherwise Spark would compute it for them once more.
vote_code = vote_code.asNondeterministic()


@F.arrow_udf(ArrayType(DoubleType()))
def feature_array(column: pa.Array) -> pa.Array:
    rows = np.concatenate([np.zeros((0, HASHED + len(LABELLERS))), *_by_slices(column, features)])
    return pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32), pa.array(rows.ravel()))


def estimate_accuracies(cast: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that a text is good, for each distinct row of votes.

    ``counts`` says how many texts cast such votes.  Labellers count as
    independent given the text's quality; each has its own chance of every vote
    for good and for bad texts, and one text of each kind is added to what is seen.
    """
    kinds = np.stack([cast == v for v in (-1, 0, 1)], axis=2).astype(float)
    good = 1 / (1 + np.exp(-cast.sum(axis=1).astype(float)))
    # A single bad sign is worth more than a good one: most labellers look for one fault.
    good = np.where((cast < 0).any(axis=1), 0.2, good)
    for _ in range(rounds):
        weights = np.stack([counts * (1 - good), counts * good])
        chance = np.einsum("qn,nlv->qlv", weights, kinds) + 1
        chance /= chance.sum(axis=2, keepdims=True)
        prior = (weights.sum(axis=1) + 1) / (counts.sum() + 2)
        bad_log, good_log = np.log(prior)[:, None] + np.einsum("nlv,qlv->qn", kinds, np.log(chance))
        new = 1 / (1 + np.exp(np.clip(bad_log - good_log, -500, 500)))
        if np.abs(new - good).max(initial=0) < 1e-6:
            break
        good = new
    return good


def drawn_of_each(texts: np.ndarray, most: int) -> np.ndarray:
    """Share to draw of each kind of ``texts``: small kinds whole, as many as still fit of each other one."""
    shares, left = np.ones(len(texts)), float(most)
    order = np.argsort(texts, kind="stable")
    for k, kind in enumerate(order):
        shares[kind] = min(1.0, left / (len(order) - k) / texts[kind])
        left -= shares[kind] * texts[kind]
    return shares


def train_scorer(docs: DataFrame, training_texts: int = TRAINING_TEXTS) -> tuple[np.ndarray, float]:
    """Weights and intercept of the linear scorer fitted to all labellers' opinions of ``docs``.

    It is fitted on different texts of every combination of votes, so rare faults
    are in it however large the corpus is; weights restore how common each
    combination is.  Without texts of both kinds the scorer finds every text good
    (or bad).
    """
    spark = docs.sparkSession
    coded = stored(in_small_batches(docs).select(vote_code("text").alias("code"), F.xxhash64("text").alias("draw")).where("code is not null"), "votes")
    different = coded.groupBy("code", "draw").count()
    seen = different.groupBy("code").agg(F.sum("count").alias("count"), F.count("*").alias("texts")).orderBy("code").toPandas()  # at most 3 ** labellers rows
    codes, counts = seen["code"].to_numpy(np.int64), seen["count"].to_numpy(float)
    cast = codes[:, None] // 3 ** np.arange(len(LABELLERS)) % 3 - 1
    good = estimate_accuracies(cast, counts)
    # Draw texts by their hash, so that a lost task draws the same again.
    texts = seen["texts"].to_numpy(float)
    shares = drawn_of_each(texts, training_texts)
    last = [int(-(1 << 63) + share * ((1 << 64) - 1025)) for share in shares]
    weights = np.abs(2 * good - 1) * counts / (texts * shares)
    opinions = spark.createDataFrame([(int(c), float(g > 0.5), float(w), x) for c, g, w, x in zip(codes, good, weights, last)], "code int, label double, weight double, last bigint")
    drawn = coded.join(F.broadcast(opinions), "code").where("draw <= last").select("draw", "label", "weight").dropDuplicates(["draw"])
    rows = docs.where("text is not null").withColumn("draw", F.xxhash64("text")).join(F.broadcast(drawn), "draw").dropDuplicates(["draw"])
    rows = stored(rows.select("label", "weight", feature_array("text").alias("features")), "training_texts")
    kinds = [r.label for r in rows.select("label").distinct().collect()]
    if len(kinds) < 2:
        return np.zeros(HASHED + len(LABELLERS)), 10.0 if kinds != [0.0] else -10.0
    model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=50).fit(rows.withColumn("features", array_to_vector("features")))
    return model.coefficients.toArray(), model.intercept


def quality(text: Column, scorer: tuple[np.ndarray, float]) -> Column:
    """Probability that the text is good; 0 for texts without words, NULL included."""
    weights, intercept = scorer

    @F.arrow_udf(DoubleType())
    def score(column: pa.Array) -> pa.Array:
        rows = _by_slices(column, lambda part: np.where(np.isnan(signals(part)[:, 0]), 0, 1 / (1 + np.exp(-(features(part) @ weights + intercept)))))
        return pa.array(np.concatenate([np.zeros(0), *rows]))

    return score.asNondeterministic()(text)


def with_quality(docs: DataFrame, least: float = 0.5, training_texts: int = TRAINING_TEXTS) -> DataFrame:
    """``docs`` with ``quality`` (0 to 1) and ``accepted`` (``least`` or more), learnt from ``docs`` itself.

    Other columns are kept and may have any names; earlier ones of these two names
    are replaced.  Repeated rows get the same score.
    """
    docs = docs.drop("quality", "accepted")
    (score,) = free_names(docs, "score")
    scored = docs.withColumn(score, quality(F.col("text"), train_scorer(docs.select("text"), training_texts)))
    return scored.select(*[F.col(f"`{c}`") for c in docs.columns], F.col(score).alias("quality"), (F.col(score) >= least).alias("accepted"))
