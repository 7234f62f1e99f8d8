"""Hard negatives for training embeddings: rows of another label that an anchor scores nearly as high as its positives.

Anchors that point the same way share one list of candidates, sorted by how high any
of them can score it: for a candidate at the angle a from the group's middle, and the
outermost anchor at the angle b, nobody sees it at less than a - b.  Every anchor walks
down the list and stops as soon as no later candidate can enter its result, so
results are exact.  Scores are whole numbers, because vectors are rounded to such.

Work is dealt out in cells, one block of anchors against one slice of all rows, both
of bounded size.  Each cell keeps the best few for an anchor, and the best of these win.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulae.llm.stored import stored

#: Vectors in one cell take at most so many bytes on each side, on average.
SLICE_BYTES, BLOCK_BYTES = 64 << 20, 32 << 20
#: Directions by which anchors are grouped, found in a sample of so many anchors.
DIRECTIONS, SAMPLED_ANCHORS = 64, 4096
#: Anchors that share one list, and candidates that they score at once.
SHARING, STEP = 256, 2048
#: What rounding can add to an angle, and so to its cosine.
ANGLE_ERROR = 1e-7
FOUND = "anchor_id bigint, other_id bigint, score bigint"


def rounded(vector: Column | str, scale: int) -> Column:
    """Every component times ``scale``, rounded down to a whole number."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * float(scale)))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of one matrix; missing last components are 0."""
    lists = column.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    rows, starts = np.repeat(np.arange(len(lists)), lengths), np.cumsum(lengths) - lengths
    out = np.zeros((len(lists), width))
    out[rows, np.arange(len(rows)) - np.repeat(starts, lengths)] = lists.flatten().to_numpy()
    return out


def _units(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lengths, and vectors of length 1; a zero vector stays."""
    norms = np.sqrt((vectors**2).sum(axis=1))
    return norms, vectors / np.where(norms > 0, norms, 1)[:, None]


def _directions(sample: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Middles of groups of vectors that point the same way."""
    units = _units(sample)[1]
    middles = units[np.linspace(0, len(units) - 1, min(count, len(units))).astype(int)]
    for _ in range(rounds):
        nearest = (units @ middles.T).argmax(axis=1)
        sums = np.zeros_like(middles)
        np.add.at(sums, nearest, units)
        middles = np.where(np.abs(sums).sum(axis=1, keepdims=True) > 0, _units(sums)[1], middles)
    return middles


class _Best:
    """The highest scores of one anchor between two limits, ties by smaller id."""

    def __init__(self, low: float, high: float, most: int):
        self.low, self.high, self.most = low, high, most
        self.scores, self.ids = np.zeros(0), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        taken = (scores >= self.need()) & (scores <= self.high)
        scores, ids = np.append(self.scores, scores[taken]), np.append(self.ids, ids[taken])
        order = np.lexsort((ids, -scores))[: self.most]
        self.scores, self.ids = scores[order], ids[order]

    def need(self) -> float:
        """A candidate with a lower score can't enter."""
        return max(self.low, self.scores[-1]) if len(self.scores) == self.most else self.low


def _walk(anchors: list[tuple[int, int, list[_Best]]], vectors: np.ndarray, others: tuple, same_label: bool) -> None:
    """Fill the results of anchors (id, label, results) that share a list of the ``others``."""
    ids, labels, candidates, norms, units = others
    lengths, directions = _units(vectors)
    middle = _units(directions.sum(axis=0)[None])[1][0]
    angle = lambda x: np.arccos(np.clip(x @ middle, -1, 1))
    widest = angle(directions[lengths > 0]).max(initial=0)
    bounds = norms * (np.cos(np.maximum(0, angle(units) - widest)) + ANGLE_ERROR)
    order = np.argsort(-bounds, kind="stable")
    active = np.arange(len(anchors))
    for start in range(0, len(order), STEP):
        needs = np.array([min((best.need() for best in anchors[k][2]), default=math.inf) for k in active])
        active = active[lengths[active] * bounds[order[start]] >= needs]
        if not len(active):
            return
        part = order[start : start + STEP]
        scores = vectors[active] @ candidates[part].T
        for row, k in zip(scores, active):
            anchor, label, results = anchors[k]
            fits = ((labels[part] == label) == same_label) & (ids[part] != anchor)
            for best in results:
                best.add(row[fits], ids[part][fits])


def _cell(width: int, most: int, same_label: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Scores one block of anchors against one slice of rows."""

    def best_pairs(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        matrix = _matrix(rows["vector"], width)
        others = (rows["vec_id"].to_numpy(), rows["label"].to_numpy(), matrix, *_units(matrix))
        vectors, direction = _matrix(anchors["vector"], width), anchors["direction"].to_numpy()
        limits = [[_Best(low, high, most) for low, high in zip(a["lows"], a["highs"])] for a in anchors.select(["lows", "highs"]).to_pylist()]
        known = list(zip(anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(), limits))
        for group in np.unique(direction) if len(matrix) else ():
            members = np.flatnonzero(direction == group)
            for start in range(0, len(members), SHARING):
                some = members[start : start + SHARING]
                _walk([known[k] for k in some], vectors[some], others, same_label)
        found = {(anchor, int(i), int(s)) for anchor, _, results in known for best in results for i, s in zip(best.ids, best.scores)}
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*found) if found else ([], [], []))], names=["anchor_id", "other_id", "score"])

    return best_pairs


def _best_of(pairs: DataFrame, keys: list[str], most: int, score: str, other: str) -> DataFrame:
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), other)))
    return ranked.where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90, scale: int = 256) -> DataFrame:
    """For each anchor and positive, the highest-scoring rows of another label in a band below the positive.

    ``vectors`` has vec_id, label and embedding.  Anchors are the rows where
    ``is_anchor`` holds; their positives are the best ``positives`` other rows of
    their label.  A negative scores at least ``least`` and at most ``most`` percent of
    the positive.  Returns (anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score).

    Rows with a NULL id, label, vector or component, or one that isn't finite, take
    no part.  Vectors of different lengths are filled up with zeros.  A row is never
    its own partner, nor are others with its id.  Scores must stay below 2**53.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    rows = usable.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), rounded("embedding", scale).alias("vector"), is_anchor.alias("anchor"))
    rows = stored(rows, "vectors")
    size = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if("anchor").alias("anchors"), F.coalesce(F.max(F.size("vector")), F.lit(0)).alias("width")).first()
    width = max(1, size.width)
    slices = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(size.rows * width * 8 / SLICE_BYTES))
    blocks = max(1, math.ceil(size.anchors * width * 8 / BLOCK_BYTES))

    anchors = rows.where("anchor").drop("anchor")
    sample = anchors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLED_ANCHORS).select("vector").toArrow()
    middles = _directions(_matrix(sample["vector"], width), DIRECTIONS) if len(sample) else np.zeros((1, width))

    def with_direction(batches):
        for batch in batches:
            nearest = (_matrix(pa.chunked_array([batch["vector"]]), width) @ middles.T).argmax(axis=1)
            yield batch.append_column("direction", pa.array(nearest, pa.int64()))

    grouped = stored(anchors.mapInArrow(with_direction, "vec_id bigint, label bigint, vector array<bigint>, direction bigint"), "anchors")

    def in_cells(limited: DataFrame, count: int, same_label: bool) -> DataFrame:
        """Every cell's best rows for each anchor (with arrays ``lows`` and ``highs``)."""
        every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        ours = limited.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("slice", every(slices))
        theirs = rows.drop("anchor").withColumn("slice", F.pmod(F.xxhash64("vec_id"), F.lit(slices)).cast("int")).withColumn("block", every(blocks))
        cells = ours.groupBy("block", "slice").cogroup(theirs.groupBy("block", "slice"))
        return cells.applyInArrow(_cell(width, count, same_label), FOUND)

    whole = {"lows": F.array(F.lit(float("-inf"))), "highs": F.array(F.lit(float("inf")))}
    near = stored(_best_of(in_cells(grouped.withColumns(whole), positives, True), ["anchor_id"], positives, "score", "other_id"), "positives")
    near = near.select("anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"))

    # A band below a negative score would be empty.
    bands = near.where("positive_score >= 0").groupBy("anchor_id").agg(F.collect_set("positive_score").alias("scores"))
    percent = lambda rounding, share: F.transform("scores", lambda s: rounding(s * share / 100.0).cast("double"))
    limited = grouped.join(bands, F.col("vec_id") == F.col("anchor_id")).withColumns({"lows": percent(F.ceil, least), "highs": percent(F.floor, most)})
    far = in_cells(limited.drop("anchor_id", "scores"), negatives, False).select("anchor_id", F.col("other_id").alias("negative_id"), F.col("score").alias("negative_score"))
    in_band = (F.col("negative_score") * 100 >= F.col("positive_score") * least) & (F.col("negative_score") * 100 <= F.col("positive_score") * most)
    pairs = near.join(far, "anchor_id").where(in_band)
    best = _best_of(pairs, ["anchor_id", "positive_id"], negatives, "negative_score", "negative_id")
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
