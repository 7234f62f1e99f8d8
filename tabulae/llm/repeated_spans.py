"""Passages of many bytes that occur more than once, found exactly by suffix order.

Sorting every suffix of a corpus in one place is impossible, and needless: two
equal passages of ``length`` bytes have the same smallest hash among the shorter
strings inside them.  Neighbouring places with the same smallest hash form a
run, and runs are grouped by that hash, so equal passages always meet in one
group.  Within a group all suffixes are sorted by their first ``length`` bytes,
equal ones by place.  The factor of a suffix (the longest string there that also
starts at an earlier place) is then shared with its neighbour in that order, and
it reaches ``length`` exactly if the two are equal so far.

A passage shorter than ``length`` can be so common that its group fits no task.
Such groups are divided again by hashes of longer strings, up to ``length``.

Passages can be counted in words as well: a text is then the sequence of its
words' 32-bit hashes, and goes the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulae.llm import text_arrays as ta
from tabulae.llm.stored import free_names, in_small_batches, stored

LENGTH = 400
#: Groups of more different runs than this are divided further.
GROUP_RUNS = 2000
#: Bytes whose suffixes are sorted at once; groups are never cut.
SORTED_BYTES = 1 << 20

#: Bytes of a word's hash in texts taken word by word.
HASH_BYTES = 4
_IN_WORD = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])

PLACE = "doc_id bigint, text_key bigint, at int"
RUN = f"{PLACE}, start int, stop int, inner boolean, gram bigint, body bigint"


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbours."""
    span, least = 1, values
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    rest = width - span
    return np.minimum(least[: len(least) - rest], least[rest:]) if rest else least


def _word_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same texts with the hashes of their words, end to end, as ``data``."""
    for batch in ta.slices(batches, ("data",)):
        data, offsets = ta.utf8(batch.column("data"))
        starts, ends, first = ta.word_ranges(data, offsets, _IN_WORD)
        hashes = ta.byte_hasher(data)(starts, ends).astype(np.uint32)
        column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(first.astype(np.int64) * HASH_BYTES), pa.py_buffer(hashes)])
        yield pa.RecordBatch.from_arrays([*batch.select(["doc_id", "text_key", "at"]).columns, column.cast(pa.binary())], ["doc_id", "text_key", "at", "data"])


def _elements(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts' elements of ``width`` bytes end to end, and where each text begins."""
    data, offsets = ta.utf8(column)
    return data.view(f"u{width}"), offsets // width


def _runs(batches: Iterator[pa.RecordBatch], length: int, gram: int, width: int) -> Iterator[pa.RecordBatch]:
    """Runs of passages with one smallest hash: elements start to stop of the text.

    ``inner`` says that the smallest hash recurs, so the run may repeat itself.
    """
    for batch in ta.slices(batches, ("data",)):
        data, offsets = _elements(batch.column("data"), width)
        if len(data) < length:
            continue
        hasher = ta.byte_hasher(data) if width == 1 else ta.RangeHasher(ta.mix(data.astype(np.uint64)))
        places = np.arange(len(data) - gram + 1)
        grams = hasher(places, places + gram)
        least = _window_minimum(grams, length - gram + 1)
        text = np.repeat(np.arange(batch.num_rows), np.diff(offsets))[: len(least)]
        whole = np.flatnonzero(places[: len(least)] + length <= offsets[text + 1])
        if not len(whole):
            continue
        value = least[whole]
        new = np.concatenate([[True], (np.diff(value) != 0) | (np.diff(whole) != 1)])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(whole)) - 1
        recurs = np.concatenate([[0], np.cumsum(grams[whole] == value)])
        start, stop, source = whole[first], whole[last] + length, text[whole[first]]
        taken = batch.select(["doc_id", "text_key", "at"]).take(pa.array(source))
        columns = [
            pa.array((start - offsets[source]).astype(np.int32)),
            pa.array((stop - offsets[source]).astype(np.int32)),
            pa.array(recurs[last] > recurs[first]),
            pa.array(value[first].view(np.int64)),
            pa.array(hasher(start, stop).view(np.int64)),
        ]
        yield pa.RecordBatch.from_arrays([*taken.columns, *columns], ["doc_id", "text_key", "at", "start", "stop", "inner", "gram", "body"])


def factors(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``starts`` (ascending): do its ``length`` elements start earlier too, and later too?

    Ranks by the first 8 bytes are doubled until they cover ``length``.
    """
    padded = np.concatenate([data, np.zeros(length + 8, data.dtype)])
    ranks, covered = np.zeros(len(data), np.uint64), min(8 // data.itemsize, length)
    for k in range(covered):
        ranks = (ranks << np.uint64(8 * data.itemsize)) | padded[k : k + len(data)]
    places = np.arange(len(data))
    while True:
        ranks = np.unique(ranks, return_inverse=True)[1].astype(np.uint64)
        step = min(covered, length - covered)
        if covered + step == length:
            places = starts
        beyond = np.minimum(places + step, len(data) - 1)
        ranks = (ranks[places] << np.uint64(32)) | ranks[beyond]
        covered += step
        if covered == length:
            break
    order = np.argsort(ranks, kind="stable")
    same = np.diff(ranks[order]) == 0
    earlier, later = np.zeros(len(starts), bool), np.zeros(len(starts), bool)
    earlier[order[1:]] = same
    later[order[:-1]] = same
    return earlier, later


def _spans_of_groups(table: pa.Table, length: int, width: int) -> Iterator[pa.RecordBatch]:
    data, offsets = _elements(table.column("data").combine_chunks(), width)
    sizes = np.diff(offsets)
    n_starts = sizes - length + 1
    source = np.repeat(np.arange(len(sizes)), n_starts)
    inside = np.arange(len(source)) - np.repeat(np.cumsum(n_starts) - n_starts, n_starts)
    earlier, later = factors(data, offsets[source] + inside, length)
    for chosen, before in ((earlier, True), (later & ~earlier, False)):
        places = np.flatnonzero(chosen)
        if not len(places):
            continue
        new = np.concatenate([[True], (np.diff(places) != 1) | (np.diff(source[places]) != 0)])
        first = places[new]
        last = np.append(places[np.flatnonzero(new)[1:] - 1], places[-1])
        runs = table.select(["doc_id", "text_key", "at"]).take(pa.array(source[first]))
        base = runs.column("at").to_numpy()
        yield from pa.table(
            [runs.column("doc_id"), runs.column("text_key"), pa.array((base + inside[first]).astype(np.int32)),
             pa.array((base + inside[last] + length).astype(np.int32)), pa.array(np.full(len(first), before))],
            ["doc_id", "text_key", "start", "stop", "earlier"],
        ).to_batches()


def _sorted_groups(batches: Iterator[pa.RecordBatch], length: int, width: int) -> Iterator[pa.RecordBatch]:
    """Takes rows by group and sorts the suffixes of as many whole groups as fit."""
    held, size = [], 0
    for batch in ta.slices(batches, ("data",), SORTED_BYTES // 4):
        size += batch.nbytes
        held.append(batch)
        if size >= SORTED_BYTES:
            table = pa.Table.from_batches(held).combine_chunks()
            groups = table.column("gram").to_numpy()
            cut = int(np.searchsorted(groups, groups[-1]))
            if cut:
                yield from _spans_of_groups(table.slice(0, cut), length, width)
            held = table.slice(cut).to_batches()
            size = sum(x.nbytes for x in held)
    if held:
        yield from _spans_of_groups(pa.Table.from_batches(held), length, width)


def repeated_spans(texts: DataFrame, length: int = LENGTH, group_runs: int = GROUP_RUNS, width: int = 1) -> DataFrame:
    """Every passage of ``length`` elements or more that also starts elsewhere, in the same text or another.

    ``texts``: doc_id, text_key (tells texts with one doc_id apart), at (0), data,
    whose elements have ``width`` bytes each.
    Returns doc_id, text_key, start, stop (elements, may overlap) and ``earlier``:
    whether a copy comes before it by doc_id, text_key and place.
    """
    gram, found = length // 2, None
    while True:
        all_runs = stored(in_small_batches(texts).mapInArrow(partial(_runs, length=length, gram=gram, width=width), RUN), "runs")
        again = all_runs.groupBy("gram").agg(F.count("*").alias("n"), F.bool_or("inner").alias("inner")).where("n > 1 or inner").select("gram")
        runs = stored(all_runs.join(again, "gram", "left_semi"), "repeated_runs")

        place = F.struct("doc_id", "text_key", "at", "start")
        bodies = stored(
            runs.groupBy("gram", "body").agg(F.count("*").alias("n"), F.min(F.struct(place.alias("place"), "stop")).alias("first"), F.bool_or("inner").alias("inner")),
            "run_bodies",
        )
        copied = bodies.where("n > 1").select("gram", "body", "first.place")
        spans = runs.join(copied, ["gram", "body"]).select(
            "doc_id", "text_key", (F.col("at") + F.col("start")).alias("start"), (F.col("at") + F.col("stop")).alias("stop"),
            (~place.eqNullSafe(F.col("place"))).alias("earlier"),
        )

        groups = bodies.groupBy("gram").agg(F.count("*").alias("bodies"), F.bool_or("inner").alias("inner")).where("bodies > 1 or inner")
        wanted = bodies.select("gram", "first.place.*", "first.stop").join(groups.select("gram", "bodies"), "gram")
        (source_id,) = free_names(wanted, "source_id")
        sources = texts.withColumnRenamed("doc_id", source_id)
        pieces = stored(
            wanted.join(sources, wanted.doc_id.eqNullSafe(sources[source_id]) & (wanted.text_key == sources.text_key) & (wanted["at"] == sources["at"]))
            .select("gram", "bodies", "doc_id", wanted.text_key, (wanted["at"] + F.col("start")).alias("at"), F.expr(f"substring(data, start * {width} + 1, (stop - start) * {width})").alias("data"))
            .dropDuplicates(["gram", "doc_id", "text_key", "at"]),
            "pieces",
        )
        small = pieces.where(F.col("bodies") <= (group_runs if gram < length else 1 << 62))
        ordered = small.repartition("gram").sortWithinPartitions("gram", "doc_id", "text_key", "at")
        spans = stored(
            spans.union(ordered.mapInArrow(partial(_sorted_groups, length=length, width=width), "doc_id bigint, text_key bigint, start int, stop int, earlier boolean")),
            "repeated_spans",
        )
        found = spans if found is None else found.union(spans)
        texts = pieces.where(F.col("bodies") > group_runs).select("doc_id", "text_key", "at", "data").distinct()
        if gram == length or texts.isEmpty():
            return found
        gram = (gram + length + 1) // 2


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for data, spans, word_spans in zip(batch.column("data"), batch.column("spans"), batch.column("word_spans")):
            text, kept, end, removed, n = data.as_py() or b"", [], 0, 0, 0
            for span in sorted((s["start"], s["stop"]) for s in spans.as_py() or ()):
                if span[0] > end or not n:
                    kept.append(text[end : span[0]])
                    n += 1
                    end = span[0]
                removed += max(0, span[1] - end)
                end = max(end, span[1])
            words = last = 0
            for start, stop in sorted((s["start"], s["stop"]) for s in word_spans.as_py() or ()):
                words += max(0, stop - max(start, last))
                last = max(last, stop)
            rows.append((b"".join([*kept, text[end:]]), len(text), removed, n, words))
        kept, *counts = zip(*rows) if rows else ((),) * 5
        out = [pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in counts)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *out], ["doc_id", "kept", "n_bytes", "n_removed", "n_spans", "n_repeated_words"])


def without_repeats(docs: DataFrame, length: int = LENGTH, keep_first: bool = True, group_runs: int = GROUP_RUNS, passage_words: int | None = None) -> DataFrame:
    """Each document's bytes without passages of ``length`` bytes that also start elsewhere.

    Returns doc_id, kept (binary: a cut may split a character), n_bytes,
    n_removed and n_spans (removed stretches), one row per row of ``docs``.
    ``keep_first`` keeps a passage where it occurs first by doc_id; otherwise all
    its places go.  NULL is an empty text.  Rows that repeat in id and text are
    copies of each other, all equally first.

    With ``passage_words``, n_repeated_words follows: words in passages of so many
    words that also start elsewhere, whatever white space lies between the words.
    These are only counted, at all their places, and may be shorter than ``length``.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.lit(0).alias("at"), F.col("text").cast("binary").alias("data"))
    spans = repeated_spans(texts.where(F.octet_length("data") >= length), length, group_runs)
    if keep_first:
        spans = spans.where("earlier")
    spans = spans.withColumn("of_words", F.lit(False))
    if passage_words:
        # n words have 2 n - 1 bytes at least.
        hashes = in_small_batches(texts.where(F.octet_length("data") >= 2 * passage_words - 1)).mapInArrow(_word_hashes, texts.schema)
        of_words = repeated_spans(hashes.where(F.octet_length("data") >= HASH_BYTES * passage_words), passage_words, group_runs, HASH_BYTES)
        spans = spans.union(of_words.withColumn("of_words", F.lit(True)))
    place = F.struct("start", "stop")
    by_text = spans.groupBy(F.col("doc_id").alias("span_id"), F.col("text_key").alias("span_key")).agg(
        F.collect_set(F.when(~F.col("of_words"), place)).alias("spans"), F.collect_set(F.when(F.col("of_words"), place)).alias("word_spans")
    )
    whole = texts.join(by_text, texts.doc_id.eqNullSafe(by_text.span_id) & (texts.text_key == by_text.span_key), "left").select("doc_id", "data", "spans", "word_spans")
    cut = whole.mapInArrow(_cut, "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint, n_repeated_words bigint")
    return cut if passage_words else cut.drop("n_repeated_words")
