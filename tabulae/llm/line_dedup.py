"""Removal of lines that stand earlier in the corpus, up to one changed word.

Two lines are alike if one becomes the other by changing, adding or taking away
one word.  Every such pair is found by a join on hashes of lines with one word
left out.  Leaving each word out of each line of a corpus would multiply it, so
a cheaper test comes first: a single edit leaves the first or the last half of
the shorter line as it was.  Only lines that share such a half with a line of
fitting length give out variants, and only for words of the other half.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tabulae.llm import text_arrays as ta
from tabulae.llm.key_filter import probably_among
from tabulae.llm.stored import free_names, in_small_batches, stored

#: Shorter lines ("Yes.", "}") recur by chance and stay.
LEAST_CHARACTERS = 16
#: Lines of fewer words only match exactly: one word is much of them.
LEAST_WORDS_TO_EDIT = 10

NOT_SPACE = np.array([b not in b" \t\n\r\v\f" for b in range(256)])
PLACE = "doc_id bigint, text_key bigint, line int"
LINE = f"{PLACE}, n_words int, hash_a bigint, hash_b bigint, halves array<struct<size:int,last:boolean,half:bigint>>"
HALF = pa.struct([("size", pa.int32()), ("last", pa.bool_()), ("half", pa.int64())])


def _lines(batches: Iterator[pa.RecordBatch], least_characters: int, least_words: int) -> Iterator[pa.RecordBatch]:
    """A row for each line with words: its hashes, and those of its halves."""
    for batch in ta.slices(batches):
        data, offsets = ta.utf8(batch.column("text"))
        is_break = data == 10
        begins = np.union1d(offsets[:-1][np.diff(offsets) > 0], np.flatnonzero(is_break) + 1)
        begins = begins[begins < len(data)]
        source = np.searchsorted(offsets, begins, "right") - 1
        number = np.concatenate([[0], np.cumsum(is_break)])
        line = number[begins] - number[offsets[source]]
        # Characters: bytes that don't continue one.
        characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        n_characters = np.diff(characters[np.append(begins, len(data))])
        starts, ends, first = ta.word_ranges(data, np.append(begins, len(data)), NOT_SPACE)
        n_words = np.diff(first)
        kept = np.flatnonzero((n_words > 0) & (n_characters > least_characters))
        words = ta.byte_hasher(data)(starts, ends)
        hash_a, hash_b = ta.RangeHasher(words), ta.RangeHasher(ta.mix(words + np.uint64(1)))
        a, b, n = first[kept], first[kept + 1], n_words[kept]
        # A line of n words may be the shorter of a pair, or the longer with n - 1 in the other.
        halves = []
        for size in (n, n - 1):
            half = size // 2
            halves += [(size, False, hash_a(a, a + half)), (size, True, hash_a(b - half, b))]
        long_enough = np.flatnonzero(n >= least_words)
        sizes, last, half = (np.stack([np.broadcast_to(h[k], len(kept)) for h in halves], axis=1)[long_enough].ravel() for k in range(3))
        listed = pa.StructArray.from_arrays([pa.array(sizes.astype(np.int32)), pa.array(last.astype(bool)), pa.array(half.astype(np.uint64).view(np.int64))], fields=list(HALF))
        limits = np.concatenate([[0], np.cumsum(np.where(n >= least_words, 4, 0))]).astype(np.int32)
        taken = batch.select(["doc_id", "text_key"]).take(pa.array(source[kept]))
        columns = [pa.array(x) for x in (line[kept].astype(np.int32), n.astype(np.int32), hash_a(a, b).view(np.int64), hash_b(a, b).view(np.int64))]
        yield pa.RecordBatch.from_arrays([*taken.columns, *columns, pa.ListArray.from_arrays(limits, listed)], ["doc_id", "text_key", "line", "n_words", "hash_a", "hash_b", "halves"])


VARIANT = f"{PLACE}, variant bigint, whole boolean"


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The line without each word of its differing half, as hashed keys.

    Lines of equal length also name the place left out, so equal keys mean that
    only that word differs; otherwise the shorter line gives its whole self.
    """
    seed = np.uint64(0x9E3779B97F4A7C15)
    for batch in batches:
        texts = batch.column("line_text")
        data, offsets = ta.utf8(texts)
        starts, ends, first = ta.word_ranges(data, offsets, NOT_SPACE)
        words = ta.RangeHasher(ta.byte_hasher(data)(starts, ends))
        row, keys, whole = [], [], []
        for k, asked in enumerate(batch.column("asked").to_pylist()):
            a, b = int(first[k]), int(first[k + 1])
            for size, last, same, other in map(dict.values, asked):
                # The shared half is the last or the first size // 2 words; the edit is outside it.
                places = np.arange(a, b - size // 2) if last else np.arange(a + size // 2, b)
                before = places - a
                without = words.raw(np.full(len(places), a), places) + words.raw(places + 1, np.full(len(places), b)) * ta.powers(ta.BASE, b - a)[before]
                if b - a == size and same:
                    keys.append(ta.mix(ta.mix(without) + seed * (before + 1).astype(np.uint64)))
                    whole.append(np.zeros(len(places), bool))
                    row.append(np.full(len(places), k))
                if other:
                    found = words.raw(np.array([a]), np.array([b])) if b - a == size else without
                    keys.append(ta.mix(found))
                    whole.append(np.full(len(found), b - a == size))
                    row.append(np.full(len(found), k))
        if keys:
            taken = batch.select(["doc_id", "text_key", "line"]).take(pa.array(np.concatenate(row)))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(whole))], ["doc_id", "text_key", "line", "variant", "whole"])


def one_word_apart(a: str, b: str) -> bool:
    """Whether the word edit distance is one or none."""
    a, b = a.encode().split(), b.encode().split()
    if abs(len(a) - len(b)) > 1:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + (len(a) >= len(b)) :] == b[k + (len(b) >= len(a)) :]


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        alike = [one_word_apart(a.as_py(), b.as_py()) for a, b in zip(batch.column("line_text"), batch.column("other_text"))]
        yield batch.select(["doc_id", "text_key", "line"]).filter(pa.array(alike, pa.bool_()))


def repeated_lines(texts: DataFrame, least_characters: int = LEAST_CHARACTERS, least_words: int = LEAST_WORDS_TO_EDIT) -> DataFrame:
    """Places (doc_id, text_key, line) of lines that an earlier line equals or nearly equals.

    Earlier means a smaller doc_id, text_key or, in one text, line number (from 0).
    """
    lines = stored(in_small_batches(texts).mapInArrow(partial(_lines, least_characters=least_characters, least_words=least_words), LINE), "lines")
    place = F.struct("doc_id", "text_key", "line")
    distinct = stored(
        lines.groupBy("hash_a", "hash_b").agg(F.min(F.struct(place.alias("place"), "n_words", "halves")).alias("line"), F.count("*").alias("n")).select("hash_a", "hash_b", "line.*", "n"),
        "distinct_lines",
    )
    copied = distinct.where("n > 1").select("hash_a", "hash_b", F.col("place").alias("earliest"))
    exact = lines.join(copied, ["hash_a", "hash_b"]).where(~place.eqNullSafe(F.col("earliest"))).select("doc_id", "text_key", "line")

    halves = distinct.select("place", "n_words", F.inline("halves"))
    shared = halves.groupBy("size", "last", "half").agg(F.expr("count_if(n_words = size)").alias("short"), F.expr("count_if(n_words > size)").alias("long"))
    shared = shared.where("short > 1 or short = 1 and long > 0").select("size", "last", "half", (F.col("short") > 1).alias("same"), (F.col("long") > 0).alias("other"))
    asked = halves.join(shared, ["size", "last", "half"]).groupBy("place").agg(F.collect_list(F.struct("size", "last", "same", "other")).alias("asked"))
    asked = stored(asked.select("place.*", "asked"), "lines_to_compare")

    by_text = asked.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("line", "asked")).alias("lines"))
    (source_id,) = free_names(by_text, "source_id")
    sources = probably_among(texts, asked, "text_key").withColumnRenamed("doc_id", source_id)
    full = by_text.join(sources, by_text.doc_id.eqNullSafe(sources[source_id]) & (by_text.text_key == sources.text_key)).select("doc_id", by_text.text_key, "lines", F.split("text", "\n").alias("all"))
    full = full.select("doc_id", "text_key", "all", F.inline("lines")).select("doc_id", "text_key", "line", "asked", F.col("all")[F.col("line")].alias("line_text"))
    full = stored(full.dropDuplicates(["doc_id", "text_key", "line"]), "line_texts")

    variants = stored(full.mapInArrow(_variants, VARIANT), "line_variants").select(place.alias("place"), "variant", "whole")
    # Lines of equal length meet among themselves; a whole line meets longer ones without a word.
    first = variants.groupBy("variant").agg(
        F.min("place").alias("any"), F.max("place").alias("latest"), F.min(F.when(F.col("whole"), F.col("place"))).alias("first_whole"), F.min(F.when(~F.col("whole"), F.col("place"))).alias("first_part")
    ).where("any <> latest")
    partner = F.when(F.col("whole"), F.col("first_part")).otherwise(F.coalesce("first_whole", "first_part"))
    pairs = variants.join(first, "variant").select("place", partner.alias("other")).where("other < place").distinct()
    named = full.select(place.alias("place"), "line_text")
    texts_of_pairs = pairs.join(named, "place").join(named.toDF("other", "other_text"), "other").select("place.*", "line_text", "other_text")
    near = texts_of_pairs.mapInArrow(_verified, PLACE)
    return stored(exact.union(near).distinct(), "repeated_lines")


def _without(text: Column, gone: Column) -> Column:
    @F.arrow_udf(StringType())
    def cut(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        rest = []
        for text, gone in zip(texts, numbers):
            drop = set(gone.as_py() or ())
            rest.append("\n".join(x for k, x in enumerate(text.as_py().split("\n")) if k not in drop) if drop else None)
        return pa.array(rest, pa.string())

    # Only texts that lose a line are sent to Python, and only once, whatever filter follows.
    return F.coalesce(cut.asNondeterministic()(F.when(gone.isNotNull(), text), gone), text)


def without_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with repeated lines cut from ``text``, and ``n_lines_removed``.

    A line stays where it stands first by doc_id.  NULL and empty texts stay as
    they are; of a document that only repeats others an empty text is left.  Rows
    that repeat in id and text lose the same lines.  Other columns are kept and
    may have any names; an earlier ``n_lines_removed`` is replaced.
    """
    docs = docs.drop("n_lines_removed")
    key, gone, span_id = free_names(docs, "text_key", "gone", "line_doc_id")
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").where("text <> ''")
    found = repeated_lines(texts, **options).groupBy(F.col("doc_id").alias(span_id), F.col("text_key").alias(key)).agg(F.collect_list("line").alias(gone))
    marked = docs.join(found, docs.doc_id.eqNullSafe(found[span_id]) & (F.xxhash64(docs.text) == found[key]), "left")
    columns = [_without(F.col("text"), F.col(gone)).alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    return marked.select(*columns, F.coalesce(F.size(gone), F.lit(0)).alias("n_lines_removed"))
