"""Benchmark passages inside documents, found by an Aho-Corasick automaton.

Questions and answers are cut into windows of consecutive words; one automaton
holds all windows of a block of items and reads each document once.  Documents
and items are compared in lower case with anything but letters, digits and
characters beyond ASCII taken as a gap between words; places are mapped back to
the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulae.llm.stored import in_small_batches

WINDOW_WORDS = 10
#: Bytes of item text whose windows one automaton holds (about 60 bytes of
#: memory a byte and window); larger benchmarks are read in more blocks.
BLOCK_BYTES = 1 << 20

_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def folded_words(text: str | None) -> list[bytes]:
    """The text's words as lower-case UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLDED).split()


def windows_of(items: list[tuple[str, str | None]], width: int) -> dict[bytes, tuple[int, set[str]]]:
    """Each window as it stands in a folded text: its words and the items that have it."""
    found: dict[bytes, tuple[int, set[str]]] = {}
    for item, text in items:
        words = folded_words(text)
        n = min(width, len(words))
        for k in range(len(words) - n + 1 if n else 0):
            owners = found.setdefault(b" " + b" ".join(words[k : k + n]) + b" ", (n, set()))[1]
            if item is not None:
                owners.add(item)
    return found


@lru_cache(maxsize=1)
def _automaton(items: Broadcast, width: int) -> ahocorasick.Automaton:
    """Built once for each task of a block."""
    built = ahocorasick.Automaton()
    for window, (n, owners) in windows_of(items.value, width).items():
        built.add_word(window.decode("latin-1"), (len(window), n, tuple(owners)))
    built.make_automaton()
    return built


def _scan(batches: Iterator[pa.RecordBatch], items: Broadcast, width: int) -> Iterator[pa.RecordBatch]:
    automaton = _automaton(items, width)
    for batch in batches:
        counts, hits, owners = [], [], []
        for text, old_hits, old_owners in zip(batch.column("text"), batch.column("hits"), batch.column("items")):
            words = folded_words(text.as_py())
            # Latin-1 makes one character of each byte, so places are byte places.
            line = f" {b' '.join(words).decode('latin-1')} "
            found = list(automaton.iter(line)) if words and len(automaton) else []
            hit, named = set(old_hits.as_py() or ()), set(old_owners.as_py() or ())
            if found:
                gaps = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
                for end, (size, n, who) in found:
                    first = int(np.searchsorted(gaps, end - size + 1))
                    hit.update(range(first, first + n))
                    named.update(who)
            counts.append(len(words))
            hits.append(sorted(hit))
            owners.append(sorted(named))
        new = {"n_words": pa.array(counts, pa.int64()), "hits": pa.array(hits, pa.list_(pa.int32())), "items": pa.array(owners, pa.list_(pa.string()))}
        yield pa.RecordBatch.from_arrays([new.get(name, batch.column(name)) for name in batch.schema.names], batch.schema.names)


def original_spans(text: str | None, hits: list[int]) -> list[tuple[int, int]]:
    """Stretches of hit words as character places in the text itself."""
    wanted, spans, last = set(hits), [], None
    for k, word in enumerate(_WORD.finditer(text or "") if hits else ()):
        if k in wanted:
            if last == k - 1:
                spans[-1] = (spans[-1][0], word.end())
            else:
                spans.append(word.span())
            last = k
    return spans


def _blocks(benchmark: DataFrame, most: int) -> Iterator[list[tuple[str, str | None]]]:
    """The benchmark's items a block at a time, at least one block, if empty."""
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        block.append(tuple(row))
        size += len(row.text or "")
        if size >= most:
            yield block
            block, size = [], 0
    yield block


def find_contamination(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with ``n_words``, ``hits`` and ``items``; earlier columns of these names are replaced.

    ``hits`` are the places (words counted from 0) of words inside any window of
    ``width`` consecutive item words; an item with fewer words is one window.
    ``items`` are the item_ids found, sorted as text.  NULL and empty texts have
    no words; items without words are never found; repeated items count once and
    an item without id marks words but isn't named.  One row per row of ``docs``.
    """
    docs = in_small_batches(docs).drop("n_words", "hits", "items")
    found = docs.select("*", F.lit(0).cast("bigint").alias("n_words"), F.expr("array()").cast("array<int>").alias("hits"), F.expr("array()").cast("array<string>").alias("items"))
    for block in _blocks(benchmark, block_bytes):
        items = docs.sparkSession.sparkContext.broadcast(block)
        found = found.mapInArrow(partial(_scan, items=items, width=width), found.schema)
    return found


def without_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Those rows of ``docs`` that share no window of words with the benchmark, as they are."""
    rows = docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return find_contamination(rows, benchmark, **options).where(F.size("hits") == 0).select("row.*")
