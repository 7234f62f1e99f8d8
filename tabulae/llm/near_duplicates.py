"""Near-duplicate documents by ProbMinHash signatures of weighted word shingles.

A shingle is five consecutive words, its weight how often the document has it.
Each shingle sends arrivals of a Poisson process whose rate is its weight; every
arrival falls on one of the signature's slots, and a slot keeps the shingle that
arrives first.  Two documents agree on a slot with the probability Jaccard
similarity of their weighted shingles.  Arrivals are followed only until all
slots are taken, so long texts cost one number per shingle and little more.

Slots are joined into bands; texts alike in a band are candidates, and their
exact similarity decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulae.llm import text_arrays as ta
from tabulae.llm.components import connected_components
from tabulae.llm.key_filter import probably_among
from tabulae.llm.stored import free_names, in_small_batches, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: With 20 bands of 5 slots a pair at similarity 0.8 meets in some band with
#: probability 0.9996, one at 0.3 with probability 0.05.
BANDS = 20
BAND_SLOTS = 5
EMPTY_SLOT = 0xFFFFFFFF
#: At most so many texts, and so many bytes of them, are compared with as many others at once.
BLOCK_TEXTS = 512
BLOCK_BYTES = 4 << 20
#: Each group's most central texts, which are compared with all others of the group first.
HUBS = 3


def _shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every shingle and its text's index; texts under five words have one."""
    data, offsets = ta.utf8(column)
    starts, ends, first = ta.word_ranges(data, offsets, ta.WORD_BYTES)
    n_words = np.diff(first)
    words = ta.RangeHasher(ta.byte_hasher(data, fold_case=True)(starts, ends))
    counts = np.where(n_words > 0, np.maximum(n_words - SHINGLE_WORDS + 1, 1), 0)
    text = np.repeat(np.arange(len(column)), counts)
    begin = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + first[text]
    return words(begin, np.minimum(begin + SHINGLE_WORDS, first[text + 1])), text


def _weighted(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: text's index, 44-bit shingle, weight."""
    hashes, text = _shingles(column)
    keys = np.sort((text.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20)))
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]) != 0)
    weights = np.diff(first, append=len(keys))
    return (keys[first] >> np.uint64(44)).astype(np.int64), keys[first] & np.uint64((1 << 44) - 1), weights


def _uniform(numbers: np.ndarray) -> np.ndarray:
    return ((numbers >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)


def signatures(column: pa.Array, slots: int) -> np.ndarray:
    """One row of ``slots`` numbers per text; ``EMPTY_SLOT`` throughout where a text has no words."""
    n = len(column)
    text, shingle, weight = _weighted(column)
    total = np.bincount(text, weight, n)
    best = np.full(n * slots, np.iinfo(np.uint64).max, np.uint64)
    # All slots of most texts are taken by this time; the others' time is doubled.
    until = slots * (np.log(slots) + 2) / np.maximum(total, 1)
    key = ta.mix(shingle)
    arrival = -np.log(_uniform(key)) / weight
    while len(text):
        now = np.flatnonzero(arrival < until[text])
        while len(now):
            key[now] = ta.mix(key[now] + np.uint64(0x9E3779B97F4A7C15))
            slot = text[now] * slots + (key[now] % np.uint64(slots)).astype(np.int64)
            # Arrival times are positive, so their bits sort as they do; the shingle fills the rest.
            when = arrival[now].astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
            np.minimum.at(best, slot, when | (shingle[now] & np.uint64(EMPTY_SLOT)))
            key[now] = ta.mix(key[now] + np.uint64(0x9E3779B97F4A7C15))
            arrival[now] -= np.log(_uniform(key[now])) / weight[now]
            now = now[arrival[now] < until[text[now]]]
        open_texts = (best.reshape(n, slots) == np.iinfo(np.uint64).max).any(axis=1)
        going_on = open_texts[text]
        text, shingle, weight, key, arrival = (x[going_on] for x in (text, shingle, weight, key, arrival))
        until = until * 2
    return best.reshape(n, slots) & np.uint64(EMPTY_SLOT)


def _band_batches(batches: Iterator[pa.RecordBatch], bands: int, band_slots: int) -> Iterator[pa.RecordBatch]:
    for batch in ta.slices(batches):
        column = batch.column("text")
        flat = signatures(column, bands * band_slots)
        rows = flat.reshape(len(column), bands, band_slots)
        key = np.broadcast_to(np.arange(bands, dtype=np.uint64), rows.shape[:2])
        for k in range(band_slots):
            key = ta.mix(key * np.uint64(31) + rows[:, :, k])
        worded = (rows != EMPTY_SLOT).any(axis=(1, 2))
        ends = np.concatenate([[0], np.cumsum(worded * bands)]).astype(np.int32)
        listed = pa.ListArray.from_arrays(ends, pa.array(key[worded].view(np.int64).ravel()))
        # One byte of each slot is enough to count how many agree.
        low_bytes = pa.array([row.tobytes() for row in flat.astype(np.uint8)], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("node"), listed, low_bytes, pc.binary_length(column).cast(pa.int64())], ["node", "bands", "slots", "size"])


def alike(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], least: float) -> bool:
    """Whether the share of common shingles, or their weighted similarity, is ``least`` or more."""
    shared = len(np.intersect1d(a[0], b[0], assume_unique=True))
    if shared == 0 or shared >= least * (len(a[0]) + len(b[0]) - shared):
        return shared > 0
    # Where nothing repeats, both measures are the same.
    return bool((a[1] > 1).any() or (b[1] > 1).any()) and probability_jaccard(a, b) >= least


def probability_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Exact similarity of two sets of (sorted distinct shingles, weights)."""
    shared, in_a, in_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    if not len(shared):
        return 0.0
    x, y = a[1][in_a].astype(float), b[1][in_b].astype(float)
    order = np.argsort(y / x, kind="stable")
    x, y = x[order], y[order]
    # For shingle i, others count x/x_i where y/x is no greater than its own, else y/y_i.
    only_a, only_b = a[1].sum() - x.sum(), b[1].sum() - y.sum()
    return float((1 / ((np.cumsum(x) + only_a) / x + (y.sum() - np.cumsum(y) + only_b) / y)).sum())


def _verified(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    for batch in ta.slices(batches, ("text_a", "text_b")):
        sides = []
        for name in ("text_a", "text_b"):
            text, shingle, weight = _weighted(batch.column(name))
            cuts = np.searchsorted(text, np.arange(batch.num_rows + 1))
            sides.append([(shingle[i:j], weight[i:j]) for i, j in zip(cuts, cuts[1:])])
        yield batch.select(["a", "b"]).filter(pa.array([alike(a, b, least) for a, b in zip(*sides)], pa.bool_()))


def _links(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Those of ``pairs`` (a, b) whose texts are similar enough."""
    full = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b")
    return stored(full.mapInArrow(partial(_verified, least=least), pairs.select("a", "b").schema), "verified")


def _agreeing(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """The texts of both blocks that agree with one of the other block, in another class, on ``least`` slots or more.

    A text of block a brings the others it agrees with as bits, by their place.  A
    pair that shares several bands counts in the first of them only.
    """
    for batch in batches:
        keys = zip(*[batch.column(name).to_pylist() for name in ("band", "block_a", "block_b")])
        for (band, block_a, block_b), *blocks in zip(keys, batch.column("texts_a"), batch.column("texts_b")):
            nodes, classes, slots, bands = zip(*[[t.values.field(name) for name in ("node", "class", "slots", "bands")] for t in blocks])
            a, b = (np.frombuffer(b"".join(rows.to_pylist()), np.uint8).reshape(len(rows), -1) for rows in slots)
            names = [c.to_numpy(zero_copy_only=False) for c in classes]
            agree = ((a[:, None] == b[None]).sum(axis=2) >= least) & (names[0][:, None] != names[1][None])
            i, j = np.nonzero(np.triu(agree) if block_a == block_b else agree)
            of_a, of_b = (t.flatten().to_numpy().reshape(len(t), -1) for t in bands)
            here = of_a[i, (of_a[i] == of_b[j]).argmax(axis=1)] == band
            (left, i), (right, j) = (np.unique(k[here], return_inverse=True) for k in (i, j))
            bits = np.zeros((len(left), len(right)), bool)
            bits[i, j] = True
            rows = [row.tobytes() for row in np.packbits(bits, axis=1)]
            for side, chosen, agreeing in ((0, left, rows), (1, right, [None] * len(right))):
                n, taken = len(chosen), pa.array(chosen)
                same = [pa.array([value] * n, kind) for value, kind in ((band, pa.int64()), (block_a, pa.int64()), (block_b, pa.int64()), (side, pa.int32()))]
                columns = [*same, pa.array(np.arange(n), pa.int32()), nodes[side].take(taken), classes[side].take(taken), pa.array(agreeing, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["band", "block_a", "block_b", "side", "place", "node", "class", "agreeing"])


def _connecting(group: pa.Table, least: float) -> pa.Table:
    """Links between the texts of two blocks, enough to connect all classes that similar texts connect."""
    group = group.sort_by([("side", "ascending"), ("place", "ascending")]).combine_chunks()
    text, shingle, weight = _weighted(group["text"].combine_chunks())
    cuts = np.searchsorted(text, np.arange(group.num_rows + 1))
    sets = [(shingle[i:j], weight[i:j]) for i, j in zip(cuts, cuts[1:])]
    nodes, classes = group["node"].to_pylist(), group["class"].to_pylist()
    rows = [row for row in group["agreeing"].to_pylist() if row is not None]
    bits = np.unpackbits(np.frombuffer(b"".join(rows), np.uint8).reshape(len(rows), -1), axis=1)
    joined = {name: name for name in classes}

    def root(name: str) -> str:
        while joined[name] != name:
            joined[name] = name = joined[joined[name]]
        return name

    links = []
    for i, j in zip(*np.nonzero(bits)):
        j += len(rows)
        a, b = root(classes[i]), root(classes[j])
        if a != b and alike(sets[i], sets[j], least):
            joined[a] = b
            links.append((nodes[i], nodes[j]))
    return pa.table({"a": pa.array([a for a, _ in links], pa.string()), "b": pa.array([b for _, b in links], pa.string())})


def _links_in_groups(named: DataFrame, signed: DataFrame, texts: DataFrame, slots: int, least: float) -> DataFrame:
    """Links (a, b) that connect all classes in the bands of ``named`` (band, node, class) that have similar texts.

    Each band's texts are put in blocks by class, and blocks are compared with each
    other: first all signatures, then the texts of those that agree on ``slots`` or
    more.  So a pair never is a row, and a link within what is already connected
    isn't looked for.  A block holds ``BLOCK_BYTES`` of text, or one longer text.
    """
    mixed = named.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low <> high").select("band")
    order = Window.partitionBy("band").orderBy("class", "node").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.col("size") + BLOCK_BYTES // BLOCK_TEXTS).over(order), F.lit(0))
    placed = named.join(mixed, "band").join(signed, "node").withColumn("block", F.floor(before / BLOCK_BYTES))
    listed = F.collect_list(F.struct("node", "class", "slots", "bands")).alias("texts")
    blocks = stored(placed.groupBy("band", "block").agg(F.min("class").alias("low"), F.max("class").alias("high"), listed), "blocks")
    a, b = (blocks.select("band", *[F.col(c).alias(f"{c}_{side}") for c in ("block", "low", "high")]) for side in "ab")
    pairs = a.join(b, "band").where("block_a <= block_b and low_a <> high_b").select("band", "block_a", "block_b")
    for side in "ab":
        pairs = pairs.join(blocks.select("band", F.col("block").alias(f"block_{side}"), F.col("texts").alias(f"texts_{side}")), ["band", f"block_{side}"])
    found = pairs.select("band", "block_a", "block_b", "texts_a", "texts_b").mapInArrow(
        partial(_agreeing, least=slots), "band bigint, block_a bigint, block_b bigint, side int, place int, node string, class string, agreeing binary"
    )
    whole = stored(found, "agreeing").join(texts, "node").groupBy("band", "block_a", "block_b")
    return stored(whole.applyInArrow(lambda group: _connecting(group, least), "a string, b string"), "verified")


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY, bands: int = BANDS, band_slots: int = BAND_SLOTS) -> DataFrame:
    """Classes of near-duplicate texts: (node, component) for every text that has a partner.

    ``node`` is the text's MD5 digest, so exact copies are one node, however many
    there are.  Comparing all texts of a band's group would take the square of its
    size.  Instead each group's most central text, which the others are likely
    copies of, is compared with the rest; then the next two with those that are still
    in another class.  Of all pairs that are then left, those whose signatures agree
    about as often as those of similar texts do are compared too, block by block.
    """
    texts = docs.where("text is not null").select(F.md5(F.col("text").cast("binary")).alias("node"), "text")
    signed = stored(
        in_small_batches(texts).mapInArrow(partial(_band_batches, bands=bands, band_slots=band_slots), "node string, bands array<bigint>, slots binary, size bigint")
        .groupBy("node")
        .agg(*[F.min(name).alias(name) for name in ("bands", "slots", "size")]),
        "bands",
    )
    placed = signed.select("node", F.explode("bands").alias("band"))
    sizes = placed.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(placed.join(sizes, "band"), "shared")
    # The text that the others were copied from meets more of them than they meet each other.
    central = shared.groupBy("node").agg(F.sum("n").alias("met"))
    ranked = shared.select("band", "node").join(central, "node")
    central = stored(central, "central")
    # Only texts that share a group are compared, so only those are kept at hand.
    texts = stored(probably_among(texts, central, "node").join(central, "node", "left_semi").dropDuplicates(["node"]), "shared_texts")
    order = Window.partitionBy("band").orderBy(F.desc("met"), "node")
    members = stored(shared.select("band", "node").join(central, "node").select("band", "node", F.row_number().over(order).alias("rank")), "members")

    hubs = members.where("rank = 1").select("band", F.col("node").alias("a"))
    pairs = members.where("rank > 1").join(hubs, "band").select("a", F.col("node").alias("b")).distinct()
    links = _links(pairs, texts, similarity)
    named = lambda classes: members.join(classes, "node", "left").select("band", "node", "rank", F.coalesce("component", "node").alias("class"))
    once = named(connected_components(links))
    hubs = once.where(F.col("rank").between(2, HUBS)).select("band", F.col("node").alias("a"), F.col("class").alias("hub_class"))
    pairs = once.join(hubs, "band").where("class <> hub_class").select("a", F.col("node").alias("b")).distinct()
    links = links.union(_links(pairs, texts, similarity))
    classes = connected_components(links)
    # Similar texts agree on fewer slots than this about once in a million pairs.
    slots = bands * band_slots
    least = int(slots * similarity - 5 * (slots * similarity * (1 - similarity)) ** 0.5)
    more = _links_in_groups(named(classes).where(F.col("rank") > HUBS).drop("rank"), signed, texts, least, similarity)
    return classes if more.isEmpty() else connected_components(links.union(more))


def _named(docs: DataFrame, options: dict) -> tuple[DataFrame, str, str]:
    """``docs`` with the text's digest and the class's smallest digest, and those columns' names."""
    node, component = free_names(docs, "node", "component")
    classes = near_duplicate_classes(docs.select("text"), **options).toDF(node, component)
    named = docs.withColumn(node, F.md5(F.col("text").cast("binary"))).join(classes, node, "left")
    return named.withColumn(component, F.coalesce(component, node)), node, component


def with_class(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with ``class_id``, the smallest doc_id among a document's near duplicates.

    A text without words is a duplicate only of exactly the same text, a NULL
    text of nothing.  Repeated rows share a class.  Other columns are kept and
    may have any names; an earlier ``class_id`` is replaced.
    """
    docs = docs.drop("class_id")
    named, node, component = _named(docs, options)
    first = named.where(F.col(component).isNotNull()).groupBy(component).agg(F.min("doc_id").alias("class_id"))
    found = named.join(first, component, "left")
    return found.select(*[F.col(f"`{c}`") for c in docs.columns], F.coalesce("class_id", "doc_id").alias("class_id"))


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without all but the first document (by doc_id) of each class of near duplicates.

    Documents with NULL text stay.  Of rows that repeat in id and text one stays.
    """
    named, node, component = _named(docs.select("doc_id", "text"), options)
    first = named.where(F.col(component).isNotNull()).groupBy(component).agg(F.min(F.struct("doc_id", node)).alias("first"))
    digest, chosen, chosen_id = free_names(docs, "digest", "chosen", "chosen_id")
    first = first.select(F.col(f"first.{node}").alias(chosen), F.col("first.doc_id").alias(chosen_id))
    # The texts themselves are shuffled once, by digest; rows that repeat are then already together.
    marked = docs.withColumn(digest, F.md5(F.col("text").cast("binary")))
    kept = marked.join(first, F.col(digest) == F.col(chosen)).where(F.col("doc_id").eqNullSafe(F.col(chosen_id)))
    return kept.dropDuplicates(["doc_id", digest]).select(docs.columns).union(docs.where("text is null"))
