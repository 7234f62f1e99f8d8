"""Packing tokenised documents into as few sequences of one size as possible.

Only the number of pieces of each length matters for packing, so the plan is
made from that histogram (one number per length, however many documents there
are) and pieces then look up their place in it.  The plan comes from bin
completion: the largest remaining piece opens a sequence, the fillings around it
that no other filling dominates are branches, and branches whose waste can't
lead to fewer sequences than the best plan so far are cut.  A best-fit plan is
the first to beat.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabulae.llm.stored import in_small_batches, stored

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
#: Branches of the search that are followed before the best plan so far is taken.
MOST_BRANCHES = 20_000
#: Levels of the search whose remaining branches are kept at hand.
OPEN_NODES = 64
#: Pieces of one length that are numbered together.
NUMBERED_TOGETHER = 50_000

#: How byte-level BPE cuts a text before it joins bytes.
_CUTS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file: printable ones for themselves, others from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


@lru_cache(maxsize=1)
def byte_encoder(definition: str) -> tiktoken.Encoding:
    """Encoder for the byte-level BPE that a ``tokenizers`` file defines, giving the same ids several times faster.

    Vocabularies qualify whose ids follow the order in which pairs are joined.
    """
    tokenizer = json.loads(definition)
    model, special = tokenizer["model"], {t["content"]: t["id"] for t in tokenizer.get("added_tokens", [])}
    joined = [model["vocab"]["".join(pair) if isinstance(pair, list) else pair.replace(" ", "")] for pair in model["merges"]]
    if (tokenizer.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or joined != sorted(joined):
        raise ValueError("only byte-level BPE with ids in the order of its merges can be used")
    byte = _byte_characters()
    ranks = {bytes(byte[c] for c in token): number for token, number in model["vocab"].items() if token not in special}
    return tiktoken.Encoding("bytes", pat_str=_CUTS, mergeable_ranks=ranks, special_tokens=special)


def token_ids(text: str, definition: str) -> list[int]:
    """The text's ids; special tokens written in it count as such."""
    try:
        return byte_encoder(definition).encode(text, allowed_special="all")
    except ValueError:  # white space of hundreds of thousands of characters without a break
        return Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids


PIECE = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def _pieces(batches: Iterator[pa.RecordBatch], definition: Broadcast, size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids = np.array([*token_ids(text.as_py() or "", definition.value), END_OF_TEXT], "<u4")
            cuts = [0, *range(len(ids) % size or size, len(ids) + 1, size)] if len(ids) > size else [0, len(ids)]
            rows += [(doc_id, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
        doc_ids, numbers, starts, lengths, sums = zip(*rows) if rows else ((),) * 5
        arrays = [pa.array(doc_ids, pa.int64()), pa.array(numbers, pa.int32()), *(pa.array(x, pa.int64()) for x in (starts, lengths, sums))]
        yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "piece", "start", "length", "ids_crc32"])


def _dominated(filling: tuple[int, ...], waste: int, counts: np.ndarray, lengths: int) -> bool:
    """Whether a piece left over could take the place of smaller ones, of several together, or of waste.

    Bit n of ``lengths`` says whether ``counts`` has pieces of length n.
    """
    sums, of_several = 1, 0
    for length in filling:
        of_several |= (sums & ~1) << length
        sums |= sums << length
    larger = sums << 1 if waste else 0
    for _ in range(waste - 1):
        larger |= larger << 1
    used_up = sum(1 << length for length, n in Counter(filling).items() if counts[length] == n)
    return (of_several | larger) & lengths & ~used_up != 0


def fillings(counts: np.ndarray, room: int, most_waste: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """All ways to fill ``room`` with pieces that ``counts`` has, and their waste, least waste first."""
    lengths = np.flatnonzero(counts[: room + 1]).tolist()
    pieces = [min(int(counts[length]), room // length) for length in lengths]
    # Bit n of sums[k] says whether pieces of the k smallest lengths can add up to n.
    sums, within = [1], (1 << (room + 1)) - 1
    for length, left in zip(lengths, pieces):
        bits, together = sums[-1], 1
        while left:
            n = min(together, left)
            bits |= (bits << (n * length)) & within
            left, together = left - n, 2 * together
        sums.append(bits)

    def exactly(total: int, k: int) -> Iterator[tuple[int, ...]]:
        if not total:
            yield ()
            return
        k = min(k, bisect_right(lengths, total))
        while sums[k] >> total & 1:
            k -= 1
            for n in range(min(pieces[k], total // lengths[k]), 0, -1):
                if sums[k] >> (total - n * lengths[k]) & 1:
                    for rest in exactly(total - n * lengths[k], k):
                        yield (lengths[k],) * n + rest

    for waste in range(min(room, most_waste) + 1):
        for filling in exactly(room - waste, len(lengths)):
            yield filling, waste


def _branches(counts: np.ndarray, size: int, slack: int, last: tuple[int, ...]) -> Iterator[tuple[tuple[int, ...], int]]:
    """Sequences that hold the largest piece, and how often each is made, the most first.

    ``slack`` is the waste that the rest of the plan may have.  Dominated sequences
    and ``last``, which was made just before, are made 0 times.
    """
    largest = int(np.flatnonzero(counts)[-1])
    without = counts.copy()
    without[largest] -= 1
    lengths = sum(1 << length for length in np.flatnonzero(without).tolist())
    for filling, waste in fillings(without, size - largest, slack):
        items = (largest, *filling)
        if items == last or _dominated(filling, waste, without, lengths):
            yield items, 0
            continue
        times = min(int(counts[length]) // n for length, n in Counter(items).items())
        for n in range(min(times, slack // waste) if waste else times, 0, -1):
            yield items, n


def best_fit(counts: np.ndarray, size: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing, equal sequences at a time: (lengths, times).

    From the largest length down, each piece goes to the sequence with the least
    room that still takes it.
    """
    rooms: list[int] = []
    alike: dict[int, list] = {}

    def put(room: int, items: tuple, times: int) -> None:
        if times:
            if room not in alike:
                insort(rooms, room)
            alike.setdefault(room, []).append((items, times))

    for length in map(int, np.flatnonzero(counts)[::-1]):
        left = int(counts[length])
        while left:
            k = bisect_left(rooms, length)
            room = rooms[k] if k < len(rooms) else size
            each = room // length
            items, times = alike[room].pop() if k < len(rooms) else ((), -(-left // each))
            if k < len(rooms) and not alike[room]:
                del alike[room], rooms[k]
            full = min(times, left // each)
            put(room - each * length, (items, length, each), full)
            left -= full * each
            if full < times and left:
                put(room - left * length, (items, length, left), 1)
                full, left = full + 1, 0
            put(room, items, times - full)
    plan = []
    for items, times in (x for group in alike.values() for x in group):
        lengths: list[int] = []
        while items:
            items, length, n = items
            lengths[:0] = [length] * n
        plan.append((tuple(lengths), times))
    return plan


def plan_sequences(counts: np.ndarray, size: int, most_branches: int = MOST_BRANCHES) -> list[tuple[tuple[int, ...], int]]:
    """Which lengths share a sequence, and how many such sequences: a plan for all pieces.

    ``counts[n]`` is the number of pieces of length n.  Optimal if the search ends
    within ``most_branches``, or if the plan needs no more sequences than tokens
    force; otherwise the best plan found, never worse than best fit.
    """
    lengths = np.arange(len(counts))
    best = best_fit(counts, size)
    fewest, least = sum(n for _, n in best), -(-int(counts @ lengths) // size)
    if fewest == least:
        return best

    def node(counts: np.ndarray, used: int, last: tuple[int, ...]) -> list:
        state = (counts, size, (fewest - 1 - used) * size - int(counts @ lengths), last)
        return [state, used, 0, _branches(*state)]

    nodes, path = [node(counts, 0, ())], []
    while nodes and fewest > least and most_branches:
        most_branches -= 1
        state, used, tried, branches = nodes[-1]
        if branches is None:
            branches = nodes[-1][3] = islice(_branches(*state), tried, None)
        step = next(branches, None)
        if step is None:
            nodes.pop()
            del path[-1:]
            continue
        nodes[-1][2] += 1
        (items, times), rest = step, state[0].copy()
        if not times:
            continue
        for length, n in Counter(items).items():
            rest[length] -= times * n
        used += times
        if used - (-int(rest @ lengths) // size) >= fewest:
            continue
        if not rest.any():
            best, fewest = [*path, step], used
            continue
        path.append(step)
        nodes.append(node(rest, used, items))
        # Branches far up take much memory and are seldom gone back to; they are then made again.
        if len(nodes) > OPEN_NODES:
            nodes[-OPEN_NODES - 1][3] = None
    return best


def _places(plan: list[tuple[tuple[int, ...], int]]) -> dict[str, np.ndarray]:
    """For each length, which numbers of its pieces go where: one entry per plan step and length."""
    given, entries, sequence = Counter(), [], 0
    for items, times in plan:
        offset = 0
        for length, n in Counter(items).items():
            entries.append((length, given[length], n, sequence, offset))
            given[length] += n * times
            offset += n * length
        sequence += times
    entries.sort()
    return dict(zip(("length", "first", "each", "sequence", "offset"), np.array(entries or np.zeros((0, 5)), np.int64).T))


def _placed(batches: Iterator[pa.RecordBatch], places: Broadcast) -> Iterator[pa.RecordBatch]:
    at = places.value
    keys = (at["length"] << 48) + at["first"]
    for batch in batches:
        length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
        k = np.searchsorted(keys, (length << 48) + number, "right") - 1
        beyond = number - at["first"][k]
        sequence = at["sequence"][k] + beyond // at["each"][k]
        offset = at["offset"][k] + beyond % at["each"][k] * length
        kept = batch.select(["doc_id", "piece", "start", "length", "ids_crc32"])
        yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sequence), pa.array(offset)], [*kept.schema.names, "sequence_id", "offset"])


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where each piece of every document lies in sequences of at most ``size`` tokens.

    A document (doc_id, text) is its token ids and an end-of-text id; NULL is an
    empty text.  Only longer documents are cut, so that all pieces but the first
    are ``size`` long.  Returns doc_id, piece, start (tokens of the document before
    it), length, ids_crc32 (of the ids as little-endian 32-bit numbers), sequence_id
    and offset.  Repeated rows are packed as often as they occur.
    """
    context = docs.sparkSession.sparkContext
    definition = context.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    pieces = stored(in_small_batches(docs).select("doc_id", "text").mapInArrow(partial(_pieces, definition=definition, size=size), PIECE), "token_pieces")

    counts = np.zeros(size + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row.length] = row["count"]
    places = context.broadcast(_places(plan_sequences(counts, size)))

    # Number the pieces of a length: within shares of bounded size, after those of earlier shares.
    shares = max(1, int(counts.sum()) // NUMBERED_TOGETHER)
    shared = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(shares)))
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    starts = shared.groupBy("length", "share").count().select("length", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    order = Window.partitionBy("length", "share").orderBy("doc_id", "piece", "ids_crc32", "start")
    numbered = shared.withColumn("within", F.row_number().over(order) - 1).join(starts, ["length", "share"])
    numbered = numbered.withColumn("number", F.col("earlier") + F.col("within"))
    return numbered.drop("share", "within", "earlier").mapInArrow(partial(_placed, places=places), f"{PIECE}, sequence_id bigint, offset bigint")
