"""Column expressions for words, places of matches and ASCII case, all built in to Spark."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Letters, digits and every character beyond ASCII, in either case.
WORD_CHARACTER = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_between(text: Column, gaps: str) -> Column:
    """The text's parts between matches of ``gaps``, without empty ones."""
    return F.array_remove(F.split(text, gaps), "")


def plain_words(text: Column) -> Column:
    """Words of letters, digits and characters beyond ASCII."""
    return words_between(text, _BETWEEN_WORDS)


#: Elements that are folded together; appending to an array copies it.
BLOCK = 256


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def in_blocks(items: Column) -> Column:
    """An array cut into arrays of ``BLOCK`` elements, in order; none for an empty one."""
    return F.filter(
        F.transform(F.sequence(F.lit(0), F.floor(F.size(items) / BLOCK).cast("int")), lambda k: F.slice(items, k * BLOCK + 1, BLOCK)),
        lambda block: F.size(block) > 0,
    )


def matches(text: Column, pattern: Column | str) -> Column:
    """Every match of ``pattern``, leftmost first: array of (start, end, found).

    Places are characters from 0, the end exclusive.  Text between matches and the
    matches themselves alternate, so their lengths add up to the places.  They
    are added up within blocks first, so time grows with the text and not with the
    square of the number of matches.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"))
    nothing = F.expr("named_struct('end', 0, 'all', cast(array() as array<struct<start:int,end:int,found:string>>))")
    no_places = F.expr("named_struct('end', 0, 'all', cast(array() as array<int>))")

    def add(so_far: Column, pair: Column) -> Column:
        start = so_far["end"] + F.length(pair["before"])
        end = start + F.length(pair["found"])
        one = F.array(F.struct(start.alias("start"), end.alias("end"), pair["found"].alias("found")))
        return F.struct(end.alias("end"), F.concat(so_far["all"], one).alias("all"))

    def moved(block: Column, by: Column) -> Column:
        return F.transform(block["all"], lambda m: F.struct((m["start"] + by).alias("start"), (m["end"] + by).alias("end"), m["found"].alias("found")))

    def joined(blocks: Column) -> Column:
        begins = F.aggregate(blocks, no_places, lambda so_far, b: F.struct((so_far["end"] + b["end"]).alias("end"), F.concat(so_far["all"], F.array(so_far["end"])).alias("all")))
        return F.flatten(F.zip_with(blocks, begins["all"], moved))

    placed = lambda found: F.transform(in_blocks(found), lambda block: F.aggregate(block, nothing, add))
    return with_value(with_value(F.filter(pairs, lambda p: p["found"].isNotNull()), placed), joined)


def character_pairs(word: Column) -> Column:
    """Every two neighbouring characters of a word, in order."""
    return with_value(F.split(word, ""), lambda c: F.zip_with(F.slice(c, 1, F.greatest(F.size(c) - 1, F.lit(0))), F.slice(c, 2, F.size(c)), lambda a, b: F.concat(a, b)))
