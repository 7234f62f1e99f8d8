"""Mix the sources of a corpus by weight, repeating or leaving out whole documents.

Every source gets a share of the wanted number of words by its weight, but no more
than its documents allow when each may be repeated a set number of times.  How often
a document is taken follows by systematic sampling: expected copies are added up over
the source's documents, one random offset is added, and a document is taken once for
every whole number that the sum passes at it.  Documents stand in order of size, so
that long and short ones are taken alike and the words come near the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulae.llm.stored import free_names, stored
from tabulae.operators.numbering import number_rows

#: A word ends at a space or one of the five ASCII controls from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Words of a text, 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def targets(sources: DataFrame, weights: Sequence[float], share: float, most_copies: float) -> DataFrame:
    """``sources`` (source, size) with their ``target``: words wanted from each.

    Sources in order of their names, NULL last, take ``weights`` in turn.  Together
    the targets are ``share`` of all sizes.  None is above ``most_copies`` times its
    source's size; what a source can't take goes to the others by their weights.
    """
    names = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(names) - 1) % len(weights) + 1)
    # Sources reach their limits in order of limit per weight.  Up to some place they
    # are all full; the others share what is left.  One row for each source.
    limit = F.col("size") * float(most_copies)
    filled = Window.orderBy("reached_at", "source")
    before, after = filled.rowsBetween(Window.unboundedPreceding, -1), filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.partitionBy()
    limited = sources.withColumns({"weight": weight, "limit": limit}).withColumn("reached_at", F.col("limit") / F.col("weight"))
    left = F.sum("size").over(every) * float(share) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    levels = limited.withColumn("level", left / F.sum("weight").over(after))
    # The first source that the level doesn't fill sets it for all that follow.
    common = F.min(F.when(F.col("level") < F.col("reached_at"), F.struct("reached_at", "level"))).over(every)["level"]
    return levels.withColumn("common", common).select("source", "size", F.least("limit", F.coalesce(F.col("weight") * F.col("common"), "limit")).alias("target"))


def with_copies(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most_copies: float = 2, seed: int = 0) -> DataFrame:
    """How often each document is taken: (doc_id, source, size, source_size, target, copies).

    ``documents`` has doc_id, text and source.  ``size`` counts words, ``target`` is
    the number of words wanted from the document's source.  The same documents and
    ``seed`` give the same copies, whatever the partitions; repeated rows are taken
    one by one.  A NULL source is a source; one without words has the target 0 and
    is left out.  An empty table stays empty.
    """
    sized = stored(documents.select("doc_id", "source", word_count("text").alias("size")), "sizes")
    totals = stored(sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("documents")), "source_sizes")
    wanted = targets(totals.select("source", "size"), weights, share, most_copies).withColumnRenamed("size", "source_size")

    spread = F.xxhash64("doc_id", F.lit(seed))
    numbered = stored(number_rows(sized.withColumn("spread", spread), ["source", "size", "spread", "doc_id"], "number"), "numbered_sizes")
    first = numbered.groupBy("source").agg(F.min("number").alias("first"))
    mix = stored(wanted.join(first, wanted.source.eqNullSafe(first.source)).select(wanted["*"], "first"), "source_targets")

    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    place = F.col("number") - F.col("first")
    # All documents of a source expect equally many copies, so their sum is a product.
    passed = F.floor(offset + (place + 1) * expected) - F.floor(offset + place * expected)
    joined = numbered.join(mix.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
    return joined.select("doc_id", "source", "size", "source_size", "target", F.least(passed, F.ceil(expected)).alias("copies"))


def mixed(documents: DataFrame, **options) -> DataFrame:
    """``documents`` as the mix takes them: each row as often as ``with_copies`` says, its columns unchanged.

    doc_ids must differ.
    """
    copies, times = free_names(documents, "copies", "times")
    taken = with_copies(documents.select("doc_id", "text", "source"), **options).select("doc_id", F.col("copies").alias(copies))
    repeated = documents.join(taken.where(F.col(copies) > 0), "doc_id").withColumn(times, F.explode(F.sequence(F.lit(1), F.col(copies))))
    return repeated.select(*[F.col(f"`{c}`") for c in documents.columns])
