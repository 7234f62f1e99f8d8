"""A hash tree over a dataset: one root vouches for all rows, and a short proof for each.

Every row is a leaf.  Within a group, leaves in order are hashed together three at
a time until one node is left, the group's subroot; subroots are hashed together in
the same way up to the root.  A row's proof holds the digests beside its path, so
whoever has the row, its proof and the root can tell whether the row was changed.

Proofs are found by pointer jumping: every node starts with the digests beside it
and its parent, and each round appends what the node reached so far has, which
doubles the distance.  A tree of billions of rows takes five rounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulae.llm.stored import free_names, stored
from tabulae.operators.numbering import number_rows

FAN_OUT = 3
#: A node's number: its level times this, plus the number of its first leaf.
LEVEL = 1 << 48
LINKS = "node bigint, up bigint, path array<struct<before:binary,after:binary>>"
NO_STEPS = "cast(array() as array<struct<before:binary,after:binary>>)"


def leaf_digest(*values: Column | str) -> Column:
    """SHA-256 of a row: each value as its number of UTF-8 bytes, a colon and the value, NULL as a dash."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """The root that follows from a leaf and its proof."""
    beside = lambda digests: F.lower(F.hex(digests))
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, lambda node, step: F.sha2(F.concat(beside(step["before"]), node, beside(step["after"])), 256))


def proof_digest(proof: Column | str) -> Column:
    """SHA-256 of all digests in a proof, from the leaf up and from left to right."""
    return F.sha2(F.lower(F.array_join(F.transform(proof, lambda step: F.hex(F.concat(step["before"], step["after"]))), "")), 256)


def _hashed_up(nodes: DataFrame, widest: int, level: int) -> tuple[list[DataFrame], DataFrame, int]:
    """Trees over ``nodes`` (tree, first, width, place, node, digest): links of all levels, the tops, the next free level.

    ``first`` is the number of the tree's first leaf, ``width`` how many nodes the
    tree has on this level, ``place`` the node's place among them from 0.
    """
    links, tops, span = [], nodes.where("width = 1"), 1
    while widest > 1:
        level, span, widest = level + 1, span * FAN_OUT, -(-widest // FAN_OUT)
        runs = nodes.where("width > 1").groupBy("first", "width", F.floor(F.col("place") / FAN_OUT).alias("place"))
        runs = runs.agg(F.array_sort(F.collect_list(F.struct(F.col("place").alias("at"), "node", "digest"))).alias("members"))
        up = F.col("first") + F.col("place") * span + level * LEVEL
        runs = stored(runs.withColumns({"up": up, "digest": F.sha2(F.array_join("members.digest", ""), 256)}), "tree_level")
        beside = lambda start, length: F.unhex(F.array_join(F.slice("members.digest", start, length), ""))
        each = runs.select("up", "members", F.posexplode("members.node").alias("at", "node"))
        path = F.array(F.struct(beside(F.lit(1), F.col("at")).alias("before"), beside(F.col("at") + 2, F.lit(FAN_OUT)).alias("after")))
        links.append(each.select("node", "up", path.alias("path")))
        nodes = runs.select("first", F.ceil(F.col("width") / FAN_OUT).alias("width"), "place", F.col("up").alias("node"), "digest")
        tops = tops.unionByName(nodes.where("width = 1"))
    return links, tops, level


def _jumped(rows: DataFrame, links: DataFrame) -> DataFrame:
    """``rows`` (up, path and others) taken on from the node they have reached, if it has a link."""
    onward = links.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("path").alias("more"))
    further = {"path": F.concat("path", F.coalesce("more", F.expr(NO_STEPS))), "up": F.coalesce("next", "up")}
    return rows.join(onward, "up", "left").withColumns(further).drop("next", "more")


def with_proofs(rows: DataFrame, group: str, order: Sequence[str], leaf: str) -> DataFrame:
    """``rows`` with their group's ``subroot``, the ``root`` and their ``proof`` (struct column ``manifest``).

    ``leaf`` names the column of leaf digests.  Groups stand in the order of their
    names, NULL first, and rows in a group by ``order``; rows that it doesn't tell
    apart stand by their digests.  Repeated rows are leaves of their own.  A
    group of any size is spread over tasks.  An empty table stays empty.
    """
    own = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"))
    keys = [f"row.`{c}`" for c in (group, *order, leaf)]
    numbered = stored(number_rows(stored(own, "leaves"), keys, "node"), "leaves")
    name = F.col(f"row.`{group}`")
    trees = stored(numbered.groupBy(name.alias("tree")).agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("width")), "trees")
    leaves = numbered.join(trees, name.eqNullSafe(F.col("tree"))).select("row", "node", "first", "width")
    if (widest := trees.agg(F.max("width")).first()[0]) is None:
        return rows.withColumn(free_names(rows, "manifest")[0], F.expr(f"named_struct('subroot', '', 'root', '', 'proof', {NO_STEPS})"))

    nodes = leaves.select("first", "width", (F.col("node") - F.col("first")).alias("place"), "node", F.col(f"row.`{leaf}`").alias("digest"))
    links, subroots, level = _hashed_up(nodes, widest, 0)
    subroots = stored(subroots.select("first", "node", "digest"), "subroots")
    # Groups were numbered in the order of their names.
    upper = number_rows(subroots, ["first"], "place").select(F.lit(0).cast("bigint").alias("first"), F.lit(count := subroots.count()).alias("width"), F.col("place") - 1, "node", "digest")
    more, top, level = _hashed_up(upper.toDF("first", "width", "place", "node", "digest"), count, level)
    root = top.first().digest

    found = leaves.select("row", "first", F.col("node").alias("up"), F.expr(NO_STEPS).alias("path"))
    reach = 1
    steps = rows.sparkSession.createDataFrame([], LINKS)
    for part in [*links, *more]:
        steps = steps.unionByName(part)
    # After each round every leaf has come ``reach - 1`` levels up, so lower nodes are no longer needed.
    while reach <= level:
        steps = stored(steps, "tree_links")
        found = _jumped(found, steps)
        reach *= 2
        steps = _jumped(steps.where(F.col("node") >= (reach - 1) * LEVEL), steps)
    manifest = F.struct(F.col("digest").alias("subroot"), F.lit(root).alias("root"), F.col("path").alias("proof"))
    return found.join(subroots.select("first", "digest"), "first").select("row.*", manifest.alias(free_names(rows, "manifest")[0]))


def check_documents(documents: DataFrame, found_text: str) -> DataFrame:
    """Whether documents are still as they were: (doc_id, leaf, subroot, root, proof, found_leaf, folded_root, verified).

    A document is its doc_id, source, lang, n_chars and text; groups are its
    sources, in order of doc_id.  The column ``found_text`` holds the text as it is
    now.  NULL and empty texts differ.
    """
    columns = ["doc_id", "source", "lang", "n_chars"]
    leaves = documents.select("doc_id", "source", leaf_digest(*columns, "text").alias("leaf"), leaf_digest(*columns, found_text).alias("found_leaf"))
    proved = with_proofs(leaves, "source", ["doc_id"], "leaf").select("doc_id", "leaf", "manifest.*", "found_leaf")
    root = folded("found_leaf", "proof")
    return proved.withColumn("folded_root", root).withColumn("verified", F.col("folded_root") == F.col("root"))
