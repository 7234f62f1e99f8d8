"""Reporting hierarchies: each employee's chain of managers, followed with
distributed pointer jumping rather than row-by-row traversal.

A chain follows ``manager_id`` from employee to employee.  It ends 'ok' at an
employee without a manager (the top), 'dangling' at a manager id that names no
employee, and 'loop' when it reaches an employee already on it.

Every round is one join of the still-open chains against the current state
keyed by employee id, so the number of rounds grows with the logarithm of the
longest chain, not with its length.  The state is checkpointed to the shared
checkpoint folder after every round, so lineage stays short and a lost
executor only costs the current round.  A manager with a very large team is a
hot join key; adaptive execution splits such skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulae.sources.storage import storage_root


def _checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint an intermediate state into the shared checkpoint folder and
    continue from it: a short lineage, and nothing to recompute if an
    executor is lost later."""
    storage_root(df.sparkSession)
    return df.checkpoint(eager=True)


def management_chains(employees: DataFrame, id_col: str = "employee_id", manager_col: str = "manager_id") -> DataFrame:
    """(employee_id, depth, top_employee_id, chain_status) for every employee.

    ``depth`` is the number of steps to the top and ``top_employee_id`` the
    top's id, both only for 'ok' chains.  Employee ids must be unique.
    """
    nodes = employees.select(F.col(id_col).alias("id"), F.col(manager_col).alias("manager"))
    known = employees.select(F.col(id_col).alias("manager"), F.lit(True).alias("_known"))
    start = nodes.join(known, "manager", "left")
    state = start.select(
        "id",
        F.when(F.col("_known"), F.col("manager")).alias("ptr"),
        F.when(F.col("manager").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("dist"),
        F.when(F.col("manager").isNull(), F.lit("ok"))
        .when(F.col("_known").isNull(), F.lit("dangling"))
        .alias("status"),
        F.when(F.col("manager").isNull(), F.col("id")).alias("top"),
    )
    state = _checkpoint(state)
    while True:
        targets = state.select(
            F.col("id").alias("t_id"),
            F.col("ptr").alias("t_ptr"),
            F.col("dist").alias("t_dist"),
            F.col("status").alias("t_status"),
            F.col("top").alias("t_top"),
        )
        open_chains = state.where(F.col("status").isNull())
        closed = state.where(F.col("status").isNotNull())
        ok = F.col("t_status") == "ok"
        advanced = open_chains.join(targets, F.col("ptr") == F.col("t_id")).select(
            "id",
            F.when(F.col("t_status").isNull(), F.col("t_ptr")).alias("ptr"),
            F.when(F.col("t_status").isNull() | ok, F.col("dist") + F.col("t_dist")).alias("dist"),
            F.col("t_status").alias("status"),
            F.when(ok, F.col("t_top")).alias("top"),
            F.col("t_status").isNotNull().alias("_closed_now"),
        )
        advanced = _checkpoint(advanced)
        progress = advanced.agg(F.count(F.lit(1)), F.count_if("_closed_now")).first()
        state = closed.unionByName(advanced.drop("_closed_now"))
        if progress[0] == 0 or progress[1] == 0:
            break
    return state.select(
        F.col("id").alias(id_col),
        F.when(F.col("status") == "ok", F.col("dist")).cast("int").alias("depth"),
        F.col("top").alias("top_employee_id"),
        F.coalesce(F.col("status"), F.lit("loop")).alias("chain_status"),
    )


def _doubling(pointers: DataFrame) -> tuple[list[DataFrame], DataFrame | None]:
    """Ancestor tables ``[A_0, A_1, ...]`` of (id, a, d) by doubling: ``a`` is
    the ancestor 2^k steps up (NULL past the root) and ``d`` the number of
    steps actually taken, min(2^k, distance to the root).

    Doubling stops when a level is entirely NULL, or when the number of
    non-NULL ancestors stops shrinking: chains that end reach a NULL ancestor
    at every depth up to their length, so once no chain ends between two
    levels, the chains still open never end; they run into loops.  Their ids
    are returned as the second element (None when every chain ends).
    """
    level = _checkpoint(
        pointers.select("id", "a", F.when(F.col("a").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("d"))
    )
    tables = [level]
    open_count = level.where(F.col("a").isNotNull()).count()
    while open_count > 0:
        up = level.select(F.col("id").alias("_t"), F.col("a").alias("_ta"), F.col("d").alias("_td"))
        level = _checkpoint(
            level.join(up, F.col("a") == F.col("_t"), "left").select(
                "id", F.col("_ta").alias("a"), (F.col("d") + F.coalesce(F.col("_td"), F.lit(0))).alias("d")
            )
        )
        tables.append(level)
        still_open = level.where(F.col("a").isNotNull()).count()
        if still_open == open_count:
            return tables, level.where(F.col("a").isNotNull()).select("id")
        open_count = still_open
    return tables, None


def _forest_descendants(forest: DataFrame, tables: list[DataFrame]) -> DataFrame:
    """(id, desc): the summed weights ``w`` of every node's proper descendants
    in a forest (id, parent, w).

    Each node adds its weight to every node on the path from its parent to
    the root.
    Paths are cut into power-of-two segments ("tags"): a node whose path has
    r nodes emits a tag of length 2^k for every bit k of r, from the longest,
    and tags are halved level by level until they cover single nodes.  Tags
    are summed per start node at every level, so no level holds more rows
    than there are nodes, and the rounds grow with log2 of the deepest path.
    """
    dist = tables[-1].select("id", F.col("d").alias("dist"))
    starts = (
        forest.where(F.col("parent").isNotNull())
        .groupBy(F.col("parent").alias("s"))
        .agg(F.sum("w").alias("cnt"))
    )
    tags = starts.limit(0)
    top = len(tables) - 1
    for k in range(top, -1, -1):
        with_len = starts.join(dist.select(F.col("id").alias("s"), (F.col("dist") + 1).alias("_r")), "s")
        has_bit = F.shiftright(F.col("_r"), k).bitwiseAND(F.lit(1)) == 1
        tags = tags.unionByName(with_len.where(has_bit).select("s", "cnt"))
        jump = tables[k].select(F.col("id").alias("s"), F.col("a").alias("_up"))
        moved = with_len.where(has_bit).join(jump, "s").where(F.col("_up").isNotNull()).select(
            F.col("_up").alias("s"), "cnt"
        )
        starts = _checkpoint(
            with_len.where(~has_bit).select("s", "cnt").unionByName(moved).groupBy("s").agg(F.sum("cnt").alias("cnt"))
        )
        if k > 0:
            half = tables[k - 1].select(F.col("id").alias("s"), F.col("a").alias("_up"))
            upper = tags.join(half, "s").where(F.col("_up").isNotNull()).select(F.col("_up").alias("s"), "cnt")
            tags = _checkpoint(tags.unionByName(upper).groupBy("s").agg(F.sum("cnt").alias("cnt")))
    totals = tags.groupBy("s").agg(F.sum("cnt").alias("desc"))
    return forest.select("id").join(totals.withColumnRenamed("s", "id"), "id", "left").select(
        "id", F.coalesce(F.col("desc"), F.lit(0)).cast("long").alias("desc")
    )


def _cycle_members(loop_nodes: DataFrame, count: int) -> DataFrame:
    """Ids on manager loops, from the nodes whose chains end in a loop.

    Jumping at least as far as the longest tail lands every chain on its
    loop, and every loop member is reached, so the landing points are exactly
    the loop members.
    """
    state = _checkpoint(loop_nodes.select("id", F.col("parent").alias("ptr")))
    reach = 1
    while reach < count:
        up = state.select(F.col("id").alias("_t"), F.col("ptr").alias("_tp"))
        state = _checkpoint(state.join(up, F.col("ptr") == F.col("_t")).select("id", F.col("_tp").alias("ptr")))
        reach *= 2
    return state.select(F.col("ptr").alias("id")).distinct()


def subordinate_counts(employees: DataFrame, id_col: str = "employee_id", manager_col: str = "manager_id") -> DataFrame:
    """(employee_id, subordinates): how many other employees' chains pass
    through each employee, 0 for those nobody reports to.

    Chains that never end (manager loops) are found while the ancestor tables
    are built; loop members get their own links cut, which leaves a forest whose
    descendants are summed.  The rounds grow with the logarithm of the depth.
    """
    nodes = employees.select(F.col(id_col).alias("id"), F.col(manager_col).alias("manager"))
    known = employees.select(F.col(id_col).alias("manager"), F.lit(True).alias("_known"))
    pointers = _checkpoint(
        nodes.join(known, "manager", "left").select("id", F.when(F.col("_known"), F.col("manager")).alias("a"))
    )
    tables, looping = _doubling(pointers)
    if looping is None:
        counted = _forest_descendants(_links_of(tables), tables)
        return counted.select(F.col("id").alias(id_col), F.col("desc").alias("subordinates"))
    loop_nodes = _checkpoint(pointers.join(looping, "id", "left_semi"))
    on_loop = _checkpoint(_cycle_members(loop_nodes.select("id", F.col("a").alias("parent")), loop_nodes.count()))
    cut = loop_nodes.join(on_loop.withColumn("_on_loop", F.lit(True)), "id", "left").select(
        "id", F.when(F.col("_on_loop").isNull(), F.col("a")).alias("a")
    )
    loop_tables, _ = _doubling(cut)
    merged = []
    for k in range(max(len(tables), len(loop_tables))):
        outside = _level(tables, k).join(looping, "id", "left_anti")
        merged.append(_checkpoint(outside.unionByName(_level(loop_tables, k))))
    below = _checkpoint(_forest_descendants(_links_of(merged), merged))
    plain = below.join(on_loop, "id", "left_anti").select("id", F.col("desc").alias("subordinates"))
    members = pointers.join(on_loop, "id", "left_semi").join(below, "id").select(
        "id", F.col("a").alias("parent"), F.col("desc").alias("acc")
    )
    return plain.unionByName(_loop_counts(members)).withColumnRenamed("id", id_col)


def _links_of(tables: list[DataFrame]) -> DataFrame:
    """The forest that ancestor tables describe, every node weighing 1."""
    return tables[0].select("id", F.col("a").alias("parent"), F.lit(1).cast("long").alias("w"))


def _level(tables: list[DataFrame], k: int) -> DataFrame:
    """Ancestor table ``k``; beyond the last one every chain has ended."""
    if k < len(tables):
        return tables[k]
    return tables[-1].select("id", F.lit(None).cast("bigint").alias("a"), "d")


def _loop_counts(members: DataFrame) -> DataFrame:
    """Subordinates of employees on manager loops, from (id, parent, acc)
    where ``acc`` counts the people hanging under that member.

    Each loop is labelled by its smallest id with pointer jumping (minimum of
    the labels seen so far); a member is then passed through by the other
    members and by everyone hanging under any member.
    """
    state = _checkpoint(
        members.select("id", F.col("parent").alias("ptr"), F.least("id", "parent").alias("label"), "acc")
    )
    while True:
        targets = state.select(F.col("id").alias("t_id"), F.col("ptr").alias("t_ptr"), F.col("label").alias("t_label"))
        stepped = _checkpoint(
            state.join(targets, F.col("ptr") == F.col("t_id")).select(
                "id",
                F.col("t_ptr").alias("ptr"),
                F.least("label", "t_label").alias("label"),
                "acc",
                (F.col("t_label") < F.col("label")).alias("_changed"),
            )
        )
        changed = stepped.where("_changed").count()
        state = stepped.drop("_changed")
        if changed == 0:
            break
    loops = state.groupBy("label").agg(F.count(F.lit(1)).alias("_size"), F.sum("acc").alias("_inflow"))
    return state.join(loops, "label").select("id", (F.col("_size") - 1 + F.col("_inflow")).alias("subordinates"))
