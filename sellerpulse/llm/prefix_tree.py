"""The tree of shared beginnings of conversations, and what each shared turn saves.

Conversations that begin with the same turns share a path from the root. A walk around the tree enters
and leaves every node once; those arcs form a list. Each arc learns what lies between it and the
list's end by looking ever further ahead, twice as far in each pass, so sums over whole subtrees need no
recursion and no subtree is gathered: they are differences between a node's two arcs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from sellerpulse.session import written


def _list_sums(arcs: DataFrame, values: list[str]) -> DataFrame:
    """Sums of ``values`` from each ``arc`` to the end of its list, given the ``next`` one, null at the end."""
    arcs = written(arcs, "arcs")
    for _ in range(max(0, arcs.count() - 1).bit_length()):
        ahead = arcs.select(F.col("arc").alias("next"), F.col("next").alias("after"), *(F.col(v).alias(f"{v}_ahead") for v in values))
        moved = arcs.join(ahead, "next").select(
            "arc", F.col("after").alias("next"), *((F.col(v) + F.col(f"{v}_ahead")).alias(v) for v in values))
        arcs = written(arcs.where("next is null").unionByName(moved), "arcs")
    return arcs.select("arc", *values)


def _next_siblings(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``id`` and ``sibling``, the next child of the same ``parent`` (null for the last), and each parent's ``first_child``.

    A node's children are dealt out over at most the square root of all nodes' number, so very many
    children of one node are never sorted in one place, nor are the groups that they form.
    """
    parts = max(1, math.isqrt(nodes.count()))
    dealt = nodes.where("parent is not null").select("id", "parent", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"))
    count = dealt.groupBy("parent").agg(F.count("*").alias("n_children"))
    heads = dealt.groupBy("parent", "part").agg(F.min("id").alias("head"))
    following = heads.select("parent", "part", F.lead("head").over(W.partitionBy("parent").orderBy("part")).alias("following"))
    inside = F.lead("id").over(W.partitionBy("parent", "part").orderBy("id"))
    siblings = (dealt.select("id", "parent", "part", inside.alias("inside")).join(following, ["parent", "part"])
                .select("id", F.coalesce("inside", "following").alias("sibling")))
    first = heads.groupBy("parent").agg(F.min_by("head", "part").alias("first_child"))
    return siblings, count.join(first, "parent").withColumnRenamed("parent", "id")


def _mark(*columns: Column | str) -> tuple[Column, Column]:
    """Two independent 64-bit hashes, which together tell apart any number of turns."""
    return F.xxhash64(F.lit(1), *columns), F.xxhash64(F.lit(2), *columns)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The tree of all beginnings of conversations, and where in it each conversation ends.

    ``turns`` has ``conv_id``, ``turn`` (their order, null first), ``role`` and ``text``; ``conversations`` may
    name further ``conv_id``, which have no turns. A missing role or text is an empty one; turns of equal order come in
    a fixed order of their content, repeated rows each count as a turn, and rows without a conversation are left out.

    Returns nodes, each a distinct sequence of a conversation's first ``depth`` turns, from the root at depth 0:
    ``id``, ``parent``, ``conv_id`` (the smallest conversation that begins so), ``parent_conv_id``, ``depth``, ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes without children at or below it) and ``saved``: the characters of last turns at or
    below it that needn't be stored or read again, each turn's length times its conversations but one. And
    ``conv_id``, ``id`` for all conversations. Without conversations both are empty.
    """
    text, role = F.coalesce(F.col("text").cast("string"), F.lit("")), F.coalesce(F.col("role").cast("string"), F.lit(""))
    a, b = _mark(role, text)
    rows = written(turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", a.alias("a"), b.alias("b"),
        F.length(text).cast("long").alias("length")), "turns")
    ordered = W.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    so_far = ordered.rowsBetween(W.unboundedPreceding, W.currentRow)
    # A beginning is known by its turns' hashes with their places, all combined; taking the last one out gives its parent.
    placed = rows.select("conv_id", "turn", "a", "b", "length", F.row_number().over(ordered).alias("depth"),
                         F.lead(F.lit(False), 1, True).over(ordered).alias("ends"))
    placed = placed.withColumn("x", F.xxhash64("depth", "a")).withColumn("y", F.xxhash64("depth", "b"))
    steps = placed.select("conv_id", "depth", "length", "ends", F.bit_xor("x").over(so_far).alias("a"), F.bit_xor("y").over(so_far).alias("b"),
                          "x", "y")
    known = rows.select("conv_id").distinct()
    if conversations is not None:
        known = known.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"))).distinct()
    silent = known.join(rows.select("conv_id").distinct(), "conv_id", "left_anti").withColumn("silent", F.lit(True))
    zero = F.lit(0).cast("long")
    roots = known.join(silent, "conv_id", "left").select(
        "conv_id", F.lit(0).alias("depth"), zero.alias("length"), F.coalesce("silent", F.lit(False)).alias("ends"),
        *(zero.alias(c) for c in ("a", "b", "x", "y")))
    steps = written(steps.unionByName(roots), "steps")

    nodes = written(steps.groupBy("depth", "a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("length").alias("length"),
        F.first("x").alias("x"), F.first("y").alias("y")).withColumn("id", F.monotonically_increasing_id()), "beginnings")
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("pa"), F.col("b").alias("pb"),
                         F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = written(nodes.withColumn("pa", F.expr("a ^ x")).withColumn("pb", F.expr("b ^ y"))
                    .join(above, ["depth", "pa", "pb"], "left").drop("pa", "pb", "x", "y"), "tree")
    siblings, children = _next_siblings(nodes)

    # A node is entered at an even arc and left at the odd one after it.
    walk = nodes.join(siblings, "id", "left").join(children, "id", "left")
    enter, leave = F.col("id") * 2, F.col("id") * 2 + 1
    saving = (F.col("n_convs") - 1) * F.col("length")
    arcs = walk.select(F.inline(F.array(
        F.struct(enter.alias("arc"), F.coalesce(F.col("first_child") * 2, leave).alias("next"),
                 F.col("first_child").isNull().cast("long").alias("leaves"), saving.alias("saved")),
        F.struct(leave.alias("arc"), F.coalesce(F.col("sibling") * 2, F.col("parent") * 2 + 1).alias("next"),
                 zero.alias("leaves"), zero.alias("saved")))))
    sums = _list_sums(arcs, ["leaves", "saved"])
    sign = F.when(F.col("arc") % 2 == 0, 1).otherwise(-1)
    below = sums.groupBy(F.expr("arc div 2").alias("id")).agg(
        F.sum(F.col("leaves") * sign).alias("n_leaves"), F.sum(F.col("saved") * sign).alias("saved"))
    found = nodes.join(children.select("id", "n_children"), "id", "left").join(below, "id").select(
        "id", "parent", "conv_id", "parent_conv_id", F.col("depth").cast("long").alias("depth"), "n_convs",
        F.coalesce("n_children", zero).alias("n_children"), "n_leaves", "saved")
    return found, steps.where("ends").join(nodes.select("depth", "a", "b", "id"), ["depth", "a", "b"]).select("conv_id", "id")
