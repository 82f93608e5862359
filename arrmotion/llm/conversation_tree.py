"""Conversations as a tree of shared beginnings, so that a common beginning is stored and trained on once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrmotion.llm.shared import join_group_totals, stored

#: turns of one conversation that one task puts in order, as a power of two
PART_BITS = 12
#: conversations of one list of ends, as a power of two
ENDS_BITS = 16
NODE = ["depth", "key_1", "key_2"]


def _running(rows: DataFrame, order: list[str], **totals: tuple[Column, str]) -> DataFrame:
    """Add totals over the turns of a conversation up to each turn, a part of the conversation at a time.

    ``totals`` maps a new column to (value, ``sum`` or ``bit_xor``).
    """
    inside = Window.partitionBy("conv_id", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    how = {name: getattr(F, function) for name, (_, function) in totals.items()}
    parts = rows.groupBy("conv_id", "part").agg(*(how[name](value).alias(name) for name, (value, _) in totals.items()))
    parts = parts.select("conv_id", "part", *(F.coalesce(how[name](name).over(earlier), F.lit(0)).alias(f"_{name}") for name in totals))
    found = rows.withColumns({name: how[name](value).over(inside) for name, (value, _) in totals.items()}).join(parts, ["conv_id", "part"])
    both = {name: F.col(name) + F.col(f"_{name}") if function == "sum" else F.col(name).bitwiseXOR(F.col(f"_{name}")) for name, (_, function) in totals.items()}
    return found.withColumns(both).drop(*(f"_{name}" for name in totals))


def in_order(turns: DataFrame) -> DataFrame:
    """conv_id, place (1, 2 ...), role and text of each turn.

    Turns without a number come first; equal numbers go by role and text. Null roles
    and texts become empty. Turns without conv_id are left out.
    """
    rows = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("part", F.coalesce(F.shiftright("turn", PART_BITS), F.lit(-(1 << 62))))
    return _running(rows, ["turn", "role", "text"], place=(F.lit(1), "sum")).select("conv_id", "place", "role", "text")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Nodes of the tree of all beginnings of conversations, and the conversations that end at each node.

    ``turns`` has conv_id, turn, role and text; ``conversations`` (conv_id) may add
    conversations without turns. A node stands for the conversations, its members,
    that begin with the same turns. Nodes: NODE (depth and a 128-bit key of the
    turns), conv_id (smallest member), parent_conv_id (that of the parent), n_convs,
    n_children, n_leaves (nodes without children in the subtree, the node included)
    and saved_tokens (bytes of turns in the subtree that need no second copy). Ends:
    NODE, part and conv_ids, ascending within and across parts, so that no list
    grows without bound.

    Equal conversations are first taken together as one weighted sequence; only the
    sequences are laid out by depth. Repeated rows are turns of their own. Nulls and
    ties are treated as in ``in_order``. Without conversations there are no nodes.
    """
    placed = in_order(turns)
    sign = lambda n: F.xxhash64(F.lit(n), "place", "role", "text")
    placed = stored(placed.select("conv_id", "place", sign(1).alias("sign_1"), sign(2).alias("sign_2"), F.octet_length("text").cast("long").alias("size")), "turns")
    whole = placed.groupBy("conv_id").agg(F.count("*").alias("depth"), F.bit_xor("sign_1").alias("key_1"), F.bit_xor("sign_2").alias("key_2"), F.sum("size").alias("bytes"))
    if conversations is not None:
        whole = conversations.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct().join(whole, "conv_id", "left").na.fill(0)
    whole = stored(whole, "conversations")
    sequences = stored(whole.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"), F.first("bytes").alias("bytes")), "sequences")

    # one row for each beginning of each sequence; ``after`` is the size of its last turn and all later ones
    own = placed.join(sequences.select("conv_id"), "conv_id", "left_semi").withColumn("part", F.shiftright("place", PART_BITS))
    own = _running(own, ["place"], key_1=(F.col("sign_1"), "bit_xor"), key_2=(F.col("sign_2"), "bit_xor"), so_far=(F.col("size"), "sum"))
    known = sequences.select("conv_id", "weight", "bytes", F.col("depth").alias("length"))
    rows = own.select("conv_id", F.col("place").alias("depth"), "key_1", "key_2", (F.col("so_far") - F.col("size")).alias("before")).join(known, "conv_id")
    root = [F.lit(0).cast("long").alias(c) for c in (*NODE, "before")]
    rows = rows.unionByName(known.select("*", *root)).withColumn("after", F.col("bytes") - F.col("before")).drop("bytes", "before")
    rows = stored(join_group_totals(rows, NODE, "conv_id", least=(F.min("conv_id"), "min")), "beginnings")

    # a node belongs to the sequence with the smallest conv_id; if a beginning does, so do all longer ones
    owned = rows.filter("least = conv_id").groupBy("conv_id").agg(F.min("depth").alias("owned_from"), F.max("after").alias("owned"))
    leaves = sequences.join(rows.filter("depth < length").select(*NODE).distinct(), NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    above = rows.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("least").alias("above"))
    rows = rows.join(owned, "conv_id", "left").join(leaves, "conv_id", "left").join(above, ["conv_id", "depth"], "left")
    nodes = rows.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.min("above").alias("parent_conv_id"), F.sum("weight").alias("n_convs"),
        F.count_if(F.expr("depth < length AND depth + 1 >= owned_from")).alias("n_children"), F.count("leaf").alias("n_leaves"),
        F.sum(F.col("weight") * F.col("after") - F.least("after", F.coalesce("owned", F.lit(0)))).alias("saved_tokens"),
    )
    ends = whole.groupBy(*NODE, F.shiftright("conv_id", ENDS_BITS).alias("part")).agg(F.array_sort(F.collect_list("conv_id")).alias("conv_ids"))
    return nodes, ends
