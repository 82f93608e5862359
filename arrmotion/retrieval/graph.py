"""Block dependency graph from metadata: transitive closure and build levels.

Both are iterative DataFrame joins (breadth-first, one hop per round). Each
round's frontier is checkpointed to the session's checkpoint folder so the
lineage stays short however deep the graph is; the loop ends when a round
adds nothing, so its length is the graph depth, not its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrmotion.retrieval import corpus as C


def _checkpoint(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def dependency_edges(block_meta: DataFrame) -> DataFrame:
    """Edges block -> dependency, for dependencies that are themselves metadata blocks."""
    latest = C.latest_meta(block_meta)
    nodes = latest.select(F.col("block").alias("depends_on"))
    deps = latest.select("block", F.explode(C.parse_dependencies(F.col("dependencies"))).alias("depends_on"))
    return deps.join(nodes, "depends_on").select("block", "depends_on").distinct()


def dependency_closure(block_meta: DataFrame) -> DataFrame:
    """Every (block, depends_on) reachable by one or more edges, with the fewest edges as depth."""
    edges = _checkpoint(dependency_edges(block_meta))
    reached = _checkpoint(edges.withColumn("depth", F.lit(1)))
    frontier = reached
    depth = 1
    while True:
        depth += 1
        step = (
            frontier.select("block", F.col("depends_on").alias("_via"))
            .join(edges.withColumnRenamed("block", "_via"), "_via")
            .select("block", "depends_on")
            .distinct()
        )
        new = step.join(reached.select("block", "depends_on"), ["block", "depends_on"], "left_anti")
        new = _checkpoint(new.withColumn("depth", F.lit(depth)))
        if new.isEmpty():
            return reached
        reached = _checkpoint(reached.unionByName(new))
        frontier = new


def block_build_levels(block_meta: DataFrame) -> DataFrame:
    """Level 0 for blocks without edges, else 1 + the largest level of their dependencies.

    Levels are settled round by round: a block gets its level once all of its
    dependencies have one. Blocks on a cycle, or depending on one, never
    settle and keep a NULL level.
    """
    latest = C.latest_meta(block_meta)
    nodes = latest.select("block", F.col("block_order").alias("declared_order"))
    edges = _checkpoint(dependency_edges(block_meta))
    out_deg = edges.groupBy("block").agg(F.count(F.lit(1)).alias("_deg"))
    level = _checkpoint(
        nodes.join(out_deg, "block", "left").where(F.col("_deg").isNull()).select("block", F.lit(0).alias("level"))
    )
    while True:
        known = level.withColumnRenamed("block", "depends_on").withColumnRenamed("level", "_dl")
        cand = (
            edges.join(level.select("block"), "block", "left_anti")
            .join(known, "depends_on", "left")
            .groupBy("block")
            .agg(F.count("_dl").alias("_done"), F.count(F.lit(1)).alias("_deg"), F.max("_dl").alias("_max"))
            .where(F.col("_done") == F.col("_deg"))
            .select("block", (F.col("_max") + 1).alias("level"))
        )
        cand = _checkpoint(cand)
        if cand.isEmpty():
            break
        level = _checkpoint(level.unionByName(cand))
    return nodes.join(level, "block", "left").select(
        "block", F.col("level").cast("int"), F.col("declared_order").cast("int")
    )
