"""Connected components of a table of links, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrmotion.llm.shared import join_group_totals, stored


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them and the node.

    ``larger`` links the larger neighbours only, else the smaller ones and the node itself.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
    near = join_group_totals(both, ["a"], "b", least=(F.min("b"), "min")).withColumn("least", F.least("least", "a"))
    if larger:
        out = near.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = near.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return out.filter(F.col("a") != F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for all nodes of the links (a, b) but the smallest of each component."""
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        links = stored(_star(_star(links, True), False), "links")
