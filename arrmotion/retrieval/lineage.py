"""What scripts read according to their SQL, and what misspelled names in the metadata probably mean."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrmotion.retrieval.corpus import BLOCK_START
from arrmotion.retrieval.index import dependency_lists

COMMENT = r"(?s)--[^\n]*|/\*.*?(?:\*/|\z)"
#: a source after FROM or JOIN: a reference to a model, or a table name
SOURCE = r"""(?iU)\b(?:from|join)\s+(?:\{\{\s*ref\s*\(\s*(?:'([^']*)'|"([^"]*)")\s*\)\s*\}\}|([\p{L}\p{N}_.]+))"""
#: single characters that may differ between a misspelled name and the block meant
MOST_EDITS = 2


def model_graph(files: DataFrame, block_meta: DataFrame) -> DataFrame:
    """Sources of each script, ``declared`` in its metadata, ``undeclared``, or ``stale`` (declared but not read).

    ``files`` has path, script_name and text. Comments don't count, names are compared
    without case, and a script's own blocks are no sources unless read by reference.
    """
    plain = files.select("path", "script_name", F.regexp_replace("text", COMMENT, " ").alias("text"))
    found = lambda pattern, group: F.regexp_extract_all("text", F.lit(pattern), F.lit(group))
    scripts = plain.select("path", "script_name", found(BLOCK_START, 1).alias("blocks"), *(found(SOURCE, i).alias(c) for i, c in ((1, "single"), (2, "double"), (3, "table"))))
    own = F.exists("blocks", lambda b: F.lower(b) == F.col("source"))
    reads = [
        scripts.select("path", "script_name", "blocks", F.explode(F.concat("single", "double")).alias("name"), F.lit(True).alias("by_ref"), F.lit(True).alias("is_read")),
        scripts.select("path", "script_name", "blocks", F.explode("table").alias("name"), F.lit(False).alias("by_ref"), F.lit(True).alias("is_read")),
    ]
    declared = scripts.withColumn("block", F.explode(F.array_distinct("blocks"))).join(dependency_lists(block_meta), "block")
    declared = declared.select("path", "script_name", "blocks", F.explode("dependency_list").alias("name"), F.lit(False).alias("by_ref"), F.lit(False).alias("is_read"))
    uses = reads[0].unionByName(reads[1]).unionByName(declared).withColumn("source", F.lower("name")).withColumn("own", own).filter("source != ''")
    edges = uses.groupBy("path", "script_name", "source").agg(
        F.bool_or("is_read").alias("is_read"), F.bool_or(~F.col("is_read")).alias("is_declared"), F.bool_or("by_ref").alias("by_ref"), F.bool_or("own").alias("own")
    )
    status = F.when(F.col("is_read") & F.col("is_declared"), "declared").when(F.col("is_read"), "undeclared").otherwise("stale")
    return edges.filter("by_ref OR NOT own").select("path", "script_name", "source", status.alias("status"))


def _shortened(name: Column) -> Column:
    """A name with each of its characters left out in turn."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1))), lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))


def _variants(names: DataFrame, column: str) -> DataFrame:
    """Each name with the hashes of what is left of it without up to MOST_EDITS characters."""
    kept = every = F.array(column)
    for _ in range(MOST_EDITS):
        kept = F.array_distinct(F.flatten(F.transform(kept, _shortened)))
        every = F.concat(every, kept)
    return names.select("*", F.explode(F.array_distinct(F.transform(every, lambda v: F.xxhash64(v)))).alias("variant"))


def name_suggestions(blocks: DataFrame, block_meta: DataFrame) -> DataFrame:
    """Blocks within two edits of each metadata entry or dependency name that matches no block.

    Two names within n edits have something left in common when up to n characters
    are taken from each, so names meet by that and are never all compared.
    """
    known = blocks.select(F.col("block").alias("suggestion")).distinct()
    lists = dependency_lists(block_meta)
    entries = lists.select(F.col("block").alias("name"), F.lit(True).alias("is_entry"), F.lit(False).alias("is_dependency"))
    dependencies = lists.select(F.explode("dependency_list").alias("name"), F.lit(False).alias("is_entry"), F.lit(True).alias("is_dependency"))
    names = entries.unionByName(dependencies).filter("name != ''").groupBy("name").agg(F.bool_or("is_entry").alias("is_entry"), F.bool_or("is_dependency").alias("is_dependency"))
    names = names.join(known, names["name"] == known["suggestion"], "left_anti")
    longest = known.agg(F.max(F.length("suggestion"))).first()[0] or 0
    met = _variants(names.filter(F.length("name") <= longest + MOST_EDITS), "name").join(_variants(known, "suggestion"), "variant").drop("variant").distinct()
    return met.withColumn("edits", F.levenshtein("name", "suggestion")).filter(F.col("edits") <= MOST_EDITS).select("name", "suggestion", "edits", "is_entry", "is_dependency")
