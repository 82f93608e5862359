"""Block search index: chunked, enriched blocks with their latest valid vector.

Ids are a SHA-256 of schema, script, block name and position, so loading the
same corpus again yields the same ids and a merge by id never duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrmotion.retrieval import corpus as C

#: length of a usable embedding
VECTOR_SIZE = 64

INDEX_COLUMNS = (
    "block_id", "path", "schema", "script_name", "block_index", "block", "sql", "search_text", "inputs", "outputs",
    "dependencies", "block_order", "dialect", "description", "embedding",
)


def valid_vector(c) -> F.Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & (F.size(c) == VECTOR_SIZE)


def latest_vectors(block_vectors: DataFrame) -> DataFrame:
    """Latest usable vector per (path, block); repeats and superseded rows drop out map-side."""
    ok = block_vectors.where(valid_vector("embedding"))
    latest = ok.groupBy("path", "block").agg(F.max(F.struct("embedded_at", "embedding")).alias("v"))
    return latest.select("path", "block", F.col("v.embedding").alias("embedding"))


def block_id() -> F.Column:
    return F.sha2(
        F.concat_ws("|", F.col("schema"), F.col("script_name"), F.col("block"), F.col("block_index").cast("string")),
        256,
    )


def enriched_blocks(sql_files: DataFrame, block_meta: DataFrame) -> DataFrame:
    blocks = C.chunk_blocks(C.load_sql_files(sql_files))
    return C.enrich_blocks(blocks, block_meta)


def build_index(sql_files: DataFrame, block_meta: DataFrame, block_vectors: DataFrame) -> DataFrame:
    enriched = enriched_blocks(sql_files, block_meta).withColumn("search_text", C.search_text())
    with_vec = enriched.join(latest_vectors(block_vectors), ["path", "block"], "left")
    return with_vec.withColumn("block_id", block_id()).select(*INDEX_COLUMNS)


def embedding_worklist(sql_files: DataFrame, block_meta: DataFrame, block_vectors: DataFrame) -> DataFrame:
    """Blocks to embed next: without a vector, with unusable ones only, or embedded before their file last changed."""
    embedded = block_vectors.groupBy("path", "block").agg(
        F.count(F.lit(1)).alias("vectors"), F.max(F.when(valid_vector("embedding"), F.col("embedded_at"))).alias("last_embedded")
    )
    changed = sql_files.select("path", F.col("modified_at").alias("last_changed"))
    blocks = enriched_blocks(sql_files, block_meta).select(block_id().alias("block_id"), "path", "block", C.search_text().alias("search_text"))
    reason = (
        F.when(F.col("vectors").isNull(), "missing")
        .when(F.col("last_embedded").isNull(), "invalid")
        .when(F.col("last_embedded") < F.col("last_changed"), "outdated")
    )
    found = blocks.join(changed, "path").join(embedded, ["path", "block"], "left").withColumn("reason", reason)
    return found.where(F.col("reason").isNotNull()).select("block_id", "path", "block", "search_text", "reason")


def index_size(index: DataFrame) -> DataFrame:
    return index.groupBy("schema").agg(
        F.count(F.lit(1)).alias("blocks"),
        F.count("embedding").alias("with_vector"),
        F.countDistinct("path").alias("files"),
    )


def metadata_orphans(blocks: DataFrame, block_meta: DataFrame) -> DataFrame:
    meta_counts = block_meta.groupBy("block").agg(F.count(F.lit(1)).alias("occurrences"))
    block_counts = blocks.groupBy("block").agg(F.count(F.lit(1)).alias("occurrences"))
    meta_only = meta_counts.join(block_counts.select("block"), "block", "left_anti").withColumn(
        "side", F.lit("meta_without_block")
    )
    block_only = block_counts.join(meta_counts.select("block"), "block", "left_anti").withColumn(
        "side", F.lit("block_without_meta")
    )
    return meta_only.unionByName(block_only).select("block", "side", "occurrences")


def dependency_lists(block_meta: DataFrame) -> DataFrame:
    latest = C.latest_meta(block_meta)
    return latest.select(
        "block", C.parse_dependencies(F.col("dependencies")).alias("dependency_list")
    ).withColumn("n_dependencies", F.size("dependency_list"))


def unresolved_dependencies(blocks: DataFrame, block_meta: DataFrame) -> DataFrame:
    deps = dependency_lists(block_meta).select("block", F.explode("dependency_list").alias("dependency"))
    refs = deps.groupBy("dependency").agg(F.countDistinct("block").alias("referenced_by"))
    names = blocks.select("block").distinct()
    unresolved = refs.join(names, refs["dependency"] == names["block"], "left_anti")
    lowered = names.select(F.lower("block").alias("_low")).distinct().withColumn("case_only", F.lit(True))
    return (
        unresolved.join(lowered, F.lower(unresolved["dependency"]) == lowered["_low"], "left")
        .select("dependency", "referenced_by", F.coalesce("case_only", F.lit(False)).alias("case_only"))
    )


def vector_quality(block_vectors: DataFrame, blocks: DataFrame) -> DataFrame:
    """Counts of missing, malformed, repeated and superseded vector rows and of blocks without a vector."""
    bv = block_vectors
    distinct_rows = bv.groupBy(*bv.columns).agg(F.count(F.lit(1)).alias("_copies"))
    w_latest = distinct_rows.groupBy("path", "block").agg(F.max("embedded_at").alias("_latest"))
    sup = distinct_rows.join(w_latest, ["path", "block"]).where(F.col("embedded_at") < F.col("_latest"))
    covered = latest_vectors(bv).select("path", "block").withColumn("_hit", F.lit(True))
    no_vec = blocks.join(covered, ["path", "block"], "left").where(F.col("_hit").isNull())
    def one(name: str, df: DataFrame, value) -> DataFrame:
        return df.agg(F.coalesce(value, F.lit(0)).cast("bigint").alias("rows")).select(
            F.lit(name).alias("problem"), "rows"
        )

    null_emb = F.col("embedding").isNull()
    wrong = F.col("embedding").isNotNull() & (F.size("embedding") != VECTOR_SIZE)
    parts = [
        one("null_embedding", bv, F.sum(F.when(null_emb, 1).otherwise(0))),
        one("wrong_length", bv, F.sum(F.when(wrong, 1).otherwise(0))),
        one("repeat", distinct_rows, F.sum(F.col("_copies") - 1)),
        one("superseded", sup, F.count(F.lit(1))),
        one("no_vector", no_vec, F.count(F.lit(1))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
