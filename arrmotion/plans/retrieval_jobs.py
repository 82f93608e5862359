"""Retrieval jobs over the SQL template corpus and the question log.

Each takes a session and the folder holding the tables (``sql_files``,
``block_meta``, ``block_vectors``, ``name_vectors``, ``ask_log``,
``chat_turns``) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrmotion.functions.storage import state_of, written, written_once
from arrmotion.retrieval import assistant as AS
from arrmotion.retrieval import corpus as C
from arrmotion.retrieval import coverage as CV
from arrmotion.retrieval import graph as GR
from arrmotion.retrieval import index as IX
from arrmotion.retrieval import lineage as LI
from arrmotion.retrieval.sync import sync_index
from arrmotion.session import ensure_checkpoint_dir
from arrmotion.sources.tables import read_table, table_path


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def sql_file_load(spark: SparkSession, base: str) -> DataFrame:
    return C.load_sql_files(_t(spark, base, "sql_files"))


def block_chunking(spark: SparkSession, base: str) -> DataFrame:
    return C.chunk_blocks(C.load_sql_files(_t(spark, base, "sql_files")))


def metadata_enrichment(spark: SparkSession, base: str) -> DataFrame:
    return IX.enriched_blocks(_t(spark, base, "sql_files"), _t(spark, base, "block_meta")).select(
        "path", "block_index", "block", "inputs", "outputs", "dependencies", "block_order", "dialect",
        "description", "has_meta",
    )


def search_text_build(spark: SparkSession, base: str) -> DataFrame:
    e = IX.enriched_blocks(_t(spark, base, "sql_files"), _t(spark, base, "block_meta"))
    return e.select("path", "block_index", C.search_text().alias("search_text"))


def sql_index_load(spark: SparkSession, base: str) -> DataFrame:
    """The block index, written once for the present tables; every search reads that table."""
    names = ("sql_files", "block_meta", "block_vectors")
    path = f"{ensure_checkpoint_dir(spark)}/layers/{state_of(spark, *(table_path(base, n) for n in names))}/block-index"
    return written_once(IX.build_index(*(_t(spark, base, n) for n in names)), path)


def embedding_worklist(spark: SparkSession, base: str) -> DataFrame:
    """What the embedding job has to do next, with the text of each block."""
    return IX.embedding_worklist(_t(spark, base, "sql_files"), _t(spark, base, "block_meta"), _t(spark, base, "block_vectors"))


def index_size(spark: SparkSession, base: str) -> DataFrame:
    return IX.index_size(sql_index_load(spark, base))


def metadata_orphans(spark: SparkSession, base: str) -> DataFrame:
    return IX.metadata_orphans(block_chunking(spark, base), _t(spark, base, "block_meta"))


def dependency_parsing(spark: SparkSession, base: str) -> DataFrame:
    return IX.dependency_lists(_t(spark, base, "block_meta")).select(
        "block", "dependency_list", F.col("n_dependencies").cast("int")
    )


def unresolved_dependencies(spark: SparkSession, base: str) -> DataFrame:
    return IX.unresolved_dependencies(block_chunking(spark, base), _t(spark, base, "block_meta"))


def model_graph(spark: SparkSession, base: str) -> DataFrame:
    """Which models and tables each script uses, and which of them its metadata declares."""
    return LI.model_graph(sql_file_load(spark, base), _t(spark, base, "block_meta"))


def name_suggestions(spark: SparkSession, base: str) -> DataFrame:
    """Blocks that misspelled metadata names probably mean."""
    return LI.name_suggestions(block_chunking(spark, base), _t(spark, base, "block_meta"))


def vector_quality(spark: SparkSession, base: str) -> DataFrame:
    return IX.vector_quality(_t(spark, base, "block_vectors"), block_chunking(spark, base))


def filtered_topk(spark: SparkSession, base: str) -> DataFrame:
    return AS.filtered_topk(_t(spark, base, "ask_log"), sql_index_load(spark, base))


def approx_topk_similarity(spark: SparkSession, base: str) -> DataFrame:
    """Nearest blocks for a large index, which is searched by cells."""
    return AS.topk_in_cells(_t(spark, base, "ask_log"), sql_index_load(spark, base))


def unfiltered_topk(spark: SparkSession, base: str) -> DataFrame:
    return AS.unfiltered_topk(_t(spark, base, "ask_log"), sql_index_load(spark, base))


def _expansion(spark: SparkSession, base: str, index: DataFrame) -> DataFrame:
    """The expanded hits. The candidates are written, because the expansion reads them several times."""
    top = written(AS.topk(_t(spark, base, "ask_log"), index), "candidates")
    return AS.dependency_expansion(top, index, _t(spark, base, "name_vectors"))


def dependency_expansion(spark: SparkSession, base: str) -> DataFrame:
    return _expansion(spark, base, sql_index_load(spark, base))


def context_pack(spark: SparkSession, base: str) -> DataFrame:
    index = sql_index_load(spark, base)
    return written(AS.context_pack(_t(spark, base, "ask_log"), _expansion(spark, base, index), index), "context")


def context_coverage(spark: SparkSession, base: str) -> DataFrame:
    """How many questions get all the scripts they name, for each number of candidates and dependency hits."""
    return CV.context_coverage(_t(spark, base, "script_questions"), sql_file_load(spark, base), sql_index_load(spark, base), _t(spark, base, "name_vectors"))


def retrieval_context_batch(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Index, retrieve, expand and pack in one job; writes the index and the context table under ``work``.

    The index under ``work/index`` follows the scripts (unchanged ones are not split
    again on a rerun) and the contexts are written to ``work/context`` for the answer step.
    """
    import os
    import uuid

    from arrmotion.streaming.tables import scratch_folder

    work = work or scratch_folder(spark, f"retrieval_context-{uuid.uuid4().hex}")
    index = sync_index(*(_t(spark, base, n) for n in ("sql_files", "block_meta", "block_vectors")), os.path.join(work, "index"))
    packed = AS.context_pack(_t(spark, base, "ask_log"), _expansion(spark, base, index), index)
    out = os.path.join(work, "context")
    packed.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def no_hit_requests(spark: SparkSession, base: str) -> DataFrame:
    return AS.no_hit_requests(_t(spark, base, "ask_log"), filtered_topk(spark, base))


def history_fold(spark: SparkSession, base: str) -> DataFrame:
    return AS.history_fold(_t(spark, base, "chat_turns"))


def dependency_closure(spark: SparkSession, base: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return GR.dependency_closure(_t(spark, base, "block_meta"))


def block_build_levels(spark: SparkSession, base: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return GR.block_build_levels(_t(spark, base, "block_meta"))
