"""From raw documents to training tokens: filter, deduplicate, decontaminate, encode.

Each stage takes (spark, docs, folder) and works on all that the stage before it
kept. All but the last return the columns of ``documents``. Rows without doc_id
are never dropped, and rows that repeat a doc_id share one verdict.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrmotion.llm.bpe import encode_decode
from arrmotion.llm.decontaminate import contaminated
from arrmotion.llm.exact_dedup import exact_duplicates
from arrmotion.llm.near_dedup import near_duplicates
from arrmotion.llm.quality import classify
from arrmotion.llm.queries import word_tokenizer
from arrmotion.llm.shared import new_folder


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose doc_id is not among the rejected ones."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_unwanted(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of low quality and toxic ones."""
    return without(docs, classify(docs, spark.read.parquet(f"{folder}/labels.parquet")).filter("NOT kept"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return without(docs, exact_duplicates(docs).filter("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group linked by four fifths of their shingles of five words."""
    return without(docs, near_duplicates(docs).filter("NOT kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without(docs, contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with the text they decode to."""
    return encode_decode(docs, word_tokenizer())


STAGES = [
    ("quality", drop_unwanted),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to ``documents``, each written as Parquet and read by the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        result = stage(spark, docs, folder)
        path = new_folder(spark, "stage")
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
