"""Corpus jobs as functions of a session and a folder of tables, with digests in place of long texts."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrmotion.llm.bpe import encode_decode, token_counts
from arrmotion.llm.decontaminate import contaminated
from arrmotion.llm.exact_dedup import exact_duplicates
from arrmotion.llm.fill_middle import fill_in_middle, restored
from arrmotion.llm.line_dedup import drop_common_lines
from arrmotion.llm.near_dedup import near_duplicates
from arrmotion.llm.ngram_model import score, train
from arrmotion.llm.passage_dedup import remove_repeated_passages
from arrmotion.llm.quality import classify
from arrmotion.llm.secrets import find_secrets
from arrmotion.llm.suffix_dedup import remove_repeated_bytes
from arrmotion.llm.token_lengths import length_histogram


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _sha256(column: str) -> Column:
    return F.sha2(F.col(column).cast("binary"), 256)


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def exact_text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stands for each group of equal texts."""
    found = exact_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are worth keeping, from their text and their site."""
    return classify(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def common_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the long lines that five or more of them share."""
    return drop_common_lines(_table(spark, folder, "documents")).select("doc_id", "n_lines", "n_dropped", _sha256("kept_text").alias("kept_sha256"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to."""
    found = encode_decode(_table(spark, folder, "documents"), word_tokenizer())
    return found.select("doc_id", "n_tokens", _sha256("ids").alias("ids_sha256"), _sha256("decoded").alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Places of likely secrets in each document."""
    count = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return find_secrets(_table(spark, folder, "documents")).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(joined(F.filter("found", lambda x: x["kind"] != "random")), 256).alias("base_sha256"), joined("found").alias("spans"),
    )


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many documents and tokens fit into every context limit."""
    return length_histogram(token_counts(_table(spark, folder, "documents"), word_tokenizer()))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages that an earlier document holds."""
    found = remove_repeated_passages(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", _sha256("kept_text").alias("kept_sha256"))


def near_text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their word pairs."""
    return near_duplicates(_table(spark, folder, "documents"), shingle_words=2)


def repeated_bytes_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the strings of 100 bytes that occur earlier."""
    found = remove_repeated_bytes(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", _sha256("kept").alias("kept_sha256"))


def fill_in_middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Half of the documents turned into fill-in-the-middle examples."""
    found = fill_in_middle(_table(spark, folder, "documents")).withColumn("restored", restored())
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", _sha256("output").alias("output_sha256"), _sha256("restored").alias("restored_sha256"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a language model that has not seen a tenth of them."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0
    model = train(docs.filter(~held_out))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
