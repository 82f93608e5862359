"""Exact histogram of encoded lengths, with totals for every context limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrmotion.llm.shared import stored

#: neighbouring lengths whose sums are taken in one task
SPAN = 1024


def length_histogram(counts: DataFrame) -> DataFrame:
    """One row for each encoded length that occurs, from a table with n_tokens.

    Columns: n_tokens, n_docs (documents of that length), docs_at_least and
    tokens_at_least (documents of that length or longer, and their tokens),
    truncated_tokens (tokens of the whole corpus if each document is cut at
    n_tokens), share_fitting (share of documents not longer than n_tokens, so a
    quantile q is the first length whose share reaches q). A null length counts
    as 0. An empty table gives no rows.

    Sums over longer documents are suffix sums in two steps: within spans of
    neighbouring lengths, and over the totals of the spans.
    """
    lengths = counts.groupBy(F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens")).agg(F.count("*").alias("n_docs"))
    lengths = stored(lengths, "token-lengths")  # read twice below; the texts are encoded once
    lengths = lengths.withColumn("span", F.floor(F.col("n_tokens") / SPAN)).withColumn("tokens", F.col("n_tokens") * F.col("n_docs"))
    spans = lengths.groupBy("span").agg(F.sum("n_docs").alias("d"), F.sum("tokens").alias("t"))
    later = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    spans = spans.select(
        "span", F.coalesce(F.sum("d").over(later), F.lit(0)).alias("docs_later"), F.coalesce(F.sum("t").over(later), F.lit(0)).alias("tokens_later"),
        F.sum("d").over(every).alias("all_docs"), F.sum("t").over(every).alias("all_tokens"),
    )
    within = Window.partitionBy("span").orderBy(F.desc("n_tokens"))
    return (
        lengths.join(spans, "span")
        .withColumn("docs_at_least", F.sum("n_docs").over(within) + F.col("docs_later"))
        .withColumn("tokens_at_least", F.sum("tokens").over(within) + F.col("tokens_later"))
        .select(
            "n_tokens", "n_docs", "docs_at_least", "tokens_at_least",
            (F.col("all_tokens") - F.col("tokens_at_least") + F.col("n_tokens") * F.col("docs_at_least")).alias("truncated_tokens"),
            ((F.col("all_docs") - F.col("docs_at_least") + F.col("n_docs")) / F.col("all_docs")).alias("share_fitting"),
        )
    )
