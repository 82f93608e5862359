"""Revenue line intake: current versions, validity rules and quarantine.

Billing can deliver a line again, either as an exact copy or as a restated
version with a later ``loaded_at``. The movement layers read only the current
version of each line, and only lines with a first-of-month month and a
non-zero revenue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark import StorageLevel

from arrmotion.functions.dates import is_first_of_month
from arrmotion.functions.sizing import bounded_broadcast

#: quarantine reasons, in the order the rules are checked
REJECT_REASONS = (
    "null_month",
    "not_first_of_month",
    "null_revenue",
    "null_product",
    "unknown_customer",
    "unknown_product",
)

#: words of 64 bits that mark repeated line ids; 2^21 keep wrong marks at 3 % for 4 million repeated ids
MARK_WORDS = 1 << 21


def with_repeats_marked(fact: DataFrame) -> DataFrame:
    """Lines with ``_again``: true for every line delivered more than once, and for few others.

    Repeated ids are marked in a table of 64-bit words at the place their hash gives, so
    the marks stay small enough to broadcast however many lines there are.
    """
    marked = fact.withColumn("_place", F.pmod(F.xxhash64("line_id"), F.lit(64 * MARK_WORDS)))
    word, bit = F.expr("_place div 64"), F.expr("cast(_place % 64 as int)")
    repeated = marked.groupBy("line_id", "_place").count().where("count > 1").select(word.alias("_word"), bit.alias("_bit"))
    marks = repeated.groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_marks"))
    found = marked.withColumns({"_word": word, "_bit": bit}).join(F.broadcast(marks), "_word", "left")
    again = F.coalesce(F.getbit("_marks", F.col("_bit")) == 1, F.lit(False))
    return found.select(*fact.columns, again.alias("_again"))


def current_lines(fact: DataFrame) -> DataFrame:
    """Latest version of every line (largest ``loaded_at`` per ``line_id``).

    Only lines that may have come more than once are brought together by id; the rest are
    current as they stand. The latest is a max over a struct led by ``loaded_at`` so the aggregation
    combines map-side: a line delivered many times never gathers all its
    copies in one task.
    """
    cols = [c for c in fact.columns if c not in ("line_id", "loaded_at")]
    lines = with_repeats_marked(fact)
    latest = lines.where("_again").groupBy("line_id").agg(F.max(F.struct("loaded_at", *cols)).alias("v"))
    latest = latest.select("line_id", *[F.col(f"v.{c}").alias(c) for c in cols], F.col("v.loaded_at").alias("loaded_at"))
    return lines.where("NOT _again").select(*latest.columns).unionByName(latest)


def valid_condition() -> F.Column:
    return (
        F.col("month").isNotNull()
        & is_first_of_month("month")
        & F.col("revenue").isNotNull()
        & (F.col("revenue") != 0)
    )


def valid_lines(fact: DataFrame) -> DataFrame:
    """Current lines with a first-of-month month and a non-NULL, non-zero revenue."""
    return current_lines(fact).filter(valid_condition())


def classify_lines(fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Every current line with ``accepted`` and the first failing rule as ``reason``."""
    cur = current_lines(fact)
    cust = bounded_broadcast(dim_customer.select("customer_key").distinct().withColumn("_cust_known", F.lit(True)))
    prod = bounded_broadcast(dim_product.select("product_key").distinct().withColumn("_prod_known", F.lit(True)))
    joined = cur.join(cust, "customer_key", "left").join(prod, "product_key", "left")
    reason = (
        F.when(F.col("month").isNull(), "null_month")
        .when(~is_first_of_month("month"), "not_first_of_month")
        .when(F.col("revenue").isNull(), "null_revenue")
        .when(F.col("product_key").isNull(), "null_product")
        .when(F.col("_cust_known").isNull(), "unknown_customer")
        .when(F.col("_prod_known").isNull(), "unknown_product")
    )
    return joined.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()).drop(
        "_cust_known", "_prod_known"
    )


def fact_intake(fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    return classify_lines(fact, dim_customer, dim_product).select(
        "line_id", "loaded_at", "revenue_key", "month", "revenue", "accepted", "reason"
    )


def write_intake(classified: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write accepted lines to ``clean_path`` and rejected ones, with reason, to ``quarantine_path``."""
    classified = classified.persist(StorageLevel.DISK_ONLY)
    try:
        classified.filter("accepted").drop("accepted", "reason").write.mode("overwrite").parquet(clean_path)
        classified.filter(~F.col("accepted")).drop("accepted").write.mode("overwrite").parquet(quarantine_path)
    finally:
        classified.unpersist()
