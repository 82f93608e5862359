"""Declared input schemas and readers for the revenue and retrieval tables.

Every job reads its inputs through :func:`read_table`, which checks that the
stored file carries every declared column (a missing column is an error, not
a column of NULLs) and casts each column to its declared type. Only the
declared columns are selected, so Parquet column pruning applies.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
VECTOR = T.ArrayType(T.FloatType())

SCHEMAS: dict[str, T.StructType] = {
    "fact_revenue": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("revenue_key", T.StringType()),
        T.StructField("customer_key", T.LongType()),
        T.StructField("product_key", T.StringType()),
        T.StructField("entity_key", T.StringType()),
        T.StructField("other_key", T.StringType()),
        T.StructField("revenue_type", T.StringType()),
        T.StructField("month", T.DateType()),
        T.StructField("revenue", MONEY),
        T.StructField("volume", MONEY),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]),
    "dim_customer": T.StructType([
        T.StructField("customer_key", T.LongType()),
        T.StructField("customer_level_1", T.StringType()),
        T.StructField("customer_level_2", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]),
    "dim_product": T.StructType([
        T.StructField("product_key", T.StringType()),
        T.StructField("product_level_1", T.StringType()),
        T.StructField("product_level_2", T.StringType()),
    ]),
    "dim_calendar": T.StructType([
        T.StructField("month_roll", T.DateType()),
        T.StructField("month_label", T.StringType()),
        T.StructField("closed", T.BooleanType()),
    ]),
    "non_recurring_revenue": T.StructType([
        T.StructField("revenue_key", T.StringType()),
        T.StructField("customer_key", T.LongType()),
        T.StructField("product_key", T.StringType()),
        T.StructField("entity_key", T.StringType()),
        T.StructField("other_key", T.StringType()),
        T.StructField("revenue_type", T.StringType()),
        T.StructField("month_roll", T.DateType()),
        T.StructField("arr", MONEY),
        T.StructField("arr_ltm", MONEY),
        T.StructField("cross_sell", MONEY),
        T.StructField("new_customer", MONEY),
    ]),
    "sql_files": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("text", T.StringType()),
    ]),
    "block_meta": T.StructType([
        T.StructField("block", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("script_name", T.StringType()),
        T.StructField("schema_name", T.StringType()),
        T.StructField("inputs", T.ArrayType(T.StringType())),
        T.StructField("outputs", T.StringType()),
        T.StructField("dependencies", T.StringType()),
        T.StructField("block_order", T.IntegerType()),
        T.StructField("dialect", T.StringType()),
        T.StructField("description", T.StringType()),
    ]),
    "block_vectors": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("block", T.StringType()),
        T.StructField("embedded_at", T.TimestampNTZType()),
        T.StructField("embedding", VECTOR),
    ]),
    "name_vectors": T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("embedding", VECTOR),
    ]),
    "ask_log": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("asked_at", T.TimestampNTZType()),
        T.StructField("mode", T.StringType()),
        T.StructField("prompt", T.StringType()),
        T.StructField("embedding", VECTOR),
    ]),
    "script_questions": T.StructType([
        T.StructField("question_id", T.LongType()),
        T.StructField("prompt", T.StringType()),
        T.StructField("embedding", VECTOR),
    ]),
    "chat_turns": T.StructType([
        T.StructField("session_id", T.LongType()),
        T.StructField("turn_no", T.IntegerType()),
        T.StructField("role", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("sent_at", T.TimestampNTZType()),
    ]),
}


class MissingColumnsError(ValueError):
    """Raised when a stored table lacks columns of its declared schema."""


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def conform(df: DataFrame, name: str) -> DataFrame:
    """Check ``df`` against the declared schema of ``name`` and cast to it."""
    schema = SCHEMAS[name]
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise MissingColumnsError(f"{name}: missing columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored under folder ``base`` with its declared schema."""
    return conform(spark.read.parquet(table_path(base, name)), name)
