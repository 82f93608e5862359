"""Helpers of the corpus jobs: tables in the shared folder and joins that hold up under hot keys."""

from __future__ import annotations

import ctypes
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrmotion.session import ensure_checkpoint_dir

SALTS = 64


def new_folder(spark, name: str) -> str:
    """A path not used yet in the folder that all executors share (``spark.checkpoint.dir``)."""
    return f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back, which cuts its lineage.

    The files stay there, as Spark's own checkpoints do, until the folder is cleared.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def give_back_memory() -> None:
    """Return freed memory to the system; Spark keeps Python workers for later tasks."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def salt(column: str, parts: int = SALTS) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(parts))


def join_group_totals(rows: DataFrame, key: list[str], spread: str, **totals: tuple[Column, str]) -> DataFrame:
    """Add to each row totals over its group, without bringing a group together.

    ``totals`` maps a new column to (aggregate over rows, name of the function
    that combines partial results). Rows of one key are spread over SALTS parts by
    the column ``spread``; each part is joined to its own copy of the totals.
    """
    salted = rows.withColumn("_salt", salt(spread))
    parts = salted.groupBy(*key, "_salt").agg(*(how.alias(name) for name, (how, _) in totals.items()))
    groups = parts.groupBy(*key).agg(
        *(getattr(F, again)(name).alias(name) for name, (_, again) in totals.items()),
        F.collect_list("_salt").alias("_salts"),
    )
    copies = groups.withColumn("_salt", F.explode("_salts")).drop("_salts")
    return salted.join(copies, [*key, "_salt"]).drop("_salt")
