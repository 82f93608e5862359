"""Exact deduplication of texts: Bloom filters find the hashes that may repeat, and only those rows shuffle."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrmotion.llm.shared import join_group_totals, new_folder

#: rows that share one filter; eight cells a row keep false alarms near 2 %
ROWS_PER_FILTER = 1 << 24
CELLS_PER_ROW = 8
#: rows that one task adds to a filter at least, so that few partial filters are merged
ROWS_PER_TASK = 1 << 21
CHUNK = 1 << 16


def text_digests(docs: DataFrame, filters: int) -> DataFrame:
    """doc_id, SHA-256 of the text with A-Z lower-cased, and the filter its hash belongs to."""

    def digest(batches):
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            digests = [hashlib.sha256((text.as_py() or b"").lower()).digest() for text in texts]
            slot = [int.from_bytes(d[-8:], "little") % filters for d in digests]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(digests, pa.binary()), pa.array(slot, pa.int32())],
                ["doc_id", "digest", "filter"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(digest, "doc_id long, digest binary, filter int")


def _cells(batch: pa.RecordBatch, size: int) -> np.ndarray:
    """Three cells of the filter for each row."""
    words = np.frombuffer(b"".join(batch.column("digest").to_pylist()), dtype="<u8").reshape(-1, 4)
    return (words[:, :3] % np.uint64(size)).astype(np.int64)


def repeated_cells(digests: DataFrame, size: int) -> np.ndarray:
    """First pass: which cells more than one row falls into, as packed bits."""

    def count(batches):
        seen = np.zeros(size, dtype=np.uint8)
        for batch in batches:
            cells, hits = np.unique(_cells(batch, size), return_counts=True)
            seen[cells] = np.minimum(2, seen[cells] + np.minimum(hits, 2))
        for chunk in range(0, size, CHUNK):
            part = seen[chunk : chunk + CHUNK]
            if part.any():
                yield pa.RecordBatch.from_pydict({
                    "chunk": pa.array([chunk // CHUNK], pa.int32()),
                    "once": pa.array([np.packbits(part > 0).tobytes()], pa.binary()),
                    "more": pa.array([np.packbits(part > 1).tobytes()], pa.binary()),
                })

    def merge(table: pa.Table) -> pa.Table:
        once = more = np.zeros(CHUNK // 8, dtype=np.uint8)
        for a, b in zip(table["once"].to_pylist(), table["more"].to_pylist()):
            a, b = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
            once, more = once | a, more | b | (once & a)
        return pa.table({"chunk": table["chunk"][:1], "more": pa.array([more.tobytes()], pa.binary())})

    parts = digests.mapInArrow(count, "chunk int, once binary, more binary")
    bits = np.zeros(size // 8, dtype=np.uint8)
    for row in parts.groupBy("chunk").applyInArrow(merge, "chunk int, more binary").toLocalIterator():
        bits[row.chunk * CHUNK // 8 : (row.chunk + 1) * CHUNK // 8] = np.frombuffer(row.more, np.uint8)
    return bits


def exact_duplicates(docs: DataFrame, rows_per_filter: int = ROWS_PER_FILTER) -> DataFrame:
    """Group documents whose texts are equal but for the case of A-Z.

    Returns for each row of ``docs`` (doc_id, text; other columns are ignored)
    doc_id, keep_id (largest doc_id of the group), group_size, kept and digest.
    A null text counts as empty. Rows that repeat a doc_id count as members; all
    of them with the kept id are marked kept. An empty table gives no rows.

    Pass one counts hashes into filters of a fixed size, one for each
    ``rows_per_filter`` rows, so a broadcast filter never exceeds
    ``rows_per_filter`` bytes. Pass two looks each hash up: rows alone in one of
    their cells are unique and pass straight through, the others are grouped.
    """
    spark = docs.sparkSession
    filters = max(1, -(-docs.count() // rows_per_filter))
    hashed, marked = new_folder(spark, "digests"), new_folder(spark, "marked")
    text_digests(docs, filters).write.partitionBy("filter").parquet(hashed)
    for number in range(filters):
        rows = spark.read.schema("doc_id long, digest binary, filter int").parquet(hashed).filter(F.col("filter") == number)
        count = rows.count()
        size = max(CHUNK, 1 << (CELLS_PER_ROW * count - 1).bit_length()) if count else CHUNK
        few = rows.coalesce(max(1, count // ROWS_PER_TASK))
        lookup = spark.sparkContext.broadcast(repeated_cells(few, size))

        def mark(batches, size=size, lookup=lookup):
            for batch in batches:
                cells = _cells(batch, size)
                maybe = (lookup.value[cells >> 3] >> (7 - (cells & 7)) & 1).all(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("digest"), pa.array(maybe)], ["doc_id", "digest", "maybe"]
                )

        rows.mapInArrow(mark, "doc_id long, digest binary, maybe boolean").write.mode("append").parquet(marked)
        lookup.destroy()
    rows = spark.read.schema("doc_id long, digest binary, maybe boolean").parquet(marked)
    alone = rows.filter(~F.col("maybe")).select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest")
    grouped = join_group_totals(
        rows.filter("maybe"), ["digest"], "doc_id", keep_id=(F.max("doc_id"), "max"), group_size=(F.count("*"), "sum")
    )
    return alone.unionByName(grouped.select(*alone.columns)).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )
