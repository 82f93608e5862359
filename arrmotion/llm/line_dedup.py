"""Removal of lines that many documents share, against levelled sorted runs of line hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrmotion.llm.shared import SALTS, new_folder, salt, stored

#: runs of a level that are compacted into one run of the next
FAN_OUT = 3
#: common lines, of 32 bytes each, that are sent to all executors
BROADCAST_LINES = 200_000
KEY = ["key_a", "key_b"]
RUN_SCHEMA = "key_a long, key_b long, n_docs long, last_doc long"


def _line_key(line: str, least: int) -> bytes | None:
    """128-bit hash of a line without outer white space and case of A-Z; None if it is short."""
    line = line.strip(" \t\n\x0b\x0c\r")
    return xxhash.xxh3_128_digest(line.encode().lower()) if len(line) >= least else None


class LineRuns:
    """Counts of line keys in sorted runs, newest documents first.

    Batches must come in falling order of doc_id. Then a key that the runs already
    count in ``min_docs`` documents is settled: its largest doc_id is known, and the
    batch's rows of that key are left out by an anti-join before the batch becomes
    a run. When a level holds FAN_OUT runs, they are merged into the next level.
    """

    def __init__(self, spark: SparkSession, min_docs: int):
        self.spark, self.min_docs = spark, min_docs
        self.levels: list[list[DataFrame]] = [[]]

    def _written(self, counts: DataFrame) -> DataFrame:
        path = new_folder(self.spark, "line-run")
        counts.sortWithinPartitions(*KEY).write.parquet(path)
        return self.spark.read.schema(RUN_SCHEMA).parquet(path)

    def totals(self) -> DataFrame:
        """n_docs and last_doc of every key, over all runs."""
        rows = self.spark.createDataFrame([], RUN_SCHEMA)
        for run in (run for level in self.levels for run in level):
            rows = rows.unionByName(run)
        return rows.groupBy(*KEY).agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))

    def common(self) -> DataFrame:
        return self.totals().filter(F.col("n_docs") >= self.min_docs)

    def add(self, lines: DataFrame) -> None:
        """Add a batch of (doc_id, key_a, key_b), one row for each document and key."""
        counts = lines.groupBy(*KEY).agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        if any(self.levels):
            counts = counts.join(self.common(), KEY, "left_anti")
        self.levels[0].append(self._written(counts))
        for level, runs in enumerate(self.levels):
            if len(runs) >= FAN_OUT:
                if level + 1 == len(self.levels):
                    self.levels.append([])
                merged = LineRuns(self.spark, self.min_docs)
                merged.levels = [runs]
                self.levels[level + 1].append(self._written(merged.totals()))
                self.levels[level] = []


def line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """doc_id, key_a, key_b for each document and distinct line of ``min_chars`` characters or more."""

    def run(batches):
        for batch in batches:
            ids, keys = [], []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                found = {_line_key(line, min_chars) for line in (text.as_py() or "").split("\n")} - {None}
                ids += [doc] * len(found)
                keys += found
            halves = np.frombuffer(b"".join(keys), dtype="<i8").reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy())], ["doc_id", *KEY])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, key_a long, key_b long")


def drop_common_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 4) -> DataFrame:
    """Drop long lines found in ``min_docs`` documents or more, but for the largest doc_id holding them.

    Lines end at ``\\n``. They are compared without outer white space and case of
    A-Z. Returns for each row of ``docs`` (doc_id, text) doc_id, n_lines, n_dropped
    and kept_text. A null or empty text is one empty line. Rows that repeat a
    doc_id count as documents of their own and lose the same lines. Rows without
    doc_id lose nothing and count as none. Other columns are ignored.
    """
    spark = docs.sparkSession
    lines = stored(line_keys(docs.filter("doc_id IS NOT NULL"), min_chars), "line-keys")
    bounds = lines.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01)
    edges = [None, *sorted(set(bounds)), None]
    runs = LineRuns(spark, min_docs)
    for low, high in reversed(list(zip(edges[:-1], edges[1:]))):
        batch = lines if low is None else lines.filter(F.col("doc_id") > low)
        runs.add(batch if high is None else batch.filter(F.col("doc_id") <= high))
    common = stored(runs.common(), "common-lines")
    if common.count() <= BROADCAST_LINES:
        held = lines.join(F.broadcast(common), KEY)
    else:  # a very common line is spread over several tasks
        copies = common.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
        held = lines.withColumn("_salt", salt("doc_id")).join(copies.hint("merge"), [*KEY, "_salt"])
    drops = (
        held.filter(F.col("doc_id") < F.col("last_doc"))
        .groupBy("doc_id").agg(F.collect_set(F.struct(*KEY)).alias("drops"))
    )

    def run(parts):
        for batch in parts:
            total, dropped, kept = [], [], []
            for text, drop in zip(batch.column("text"), batch.column("drops").to_pylist()):
                text = (text.as_py() or "").split("\n")
                gone = {np.array([d["key_a"], d["key_b"]], dtype="<i8").tobytes() for d in drop or ()}
                stay = [line for line in text if _line_key(line, min_chars) not in gone] if gone else text
                total.append(len(text))
                dropped.append(len(text) - len(stay))
                kept.append("\n".join(stay))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(dropped, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_lines", "n_dropped", "kept_text"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.join(drops, "doc_id", "left").mapInArrow(run, "doc_id long, n_lines long, n_dropped long, kept_text string")
