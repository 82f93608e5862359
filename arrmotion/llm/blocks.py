"""Exchange between blocks of documents about keys that occur in several of them.

Documents are dealt into blocks in the order of doc_id. A block sends each of
its distinct keys once, whatever the number of its documents that hold it, to
the slot that collects the key; the slot answers the blocks concerned. A key
that every document holds so costs one entry a block, and no pairs are made.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 6 << 20
MESSAGE = "slot int, block int, kind int, keys binary"


def text_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """doc_id, text and block of every row, and the number of blocks.

    Later blocks hold larger ids. A null text is empty; a null doc_id comes first
    and is given as the least number.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)).cast("long")).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    bounds = docs.approxQuantile("doc_id", [i / blocks for i in range(1, blocks)], 0.2 / blocks) if blocks > 1 else []
    splits = [-float("inf"), *sorted(set(bounds)), float("inf")]
    if len(splits) == 2:
        return docs.withColumn("block", F.lit(0)), 1
    placed = Bucketizer(splits=splits, inputCol="_place", outputCol="_block").transform(docs.withColumn("_place", F.col("doc_id").cast("double")))
    return placed.select("doc_id", "text", F.col("_block").cast("int").alias("block")), len(splits) - 1


def messages(keys: np.ndarray, slots: int, block: int, kind: int) -> pa.RecordBatch:
    """Rows of MESSAGE: ``keys`` (64-bit, or structured with a field ``key``) by the slot that collects them."""
    key = keys["key"] if keys.dtype.names else keys
    slot = (key >> np.uint64(20)) % np.uint64(slots)
    order = np.argsort(slot, kind="stable")
    keys, slot = keys[order], slot[order]
    at = np.flatnonzero(np.diff(slot, prepend=slot[:1] + np.uint64(1))) if len(slot) else np.array([], dtype=int)
    ends = np.append(at[1:], len(keys))
    return pa.RecordBatch.from_pydict({
        "slot": pa.array(slot[at].astype(np.int32)), "block": pa.array(np.full(len(at), block, np.int32)), "kind": pa.array(np.full(len(at), kind, np.int32)),
        "keys": pa.array([keys[a:b].tobytes() for a, b in zip(at, ends)], pa.binary()),
    })


def received(table: pa.Table, kind: int, dtype="<u8") -> np.ndarray:
    """All keys of one kind in a table of messages."""
    return np.frombuffer(b"".join(k for k, own in zip(table["keys"].to_pylist(), table["kind"].to_pylist()) if own == kind), dtype=dtype)


def by_block(docs: DataFrame, answers: DataFrame | None, run: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``run`` to each block's documents, in the order of doc_id, and the answers it got."""

    def apply(texts: pa.Table, letters: pa.Table) -> pa.Table:
        return run(texts.sort_by([("doc_id", "ascending"), ("text", "ascending")]), letters)

    if answers is None:
        return docs.groupBy("block").applyInArrow(lambda texts: apply(texts, texts.schema.empty_table()), schema)
    return docs.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(apply, schema)


def shared_keys(asked: DataFrame) -> DataFrame:
    """Tell every block which of the keys it sent other blocks sent too.

    Kind 1: an earlier block has the key. Kind 0: only later blocks have it.
    """

    def run(table: pa.Table) -> pa.Table:
        sent = [np.frombuffer(k, "<u8") for k in table["keys"].to_pylist()]
        block = np.repeat(table["block"].to_numpy(), [len(k) for k in sent])
        keys = np.concatenate(sent)
        order = np.lexsort((block, keys))
        keys, block = keys[order], block[order]
        same = keys[1:] == keys[:-1]
        seen, later = np.append(False, same), np.append(same, False)
        out = {"slot": [], "block": [], "kind": [], "keys": []}
        for kind, chosen in ((1, seen), (0, later & ~seen)):
            to, what = block[chosen], keys[chosen]
            order = np.argsort(to, kind="stable")
            to, what = to[order], what[order]
            for number, part in zip(np.unique(to), np.split(what, np.flatnonzero(np.diff(to)) + 1)):
                for name, value in zip(out, (0, int(number), kind, part.tobytes())):
                    out[name].append(value)
        return pa.table(out, schema=pa.schema([("slot", pa.int32()), ("block", pa.int32()), ("kind", pa.int32()), ("keys", pa.binary())]))

    return asked.groupBy("slot").applyInArrow(run, MESSAGE)
