"""Removal of word passages that an earlier document holds too, found from difference-cover anchors."""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrmotion.llm.blocks import BLOCK_BYTES, MESSAGE, by_block, messages, received, shared_keys, text_blocks
from arrmotion.llm.hashing import cover, sequence_hashes, word_hashes

#: for every two places modulo PERIOD there is a step below PERIOD that takes both into COVER
PERIOD = 7
COVER = (0, 1, 3)


class _Words:
    """The words of a block's documents in one sequence."""

    def __init__(self, texts: pa.Table):
        self.ids = texts["doc_id"].to_numpy()
        self.texts = texts["text"].cast(pa.binary()).to_pylist()
        data = np.frombuffer(b"\n".join(self.texts), dtype=np.uint8)
        offsets = np.concatenate(([0], np.cumsum([len(t) + 1 for t in self.texts])[:-1])).astype(np.int64)
        starts, self.hashes = word_hashes(data)
        self.first = np.searchsorted(starts, offsets)
        self.counts = np.diff(np.append(self.first, len(starts)))
        self.doc = np.repeat(np.arange(len(offsets)), self.counts)
        self.place = np.arange(len(starts)) - self.first[self.doc]

    def runs(self, length: int) -> np.ndarray:
        """Where a run of ``length`` words of one document starts."""
        last = len(self.doc) - length + 1
        return self.doc[:last] == self.doc[length - 1 :] if last > 0 else np.zeros(0, dtype=bool)

    def anchors(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of the short runs that start at places of the cover."""
        at = np.flatnonzero(self.runs(width) & np.isin(self.place % PERIOD, COVER)[: max(0, len(self.doc) - width + 1)])
        return at, sequence_hashes(self.hashes, width)[at]


def remove_repeated_passages(docs: DataFrame, length: int = 13, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Remove words covered by a run of ``length`` words that also starts in a document with a smaller doc_id.

    Words stand between white space (space, tab to carriage return) and are compared as they
    are. Runs are judged on the input, not on what is left. Returns for each row
    of ``docs`` (doc_id, text) doc_id, n_words, n_removed and kept_text, the kept
    words joined by single spaces. A null or empty text has no words. Rows that repeat a
    doc_id do not remove words from each other. Null ids come first. Other columns are ignored.

    Any two equal runs share a shorter run that starts, in both documents, at a
    place of a difference cover. So only three of seven places send a hash; where
    one is found elsewhere too, the runs around it are compared in full.
    """
    width = length - PERIOD + 1
    blocks, slots = text_blocks(docs, block_bytes)

    def send_anchors(texts: pa.Table, _: pa.Table) -> pa.Table:
        keys = np.unique(_Words(texts).anchors(width)[1])
        return pa.Table.from_batches([messages(keys, slots, texts["block"][0].as_py(), 0)])

    def candidates(words: _Words, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of the full runs around anchors that occur more than once."""
        at, anchors = words.anchors(width)
        distinct, back, count = np.unique(anchors, return_inverse=True, return_counts=True)
        found = np.concatenate((received(answers, 0), received(answers, 1)))
        hit = at[((count > 1) | np.isin(distinct, found))[back]]
        near = cover(np.maximum(hit - PERIOD + 1, 0), PERIOD, len(words.doc))
        starts = np.flatnonzero(words.runs(length) & near[: max(0, len(words.doc) - length + 1)])
        return starts, sequence_hashes(words.hashes, length)[starts]

    def send_runs(texts: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(texts):
            return pa.Table.from_batches([messages(np.zeros(0, np.uint64), slots, 0, 0)])
        keys = np.unique(candidates(_Words(texts), answers)[1])
        return pa.Table.from_batches([messages(keys, slots, texts["block"][0].as_py(), 0)])

    def remove(texts: pa.Table, answers: pa.Table) -> pa.Table:
        words = _Words(texts)
        keys = sequence_hashes(words.hashes, length)
        valid = np.flatnonzero(words.runs(length))
        distinct, first, back = np.unique(keys[valid], return_index=True, return_inverse=True)
        ids = words.ids[words.doc[valid]]
        seen = np.isin(distinct, received(answers, 1))[back] | (ids > ids[first][back])
        gone = cover(valid[seen], length, len(words.doc))
        removed = np.add.reduceat(np.append(gone, False), words.first) * (words.counts > 0) if len(words.first) else np.zeros(0, int)
        kept = []
        for text, start, count, out in zip(words.texts, words.first, words.counts, removed):
            text = text.split()
            kept.append(b" ".join(compress(text, ~gone[start : start + count]) if out else text))
        return pa.table({"doc_id": texts["doc_id"], "n_words": words.counts.astype(np.int64), "n_removed": removed.astype(np.int64), "kept_text": pa.array(kept, pa.binary()).cast(pa.string())})

    anchors = shared_keys(by_block(blocks, None, send_anchors, MESSAGE))
    runs = shared_keys(by_block(blocks, anchors, send_runs, MESSAGE))
    done = by_block(blocks, runs, remove, "doc_id long, n_words long, n_removed long, kept_text string")
    return done.withColumn("doc_id", F.when(F.col("doc_id") != -(1 << 63), F.col("doc_id")))
