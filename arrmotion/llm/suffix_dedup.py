"""Removal of byte strings that occur earlier in the corpus, by merging sorted runs of suffixes.

Sorting every suffix of a corpus would move a hundred times its size. Two steps
leave few to sort. Each string of the given length is assigned to an anchor, the
place in it whose 32 bytes have the smallest hash, so equal strings have equal
anchors at equal offsets. Neighbouring strings share anchors and form a region.
Regions that occur elsewhere as a whole need one hash. Only where equal anchors
stand in different regions are the suffixes from the anchors on sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrmotion.llm.blocks import BLOCK_BYTES, MESSAGE, by_block, messages, received, text_blocks
from arrmotion.llm.hashing import BYTE, STEP, mix

GRAM = 32
FACTORS = mix(np.arange(1, 5, dtype=np.uint64)) | np.uint64(1)
CHUNK = 1 << 16
PLACE = np.uint64((1 << 24) - 1)
REGION = np.dtype([("key", "<u8"), ("region", "<u8")])
SEEN, OPEN, PARTLY = 1, 2, 3
RUN = "slot int, block int, turn int, place int, region long, low int, high int, common int, rest binary, left binary"


class _Regions:
    """Runs of strings of ``length`` bytes with one anchor, in a block's documents."""

    def __init__(self, texts: pa.Table, length: int):
        self.texts = texts["text"].cast(pa.binary()).to_pylist()
        self.data = b"".join(self.texts)
        self.starts = np.concatenate(([0], np.cumsum([len(t) for t in self.texts]))).astype(np.int64)
        first, anchor, gram = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for at in range(0, len(self.data) - length + 1, CHUNK):
            piece = self.data[at : at + CHUNK + length - 1]
            grams = self._grams(piece)
            # the hash's upper bits and the place: the least value is the leftmost of the smallest
            best = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64)
            width, span = length - GRAM + 1, 1
            while span * 2 <= width:
                best = np.minimum(best[:-span], best[span:])
                span *= 2
            if span < width:
                best = np.minimum(best[: span - width], best[width - span :])
            place = (best & PLACE).astype(np.int64)
            new = np.flatnonzero(np.diff(place, prepend=-1))
            first.append(new + at)
            anchor.append(place[new] + at)
            gram.append(grams[place[new]])
        low, anchor, gram = np.concatenate(first), np.concatenate(anchor), np.concatenate(gram)
        new = np.diff(anchor, prepend=-1) != 0
        low, self.anchor, self.gram = low[new], anchor[new], gram[new]
        high = np.append(low[1:] - 1, len(self.data) - length)[: len(low)]
        # strings do not cross documents: a region keeps its starts in the first document that has one, as the next is a whole string further on
        whole = np.flatnonzero(np.diff(self.starts) >= length)
        last = self.starts[whole + 1] - length
        own = np.searchsorted(last, low)
        low, high = np.maximum(low, np.append(self.starts[whole], len(self.data))[own]), np.minimum(high, np.append(last, -1)[own])
        keep = low <= high
        self.low, self.high, self.anchor, self.gram = low[keep], high[keep], self.anchor[keep], self.gram[keep]
        self.key = np.array([xxhash.xxh3_64_intdigest(self.data[a:b]) for a, b in zip(self.low.tolist(), (self.high + length).tolist())], dtype=np.uint64)

    @staticmethod
    def _grams(piece: bytes) -> np.ndarray:
        """Hash of the GRAM bytes from each place on."""
        words = np.ndarray((len(piece) - 7,), "<u8", piece, strides=(1,))
        count = len(piece) - GRAM + 1
        out = words[:count] * FACTORS[0]
        for i in range(1, 4):
            out += words[8 * i : 8 * i + count] * FACTORS[i]
        out ^= out >> np.uint64(32)
        out *= STEP
        out ^= out >> np.uint64(29)
        return out


def common_length(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that share ``known`` bytes at least."""
    while a[known : known + 8] == b[known : known + 8] and known < len(a) and known < len(b):
        known += 8
    known = min(known, len(a), len(b))
    last = min(known + 8, len(a), len(b))
    while known < last and a[known] == b[known]:
        known += 1
    return known


def merged(runs: list[Iterator[tuple[int, bytes, int]]]) -> Iterator[tuple[int, int]]:
    """Merge sorted front-coded runs with a tree of losers.

    A run gives (bytes shared with its previous string, the other bytes, number).
    Yields each string's number and the length it shares with the string before it.
    Every string in the tree knows what it shares with the last winner on its path.
    The one that shares more comes first; bytes are compared only from there on
    where both share the same, so no known prefix is compared again.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    text = [b""] * size
    heads: list[tuple[int, int]] = []

    def following(run: int) -> tuple[int, int, int] | None:
        if run >= len(runs) or (new := next(runs[run], None)) is None:
            return None
        common, rest, number = new
        text[run] = text[run][:common] + rest
        return common, run, number

    def play(a, b):
        """Winner and loser."""
        if a is None or b is None:
            return (b, a) if a is None else (a, b)
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        x, y = text[a[1]], text[b[1]]
        shared = common_length(x, y, a[0])
        if x[shared : shared + 1] > y[shared : shared + 1]:
            a, b = b, a
        return a, (shared, b[1], b[2])

    losers = [None] * size
    row = [following(run) for run in range(size)]
    while len(row) > 1:
        pairs = [play(row[i], row[i + 1]) for i in range(0, len(row), 2)]
        losers[len(pairs) : 2 * len(pairs)] = [loser for _, loser in pairs]
        row = [winner for winner, _ in pairs]
    best = row[0]
    while best is not None:
        yield best[2], best[0]
        node = best[1] + size
        best = following(best[1])
        while node > 1:
            node //= 2
            best, losers[node] = play(best, losers[node])


def compare_regions(asked: DataFrame) -> DataFrame:
    """Tell blocks which regions an earlier block has, and which must be compared in parts."""

    def run(table: pa.Table) -> pa.Table:
        sent = [np.frombuffer(k, REGION) for k in table["keys"].to_pylist()]
        block = np.repeat(table["block"].to_numpy(), [len(k) for k in sent])
        keys = np.concatenate(sent)
        order = np.lexsort((block, keys["region"], keys["key"]))
        keys, block = keys[order], block[order]
        gram = np.append(True, keys["key"][1:] != keys["key"][:-1])
        first = gram | np.append(True, keys["region"][1:] != keys["region"][:-1])
        number = np.cumsum(gram) - 1
        several = np.bincount(number, first)[number] > 1
        out = []
        for kind, chosen in ((SEEN, ~first), (OPEN, first & several)):
            for to in np.unique(block[chosen]):
                out.append({"slot": 0, "block": int(to), "kind": kind, "keys": keys["region"][chosen & (block == to)].tobytes()})
        return pa.Table.from_pylist(out, schema=pa.schema([("slot", pa.int32()), ("block", pa.int32()), ("kind", pa.int32()), ("keys", pa.binary())]))

    return asked.groupBy("slot").applyInArrow(run, MESSAGE)


def _left_hashes(left: list[bytes], width: int) -> Iterator[np.ndarray]:
    """Hashes of the last 0, 1, 2 ... bytes before each anchor."""
    near = np.frombuffer(b"".join(part[::-1].ljust(width, b"\0") for part in left), np.uint8).reshape(-1, width)
    hashes = np.zeros(len(left), dtype=np.uint64)
    yield hashes
    for i in range(width):
        hashes = mix(hashes * STEP + BYTE[near[:, i]])
        yield hashes


def repeated_parts(runs: DataFrame, length: int) -> DataFrame:
    """Merge the suffix runs; tell each block which strings of its open regions occur earlier, as a bit for each offset of the anchor."""
    width = length - GRAM

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("block", "ascending"), ("turn", "ascending")])
        column = {name: table[name].to_numpy() for name in ("block", "place", "region", "low", "high", "common")}
        earlier = np.lexsort((column["place"], column["block"]))
        rest = table["rest"].to_pylist()
        edges = np.append(np.flatnonzero(np.diff(column["block"], prepend=-1)), len(rest)).tolist()
        common = column["common"].tolist()
        order, shared = zip(*merged([zip(common[a:b], rest[a:b], range(a, b)) for a, b in zip(edges[:-1], edges[1:])]))
        order, shared = np.array(order), np.array(shared)
        parts = np.zeros((len(rest), width + 1), dtype=bool)
        for offset, left in enumerate(_left_hashes(table["left"].to_pylist(), width)):
            prefix = np.empty(len(rest), dtype=np.uint64)
            prefix[order] = np.cumsum(shared < length - offset)
            valid = earlier[((column["low"] <= offset) & (offset <= column["high"]))[earlier]]
            _, first, back = np.unique(mix(prefix[valid] * STEP + left[valid]), return_index=True, return_inverse=True)
            parts[valid, offset] = first[back] != np.arange(len(valid))
        found = np.flatnonzero(parts.any(axis=1))
        bits = np.packbits(parts, axis=1)
        out = [
            {"slot": 0, "block": int(to), "kind": PARTLY, "keys": np.hstack((column["region"][own].view(np.uint8).reshape(-1, 8), bits[own])).tobytes()}
            for to in np.unique(column["block"][found]) for own in [found[column["block"][found] == to]]
        ]
        return pa.Table.from_pylist(out, schema=pa.schema([("slot", pa.int32()), ("block", pa.int32()), ("kind", pa.int32()), ("keys", pa.binary())]))

    return runs.groupBy("slot").applyInArrow(run, MESSAGE)


def remove_repeated_bytes(docs: DataFrame, length: int = 100, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts earlier.

    Earlier means in a document with a smaller doc_id, or further left in the same
    one. Texts are UTF-8, strings never cross documents, may overlap, and are judged
    on the input, not on what is left. Returns for each row of ``docs`` (doc_id,
    text) doc_id, n_bytes, n_removed, n_spans (maximal removed stretches) and kept
    (binary, as a cut may split a character). A null or empty text has no bytes.
    Rows that repeat a doc_id are taken in the order of their texts, null ids come
    first. Other columns are ignored. ``length`` must be 40 or more.
    """
    blocks, slots = text_blocks(docs, block_bytes)
    width = length - GRAM

    def send_regions(texts: pa.Table, _: pa.Table) -> pa.Table:
        regions = _Regions(texts, length)
        _, first = np.unique(regions.key, return_index=True)
        keys = np.empty(len(first), dtype=REGION)
        keys["key"], keys["region"] = regions.gram[first], regions.key[first]
        return pa.Table.from_batches([messages(keys, slots, texts["block"][0].as_py(), 0)])

    def send_suffixes(texts: pa.Table, answers: pa.Table) -> pa.Table:
        regions = _Regions(texts, length)
        distinct, first = np.unique(regions.key, return_index=True)
        chosen = np.sort(first[np.isin(distinct, received(answers, OPEN))])
        slot = ((regions.gram[chosen] >> np.uint64(20)) % np.uint64(slots)).astype(int).tolist()
        low, high, anchor = regions.low[chosen].tolist(), regions.high[chosen].tolist(), regions.anchor[chosen].tolist()
        data, rows, before = regions.data, [], (None, b"")
        suffixes = sorted((s, data[p : h + length], i) for i, (s, h, p) in enumerate(zip(slot, high, anchor)))
        for to, suffix, i in suffixes:
            shared = common_length(before[1], suffix, 0) if before[0] == to else 0
            before = (to, suffix)
            rows.append((to, i, anchor[i] - high[i], anchor[i] - low[i], shared, suffix[shared:], data[low[i] : anchor[i]]))
        to, place, least, most, shared, rest, left = zip(*rows) if rows else [[]] * 7
        at = np.array(place, dtype=np.int64)
        number = lambda values: pa.array(values, pa.int32())
        return pa.table({
            "slot": number(to), "block": number([texts["block"][0].as_py()] * len(rows)), "turn": number(range(len(rows))), "place": number(place),
            "region": pa.array(regions.key[chosen][at].view(np.int64)), "low": number(least), "high": number(most), "common": number(shared),
            "rest": pa.array(rest, pa.binary()), "left": pa.array(left, pa.binary()),
        })

    def remove(texts: pa.Table, answers: pa.Table) -> pa.Table:
        regions = _Regions(texts, length)
        distinct, first, back = np.unique(regions.key, return_index=True, return_inverse=True)
        seen = np.isin(distinct, received(answers, SEEN))[back] | (first[back] != np.arange(len(back)))
        parts = received(answers, PARTLY, np.dtype([("key", "<u8"), ("bits", "u1", (width // 8 + 1,))]))
        at = first[np.searchsorted(distinct, parts["key"])]
        which, offset = np.nonzero(np.unpackbits(parts["bits"], axis=1)[:, : width + 1]) if len(parts) else (np.zeros(0, int), np.zeros(0, int))
        starts = np.concatenate((regions.low[seen], regions.anchor[at[which]] - offset))
        ends = np.concatenate((regions.high[seen] + length, regions.anchor[at[which]] - offset + length))
        marks = np.zeros(len(regions.data) + 1, dtype=np.int32)
        np.add.at(marks, starts, 1)
        np.add.at(marks, ends, -1)
        gone = np.cumsum(marks)[:-1] > 0
        data, kept, removed, spans = np.frombuffer(regions.data, np.uint8), [], [], []
        for text, a, b in zip(regions.texts, regions.starts[:-1], regions.starts[1:]):
            own = gone[a:b]
            removed.append(int(own.sum()))
            spans.append(int((np.diff(own.view(np.int8), prepend=0) == 1).sum()) if removed[-1] else 0)
            kept.append(data[a:b][~own].tobytes() if removed[-1] else text)
        return pa.table({
            "doc_id": texts["doc_id"], "n_bytes": pa.array(np.diff(regions.starts)), "n_removed": pa.array(removed, pa.int64()),
            "n_spans": pa.array(spans, pa.int64()), "kept": pa.array(kept, pa.binary()),
        })

    regions = compare_regions(by_block(blocks, None, send_regions, MESSAGE))
    parts = repeated_parts(by_block(blocks, regions, send_suffixes, RUN), length)
    done = by_block(blocks, regions.unionByName(parts), remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return done.withColumn("doc_id", F.when(F.col("doc_id") != -(1 << 63), F.col("doc_id")))
