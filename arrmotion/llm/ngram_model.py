"""Interpolated modified Kneser-Ney language model: counted in Spark, stored as sorted hash arrays that workers map into memory."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from zstandard import compress, decompress

from arrmotion.llm.hashing import mix, word_hashes
from arrmotion.llm.shared import give_back_memory, new_folder, stored

START, END = mix(np.arange(1, 3, dtype=np.uint64))
#: bytes of text whose n-grams fall into one shard, that are counted together, and that are scored together
SHARD_BYTES, COUNT_BYTES, SCORE_BYTES = 1 << 24, 1 << 24, 1 << 21
#: contexts with more than this share of all tokens are spread over all shards
COMMON = 1 / 512
#: upper bits of a key that come from the n-gram's context, so that the n-grams of a context lie together
CONTEXT_BITS = np.uint64(20)
#: what is stored of each n-gram below the highest order: distinct words before it, its count, the total that
#: follows it, and how many of its followers were counted once, twice and more often
BEFORE, COUNT, TOTAL, ONCE, TWICE, MORE = range(6)
GRAMS = "level int, shard int, grams binary, numbers binary, totals array<long>"


def token_groups(texts: pa.Array, order: int, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes of groups of texts, each text with START ``order`` - 1 times before it and END after it, and where the texts end."""

    def tokens(group: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        starts, words = word_hashes(np.frombuffer(b"\n".join(group), np.uint8))
        sizes = np.diff(np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in group])))
        found = np.full(len(words) + order * len(group), START)
        found[np.arange(len(words)) + order * np.repeat(np.arange(len(group)), sizes) + order - 1] = words
        ends = np.cumsum(sizes + order)
        found[ends - 1] = END
        return found, ends

    group, size = [], 0
    for text in texts.cast(pa.binary()):
        group.append((text.as_py() or b"").lower())
        size += len(group[-1])
        if size > most:
            yield tokens(group)
            group, size = [], 0
    if group:
        yield tokens(group)


@dataclass
class Model:
    """Where a model's arrays lie, and the totals that all probabilities need."""

    folder: str
    order: int
    shards: int
    common: np.ndarray
    tokens: int = 0
    types: int = 0
    #: for each order, the discounts of n-grams counted once, twice and more often
    discounts: np.ndarray | None = None
    #: the six numbers of the empty context
    whole: np.ndarray | None = None

    def keys(self, grams: np.ndarray) -> np.ndarray:
        """Key of each n-gram, given as a row of word hashes for each of its places."""
        keys = np.zeros(grams.shape[1], np.uint64)
        for words in grams:
            keys = mix(keys + words)
        if len(grams) == self.order > 1:
            context, low = self.keys(grams[:-1]), np.uint64(64) - CONTEXT_BITS
            near = (context >> low << low) | (keys >> CONTEXT_BITS)
            keys = np.where(np.isin(context, self.common), keys, near)
        return keys

    def shard(self, keys: np.ndarray) -> np.ndarray:
        return ((keys >> np.uint64(32)) * np.uint64(self.shards) >> np.uint64(32)).astype(np.int64)

    def _path(self, level: int, shard: int) -> tuple[fs.FileSystem, str]:
        files, folder = fs.FileSystem.from_uri(self.folder)
        return fs.LocalFileSystem(use_mmap=True) if isinstance(files, fs.LocalFileSystem) else files, f"{folder}/{level}-{shard}"

    def write(self, level: int, shard: int, keys: np.ndarray, numbers: np.ndarray) -> None:
        """Store an array of sorted keys and their numbers; a repeated task writes the same file again."""
        files, path = self._path(level, shard)
        part = f"{path}-{uuid.uuid4().hex}"
        with files.open_output_stream(part) as out:
            out.write(keys.tobytes())
            out.write(numbers.tobytes())
        files.move(part, path)

    def find(self, level: int, keys: np.ndarray) -> np.ndarray:
        """Numbers of sorted keys, 0 for unknown n-grams. One shard at a time is mapped into memory."""
        columns, kind = (1, np.float32) if level == self.order > 1 else (6, np.float64)
        found = np.zeros((columns, len(keys)))
        edges = np.searchsorted(self.shard(keys), np.arange(self.shards + 1))
        for shard in np.flatnonzero(np.diff(edges)):
            files, path = self._path(level, shard)
            with files.open_input_file(path) as source:
                data = source.read_buffer()
                size = len(data) // (8 + columns * kind().itemsize)
                if size:
                    stored = np.frombuffer(data, np.uint64, size)
                    numbers = np.frombuffer(data, kind, offset=8 * size).reshape(columns, size)
                    own = keys[edges[shard] : edges[shard + 1]]
                    at = np.minimum(np.searchsorted(stored, own), size - 1)
                    found[:, edges[shard] : edges[shard + 1]] = np.where(stored[at] == own, numbers[:, at], 0)
        return found

    def log_probabilities(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 probability of each token but START, and its count in training."""
        at = np.flatnonzero(tokens != START)
        chance = np.full(len(at), 1 / (self.types + 1))  # one more for unknown words
        total, rest = self.whole[TOTAL], self.discounts[0] @ self.whole[ONCE:]
        for level in range(1, self.order + 1):
            top = level == self.order
            places = at if top else np.arange(level - 1, len(tokens))
            keys, back = np.unique(self.keys(np.stack([tokens[places - i] for i in range(level - 1, -1, -1)])), return_inverse=True)
            found, own = self.find(level, keys), back if top else back[at - level + 1]
            if level == 1:
                counts = found[COUNT][own]
            less = np.where(found[0] > 0, self.discounts[level - 1][np.clip(found[0], 1, 3).astype(int) - 1], 0)
            chance = np.where(total > 0, ((found[0] - less)[own] + rest * chance) / np.maximum(total, 1), chance)
            if not top:
                context = back[at - level]
                total, rest = found[TOTAL][context], (self.discounts[level] @ found[ONCE:])[context]
        return np.log10(chance), counts


def _sums(keys: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, where each first stands, and the sums of its columns of numbers."""
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0)) if len(keys) else order
    return keys[order[first]], order[first], np.add.reduceat(numbers[:, order], first, axis=1) if len(keys) else numbers


def _messages(model: Model, grams: np.ndarray, numbers: np.ndarray) -> Iterator[tuple]:
    """n-grams with their numbers, summed and dealt to the shards that hold their keys."""
    keys, first, numbers = _sums(model.keys(grams), numbers)
    edges = np.searchsorted(model.shard(keys), np.arange(model.shards + 1))
    for shard in np.flatnonzero(np.diff(edges)):
        own = slice(edges[shard], edges[shard + 1])
        yield len(grams), int(shard), compress(grams[:, first[own]].tobytes(), 1), compress(numbers[:, own].astype(np.uint64).tobytes(), 1), None


def _batch(rows: list[tuple], names: str = GRAMS) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    schema = pa.schema([(n, kinds[k]) for n, k in (c.split() for c in names.split(", "))])
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)


def common_contexts(docs: DataFrame, order: int) -> np.ndarray:
    """Keys of contexts that hold more than COMMON of all tokens; there can be 2 / COMMON at most."""
    keys = Model("", order, 1, np.zeros(0, np.uint64)).keys

    def run(batches):
        for batch in batches:
            rows = []
            for tokens, _ in token_groups(batch.column("text"), order, COUNT_BYTES):
                at = np.flatnonzero(tokens != START)
                found, counts = np.unique(keys(np.stack([tokens[at - back] for back in range(order - 1, 0, -1)])), return_counts=True)
                often = counts > COMMON / 2 * len(at)
                rows += [(None, len(at)), *zip(found[often].view(np.int64).tolist(), counts[often].tolist())]
            yield _batch(rows, "context long, n long")
        give_back_memory()

    counts = docs.mapInArrow(run, "context long, n long").groupBy("context").agg(F.sum("n").alias("n"))
    total = counts.filter("context IS NULL").first()
    often = counts.filter((F.col("n") > COMMON / 2 * total.n) & F.col("context").isNotNull()).collect() if total else []
    return np.array([r.context for r in often], np.int64).view(np.uint64)


def train(docs: DataFrame, order: int = 2) -> Model:
    """Count the n-grams of the texts up to ``order`` words and store them in the folder that all executors share.

    Each task sums the n-grams of its texts before it deals them to shards by their
    keys, 64-bit hashes. The number of shards follows the size of the texts, so a
    shard has the same size for any input. A very common context is spread over all
    shards. Null texts count as empty; without rows, every word is equally likely.
    """
    spark = docs.sparkSession
    docs = docs.select("text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    common = common_contexts(docs, order) if order > 1 else np.zeros(0, np.uint64)
    folder = new_folder(spark, "ngrams")
    folder = folder if "://" in folder else "file://" + folder.removeprefix("file:")
    fs.FileSystem.from_uri(folder)[0].create_dir(fs.FileSystem.from_uri(folder)[1])
    model = Model(folder, order, size // SHARD_BYTES + 1, common)

    def count(batches):
        for batch in batches:
            for tokens, _ in token_groups(batch.column("text"), order, COUNT_BYTES):
                at = np.flatnonzero(tokens != START)
                grams = np.stack([tokens[at - back] for back in range(order - 1, -1, -1)])
                once = np.ones((1, len(at)), np.uint64)
                yield _batch(_messages(model, grams, once if order > 1 else np.concatenate([once, once, *[0 * once] * 4])))
        give_back_memory()

    def merge(level):
        def run(table: pa.Table) -> pa.Table:
            shard = table["shard"][0].as_py()
            read = lambda name, rows: np.concatenate([np.frombuffer(decompress(x.as_py()), np.uint64).reshape(rows, -1) for x in table[name]], axis=1)
            grams, numbers = read("grams", level), read("numbers", 1 if level == order > 1 else 6)
            keys, first, numbers = _sums(model.keys(grams), numbers)
            grams, seen = grams[:, first], numbers[0]
            model.write(level, shard, keys, numbers.astype(np.float32 if level == order > 1 else np.float64))
            followed = np.stack([0 * seen, 0 * seen, seen, seen == 1, seen == 2, seen > 2]).astype(np.uint64)
            totals = [*followed.sum(axis=1), numbers[min(COUNT, len(numbers) - 1)].sum(), (seen > 0).sum(), *((seen == n).sum() for n in (1, 2, 3, 4))]
            rows = [(0, shard, None, None, [int(n) for n in totals])]
            if level > 1:
                known = np.stack([seen > 0, seen if level == order else numbers[COUNT], *[0 * seen] * 4])
                rows += [*_messages(model, grams[1:], known), *_messages(model, grams[:-1], followed)]
            give_back_memory()
            return pa.Table.from_batches([_batch(rows)])

        return run

    found, discounts = docs.mapInArrow(count, GRAMS), []
    for level in range(order, 0, -1):
        # every shard gets a file, also if no n-gram falls into it
        empty = spark.range(model.shards).select(F.lit(level).alias("level"), F.col("id").cast("int").alias("shard"), F.lit(compress(b"")).alias("grams"), F.lit(compress(b"")).alias("numbers"), F.lit(None).cast("array<long>").alias("totals"))
        found = stored(found.filter(F.col("level") == level).unionByName(empty).groupBy("shard").applyInArrow(merge(level), GRAMS), "ngram-counts")
        totals = [float(n) for n in found.filter("level = 0").agg(*(F.sum(F.col("totals")[i]) for i in range(12))).first()]
        discounts.insert(0, _discounts(totals[8:]))
    model.whole, model.tokens, model.types, model.discounts = np.array(totals[:6]), int(totals[6]), int(totals[7]), np.stack(discounts)
    return model


def _discounts(classes: list[float]) -> np.ndarray:
    """What is taken from n-grams seen once, twice and more often, by how many there are of each; never nothing, and never all of two or more."""
    once, twice = classes[:2]
    share = once / (once + 2 * twice) if once else 0.5
    raw = [k - (k + 1) * share * classes[k] / classes[k - 1] if classes[k - 1] else k / 2 for k in (1, 2, 3)]
    return np.clip(raw, 0.1, [1, 1.9, 2.9])


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Log probability of every text under the model.

    Words stand between white space and are compared without case of A-Z; the end of
    the text counts as one more token. Returns for each row of ``docs`` (doc_id, text)
    doc_id, n_tokens, n_known (tokens that occur in training), score (log10 of the
    probability of the text) and base_score (that of a model of single words, 0.1 added
    to each count); a text's perplexity is 10 ** (-score / n_tokens). Null texts count as
    empty. Repeated doc_ids are scored row by row, other columns ignored.
    """

    def run(batches):
        for batch in batches:
            columns = [[np.zeros(0)], [np.zeros(0)], [np.zeros(0)], [np.zeros(0)]]
            for tokens, ends in token_groups(batch.column("text"), model.order, SCORE_BYTES):
                chances, counts = model.log_probabilities(tokens)
                first = np.append(0, ends[:-1]) - (model.order - 1) * np.arange(len(ends))
                base = np.log10((counts + 0.1) / (model.tokens + 0.1 * (model.types + 1)))
                for column, values in zip(columns, (np.ones(len(counts)), counts > 0, chances, base)):
                    column.append(np.add.reduceat(values.astype(float), first))
            n, known, chance, base = (np.concatenate(c) for c in columns)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n.astype(np.int64)), pa.array(known.astype(np.int64)), pa.array(chance), pa.array(base)], ["doc_id", "n_tokens", "n_known", "score", "base_score"])
        give_back_memory()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_tokens long, n_known long, score double, base_score double")
