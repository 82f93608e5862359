"""BPE encoding through a table of distinct words, and decoding through a table of pieces."""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrmotion.llm.shared import give_back_memory

#: distinct words that a task keeps; past it the table starts anew, which changes no result
TABLE_WORDS = 200_000
#: text that is encoded together; larger packs ask for fewer words in all and take more memory
PACK_BYTES = 16 << 20
#: text whose words fall into one slot of the word table
SLOT_BYTES = 32 << 20
ENCODED = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary()), ("decoded", pa.string())])


@cache
def _tokenizer(tokenizer_json: str):
    """The tokenizer and the text of each of its ids; a worker process loads them once."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size(with_added_tokens=True))]


def encode_words(tokenizer_json: str, words: list[bytes]) -> list[bytes]:
    """Token ids of each word, as little-endian unsigned 32-bit integers."""
    found = _tokenizer(tokenizer_json)[0].encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
    return [b"".join([i.to_bytes(4, "little") for i in one.ids]) for one in found]


def read_tokenizer(path: str) -> str:
    """The tokenizer's JSON text; it travels with the tasks, so executors need no such file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _groups(texts: pa.Array, size: int = 1 << 20) -> Iterator[list[list[bytes]]]:
    """Lists of split texts of about ``size`` bytes together."""
    group, total = [], 0
    for text in texts.cast(pa.binary()):
        text = text.as_py() or b""
        group.append(text.split())
        total += len(text)
        if total >= size:
            yield group
            group, total = [], 0
    if group:
        yield group


def _packs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes, pa.RecordBatch]]:
    """Rows in packs of about PACK_BYTES of text: a key made from the content, the compressed rows, and the rows."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        if not len(ends):
            continue
        parts = int(ends[-1]) // PACK_BYTES + 1
        cuts = np.unique(np.searchsorted(ends, [ends[-1] * i // parts for i in range(1, parts)]))
        for low, high in zip([0, *cuts], [*cuts, len(ends)]):
            if low < high:
                rows = batch.slice(low, high - low)
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_batch(rows)
                packed = sink.getvalue().to_pybytes()
                yield xxhash.xxh3_64_intdigest(packed) >> 1, packed, rows


def _asked(rows: pa.RecordBatch | pa.Table, slots: int) -> dict[int, list[bytes]]:
    """The distinct words of a pack by the slot that encodes them, in order."""
    words = set()
    for group in _groups(rows.column("text")):
        words.update(*group)
    asked = defaultdict(list)
    for word in sorted(words):
        asked[xxhash.xxh32_intdigest(word) % slots].append(word)
    return asked


def encode_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode whole texts and decode the ids again.

    Returns for each row of ``docs`` (doc_id, text) doc_id, n_tokens, ids
    (binary, little-endian unsigned 32-bit integers) and decoded. A null or empty
    text has no ids and decodes to the empty string. Repeated rows are each
    encoded; other columns are ignored.

    Texts are split at white space, where this kind of tokenizer (BPE with word
    ends) never merges. Neighbouring rows form packs. Each pack sends its distinct
    words to the slots of a word table, where every distinct word of the corpus is
    encoded once. The ids return to the packs and take the places of the words;
    the vocabulary, a table of fixed size, turns them into text again.
    """
    model = read_tokenizer(tokenizer_path)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slots = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // SLOT_BYTES)

    def pack(batches):
        for key, packed, _ in _packs(batches):
            yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([packed], pa.binary())], ["pack", "packed"])
        give_back_memory()

    def ask(batches):
        for key, _, rows in _packs(batches):
            asked = _asked(rows, slots)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(asked), pa.int32()), pa.array([key] * len(asked), pa.int64()), pa.array([zstandard.compress(b" ".join(w)) for w in asked.values()], pa.binary())],
                ["slot", "pack", "words"],
            )
        give_back_memory()

    def answer(asked: pa.Table) -> pa.Table:
        table, sizes, ids = {}, [], []
        for words in asked.column("words"):
            words = zstandard.decompress(words.as_py()).split()
            new = [w for w in words if w not in table]
            table.update(zip(new, encode_words(model, new)))
            found = [table[w] for w in words]
            sizes.append(zstandard.compress(np.array([len(i) for i in found], "<u4").tobytes()))
            ids.append(zstandard.compress(b"".join(found)))
        return pa.table({"pack": asked.column("pack"), "slot": asked.column("slot"), "sizes": pa.array(sizes, pa.binary()), "ids": pa.array(ids, pa.binary())})

    def restore(packs: pa.Table, answers: pa.Table) -> pa.Table:
        out = []
        answered = dict(zip(answers.column("slot").to_pylist(), zip(answers.column("sizes"), answers.column("ids"))))
        piece_of = _tokenizer(model)[1]
        for packed in packs.column("packed"):
            rows, at = pa.ipc.open_stream(packed.as_buffer()).read_all().combine_chunks(), 0
            table = {}
            for slot, words in _asked(rows, slots).items():
                if slot in answered:
                    sizes, ids = (zstandard.decompress(part.as_py()) for part in answered[slot])
                    ends = np.cumsum(np.frombuffer(sizes, "<u4")).tolist()
                    table.update(zip(words, [ids[a:b] for a, b in zip([0, *ends], ends)]))
                else:  # the rows came in another order when read again, so nobody asked for this pack
                    table.update(zip(words, encode_words(model, words)))
            pieces = {w: " ".join([piece_of[i] for i in np.frombuffer(ids, "<u4").tolist()]) for w, ids in table.items()}
            for texts in _groups(rows.column("text")):
                ids = [b"".join([table[w] for w in text]) for text in texts]
                decoded = [" ".join(filter(None, [pieces[w] for w in text])) for text in texts]
                doc_id = rows.column("doc_id").slice(at, len(texts)).combine_chunks()
                out.append(pa.RecordBatch.from_arrays([doc_id, pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], schema=ENCODED))
                at += len(texts)
        give_back_memory()
        return pa.Table.from_batches(out, ENCODED)

    answers = docs.mapInArrow(ask, "slot int, pack long, words binary").groupBy("slot").applyInArrow(answer, "pack long, slot int, sizes binary, ids binary")
    packs = docs.mapInArrow(pack, "pack long, packed binary")
    return packs.groupBy("pack").cogroup(answers.groupBy("pack")).applyInArrow(restore, "doc_id long, n_tokens long, ids binary, decoded string")


def token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id and n_tokens of every row, by the rules of ``encode_decode``.

    A number a word is all that is needed, so each task keeps its own table of
    words and nothing is shuffled.
    """
    model = read_tokenizer(tokenizer_path)

    def run(batches):
        sizes: dict[bytes, int] = {}
        for batch in batches:
            counts = []
            for texts in _groups(batch.column("text")):
                if len(sizes) > TABLE_WORDS:
                    sizes.clear()
                new = list(set().union(*texts).difference(sizes))
                sizes.update(zip(new, [len(ids) // 4 for ids in encode_words(model, new)]))
                counts += [sum([sizes[w] for w in text]) for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])
        del sizes
        give_back_memory()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_tokens long")
