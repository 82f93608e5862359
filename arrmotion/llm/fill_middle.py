"""Fill-in-the-middle examples: texts cut in three and put in another order around marks."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrmotion.llm.hashing import SPACE
from arrmotion.llm.shared import give_back_memory

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = tuple(m.encode() for m in (PREFIX, SUFFIX, MIDDLE))


class Widths:
    """Byte and character places of a UTF-8 text, from its characters of several bytes alone.

    Only their places and excess bytes are recorded; between them, one byte is one character.
    """

    def __init__(self, data: np.ndarray):
        self.at = np.flatnonzero(data >= 0xC0)
        lead = data[self.at]
        excess = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        self.excess = np.append(0, np.cumsum(excess))
        self.char_at = self.at - self.excess[:-1]

    def chars(self, place: int) -> int:
        """Characters before a byte place that starts a character."""
        return int(place - self.excess[np.searchsorted(self.at, place)])

    def bytes(self, place: int) -> int:
        """Bytes before a character."""
        return int(place + self.excess[np.searchsorted(self.char_at, place)])


def word_ends(data: np.ndarray) -> np.ndarray:
    """Byte places at which the words end, each with the white space before it; white space at the end of the text is a unit of its own."""
    space = np.append(SPACE[data], True)
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    return np.append(ends, len(data)) if len(data) and space[-2] else ends


def arrange(text: bytes, numbers: list[int], unit: str, rate: int, spm_rate: int) -> tuple[int, str, int | None, int | None, bytes]:
    """Units, form, characters of prefix and middle, and the example made of a text by four random numbers."""
    data = np.frombuffer(text, np.uint8)
    widths = Widths(data)
    ends = word_ends(data) if unit == "word" else None
    n = widths.chars(len(data)) if ends is None else len(ends)
    if not text or numbers[2] % 100 >= rate or any(m in text for m in MARKS):
        return n, "plain", None, None, text
    cuts = sorted(x % (n + 1) for x in numbers[:2])
    a, b = (widths.bytes(c) if ends is None else int(ends[c - 1]) if c else 0 for c in cuts)
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    p, s, m = MARKS
    spm = numbers[3] % 100 < spm_rate
    parts = (s, suffix, p, prefix, m, middle) if spm else (p, prefix, s, suffix, m, middle)
    return n, "spm" if spm else "psm", widths.chars(a), widths.chars(b) - widths.chars(a), b"".join(parts)


def fill_in_middle(docs: DataFrame, seed: int = 42, unit: str = "word", rate: int = 50, spm_rate: int = 80) -> DataFrame:
    """Turn ``rate`` % of the documents into examples whose middle comes last.

    A text is cut before two random units (``word`` or ``character``). ``spm_rate`` %
    of the examples start with the suffix, the others with the prefix. The choice
    depends on ``seed`` and doc_id only, so it is the same in every run. Returns for
    each row of ``docs`` (doc_id, text) doc_id, n (units), form (plain, psm or spm),
    prefix_chars, middle_chars (null if plain) and output.

    Null texts count as empty. Empty texts and texts that hold a mark stay plain.
    Rows that repeat a doc_id get the same random numbers, as do all rows without
    doc_id. Other columns are ignored.
    """

    def run(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary())):
                digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
                rows.append(arrange(text.as_py() or b"", [int(digest[i : i + 8], 16) for i in range(0, 32, 8)], unit, rate, spm_rate))
            n, form, prefix, middle, output = zip(*rows) if rows else [()] * 5
            columns = [pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()), pa.array(output, pa.binary()).view(pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])
        give_back_memory()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: str = "output", form: str = "form") -> Column:
    """The text an example was made from."""
    body = F.substring(output, len(PREFIX) + 1, 2**31 - 1)  # without the first mark
    first, rest = (lambda mark: F.substring_index(body, mark, 1)), (lambda mark: F.substring_index(body, mark, -1))
    second = lambda mark: F.substring_index(F.substring_index(body, MIDDLE, 1), mark, -1)
    return (
        F.when(F.col(form) == "psm", F.concat(first(SUFFIX), rest(MIDDLE), second(SUFFIX)))
        .when(F.col(form) == "spm", F.concat(second(PREFIX), rest(MIDDLE), first(PREFIX)))
        .otherwise(F.col(output))
    )
