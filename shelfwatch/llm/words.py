"""Words of a whole column of texts at once, as 64-bit hashes, straight from its UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.rolling import BASE, mixed
from shelfwatch.llm.tables import bounded_batches

#: Bytes with A to Z in lower case; all others stand for themselves.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
#: Bytes that are hashed in one step, about. A longer word takes a longer step.
STEP = 1 << 20
#: Slots of a bitmap of hashes; it takes 4 MB at any size of corpus.
SLOTS = 1 << 25


def bytes_in(pattern_bytes: bytes) -> np.ndarray:
    """A table that tells which of the 256 byte values occur in ``pattern_bytes``."""
    return np.isin(np.arange(256), np.frombuffer(pattern_bytes, dtype=np.uint8))


@dataclass
class Words:
    """Words in text order: ``key`` (hash), ``text`` (row of the column), and their bytes ``data[start:end]``."""

    key: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray

    def strings(self, places: np.ndarray) -> pa.StringArray:
        """The words at ``places``, in lower case."""
        starts, ends = self.start[places].tolist(), self.end[places].tolist()
        return pa.array([LOWER[self.data[a:b]].tobytes().decode("utf-8", "replace") for a, b in zip(starts, ends, strict=True)], pa.string())


def _keys(data: np.ndarray, symbols: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    keys = np.empty(len(start), dtype=np.uint64)
    at = 0
    while at < len(start):
        to = max(at + 1, int(np.searchsorted(end, start[at] + STEP)))
        first = start[at:to] - start[at]
        part = symbols[data[start[at] : end[to - 1]]]
        widths = np.diff(np.append(first, len(part)))
        powers = np.full(int(widths.max()), BASE, dtype=np.uint64)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        part *= powers[np.arange(len(part)) - np.repeat(first, widths)]
        keys[at:to] = np.add.reduceat(part, first)
        at = to
    return mixed(keys)


def split_words(column: pa.Array, in_word: np.ndarray) -> Words:
    """Maximal runs of the bytes that ``in_word`` allows, never across texts; null counts as empty.

    The hash of a word ignores the case of A to Z.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    edges = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or edges[0] == edges[-1]:
        none = np.empty(0, dtype=np.int64)
        return Words(none.astype(np.uint64), none, none, none, np.empty(0, dtype=np.uint8))
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[edges[0] : edges[-1]]
    edges = edges - edges[0]
    inside = in_word[data]
    filled = np.flatnonzero(np.diff(edges))
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    for flags, places in ((opens, edges[filled]), (closes, edges[filled + 1] - 1)):
        flags[places] = inside[places]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    symbols = np.where(in_word, np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)[LOWER], np.uint64(0))
    return Words(_keys(data, symbols, start, end), np.searchsorted(edges[1:], start, side="right"), start, end, data)


def runs_of(keys: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` neighbouring keys."""
    out = np.zeros(max(0, len(keys) - size + 1), dtype=np.uint64)
    for i in range(size):
        out = mixed(out + keys[i : i + len(out)] + np.uint64(i))
    return out


class Bitmap:
    """A set of hashes in fixed memory: it has every member, and may seem to have some others too."""

    def __init__(self, keys: DataFrame):
        """The hashes in the column ``key``; each task sends at most the words of the bitmap that it fills."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                slots = batch.column("key").to_numpy().view(np.uint64) % np.uint64(SLOTS)
                bits = np.uint64(1) << (slots & np.uint64(63))
                yield pa.RecordBatch.from_arrays([pa.array((slots >> np.uint64(6)).view(np.int64)), pa.array(bits.view(np.int64))], ["slot", "bits"])

        rows = keys.select("key").mapInArrow(run, "slot long, bits long").groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
        self.bits = np.zeros(SLOTS // 64, dtype=np.uint64)
        self.bits[rows.column("slot").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)

    def has(self, keys: np.ndarray) -> np.ndarray:
        slots = keys % np.uint64(SLOTS)
        return (self.bits[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) == 1


def spell(texts: DataFrame, in_word: np.ndarray, wanted: DataFrame) -> DataFrame:
    """The spelling (``word``) of every hash in the column ``key`` of ``wanted``, read from ``texts``."""
    members = Bitmap(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(batch.column("text"), in_word)
            places = np.flatnonzero(members.has(words.key))
            keys, first = np.unique(words.key[places], return_index=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), words.strings(places[first])], ["key", "word"])

    bounded_batches(texts.sparkSession)
    return texts.select("text").mapInArrow(run, "key long, word string").distinct().join(wanted.select("key").distinct(), "key", "left_semi")
