"""Removal of long byte strings that occur more than once in a corpus.

A string of ``length`` bytes that starts at two places, in one text or in two,
is removed at all of them. Sorting every suffix of the corpus would move many
times its size, so the buckets of a suffix array are built at chosen places
only and refined just as far as removal needs:

1. Of the ``gram``-byte strings inside a window of ``length`` bytes, the one
   with the least hash is the window's anchor. Equal windows have equal anchors
   at equal offsets, so the anchors' grams are the first buckets, and a bucket
   of one place holds no repeated window. Each window belongs to one anchor.
2. Within a bucket, places are compared by an identifier of all bytes that
   their windows cover. Places that share it are repeated as a whole.
3. Buckets that still hold different places are refined: windows are dealt into
   narrower blocks by their offset, and a place moves to the bucket named by its
   former bucket and the bytes that all windows of the block share. The refined
   buckets are the input of the next, narrower step, down to single windows.
   Of equal places only one goes on, to stand for the others.

The result is that of comparing all windows with each other. Strings are
compared by 64-bit hashes inside buckets that already share their gram.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.rolling import RollingHash, mixed
from shelfwatch.llm.tables import Workspace, documents, map_batches, row_key

CHUNK = 1 << 20
PLACE = "bucket long, context long, at long, first long, last long"
ROW = "row struct<id: {}, text: long>"
#: Numbers of neighbouring windows that are compared as one, after the first step.
BLOCKS = (16, 1)


#: Filled in each Python worker on first use.
_HASHERS: dict[int, RollingHash] = {}


def _hasher(length: int) -> RollingHash:
    if length not in _HASHERS:
        _HASHERS[length] = RollingHash(CHUNK + 4 * length)
    return _HASHERS[length]


def _least(keys: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` neighbouring keys."""
    rows = np.concatenate([keys, np.full(-len(keys) % width, ~np.uint64(0))]).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(keys) - width + 1
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def anchors(data: np.ndarray, length: int, gram: int) -> np.ndarray:
    """Rows (bucket, context, anchor, first window, last window) of one text."""
    found = [np.empty((5, 0), dtype=np.int64)]
    hasher = _hasher(length)
    low = np.uint64((1 << 24) - 1)
    for start in range(0, len(data) - length + 1, CHUNK):
        part = data[start : start + CHUNK + length - 1]
        prefix = hasher.prefix(part)
        grams = hasher.grams(prefix, gram)
        # The higher bits order grams; of equal ones the first in the window wins.
        least = _least((grams & ~low) | np.arange(len(grams), dtype=np.uint64), length - gram + 1) & low
        first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        last = np.append(first[1:], len(least)) - 1
        at = least[first].astype(np.int64)
        context = hasher.spans(prefix, first, last + length) ^ mixed((at - first).astype(np.uint64))
        found.append(np.stack([grams[at].view(np.int64), context.view(np.int64), at + start, first + start, last + start]))
    return np.concatenate(found, axis=1)


def blocks(data: np.ndarray, places: np.ndarray, length: int, width: int) -> np.ndarray:
    """Rows as of ``anchors`` for the blocks of ``width`` windows that each place's windows fall into.

    ``places`` has the rows bucket, anchor, first and last window.
    """
    hasher = _hasher(length)
    bucket, at, first, last = places
    low, high = (at - last) // width, (at - first) // width
    count = high - low + 1
    owner = np.repeat(np.arange(len(at)), count)
    block = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + low[owner]
    at, bucket = at[owner], bucket[owner]
    start, end = np.maximum(first[owner], at - block * width - width + 1), np.minimum(last[owner], at - block * width)
    shared, shared_end = at - block * width, at - block * width - width + 1 + length
    found = [np.empty((5, 0), dtype=np.int64)]
    chunk = np.minimum(start, shared) // CHUNK
    for number in np.unique(chunk):
        mine = chunk == number
        base = number * CHUNK
        prefix = hasher.prefix(data[base : base + CHUNK + 3 * length])
        common = hasher.spans(prefix, shared[mine] - base, shared_end[mine] - base)
        name = mixed(bucket[mine].view(np.uint64) + common) ^ mixed(block[mine].astype(np.uint64))
        context = hasher.spans(prefix, start[mine] - base, end[mine] + length - base) ^ mixed((at - start)[mine].astype(np.uint64))
        found.append(np.stack([name.view(np.int64), context.view(np.int64), at[mine], start[mine], end[mine]]))
    return np.concatenate(found, axis=1)


def _bytes(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer(text.as_buffer(), dtype=np.uint8) if text.is_valid else np.empty(0, dtype=np.uint8)


def _batch(rows: pa.Array, found: list[np.ndarray]) -> pa.RecordBatch:
    owners = np.repeat(np.arange(len(found)), [x.shape[1] for x in found])
    columns = np.concatenate(found, axis=1) if found else np.empty((5, 0), dtype=np.int64)
    return pa.RecordBatch.from_arrays(
        [rows.take(pa.array(owners)), *(pa.array(c) for c in columns)], ["row", "bucket", "context", "at", "first", "last"])


def _first_places(texts: DataFrame, length: int, gram: int, schema: str) -> DataFrame:
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        return _batch(batch.column("row"), [anchors(_bytes(x), length, gram) for x in batch.column("text")])

    return map_batches(texts, run, schema)


def _refined(texts: DataFrame, places: DataFrame, length: int, width: int, schema: str) -> DataFrame:
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for text, own in zip(batch.column("text"), batch.column("places"), strict=True):
            own = own.values
            table = np.stack([own.field(k).to_numpy() for k in ("bucket", "at", "first", "last")])
            found.append(blocks(_bytes(text), table, length, width))
        return _batch(batch.column("row"), found)

    by_row = places.groupBy("row").agg(F.collect_list(F.struct("bucket", "at", "first", "last")).alias("places"))
    return map_batches(texts.join(by_row, "row"), run, schema)


def _settled(rows: DataFrame, work: Workspace, step: str) -> tuple[DataFrame, DataFrame]:
    """The windows that prove to be repeated, and one place of each kind that is left to compare."""
    # Written first, so that Spark can split a bucket with very many places in the join.
    buckets = work.keep(rows.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("places"), (F.min("context") != F.max("context")).alias("differ"),
    ).where("places > 1").drop("places"), f"buckets-{step}")
    shared = work.keep(rows.join(buckets, "bucket"), f"shared-{step}")
    differ = shared.where("differ")
    kinds = differ.groupBy("bucket", "context").agg(
        F.count(F.lit(1)).alias("places"), F.min(F.struct("row", "at", "first", "last")).alias("place"))
    kinds = work.keep(kinds, f"kinds-{step}")
    twins = differ.join(kinds.where("places > 1").select("bucket", "context"), ["bucket", "context"])
    spans = shared.where("not differ").select("row", "first", "last").unionAll(twins.select("row", "first", "last"))
    return spans, kinds.select("bucket", "place.*")


def _without(texts: DataFrame, spans: DataFrame, length: int, id_col: str) -> DataFrame:
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        kept, removed = [], []
        for text, own in zip(batch.column("text"), batch.column("spans"), strict=True):
            data = text.as_buffer() if text.is_valid else b""
            runs = []
            if own.is_valid:
                first, last = own.values.field("first").to_numpy(), own.values.field("last").to_numpy() + length
                order = np.argsort(first, kind="stable")
                first, reach = first[order], np.maximum.accumulate(last[order])
                new = np.flatnonzero(np.concatenate([[True], first[1:] > reach[:-1]]))
                runs = list(zip(first[new].tolist(), reach[np.append(new[1:], len(first)) - 1].tolist(), strict=True))
            edges = [0, *(x for run in runs for x in run), len(data)]
            kept.append(b"".join(memoryview(data)[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            removed.append([{"start": a, "end": b} for a, b in runs])
        sizes = pa.array([x.as_buffer().size if x.is_valid else 0 for x in batch.column("text")], pa.int64())
        spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.RecordBatch.from_arrays(
            [batch.column(id_col), sizes, pa.array(removed, spans_type), pa.array(kept, pa.binary())],
            [id_col, "n_bytes", "removed", "kept"])

    by_row = spans.groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    id_type = texts.schema[id_col].dataType.simpleString()
    return map_batches(texts.join(by_row, "row", "left").select(id_col, "text", "spans"), run,
                       f"`{id_col}` {id_type}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")


def remove_repeated_strings(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                            length: int = 400, gram: int = 96) -> DataFrame:
    """Each text without the bytes of any ``length``-byte string that also starts elsewhere.

    Returns ``id_col``, ``n_bytes`` of the text, ``removed`` (its removed byte
    ranges, joined where they touch, in order) and ``kept`` (the bytes left, which
    may cut characters). Null texts count as empty, and texts shorter than
    ``length`` are kept. Rows may repeat: each copy counts as a text of its own.
    Other columns are ignored. An empty table gives an empty result.
    """
    work = Workspace(docs.sparkSession, "substrings")
    texts = docs.select(F.col(id_col), F.col(text_col).alias("text"), row_key(id_col, text_col).alias("row"))
    schema = ROW.format(docs.schema[id_col].dataType.simpleString()) + ", " + PLACE
    rows = work.keep(_first_places(texts.select("row", "text"), length, gram, schema), "anchors")
    found = []
    for step, width in enumerate((*BLOCKS, None)):
        spans, places = _settled(rows, work, str(step))
        work.drop("anchors", f"buckets-{step}", *[f"blocks-{w}" for w in BLOCKS])
        found.append(spans)
        if width:
            rows = work.keep(_refined(texts.select("row", "text"), places, length, width, schema), f"blocks-{width}")
    return _without(texts, reduce(DataFrame.unionAll, found), length, id_col)


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the strings of 400 bytes that occur more than once, with a digest of its remaining bytes.

    In ``text``, characters that a removal has cut are replaced.
    """
    out = remove_repeated_strings(documents(spark, tables_dir))
    return out.select(
        "doc_id", "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x.end - x.start).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
