"""Byte-pair encoding and decoding of whole texts, exact for texts of any length.

A long text is halved until its parts are short. The parts are encoded on their
own, in parallel where a task has several cores, and then concatenated pair by
pair up the tree. Tokens near a cut can differ from those of the whole text, so a
window around each join is encoded again. It grows until it agrees with both
sides: at a place that splits any text the same way (white space after a visible
character), or at an equal token inside one word, beyond which byte-pair merges of
both sides can't differ. A window that never agrees ends up as the whole text.
"""

from __future__ import annotations

import json
import os
import re
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.tables import documents, map_batches

#: How byte-level tokenizers with the setting ``use_regex`` split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_WORD = re.compile(rb"[A-Za-z]+")


def _byte_of() -> dict[str, int]:
    """Bytes behind the characters of byte-level vocabularies: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """Encoder and decoder of a byte-level tokenizer file."""

    def __init__(self, definition: str, part_bytes: int = 8192, threads: int = 1):
        spec = json.loads(definition)
        model, before = spec["model"], spec["pre_tokenizer"] or {}
        if (model["type"], before.get("type"), before.get("add_prefix_space"), spec["normalizer"]) != ("BPE", "ByteLevel", False, None):
            raise ValueError("only byte-level BPE tokenizers without normalizer or prefix space are supported")
        special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        byte_of = _byte_of()
        ranks = {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
        merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("token ids must rise in the order of merges")
        self.encoding = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.special = set(special)
        self.widths = np.zeros(max([*ranks.values(), *special.values()]) + 1, dtype=np.int64)
        for token, i in [*ranks.items(), *((k.encode(), i) for k, i in special.items())]:
            self.widths[i] = len(token)
        self.part_bytes = part_bytes
        self.threads = threads

    def _plain(self, data: bytes) -> np.ndarray:
        return self.encoding.encode_to_numpy(data.decode(), allowed_special=self.special)

    def encode(self, text: str) -> np.ndarray:
        data = text.encode()
        cuts = [0, len(data)]
        while max(b - a for a, b in zip(cuts, cuts[1:])) > self.part_bytes:
            halves = {self._character(data, (a + b) // 2) for a, b in zip(cuts, cuts[1:]) if b - a > self.part_bytes}
            cuts = sorted({*cuts, *halves})
        parts = [data[a:b] for a, b in zip(cuts, cuts[1:])]
        if self.threads > 1 and len(parts) > 1:
            with ThreadPoolExecutor(self.threads) as pool:
                tokens = list(pool.map(self._plain, parts))
        else:
            tokens = [self._plain(p) for p in parts]
        while len(tokens) > 1:
            pairs = range(0, len(tokens) - 1, 2)
            joined = [self._joined(data[cuts[i] : cuts[i + 2]], cuts[i + 1] - cuts[i], tokens[i], tokens[i + 1]) for i in pairs]
            tokens = joined + tokens[len(tokens) // 2 * 2 :]
            cuts = [*cuts[:-1:2], cuts[-1]]
        return tokens[0]

    @staticmethod
    def _character(data: bytes, at: int) -> int:
        """The last start of a character at or before ``at``."""
        while 0 < at < len(data) and data[at] & 0xC0 == 0x80:
            at -= 1
        return at

    def _joined(self, data: bytes, cut: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        reach = 32
        while True:
            # Offsets of the tokens that the window may replace on either side.
            near, far = left[-reach:], right[:reach]
            near_at = cut - np.cumsum(self.widths[near][::-1])[::-1]
            far_at = cut + np.cumsum(self.widths[far]) - self.widths[far]
            start = self._character(data, int(near_at[0])) if len(left) > reach else 0
            end = self._character(data, int(far_at[-1])) if len(right) > reach else len(data)
            window = self._plain(data[start:end])
            window_at = start + np.cumsum(self.widths[window]) - self.widths[window]
            first = 0 if start == 0 else None
            keep_left = 0
            if first is None and (agreed := self._agreed(data, near, near_at, window, window_at, start, cut)):
                keep_left, first = len(left) - len(near) + agreed[0], agreed[1]
            last, keep_right = (len(window), len(right)) if end == len(data) else (None, 0)
            if last is None and (agreed := self._agreed(data, far, far_at, window, window_at, cut, end)):
                keep_right, last = agreed
            if first is not None and last is not None:
                return np.concatenate([left[:keep_left], window[first:last], right[keep_right:]])
            reach *= 4

    @staticmethod
    def _agreed(data: bytes, side, side_at, window, window_at, start: int, end: int) -> tuple[int, int] | None:
        """Indexes, in a side and in the window, of a token from which on either can go on."""
        at, in_side, in_window = np.intersect1d(side_at, window_at, return_indices=True)
        for x, i, j in zip(at.tolist(), in_side.tolist(), in_window.tolist()):
            if not start < x < end:
                continue
            if data[x] in b" \n" and 0x21 <= data[x - 1] <= 0x7E:
                return i, j
            stop = int(side_at[i + 1]) if i + 1 < len(side_at) else x
            if x - start > 4 and side[i] == window[j] and stop < end and _WORD.fullmatch(data, x - 4, stop + 1):
                return i, j
        return None

    def decode(self, tokens: np.ndarray) -> str:
        return self.encoding.decode_bytes(tokens.tolist()).decode(errors="replace")


def encode_texts(docs: DataFrame, definition: str, text_col: str = "text", id_col: str = "doc_id",
                 decoded: bool = True) -> DataFrame:
    """Token ids of each whole text and, if asked for, the text that they decode to.

    ``definition`` is the content of a byte-level tokenizer file; strings of its
    special tokens become those tokens. Returns ``id_col``, ``ids`` and
    ``decoded``. A null text counts as empty and gives no ids; repeated rows stay.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(definition)
    threads = int(spark.sparkContext.getConf().get("spark.task.cpus", "1"))
    made: list[BytePairs] = []

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not made:
            made.append(BytePairs(shared.value, threads=threads))
        ids = [made[0].encode(text or "") for text in batch.column("text").to_pylist()]
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
        flat = np.concatenate(ids).astype(np.int32)
        columns = {id_col: batch.column("id"), "ids": pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))}
        if decoded:
            columns["decoded"] = pa.array([made[0].decode(x) for x in ids], pa.string())
        return pa.RecordBatch.from_pydict(columns)

    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, ids array<int>" + ", decoded string" * decoded
    return map_batches(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), run, schema)


def read_tokenizer(path: str | None = None) -> str:
    """Content of a tokenizer file; by default the 50k byte-level one in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text decoded from them."""
    listed = F.replace(F.btrim(F.col("ids").cast("string"), F.lit("[]")), F.lit(", "), F.lit(","))
    return encode_texts(documents(spark, tables_dir), read_tokenizer()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(listed.cast("binary"), 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
