"""Secrets in texts, judged by how many owners across the corpus carry the same value.

Each text is scanned once for credential assignments, access keys and long hex
strings, and for further random-looking tokens. Only hashes of the values leave
the scan. Counting the distinct repositories and owners of every hash tells
examples that are copied everywhere from values that one owner alone uses. Random
tokens count as secrets only if they are such an owner's.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.spans import Spans
from shelfwatch.llm.tables import Workspace, documents, map_batches, row_key

#: Kinds in the order in which spans at the same place are listed.
KINDS = ("assign", "access", "hex", "token")
ASSIGN = re.compile(
    r"([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]"
    r"|[Aa][Pp][Ii]_?[Kk][Ee][Yy])[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{24,}+")
RANDOM_BITS = 3.5
COPIED_OWNERS = 3


def looks_random(value: str) -> bool:
    """Lower and upper case and digits mixed, with high entropy per character."""
    if not (re.search("[0-9]", value) and re.search("[a-z]", value) and re.search("[A-Z]", value)):
        return False
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()) >= RANDOM_BITS


def candidates(text: str) -> list[tuple[int, int, int, str]]:
    """(start, place of the kind in ``KINDS``, end, value) of every possible secret, in order."""
    found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    known = Spans((a, b) for a, _, b, _ in found)
    for m in TOKEN.finditer(text):
        if not known.touch(*m.span()) and looks_random(m[0]):
            found.append((m.start(), 3, m.end(), m[0]))
    return sorted(found)


def _scan(docs: DataFrame, text_col: str, id_col: str, repository_col: str, owner_col: str) -> DataFrame:
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        spans = [
            [{"start": a, "kind": k, "end": b, "value": hashlib.blake2b(v.encode(), digest_size=16).digest()}
             for a, k, b, v in candidates(text or "")] for text in batch.column("text").to_pylist()]
        kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("value", pa.binary())]))
        names = ["id", "row", "repository", "owner"]
        return pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(spans, kind)], [*names, "spans"])

    rows = docs.select(F.col(id_col).alias("id"), row_key(id_col, text_col).alias("row"), F.col(text_col).alias("text"),
                       F.col(repository_col).cast("string").alias("repository"), F.col(owner_col).cast("string").alias("owner"))
    id_type = docs.schema[id_col].dataType.simpleString()
    return map_batches(rows, run, f"id {id_type}, row struct<id: {id_type}, text: long>, repository string, owner string, "
                                  "spans array<struct<start: long, kind: int, end: long, value: binary>>")


def find_secrets(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                 repository_col: str = "doc_id", owner_col: str = "source") -> DataFrame:
    """Secrets of every text with the spread of their values over the corpus.

    Returns ``id_col`` and ``secrets``, an array of (start, kind, end, repositories,
    owners, copied) in text order; ``kind`` is a place in ``KINDS``, offsets count
    characters, and ``copied`` marks values that at least three owners have. Texts
    without secrets, and null texts, have an empty array. Rows with a null owner
    share one unnamed owner. Repeated rows stay.
    """
    work = Workspace(docs.sparkSession, "secrets")
    scanned = work.keep(_scan(docs, text_col, id_col, repository_col, owner_col), "scanned")
    listed = scanned.where(F.size("spans") > 0).dropDuplicates(["row", "owner", "repository"]).select(
        "row", F.coalesce("repository", F.lit("")).alias("repository"), F.coalesce("owner", F.lit("")).alias("owner"), F.inline("spans"))
    owners = listed.groupBy("value", "owner").agg(F.count(F.lit(1)).alias("places")).groupBy("value").agg(
        F.count(F.lit(1)).alias("owners"))
    repositories = listed.groupBy("value", "repository").agg(F.count(F.lit(1)).alias("places")).groupBy("value").agg(
        F.count(F.lit(1)).alias("repositories"))
    spread = work.keep(owners.join(repositories, "value").withColumn("copied", F.col("owners") >= COPIED_OWNERS), "spread")
    judged = listed.select("row", "start", "kind", "end", "value").join(spread, "value").where(
        f"kind < {KINDS.index('token')} or not copied")
    secrets = judged.groupBy("row").agg(F.sort_array(F.collect_set(
        F.struct("start", "kind", "end", "repositories", "owners", "copied"))).alias("secrets"))
    return scanned.select("row", "id").join(secrets, "row", "left").select(
        F.col("id").alias(id_col), F.coalesce("secrets", F.array().cast(secrets.schema["secrets"].dataType)).alias("secrets"))


def _spans(secrets: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(secrets, lambda x: F.concat_ws(":", names[x.kind], x.start, x.end)), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document; a document stands for a repository and its source for the owner."""
    secrets = F.col("secrets")
    base = F.filter(secrets, lambda x: x.kind < KINDS.index("token"))
    count = lambda test: F.size(F.filter(secrets, test)).cast("long")
    is_kind = lambda number: lambda x: x.kind == number
    return find_secrets(documents(spark, tables_dir)).select(
        "doc_id", *[count(is_kind(k)).alias(f"n_{KINDS[k]}") for k in range(3)],
        F.sha2(_spans(base).cast("binary"), 256).alias("base_sha256"), _spans(secrets).alias("spans"),
        count(lambda x: x.copied).alias("n_copied"), count(lambda x: x.owners == 1).alias("n_one_owner"))
