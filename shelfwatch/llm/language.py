"""Language identification by naive Bayes over hashed character n-grams.

Training counts n-grams of a bounded sample of labelled texts with Spark; the
log-probabilities form one matrix, which is broadcast. A text's score for each
language is the sum of the matrix rows that its n-grams hit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.tables import documents, map_batches

UNKNOWN = "und"
BITS = 16
PIECE = 1 << 17
#: N-grams that are looked up at once, about.
LOOKUPS = 1 << 18


def ngrams(text: str) -> list[np.ndarray]:
    """Hash buckets of the lower-case text's character pairs and triples, in pieces of bounded size."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype=np.uint32)
    out = []
    for start in range(0, len(codes) - 2, PIECE):
        c = codes[start : start + PIECE + 2]
        pairs = c[:-1] * np.uint32(0x9E3779B1) + c[1:]
        triples = (pairs[:-1] * np.uint32(0x85EBCA6B)) ^ (c[2:] * np.uint32(0xC2B2AE35))
        both = np.concatenate([pairs[:-1] * np.uint32(0x27D4EB2F), triples * np.uint32(0x165667B1)])
        out.append((both >> np.uint32(32 - BITS)).astype(np.int64))
    return out


class LanguageModel:
    """Names of the languages and the log-probability of every bucket in each of them."""

    def __init__(self, languages: list[str], counts: np.ndarray, texts: np.ndarray):
        self.languages = languages
        smoothed = counts + 0.5
        self.weights = np.log(smoothed) - np.log(smoothed.sum(axis=0))
        self.prior = np.log(texts / texts.sum()) if len(texts) else np.empty(0)


def predict(texts: list[str | None], languages: list[str], weights: np.ndarray, prior: np.ndarray) -> tuple[list[str], list[float]]:
    """The likeliest language of each text and its probability.

    The n-grams of many texts are looked up together, as the sparse rows of one matrix.
    """
    known = [bool(languages) and any(map(str.isalpha, text or "")) for text in texts]
    total = np.tile(prior, (len(texts), 1))
    parts, owners = [], []

    def add() -> None:
        if parts:
            starts = np.cumsum([0, *map(len, parts[:-1])])
            np.add.at(total, owners, np.add.reduceat(weights[np.concatenate(parts)], starts, axis=0))
            parts.clear()
            owners.clear()

    waiting = 0
    for i, text in enumerate(texts):
        for buckets in ngrams(text) if known[i] else ():
            if len(buckets):
                parts.append(buckets)
                owners.append(i)
                waiting += len(buckets)
            if waiting > LOOKUPS:
                add()
                waiting = 0
    add()
    if not any(known):
        return [UNKNOWN] * len(texts), [0.0] * len(texts)
    best = total.argmax(axis=1)
    score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
    return [languages[i] if k else UNKNOWN for i, k in zip(best, known, strict=True)], [float(x) if k else 0.0 for x, k in zip(score, known, strict=True)]


def train(labelled: DataFrame, text_col: str, lang_col: str, id_col: str, per_language: int = 2000) -> LanguageModel:
    """Fit a model on about ``per_language`` texts of each language, chosen by a hash of their ids.

    Rows without a text or a language don't count. Languages with fewer texts
    are used in full.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(id_col, F.lit("sample")).alias("draw"))
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((1 << BITS, 0)), np.empty(0))
    # A row is drawn if its hash, as a share of 2**32, is below the share wanted of its language.
    share = F.element_at(F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, per_language / sizes[k]))]), F.col("lang"))
    drawn = rows.where(F.shiftrightunsigned("draw", 32) < share * F.lit(2.0**32))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        place = {k: i for i, k in enumerate(languages)}
        counts = np.zeros((len(languages), 1 << BITS), dtype=np.int64)
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            for buckets in ngrams(text):
                counts[place[lang]] += np.bincount(buckets, minlength=1 << BITS)
        lang, bucket = np.nonzero(counts)
        return pa.RecordBatch.from_arrays([pa.array(lang), pa.array(bucket), pa.array(counts[lang, bucket])], ["lang", "bucket", "n"])

    found = map_batches(drawn.select("lang", "text"), run, "lang long, bucket long, n long")
    table = found.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((1 << BITS, len(languages)))
    counts[table["bucket"].to_numpy(), table["lang"].to_numpy()] = table["n"].to_numpy()
    return LanguageModel(languages, counts, np.array([float(sizes[k]) for k in languages]))


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text",
             lang_out: str = "lang_pred", score_out: str = "score") -> DataFrame:
    """``docs`` with the predicted language of each whole text and its probability.

    A text that is null or has no letter gets the language ``und`` and score 0,
    and so does every text if the model has learned nothing. Columns of the
    names given for the results are replaced.
    """
    # Plain arrays, which executors can read without this package.
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.weights, model.prior))
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in (lang_out, score_out)])

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found, score = predict(batch.column(text_col).to_pylist(), *shared.value)
        columns = [*batch.columns, pa.array(found, pa.string()), pa.array(score, pa.float64())]
        return pa.RecordBatch.from_arrays(columns, [*batch.schema.names, lang_out, score_out])

    schema = kept.withColumns({lang_out: F.lit("").cast("string"), score_out: F.lit(0.0)}).schema
    return map_batches(kept, run, schema)


def held_out(id_col: str) -> Column:
    """A fixed quarter of all ids, which training leaves out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train_on_documents(docs: DataFrame) -> LanguageModel:
    return train(docs.where(~held_out("doc_id")), "text", "lang", "doc_id")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them stays out of training, to measure accuracy."""
    docs = documents(spark, tables_dir)
    return identify(docs.select("doc_id", "text"), train_on_documents(docs)).select(
        "doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
