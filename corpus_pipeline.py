"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the one before kept, as a written table.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm import bpe, language, lines, mixing, near_copies
from shelfwatch.llm.tables import Workspace, documents

#: Texts whose likeliest language is less probable than this are rejected.
LEAST_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the corpus's languages; texts without letters and undecided ones go."""
    found = language.identify(docs, language.train(docs, "text", "lang", "doc_id"), lang_out="_lang", score_out="_score")
    return found.where((F.col("_lang") != language.UNKNOWN) & (F.col("_score") >= LEAST_SCORE)).select(*docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that many sources repeat."""
    cleaned = lines.remove_boilerplate(docs).select(*docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return near_copies.drop_near_copies(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document at least once, and those of small sources up to twice."""
    return mixing.mix(docs)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, and the text decoded from them."""
    return bpe.encode_texts(docs, bpe.read_tokenizer())


STAGES = [
    ("language", known_language),
    ("lines", without_boilerplate),
    ("near copies", one_of_each),
    ("mixing", mixed_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids and decoded texts of the documents that all stages keep."""
    work = Workspace(spark, "pipeline")
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = work.keep(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
