"""How far the sources of a language differ in their choice of words.

Each source's counts over the vocabulary are one long column. Comparing all pairs
of sources term by term would cost pairs times vocabulary, so the columns are
compressed by runs first:

1. Terms with the same counts in every source are merged into one of that width.
2. These are dealt into blocks by their counts, and sorted in each so that equal
   counts stand together.
3. A source's column of a block becomes runs of equal counts. For a pair of sources
   the runs' borders are intersected; the divergence is computed once for each
   piece between two borders and multiplied by its width.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.llm.tables import Workspace, bounded_batches, documents
from shelfwatch.llm.words import bytes_in, spell, split_words

#: Shares of a source's words are whole numbers of this part.
UNIT = 1_000_000_000
#: Counts in a block, about: those of all sources for some thousand terms.
BLOCK = 1 << 19
TERM_BYTES = bytes_in(bytes(range(ord("A"), ord("Z") + 1)) + bytes(range(ord("a"), ord("z") + 1)) + bytes(range(128, 256)))


def _source_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of every term in each source of a language (``n``) and in the whole language (``all``), and its ``docs`` there.

    Languages, sources and terms are given by their hashes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(batch.column("text"), TERM_BYTES)
            sources, row, group = np.unique(batch.column("source_key").to_numpy(), return_index=True, return_inverse=True)
            terms, term = np.unique(words.key, return_inverse=True)
            in_texts, n = np.unique(words.text * len(terms) + term, return_counts=True)
            in_groups, place = np.unique(group[in_texts // max(1, len(terms))] * len(terms) + in_texts % max(1, len(terms)), return_inverse=True)
            group, term = in_groups // max(1, len(terms)), in_groups % max(1, len(terms))
            langs = batch.column("lang_key").to_numpy()[row]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                langs[group], sources[group], terms[term].view(np.int64), np.bincount(place, weights=n).astype(np.int64), np.bincount(place),
            )], ["lang_key", "source_key", "key", "n", "docs"])

    bounded_batches(docs.sparkSession)
    found = docs.select("text", "lang_key", "source_key").mapInArrow(run, "lang_key long, source_key long, key long, n long, docs long")
    # Each batch has counted its terms, so one shuffle by term serves both sums.
    term = Window.partitionBy("lang_key", "key")
    return found.repartition("lang_key", "key").groupBy("lang_key", "key", "source_key").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")).select(
        "lang_key", "source_key", "key", "n", F.sum("n").over(term).alias("all"), F.sum("docs").over(term).alias("docs"))


def shares(counts: np.ndarray, totals: np.ndarray | int) -> np.ndarray:
    """1 + floor(UNIT * (count + 1) / total), three digits at a time so that no product passes 64 bits."""
    rest, share = counts + 1, np.zeros_like(counts)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, totals)
        share = share * 1000 + digits
    return share + 1


def pair_divergences(counts: np.ndarray, widths: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(p, q, value) of all ordered pairs of the columns of ``counts``, whose rows stand for ``widths`` terms each."""
    order = np.lexsort(counts.T[np.argsort((counts > 0).sum(axis=0), kind="stable")])
    counts, ends = counts[order], np.cumsum(widths[order])
    borders, runs = [], []
    for column, total in zip(counts.T, totals, strict=True):
        last = np.flatnonzero(np.append(column[1:] != column[:-1], True))
        borders.append(ends[last])
        runs.append(shares(column[last], total))
    left, right, values = [], [], []
    for a in range(len(totals)):
        for b in range(a):
            cuts = np.union1d(borders[a], borders[b])
            length = np.diff(cuts, prepend=0)
            p, q = runs[a][np.searchsorted(borders[a], cuts)], runs[b][np.searchsorted(borders[b], cuts)]
            square = (p - q) * (p - q)
            left += [a, b]
            right += [b, a]
            values += [int((square // q * length).sum()), int((square // p * length).sum())]
    return np.array(left, dtype=np.int64), np.array(right, dtype=np.int64), np.array(values, dtype=np.int64)


def _classes(counts: DataFrame) -> DataFrame:
    """Terms that every source uses equally often, merged: one of them (``key``) and their number (``width``)."""
    alike = [F.bit_xor(F.xxhash64("source_key", "n", F.lit(seed))).alias(f"h{seed}") for seed in (1, 2)]
    return counts.groupBy("lang_key", "key").agg(*alike).groupBy("lang_key", "h1", "h2").agg(F.min("key").alias("key"), F.count(F.lit(1)).alias("width"))


def _pairs(counts: DataFrame, classes: DataFrame, groups: DataFrame, work: Workspace) -> DataFrame:
    """The divergence ``value`` of every source from each other source (``item``) of its language."""
    sources = groups.groupBy("lang_key").agg(F.count(F.lit(1)).alias("sources"))
    blocks = work.keep(classes.groupBy("lang_key").agg(F.count(F.lit(1)).alias("classes")).join(sources, "lang_key").select(
        "lang_key", F.ceil(F.col("classes") * F.col("sources") / BLOCK).alias("blocks")), "blocks")
    entries = counts.join(classes, ["lang_key", "key"]).join(blocks, "lang_key").select(
        "lang_key", F.pmod("h1", "blocks").alias("block"), "key", "source_key", "n", "width")
    columns = groups.join(blocks, "lang_key").select(
        "lang_key", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "lang", "source", "source_key", "total")

    def run(entries: pa.Table, columns: pa.Table) -> pa.Table:
        columns = columns.combine_chunks().sort_by("source_key")
        terms, row = np.unique(entries.column("key").to_numpy(), return_inverse=True)
        counts = np.zeros((len(terms), len(columns)), dtype=np.int64)
        widths = np.zeros(len(terms), dtype=np.int64)
        counts[row, np.searchsorted(columns.column("source_key").to_numpy(), entries.column("source_key").to_numpy())] = entries.column("n").to_numpy()
        widths[row] = entries.column("width").to_numpy()
        left, right, values = pair_divergences(counts, widths, columns.column("total").to_numpy())
        return pa.table([columns.column("lang").take(pa.array(left)), columns.column("source").take(pa.array(left)),
                         columns.column("source").take(pa.array(right)), pa.array(values)], ["lang", "source", "item", "value"])

    parts = entries.groupBy("lang_key", "block").cogroup(columns.groupBy("lang_key", "block")).applyInArrow(
        run, "lang string, source string, item string, value long")
    # A language without a vocabulary has no blocks, but its pairs count with 0.
    bare = groups.join(blocks, "lang_key", "left_anti").select("lang", "source")
    none = bare.join(bare.withColumnRenamed("source", "item"), "lang").where("source != item").withColumn("value", F.lit(0).cast("long"))
    return parts.unionByName(none).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def _share(count: str, total: str) -> Column:
    """What ``shares`` does, as a column."""
    rest, share = F.col(count) + 1, F.lit(1)
    for unit in (1_000_000, 1000, 1):
        share = share + F.call_function("div", rest * 1000, F.col(total)) * unit
        rest = rest * 1000 % F.col(total)
    return share


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      at_least: int = 3, top: int = 200) -> DataFrame:
    """How each source differs from the other sources of its language, and by which terms.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In part ``pair`` the item is
    another source, and in part ``term`` one of the ``top`` terms that the source uses more
    than the language as a whole. The vocabulary of a language are the terms (letters
    in a row, A to Z in lower case) of ``at_least`` of its documents. With p and q, the
    smoothed shares of a term in billionths, it adds floor((p - q)^2 / q).
    Null texts, languages and sources count as empty ones; a source without terms is
    compared too. Repeated rows count each time. Other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "divergence")
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((text_col, "text"), (lang_col, "lang"), (source_col, "source"))))
    docs = docs.withColumns({"lang_key": F.xxhash64("lang"), "source_key": F.xxhash64("lang", "source")})
    counts = work.keep(_source_counts(docs).where(F.col("docs") >= at_least).drop("docs"), "counts")
    classes = work.keep(_classes(counts), "classes")
    sizes = classes.groupBy("lang_key").agg(F.sum("width").alias("terms")).join(
        counts.groupBy("lang_key").agg(F.sum("n").alias("lang_words")), "lang_key")
    words = counts.groupBy("source_key").agg(F.sum("n").alias("words"))
    groups = work.keep(
        docs.select("lang", "source", "lang_key", "source_key").distinct().join(words, "source_key", "left").join(sizes, "lang_key", "left").select(
            "lang", "source", "lang_key", "source_key", (F.coalesce("words", F.lit(0)) + F.coalesce("terms", F.lit(0))).alias("total"),
            (F.col("lang_words") + F.col("terms")).alias("lang_total")), "groups")

    terms = counts.join(groups.select("source_key", "total", "lang_total"), "source_key").select(
        "source_key", "key", _share("n", "total").alias("p"), _share("all", "lang_total").alias("q")).where("p > q").select(
        "source_key", "key", F.expr("(p - q) * (p - q) div q").alias("value"))
    # Ties at the last place stay until the terms are spelled out.
    place = F.rank().over(Window.partitionBy("source_key").orderBy(F.desc("value")))
    first = work.keep(terms.withColumn("place", place).where(F.col("place") <= top), "first")
    terms = first.join(spell(docs, TERM_BYTES, first), "key").join(groups, "source_key").select("lang", "source", F.col("word").alias("item"), "value")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows, part: rows.withColumn("rank", F.row_number().over(order)).select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    return ranked(_pairs(counts, classes, groups, work), "pair").unionAll(ranked(terms, "term").where(F.col("rank") <= top))


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The divergence of all sources of the documents, with the 200 terms that set each apart."""
    return source_divergence(documents(spark, tables_dir))
