"""Collocations: phrases whose words stand together far more often than chance would have it.

1. Phrases of one to five words are counted length by length, each as one stream
   of (phrase, count). A phrase can only be frequent if the two phrases that it
   has without its last and without its first word are. So each length counts
   just those windows whose shorter parts passed, which a bitmap of fixed size
   tells. The bitmap may let some rare phrases through, but stops no frequent one.
2. The counts of a phrase's parts come from merging the streams in order: in
   prefix order for the first words and in suffix order for the rest. The same two
   merges with the stream of the next length find phrases that always extend to a
   longer one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.llm.tables import Workspace, bounded_batches, documents
from shelfwatch.llm.words import Bitmap, bytes_in, runs_of, spell, split_words

LONGEST = 5
#: Characters that end a piece of text; no phrase crosses them.
ENDS = b".,;:!?\n\x0b\x0c\r"
IN_WORD = ~bytes_in(b" \t" + ENDS)


def _word_columns(size: int) -> list[str]:
    return [f"w{i}" for i in range(size)]


def _counts(texts: DataFrame, size: int, frequent: Bitmap | None) -> DataFrame:
    """Count of every phrase of ``size`` words per language, apart from some that can't be frequent.

    ``frequent`` holds the frequent phrases that are one word shorter.
    """
    columns = _word_columns(size)
    ends = bytes_in(ENDS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(batch.column("text"), IN_WORD)
            langs = batch.column("lang").dictionary_encode()
            if len(words.key) < size:
                continue
            places = np.arange(len(words.key) - size + 1)
            if size > 1:
                # Windows within one piece: no end of a piece lies between the first and the last word.
                piece = np.searchsorted(np.flatnonzero(ends[words.data]), words.start)
                last = places + size - 1
                passed = frequent.has(runs_of(words.key, size - 1))
                places = places[(piece[places] == piece[last]) & (words.text[places] == words.text[last]) & passed[:-1] & passed[1:]]
            lang = langs.indices.to_numpy()[words.text[places]]
            whole = runs_of(words.key, size)[places] + lang.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            _, first, count = np.unique(whole, return_index=True, return_counts=True)
            chosen = places[first]
            yield pa.RecordBatch.from_arrays([
                langs.dictionary.take(pa.array(lang[first])), *(pa.array(words.key[chosen + i].view(np.int64)) for i in range(size)), pa.array(count),
            ], ["lang", *columns, "n"])

    bounded_batches(texts.sparkSession)
    found = texts.mapInArrow(run, ", ".join(["lang string", *(f"{c} long" for c in columns), "n long"]))
    # Each batch has counted its phrases, so counting again before the shuffle would only cost time.
    return found.repartition("lang", *columns).groupBy("lang", *columns).agg(F.sum("n").alias("n"))


def _members(phrases: DataFrame, size: int) -> Bitmap:
    """The hashes of ``phrases``, an array of ``size`` word hashes each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = runs_of(batch.column("words").flatten().to_numpy().view(np.uint64), size)[::size]
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64))], ["key"])

    return Bitmap(phrases.select("words").mapInArrow(run, "key long"))


def _exact(value: Column) -> Column:
    return value.cast("decimal(19,0)")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", at_least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words attract each other most.

    Returns ``lang``, ``rank``, ``phrase``, ``a`` (its count), ``l`` and ``r`` (the counts of its
    two parts), ``n`` (all words of the language) and ``score``, 1000 times the count as a
    multiple of what chance gives the two parts. A phrase is cut where that is least.
    Phrases have two to five words, lie between marks or line ends, and occur
    ``at_least`` times. One that always stands in the same longer phrase is left out.
    A to Z count in lower case. Null texts count as empty, and a null language as
    ``und``. Repeated rows count each time. Other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "collocations")
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"))
    words = work.keep(_counts(texts, 1, None), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    counted = lengths = words.where(F.col("n") >= at_least).select("lang", F.array("w0").alias("words"), F.col("n").alias("f"))
    for size in range(2, LONGEST + 1):
        frequent = _counts(texts, size, _members(lengths, size - 1)).where(F.col("n") >= at_least)
        lengths = work.keep(frequent.select("lang", F.array(*_word_columns(size)).alias("words"), F.col("n").alias("f")), f"phrases-{size}")
        counted = counted.unionAll(lengths)

    # A phrase that is as frequent takes the place of both phrases that are in it and one word shorter.
    size = F.size("words")
    phrases = counted.where(size > 1)
    covered = phrases.where(size > 2).select("lang", F.explode(F.array(F.slice("words", 1, size - 1), F.slice("words", 2, size - 1))).alias("words"), "f")
    cuts = phrases.join(covered.hint("merge"), ["lang", "words", "f"], "left_anti").select(
        "lang", "words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    part = lambda name: counted.select("lang", F.col("words").alias(f"_{name}"), F.col("f").alias(name)).hint("merge")
    scored = (
        cuts.withColumns({"_l": F.slice("words", F.lit(1), F.col("cut")), "_r": F.slice("words", F.col("cut") + 1, size - F.col("cut"))})
        .join(part("l"), ["lang", "_l"]).join(part("r"), ["lang", "_r"]).join(totals, "lang")
        .withColumn("numerator", _exact(F.lit(1000) * F.col("a")) * _exact(F.col("total")))
        .withColumn("score", F.expr("numerator div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")))
    best = scored.groupBy("lang", "words", "a", F.col("total").alias("n")).agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")).select(
        "lang", "words", "a", "n", "best.score", "best.l", "best.r")
    # Ties at the last place stay until the phrases are spelled out.
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    first = work.keep(best.withColumn("place", F.rank().over(order)).where(F.col("place") <= top).drop("place"), "first")
    keys = first.select("lang", "words", F.posexplode("words").alias("at", "key"))
    spelled = keys.join(spell(texts, IN_WORD, keys), "key").groupBy("lang", "words").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda x: x.word), " ").alias("phrase"))
    ranked = first.join(spelled, ["lang", "words"]).withColumn("rank", F.row_number().over(order.orderBy(F.desc("score"), F.desc("a"), "phrase")))
    return ranked.where(F.col("rank") <= top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest collocations of every language of the documents."""
    return collocations(documents(spark, tables_dir))
