"""Fingerprints of texts that add up: the hash of a multiset of paragraphs.

Every paragraph is hashed to a wide vector, and a text's fingerprint is the sum
of its vectors, each element modulo a power of two. So the order of paragraphs
doesn't matter, and a paragraph is inserted or deleted by adding or subtracting
its vector, without reading the rest of the text.

The first elements sum hashes of whole paragraphs and tell texts apart. The
others count, for each bit of a paragraph's sentence hashes, how many sentences
have it set. Texts that share sentences have similar counts, which gives the
likeness of two fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.llm.tables import documents
from shelfwatch.operators.sequence import range_bounds, range_of

#: Elements that sum paragraph hashes, and sentence hashes whose 64 bits are counted.
EXACT, HASHES = 4, 2
WHOLE = (1 << 62) - 1
#: An element of the second kind has two counters of 30 bits, 32 bits apart.
PAIR = (1 << 32) + 1
COUNTERS = ((1 << 30) - 1) * PAIR
MODULI = [WHOLE] * (EXACT + 1) + [COUNTERS] * (32 * HASHES)


def _sum(values: Column, modulus: int, element) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: (total + element(x)).bitwiseAND(F.lit(modulus)))


def with_fingerprint(df: DataFrame, text_col: str, out: str) -> DataFrame:
    """Add the fingerprint of a text column, an array of longs; a null text counts as empty.

    Paragraphs are the lines that hold more than blanks.
    """
    filled = lambda parts: F.filter(parts, lambda x: F.trim(x) != "")
    text = F.coalesce(F.col(text_col), F.lit(""))
    parts = df.withColumns({"_paragraphs": filled(F.split(text, "\n")), "_sentences": filled(F.split(text, r"\n|(?<=[.!?|]) "))})
    hashed = parts.withColumns({
        f"_hash{i}": F.transform("_sentences", lambda x: F.xxhash64(x, F.lit(i))) for i in range(HASHES)
    })
    exact = [_sum(F.col("_paragraphs"), WHOLE, lambda x: F.xxhash64(x, F.lit(100 + i)).bitwiseAND(F.lit(WHOLE))) for i in range(EXACT)]
    counted = [_sum(F.col(f"_hash{i}"), COUNTERS, lambda x: F.shiftrightunsigned(x, bit).bitwiseAND(F.lit(PAIR)))
               for i in range(HASHES) for bit in range(32)]
    return hashed.withColumn(out, F.array(*exact, F.size("_sentences").cast("long"), *counted)).drop(
        "_paragraphs", "_sentences", *[f"_hash{i}" for i in range(HASHES)])


def _moduli() -> Column:
    return F.array(*[F.lit(m) for m in MODULI])


def inserted(fingerprint: Column, part: Column) -> Column:
    """Fingerprint of a text after adding paragraphs whose own fingerprint is ``part``."""
    return F.transform(fingerprint, lambda x, i: (x + F.get(part, i)).bitwiseAND(F.get(_moduli(), i)))


def deleted(fingerprint: Column, part: Column) -> Column:
    """Fingerprint of a text after deleting paragraphs whose own fingerprint is ``part``."""
    one = lambda i: F.when(i <= EXACT, F.lit(1)).otherwise(F.lit(PAIR))
    return F.transform(fingerprint, lambda x, i: (
        x + (F.get(_moduli(), i) - F.get(part, i)) + one(i)).bitwiseAND(F.get(_moduli(), i)))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common sentences, from 0 to 1; equal fingerprints give 1."""
    low = (1 << 30) - 1

    def product(x: Column, y: Column) -> Column:
        signed = lambda v, counts, shift: (F.shiftright(v, shift).bitwiseAND(F.lit(low)) * 2 - F.get(counts, F.lit(EXACT))).cast("double")
        pairs = F.zip_with(x, y, lambda v, w: signed(v, x, 0) * signed(w, y, 0) + signed(v, x, 32) * signed(w, y, 32))
        return F.aggregate(F.slice(pairs, EXACT + 2, 32 * HASHES), F.lit(0.0), lambda total, v: total + v)

    norm = F.sqrt(product(a, a) * product(b, b))
    return F.when(a == b, 1.0).when(norm == 0, 0.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), product(a, b) / norm)))


def as_text(fingerprint: Column) -> Column:
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def with_next(df: DataFrame, id_col: str, tie: Column, value: Column, out: str, ranges: int | None = None) -> DataFrame:
    """Add ``value`` of the row with the next greater ``id_col``; the last row gets that of the first.

    Rows are dealt into id ranges of about equal size. Each range also gets the
    first row of the range after it, so that no window spans more than one range.
    Null ids come first, and rows of equal ids are ordered by ``tie``.
    """
    spark = df.sparkSession
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63)))
    staged = df.withColumns({"_key": key, "_tie": tie, "_value": value})
    ids = df.select(key.alias("_key"))
    bounds = range_bounds(ids, F.col("_key"), ranges or 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    if bounds is None:
        return staged.withColumn(out, F.col("_value")).drop("_key", "_tie", "_value")
    first = ids.agg(F.min("_key")).first()[0]
    cuts = F.array(*[F.lit(b) for b in bounds])
    own = F.struct(range_of(F.col("_key"), bounds).alias("range"), F.lit(0).alias("turn"))
    starts_range = (own.range > 0) & (F.get(cuts, own.range.cast("int") - 1) == F.col("_key"))
    places = F.array_compact(F.array(
        own,
        F.when(starts_range, F.struct((own.range - 1).alias("range"), F.lit(1).alias("turn"))),
        F.when(F.col("_key") == first, F.struct(F.lit(len(bounds)).cast("long").alias("range"), F.lit(2).alias("turn"))),
    ))
    window = Window.partitionBy("_place.range").orderBy("_place.turn", "_key", "_tie")
    return (
        staged.withColumn("_place", F.explode(places))
        .withColumn(out, F.lead("_value").over(window))
        .where("_place.turn = 0").drop("_key", "_tie", "_value", "_place")
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and of an edited copy, whose last quarter comes from the next document.

    Shows that the likeness of fingerprints follows that of texts.
    """
    docs = documents(spark, tables_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    both = with_next(with_fingerprint(docs, "text", "own"), "doc_id", F.xxhash64("text"), F.struct("text", "own"), "next")
    size = F.length("text")
    quarter = F.floor(size / 4).cast("int")
    edited = both.select(
        "doc_id", size.cast("long").alias("n_chars"), "own", F.col("next.own").alias("next_own"),
        F.concat(F.substring("text", F.lit(1), size - quarter), F.substring("next.text", F.lit(1), quarter)).alias("edited"))
    return with_fingerprint(edited, "edited", "edited_own").select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"), as_text(F.col("edited_own")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited_own")).alias("near_edited"), likeness(F.col("own"), F.col("next_own")).alias("near_next"))
