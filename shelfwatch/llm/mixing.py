"""Mixing of sources to target weights by temperature.

Each source's share of all tokens is raised to an exponent between 0 (all sources
alike) and 1 (shares as they are), and the results are normalised. The exponent
is found by bisection, so that the weights reach a wanted entropy or repeat no
source more often than allowed. Each weight then becomes a budget of tokens, which
is filled by whole passes over the source and a part of one more.

A pass reads the source in permuted order: a hash deals its texts into blocks of
bounded size, and another orders each block. Sums over blocks tell where the
budget ends, so a source that holds most of the corpus is still spread over many
tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.llm.tables import Workspace, documents, row_key

BISECTIONS = 50
BLOCK_TEXTS = 256


def words(text_col: str) -> Column:
    """Number of words by the spaces between them, a cheap stand-in for tokens; at least 1."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1).cast("long")


def source_weights(sizes: DataFrame, repetitions: float | None = 2.0, entropy: float | None = None) -> DataFrame:
    """Add ``exponent``, ``weight`` and ``passes`` to a table of ``source`` and ``tokens``.

    The exponent is the least one by which no source is read more than
    ``repetitions`` times as often as the largest one; or, if ``entropy`` is given,
    the one by which the weights' entropy is that share (0 to 1) of its maximum, or
    the nearest to it. ``passes`` is how often each source is read if the one read
    least is read once. The table has one row per source and is handled as one array.
    """
    share = F.transform("shares", lambda x: F.pow(x, F.col("middle")))
    total = F.aggregate("powers", F.lit(0.0), lambda s, x: s + x)
    one = sizes.agg(F.collect_list(F.struct("source", "tokens")).alias("sources"), F.sum("tokens").alias("all")).where("all > 0")
    state = one.withColumn("shares", F.transform("sources", lambda x: x.tokens / F.col("all")))
    if entropy is None:
        # Passes are in proportion to share ** (exponent - 1): most for the smallest source.
        ratio = F.array_max("shares") / F.array_min("shares")
        too_low = lambda middle: F.pow(ratio, 1 - middle) > F.lit(float(repetitions))
    else:
        def too_low(middle: Column) -> Column:
            powers = F.transform("shares", lambda x: F.pow(x, middle))
            sums = F.aggregate(powers, F.struct(F.lit(0.0).alias("s"), F.lit(0.0).alias("l")),
                               lambda a, x: F.struct((a.s + x).alias("s"), (a.l + x * F.ln(x)).alias("l")))
            # Entropy of x/s is ln s - (sum of x ln x)/s; it falls as the exponent rises.
            return F.ln(sums.s) - sums.l / sums.s > F.lit(float(entropy)) * F.ln(F.size("shares"))

    def halved(bounds: Column, _: Column) -> Column:
        middle = (bounds.low + bounds.high) / 2
        return F.when(too_low(middle), F.struct(middle.alias("low"), bounds.high.alias("high"))).otherwise(
            F.struct(bounds.low.alias("low"), middle.alias("high")))

    found = F.aggregate(F.sequence(F.lit(1), F.lit(BISECTIONS)), F.struct(F.lit(0.0).alias("low"), F.lit(1.0).alias("high")), halved)
    powers = state.withColumn("middle", found.high).withColumn("powers", share).withColumn("sum", total)
    weighted = powers.select("middle", "all", F.explode(F.transform(
        "sources", lambda x: F.struct(x.source.alias("source"), x.tokens.alias("tokens"),
                                      (F.pow(x.tokens / F.col("all"), F.col("middle")) / F.col("sum")).alias("weight")))).alias("x"), F.array_min(
        F.transform("sources", lambda x: F.pow(x.tokens / F.col("all"), F.col("middle")) / F.col("sum") / x.tokens)).alias("least"))
    return weighted.select("x.source", "x.tokens", F.col("middle").alias("exponent"), "x.weight",
                           F.round(F.col("x.weight") / F.col("x.tokens") / F.col("least"), 9).alias("passes"))


def plan_mix(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", source_col: str = "source",
             repetitions: float | None = 2.0, entropy: float | None = None, budget: int | None = None) -> DataFrame:
    """Which texts the mix takes, how often and in which order.

    Returns ``row`` (the key of a text), ``id``, ``source``, ``tokens``, ``weight``,
    ``pass`` (from 0), ``block`` and ``slot`` (its place in the block, from 1). Without a
    ``budget`` of tokens every text is taken at least once and those of small sources more
    often; a smaller budget takes a part. A budget ends with the text that
    reaches it. Texts without a source form one source. Repeated rows count and
    are taken each.
    """
    work = Workspace(docs.sparkSession, "mixing")
    rows = work.keep(docs.select(
        row_key(id_col, text_col).alias("row"), F.col(id_col).alias("id"),
        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"), words(text_col).alias("tokens")), "texts")
    sizes = rows.groupBy("source").agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("texts"))
    weights = source_weights(sizes.select("source", "tokens"), repetitions, entropy)
    if budget is not None:
        weights = weights.withColumn("passes", F.col("weight") * F.lit(budget) / F.col("tokens"))
    # Written first, so that Spark can split the largest source in the join.
    plan = work.keep(weights.join(sizes.select("source", "texts"), "source").select(
        "source", "weight", "passes", (F.col("passes") * F.col("tokens")).alias("budget"), F.col("tokens").alias("size"),
        F.ceil(F.col("texts") / BLOCK_TEXTS).alias("blocks")), "plan")
    dealt = (
        rows.join(plan, "source").where("passes > 0")
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.ceil("passes").cast("int") - 1)))
        .withColumn("draw", F.xxhash64("row", "pass"))
        .withColumn("block", F.pmod("draw", F.col("blocks")))
    )
    before_blocks = dealt.groupBy("source", "pass", "block").agg(F.sum("tokens").alias("n")).withColumn(
        "before_block", F.coalesce(F.sum("n").over(Window.partitionBy("source", "pass").orderBy("block").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))).drop("n")
    inside = Window.partitionBy("source", "pass", "block").orderBy(F.xxhash64("draw"), "row")
    ordered = dealt.withColumns({
        "slot": F.row_number().over(inside),
        "before": F.coalesce(F.sum("tokens").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))})
    taken = ordered.join(before_blocks, ["source", "pass", "block"]).where(
        F.col("pass") * F.col("size") + F.col("before_block") + F.col("before") < F.col("budget"))
    return taken.select("row", "id", "source", "tokens", "weight", "pass", "block", "slot")


def mix(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` that ``plan_mix`` takes, each as often as it says; columns stay as they are."""
    taken = plan_mix(docs, text_col, id_col, **options).groupBy("row").agg(F.count(F.lit(1)).alias("_taken"))
    joined = docs.withColumn("_row", row_key(id_col, text_col)).join(taken.withColumnRenamed("row", "_row"), "_row")
    # Equal rows share what was taken of them evenly.
    equal = Window.partitionBy("_row")
    times = F.floor((F.col("_taken") - F.row_number().over(equal.orderBy("_taken"))) / F.count(F.lit(1)).over(equal)).cast("int") + 1
    return joined.withColumn("_times", times).where("_times > 0").withColumn(
        "_times", F.explode(F.sequence(F.lit(1), "_times"))).select(*[F.col(f"`{c}`") for c in docs.columns])


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order in which training reads the documents, small sources up to twice for each pass over the largest."""
    return plan_mix(documents(spark, tables_dir)).select(
        F.col("id").alias("doc_id"), "source", "tokens", "weight", "pass", "block", "slot")
