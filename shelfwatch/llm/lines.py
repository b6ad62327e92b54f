"""Removal of boilerplate: lines that many sites carry in otherwise different texts.

Sites per line are counted by HyperLogLog sketches, which merge on the way to
each line's group, so a line that a third of all texts carry costs no more than
another. Lines whose estimate comes near the threshold are counted exactly.

A copied article also puts its lines on many sites, yet isn't boilerplate. So a
second sketch counts the different texts that a line stands in, told apart by
the hash of all their lines. It is the same in all copies of a text, and varies
for real boilerplate, also where that comes as a block of lines. A line has to
reach the threshold in both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.tables import Workspace, documents, row_key

SKETCH_BITS = 8
#: Estimates within this share of the threshold are replaced by exact counts.
NEAR = 0.5


def _hashed_lines(docs: DataFrame, text_col: str, id_col: str, site_col: str) -> DataFrame:
    """One row per distinct line of a text, with the hash of the text's whole set of lines as ``company``."""
    hashes = F.array_distinct(F.transform(
        F.filter(F.split(text_col, "\n"), lambda x: F.trim(x) != ""), lambda x: F.xxhash64(F.trim(x))))
    rows = docs.select(row_key(id_col, text_col).alias("row"), F.xxhash64(F.coalesce(F.col(site_col).cast("string"), F.lit(""))).alias("site"),
                       hashes.alias("lines"))
    return rows.select("row", "site", F.xxhash64(F.sort_array("lines")).alias("company"), F.explode("lines").alias("line")).select(
        "row", "site", "line", "company")


def _spread(lines: DataFrame, column: str, sites: int, work: Workspace) -> DataFrame:
    """Lines with at least ``sites`` distinct values of ``column``."""
    sketched = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(column, F.lit(SKETCH_BITS))).alias("estimate"))
    # Written first, so that the join below can split a line that very many texts have.
    sketched = work.keep(sketched.where(F.col("estimate") >= sites * (1 - NEAR)), f"estimates-{column}")
    near = F.col("estimate") <= sites * (1 + NEAR)
    sure = sketched.where(~near).select("line")
    exact = lines.join(sketched.where(near).select("line"), "line").groupBy("line", column).agg(
        F.count(F.lit(1)).alias("n")).groupBy("line").agg(F.count(F.lit(1)).alias("n"))
    return sure.unionAll(exact.where(F.col("n") >= sites).select("line"))


def remove_boilerplate(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", site_col: str = "source",
                       sites: int = 5, removed_out: str = "n_removed") -> DataFrame:
    """``docs`` without the lines that at least ``sites`` sites carry, in as many different texts.

    Lines are compared without blanks at their ends; empty lines stay. Adds
    ``removed_out``, the number of lines taken from a text (a column of that name is
    replaced). Null texts stay null. A null site counts as one unnamed site. Texts
    with the same set of lines count as one text, and edited copies as different
    ones. Repeated rows stay, each without its boilerplate.
    """
    work = Workspace(docs.sparkSession, "lines")
    lines = work.keep(_hashed_lines(docs, text_col, id_col, site_col), "lines")
    # Most lines occur on one site only and need no sketch.
    # Written first, so that Spark can split very common lines in the join.
    wide = work.keep(lines.groupBy("line").agg((F.min("site") != F.max("site")).alias("wide")).where("wide").select("line"), "wide")
    shared = work.keep(lines.join(wide, "line"), "shared")
    work.drop("lines", "wide")
    boilerplate = work.keep(_spread(shared, "site", sites, work).join(_spread(shared, "company", sites, work), "line"), "boilerplate")
    marked = shared.join(boilerplate, "line").groupBy("row").agg(F.sort_array(F.collect_set("line")).alias("_lines"))
    kept = docs.drop(removed_out).withColumn("_row", row_key(id_col, text_col)).join(
        marked.withColumnRenamed("row", "_row"), "_row", "left")
    return kept.withColumn("_parts", F.split(text_col, "\n")).withColumn("_kept", _kept_places(F.col("_parts"), F.col("_lines"))).withColumns({
        text_col: F.when(F.col("_lines").isNull(), F.col(text_col)).otherwise(
            F.array_join(F.transform("_kept", lambda i: F.get("_parts", i)), "\n")),
        removed_out: F.when(F.col("_lines").isNull(), 0).otherwise(F.size("_parts") - F.size("_kept")).cast("long"),
    }).select(*docs.drop(removed_out).columns, removed_out)


def _kept_places(parts: Column, removed: Column) -> Column:
    """Places of the lines whose hash isn't in the sorted array ``removed``, found by binary search."""
    steps = F.filter(F.array(*[F.lit(1 << i) for i in reversed(range(31))]), lambda step: step <= F.size(removed))
    below = lambda x: F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(removed, at + step - 1) <= x, at + step).otherwise(at))
    places = F.transform(parts, lambda x, i: F.struct(F.xxhash64(F.trim(x)).alias("hash"), i.alias("place")))
    return F.transform(F.filter(places, lambda x: F.coalesce(F.get(removed, below(x.hash) - 1) != x.hash, F.lit(True))), lambda x: x.place)


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that five or more sources repeat in different documents."""
    return remove_boilerplate(documents(spark, tables_dir))
