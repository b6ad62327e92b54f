"""Watchlists to fetch targets, and targets to the stored pages of one run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KNOWN_SHOPS = ["runway", "zozotown"]


def watchlist_expand(watchlists: DataFrame, platform: str = "all", shops: list[str] | None = None) -> DataFrame:
    """One target per non-null list entry of the chosen shop's lists (or every known shop's with 'all').

    The shop name must match exactly; ``position`` is the entry's index in its
    list, nulls counted.
    """
    shops = shops or KNOWN_SHOPS
    keep = F.col("platform").isin(*shops) if platform == "all" else F.col("platform") == F.lit(platform)
    return (
        watchlists.where(keep)
        .select("list_id", "platform", F.posexplode("run_args").alias("position", "run_arg"))
        .where(F.col("run_arg").isNotNull())
        .select("list_id", "platform", F.col("position").cast("int").alias("position"), "run_arg")
    )


def run_pages(pages: DataFrame, run_id: int) -> DataFrame:
    """Distinct pages of one run (copies of a page_id count once)."""
    return pages.where(F.col("run_id") == F.lit(run_id)).dropDuplicates(["page_id"])


def page_scan(targets: DataFrame, pages_of_run: DataFrame) -> DataFrame:
    """Every target with each of its pages in the run, or one row flagged missing.

    The join is on (platform, run_arg), exact. A hot target watched by many
    lists is a skewed key on the target side only; adaptive execution splits
    that side's partitions.
    """
    p = pages_of_run.select("platform", "run_arg", "page_id", "asof", "html")
    return targets.join(p, ["platform", "run_arg"], "left").select(
        "list_id", "position", "platform", "run_arg", "page_id", "asof", "html",
        F.col("page_id").isNull().alias("missing"),
    )


def missing_targets(targets: DataFrame, pages_of_run: DataFrame) -> DataFrame:
    """Targets without a page in the run, with the number of distinct lists watching each.

    (platform, run_arg, list_id) is made distinct first, which spreads a hot
    target over many tasks, and the count then combines partially.
    """
    missing = targets.join(pages_of_run.select("platform", "run_arg"), ["platform", "run_arg"], "left_anti")
    return (
        missing.select("platform", "run_arg", "list_id").distinct()
        .groupBy("platform", "run_arg").agg(F.count(F.lit(1)).alias("lists"))
    )
