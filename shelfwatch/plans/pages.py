"""Jobs over the stored product pages: extraction, observations, quarantine and run reports.

Each job takes a session and the folder of stored tables and returns a
DataFrame. ``pages_to_observations`` writes its two tables (observations and
quarantined pages) into a fresh folder under the shared checkpoint folder,
walking every page once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators import extract
from shelfwatch.operators.layouts import Registry
from shelfwatch.session import apply_job_conf, fresh_workspace, stored
from shelfwatch.sources.tables import read_table


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_job_conf(spark)
    return read_table(spark, tables_dir, "product_pages")


def extract_runway(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw variant records of the first shop's pages."""
    return extract.extract(_pages(spark, tables_dir), "runway").drop("platform", "asof")


def extract_zozotown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw variant records of the second shop's pages."""
    return extract.extract(_pages(spark, tables_dir), "zozotown").drop("platform", "asof")


def extract_dispatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw variant records of every page, each walked by its own shop's layout."""
    return extract.extract(_pages(spark, tables_dir))


def price_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.price_clean(_pages(spark, tables_dir))


def price_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.price_resolve(_pages(spark, tables_dir))


def item_id_from_marker(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.item_id_from_marker(_pages(spark, tables_dir))


def split_size_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.stock_lines(_pages(spark, tables_dir))


def stamp_observation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.stamp_observation(_pages(spark, tables_dir))


def ingest_pages(spark: SparkSession, pages: DataFrame, out_dir: str,
                 registry: Registry | None = None) -> tuple[DataFrame, DataFrame]:
    """Walk pages once, write observations and quarantine tables under ``out_dir``, return both read back.

    The compact walked fields are written first so that the two outputs never
    walk the markup twice.
    """
    staged = extract.staged_pages(pages, registry)
    staged.write.mode("overwrite").parquet(f"{out_dir}/walked_pages")
    fields = spark.read.parquet(f"{out_dir}/walked_pages")
    obs, quarantine = extract.split_staged(fields, registry, checked_path=f"{out_dir}/checked_records")
    obs.write.mode("overwrite").parquet(f"{out_dir}/observations")
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/page_quarantine")
    return spark.read.parquet(f"{out_dir}/observations"), spark.read.parquet(f"{out_dir}/page_quarantine")


def pages_to_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated observations of every accepted page; rejected pages land in a quarantine table."""
    out = fresh_workspace(spark, "observations")
    obs, _ = ingest_pages(spark, _pages(spark, tables_dir), out)
    return obs.select(*extract.OBSERVATION_OUT)


def page_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected page with the first reason that applies, from the quarantine table that it writes."""
    _, quarantine = ingest_pages(spark, _pages(spark, tables_dir), fresh_workspace(spark, "quarantine"))
    return quarantine


def page_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct landed pages without markup, with their size and whether they landed after a later run's page.

    ``late``: some page with a smaller page_id has a larger run_id, i.e. the
    running maximum of run_id over earlier page ids exceeds this page's. The
    running maximum is taken per page_id range and carried across ranges
    through the small table of range maxima, so no window spans all pages.
    """
    from shelfwatch.operators.sequence import running_max_before

    pages = _pages(spark, tables_dir)
    landed = pages.select(
        "page_id", "run_id", "platform", "run_arg", "asof",
        F.length("html").cast("int").alias("html_chars"),
    ).dropDuplicates(["page_id"])
    flagged = running_max_before(landed, "page_id", "run_id", "earlier_max_run")
    return stored(flagged.select(
        "page_id", "run_id", "platform", "run_arg", "asof", "html_chars",
        F.coalesce(F.col("earlier_max_run") > F.col("run_id"), F.lit(False)).alias("late"),
    ), fresh_workspace(spark, "landing"), "landed_pages")


def _run_tables(spark: SparkSession, tables_dir: str):
    pages = _pages(spark, tables_dir)
    obs, quarantine = ingest_pages(spark, pages, fresh_workspace(spark, "run-report"))
    runs = pages.select("page_id", "run_id", "platform").dropDuplicates(["page_id"])
    return runs, obs, quarantine


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: distinct pages, rejected pages, observations and distinct SKUs observed."""
    runs, obs, quarantine = _run_tables(spark, tables_dir)
    pages_per_run = runs.groupBy("run_id").agg(F.count(F.lit(1)).alias("pages"))
    rejected = quarantine.join(runs.select("page_id", "run_id"), "page_id").groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rejected"))
    observed = obs.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct("platform", "item_id", "color", "size").alias("skus"),
    )
    return (
        pages_per_run.join(rejected, "run_id", "left").join(observed, "run_id", "left")
        .select("run_id", "pages", F.coalesce("rejected", F.lit(0)).alias("rejected"),
                F.coalesce("observations", F.lit(0)).alias("observations"),
                F.coalesce("skus", F.lit(0)).alias("skus"))
    )


def quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected pages per run, shop and reason, against the run's distinct pages of that shop."""
    runs, _, quarantine = _run_tables(spark, tables_dir)
    per_shop = runs.groupBy("run_id", "platform").agg(F.count(F.lit(1)).alias("pages"))
    rejected = (
        quarantine.join(runs.select("page_id", "run_id"), "page_id")
        .groupBy("run_id", "platform", "reason").agg(F.count(F.lit(1)).alias("rejected"))
    )
    return rejected.join(per_shop, ["run_id", "platform"]).select("run_id", "platform", "reason", "rejected", "pages")


def vanished_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Colours and sizes that an item's newest page no longer lists; comparing snapshots never shows them."""
    return extract.vanished_variants(pages_to_observations(spark, tables_dir))
