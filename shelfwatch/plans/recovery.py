"""Jobs that mend what was stored wrongly or not at all: warehouse repair and the retry of quarantined pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators import extract, quality, repair
from shelfwatch.operators.layouts import RUNWAY, ZOZOTOWN_REVISED, Registry
from shelfwatch.operators.warehouse import Warehouse, load_batches
from shelfwatch.plans.cycle import PAGE_POSITION, read_run_table
from shelfwatch.plans.pages import ingest_pages
from shelfwatch.session import apply_job_conf, fresh_workspace, shuffled_for, spread, stored
from shelfwatch.sources.tables import Tables


def warehouse_repair(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a repaired copy of the warehouse tables and return its facts.

    ``out_dir`` (a new folder by default) is laid out like ``tables_dir``, so jobs switch over by
    reading it instead; the stored tables stay as they are. Facts without a SKU
    go unchanged to its table ``quarantined_status``. Repairing the copy changes nothing.
    """
    apply_job_conf(spark)
    t = Tables(spark, tables_dir)
    out = out_dir or fresh_workspace(spark, "repaired")
    keep = lambda df, name: stored(df, out, f"{name}.parquet")
    with shuffled_for(spark, t.sku_status.count()):
        canonical = keep(quality.specs_dedupe(t.sku_specs), "canonical_specs")
        keep(t.platforms, "platforms")
        keep(repair.repaired_items(t.catalog_items), "catalog_items")
        keep(repair.repaired_specs(t.sku_specs, canonical), "sku_specs")
        keep(repair.facts_without_sku(t.sku_status, canonical), "quarantined_status")
        return keep(repair.repaired_facts(t.sku_status, canonical), "sku_status")


# One row per quarantined page and attempt to read it; the newest attempt tells what is still in quarantine.
ATTEMPTS_SCHEMA = ("page_id BIGINT, platform STRING, run_arg STRING, asof TIMESTAMP_NTZ, reason STRING, "
                   "recovered BOOLEAN, attempt INT")
RETRY_BATCHES_SCHEMA = "batch_id BIGINT, attempt INT"


def _write_attempt(rows: DataFrame, wh: Warehouse, name: str, attempt: int) -> None:
    (rows.withColumn("attempt", F.lit(attempt)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("attempt").parquet(wh.path(name)))


def quarantined(wh: Warehouse) -> tuple[DataFrame, int]:
    """Pages still in quarantine, and the number of the attempt that left them there (-1 before the first)."""
    rows = read_run_table(wh.spark, wh.path("quarantined_pages"), ATTEMPTS_SCHEMA)
    newest = rows.agg(F.max("attempt")).first()[0]
    attempt = -1 if newest is None else newest
    return rows.where((F.col("attempt") == attempt) & ~F.col("recovered")).drop("recovered", "attempt"), attempt


def retry_quarantined(pages: DataFrame, wh: Warehouse, registry: Registry) -> DataFrame:
    """Read the quarantined pages again with the layouts of ``registry``; the observations of those that now pass.

    They are loaded into the warehouse as one batch and leave the quarantine; the others
    stay there with the reason that now applies. A retry that was interrupted
    repeats its batch under the same number, so nothing loads twice.
    """
    spark = wh.spark
    waiting, attempt = quarantined(wh)
    out = wh.path(f"_retries/attempt={attempt + 1}")
    waiting = stored(waiting, out, "waiting")
    wanted = spread(pages).join(waiting.select("page_id"), "page_id", "left_semi")
    observations, rejected = ingest_pages(spark, wanted, out, registry)
    if waiting.isEmpty():
        return observations.select(*extract.OBSERVATION_OUT)
    planned = read_run_table(spark, wh.path("retry_batches"), RETRY_BATCHES_SCHEMA)
    batch = planned.where(F.col("attempt") == attempt + 1).agg(F.max("batch_id")).first()[0]
    if batch is None:
        batch = (wh.committed().agg(F.max("batch_id")).first()[0] or 0) + 1
        _write_attempt(spark.range(batch, batch + 1).toDF("batch_id"), wh, "retry_batches", attempt + 1)
    load_batches(wh, observations.withColumn("batch_id", F.lit(batch).cast("long")), [batch], PAGE_POSITION)
    now = waiting.drop("reason").join(rejected.select("page_id", "reason"), "page_id", "left")
    _write_attempt(now.withColumn("recovered", F.col("reason").isNull()), wh, "quarantined_pages", attempt + 1)
    return observations.select(*extract.OBSERVATION_OUT)


def quarantine_retry(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Observations recovered from quarantined pages with the second shop's revised layout, and loaded.

    A warehouse without a quarantine first gets that of all stored pages.
    """
    apply_job_conf(spark)
    pages = Tables(spark, tables_dir).product_pages
    wh = Warehouse(spark, warehouse_dir or fresh_workspace(spark, "retry"), seed_dir=tables_dir).init()
    if quarantined(wh)[1] < 0:
        _, rejected = ingest_pages(spark, pages, wh.path("_retries/attempt=0"))
        _write_attempt(rejected.withColumn("recovered", F.lit(False)), wh, "quarantined_pages", 0)
    return retry_quarantined(pages, wh, Registry([RUNWAY, ZOZOTOWN_REVISED]))
