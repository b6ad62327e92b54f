"""Jobs over the raw variant feed: cleaning, validation, batch resolution and warehouse loads.

Batch jobs take the batch to work on as ``batch_id``; when it is not given the
latest batch of the feed is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions import text
from shelfwatch.operators import batch as batch_ops
from shelfwatch.operators import dimensions
from shelfwatch.operators.validate import coerce_types as coerce, strip_strings as strip_all, validate_records
from shelfwatch.operators.warehouse import LOAD_COLUMNS, Warehouse, load_batches, load_in_chunks
from shelfwatch.session import apply_job_conf, fresh_workspace, spread
from shelfwatch.sources.tables import Tables, read_table

# Order of records of one batch with equal fetch time: their content, so ids never depend on partitioning.
FEED_POSITION = ["run_arg", "item_id", "color", "size", "name", "brand", "currency", "url",
                 "original_price", "current_price", "inventory", "in_stock"]

STRIP_COLUMNS = ["batch_id", "asof", "platform", "run_arg", "item_id", "name", "brand", "currency", "color", "size",
                 "original_price", "current_price", "status"]


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_job_conf(spark)
    return spread(read_table(spark, tables_dir, "scraped_variants"))


def strip_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return strip_all(_feed(spark, tables_dir).select(*STRIP_COLUMNS))


def coerce_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coerce(_feed(spark, tables_dir))


def url_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = _feed(spark, tables_dir).where(F.col("platform") == "zozotown").select("run_arg").distinct()
    return feed.select("run_arg", text.url_normalize(F.col("run_arg")).alias("url"))


def item_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = _feed(spark, tables_dir)
    return feed.select("platform", "run_arg", text.item_url(F.col("platform"), F.col("run_arg")).alias("url"))


def stock_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = _feed(spark, tables_dir)
    return feed.select("platform", "status", text.stock_flag(F.col("platform"), F.col("status")).alias("in_stock"))


def inventory_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = _feed(spark, tables_dir)
    return feed.select("status", text.inventory_count(F.col("status")).alias("inventory"))


def validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed observations or rejection reasons for every feed record."""
    return validate_records(_feed(spark, tables_dir))


# --------------------------------------------------------------------------- one batch

def checked_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed record, typed and checked, with its batch id (``valid`` and ``reasons``)."""
    return validate_records(_feed(spark, tables_dir), keep=["batch_id", "run_arg"])


def valid_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid feed records, typed, with their batch id."""
    return checked_feed(spark, tables_dir).where("valid").drop("valid", "reasons")


def latest_batch(spark: SparkSession, tables_dir: str) -> int:
    """The newest feed batch (0, matching no record, when the feed is empty)."""
    v = _feed(spark, tables_dir).agg(F.max("batch_id")).first()[0]
    return int(v) if v is not None else 0


def one_batch(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    if batch_id is None:
        batch_id = latest_batch(spark, tables_dir)
    return valid_feed(spark, tables_dir).where(F.col("batch_id") == F.lit(batch_id))


def new_platforms(spark, tables_dir, batch_id=None):
    t = Tables(spark, tables_dir)
    return batch_ops.new_platforms(one_batch(spark, tables_dir, batch_id), t.platforms)


def new_items(spark, tables_dir, batch_id=None):
    t = Tables(spark, tables_dir)
    return batch_ops.new_items(one_batch(spark, tables_dir, batch_id), t.platforms, t.catalog_items)


def new_specs(spark, tables_dir, batch_id=None):
    t = Tables(spark, tables_dir)
    return batch_ops.new_specs(one_batch(spark, tables_dir, batch_id), t.platforms, t.sku_specs).drop("first_asof")


def resolve_platform_id(spark, tables_dir, batch_id=None):
    t = Tables(spark, tables_dir)
    return batch_ops.resolve_platform_id(one_batch(spark, tables_dir, batch_id), t.platforms).select(
        "platform", "platform_id", "item_id", "asof")


def resolve_specs_id(spark, tables_dir, batch_id=None):
    t = Tables(spark, tables_dir)
    return batch_ops.resolve_specs_id(one_batch(spark, tables_dir, batch_id), t.platforms, t.sku_specs).select(
        "platform", "item_id", "color", "size", "specs_id", "asof")


def distinct_dimensions(spark, tables_dir, batch_id=None):
    return batch_ops.distinct_dimensions(one_batch(spark, tables_dir, batch_id))


def assign_ids(spark, tables_dir, batch_id=None):
    t = Tables(spark, tables_dir)
    return batch_ops.assign_ids(one_batch(spark, tables_dir, batch_id), t.platforms, t.sku_specs)


def touched_specs(spark, tables_dir, batch_id=None):
    t = Tables(spark, tables_dir)
    return batch_ops.touched_specs(one_batch(spark, tables_dir, batch_id), t.platforms, t.sku_specs)


def status_facts(spark, tables_dir):
    """Fact rows of every valid feed record whose SKU is stored."""
    t = Tables(spark, tables_dir)
    return batch_ops.status_facts(valid_feed(spark, tables_dir), t.platforms, t.sku_specs)


def history_for_specs(spark, tables_dir, batch_id=None):
    """Stored history of the stored SKUs one batch touches."""
    t = Tables(spark, tables_dir)
    touched = batch_ops.stored_specs(one_batch(spark, tables_dir, batch_id), t.platforms, t.sku_specs)
    full = dimensions.full_status(t.sku_status, t.sku_specs, t.catalog_items, t.platforms)
    return dimensions.history_for_specs(full, touched)


# --------------------------------------------------------------------------- loads

def _warehouse(spark: SparkSession, tables_dir: str, label: str) -> Warehouse:
    return Warehouse(spark, fresh_workspace(spark, label), seed_dir=tables_dir).init()


def load_batch(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    """Load one batch into a warehouse over the stored tables; the per-record load result."""
    if batch_id is None:
        batch_id = latest_batch(spark, tables_dir)
    wh = _warehouse(spark, tables_dir, "load-batch")
    load_batches(wh, checked_feed(spark, tables_dir), [batch_id], FEED_POSITION, valid_col="valid")
    return wh.delta("loaded_facts").where(F.col("batch_id") == batch_id).select(*LOAD_COLUMNS)


def table_append(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    """The fact table after appending one batch: stored rows unchanged plus the batch's facts."""
    if batch_id is None:
        batch_id = latest_batch(spark, tables_dir)
    wh = _warehouse(spark, tables_dir, "table-append")
    load_batches(wh, checked_feed(spark, tables_dir), [batch_id], FEED_POSITION, valid_col="valid")
    return wh.table("sku_status")


def catalog_merge(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    """The item dimension after merging one batch's new items, insert-only."""
    if batch_id is None:
        batch_id = latest_batch(spark, tables_dir)
    wh = _warehouse(spark, tables_dir, "catalog-merge")
    load_batches(wh, checked_feed(spark, tables_dir), [batch_id], FEED_POSITION, valid_col="valid")
    return wh.table("catalog_items")


def multi_batch_load(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load every feed batch in order; the SKU rows added, each with the batch that inserted it.

    With ``warehouse_dir`` of an earlier, stopped run, loading resumes after its
    last committed batch.
    """
    wh = (Warehouse(spark, warehouse_dir, seed_dir=tables_dir).init() if warehouse_dir
          else _warehouse(spark, tables_dir, "multi-batch"))
    load_in_chunks(wh, checked_feed(spark, tables_dir), FEED_POSITION, valid_col="valid")
    return wh.delta("sku_specs").select("specs_id", "platform_id", "item_id", "color", "size", "batch_id")


def variant_feed_load(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Validate and load the whole feed; per batch, accepted, rejected, new items, new SKUs and facts.

    Rejected records are written with their reasons to a ``feed_quarantine``
    table beside the warehouse.
    """
    wh = (Warehouse(spark, warehouse_dir, seed_dir=tables_dir).init() if warehouse_dir
          else _warehouse(spark, tables_dir, "feed-load"))
    raw = _feed(spark, tables_dir).withColumns({"feed_platform": F.col("platform"), "feed_asof": F.col("asof")})
    checked = validate_records(raw, keep=["batch_id", "run_arg", "feed_platform", "feed_asof"])
    (checked.where(~F.col("valid"))
     .select("batch_id", "run_arg", F.col("feed_platform").alias("platform"), F.col("feed_asof").alias("asof"),
             "reasons")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
     .parquet(f"{wh.root}/feed_quarantine"))
    load_in_chunks(wh, checked, FEED_POSITION, valid_col="valid")
    per_batch = checked.groupBy("batch_id").agg(
        F.count_if(F.col("valid")).alias("accepted"), F.count_if(~F.col("valid")).alias("rejected"))
    items = wh.delta("catalog_items").groupBy("batch_id").agg(F.count(F.lit(1)).alias("new_items"))
    specs = wh.delta("sku_specs").groupBy("batch_id").agg(F.count(F.lit(1)).alias("new_specs"))
    facts = wh.delta("sku_status").groupBy("batch_id").agg(F.count(F.lit(1)).alias("facts"))
    return (
        per_batch.join(items, "batch_id", "left").join(specs, "batch_id", "left").join(facts, "batch_id", "left")
        .select("batch_id", "accepted", "rejected",
                *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["new_items", "new_specs", "facts"]])
    )
