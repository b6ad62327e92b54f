"""Jobs over the stored fact history: change detection, reports and dimension-quality views.

Each job takes a session and the folder holding the Parquet tables and
returns a lazy DataFrame; none of them writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.operators import dimensions, history, quality
from shelfwatch.session import apply_job_conf, fresh_workspace, stored
from shelfwatch.sources.tables import Tables, table_scan


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    apply_job_conf(spark)
    return Tables(spark, tables_dir)


def _descriptions(t: Tables) -> DataFrame:
    return dimensions.sku_descriptions(t.sku_specs, t.catalog_items, t.platforms)


# --------------------------------------------------------------------------- history

def detect_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest change of every SKU: its last two facts by load order, when they differ."""
    t = _tables(spark, tables_dir)
    return history.detect_changes(t.sku_status, _descriptions(t))


def change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change between consecutive facts of a SKU, with both fact ids."""
    t = _tables(spark, tables_dir)
    return history.change_history(t.sku_status, _descriptions(t))


def alert_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen-column alert rows of the latest changes."""
    return history.alert_rows(detect_changes(spark, tables_dir))


def alert_directions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price drop, back-in-stock and inventory-drop flags of the latest changes."""
    return history.alert_directions(detect_changes(spark, tables_dir))


def readme_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest changes that are a price drop, a restock or an inventory drop."""
    return history.readme_alerts(detect_changes(spark, tables_dir))


def last_two_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two newest facts of every SKU by load order."""
    return history.last_two_snapshots(_tables(spark, tables_dir).sku_status)


def snapshot_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous and newest fact of every SKU side by side."""
    return history.snapshot_pairs(_tables(spark, tables_dir).sku_status)


def change_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKUs whose last two facts differ, with which values differ."""
    return history.change_filter(_tables(spark, tables_dir).sku_status)


def inventory_changed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory of each fact against its predecessor, null treated as a value."""
    return history.inventory_changes(_tables(spark, tables_dir).sku_status)


def is_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current price of each fact against its predecessor within the alert tolerance."""
    return history.price_equality(_tables(spark, tables_dir).sku_status)


def specs_with_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKUs with at least two facts."""
    return history.specs_with_history(_tables(spark, tables_dir).sku_status)


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every described SKU."""
    t = _tables(spark, tables_dir)
    return history.latest_snapshot(t.sku_status, _descriptions(t))


def status_order_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts fetched earlier than the fact loaded before them."""
    return history.status_order_anomalies(_tables(spark, tables_dir).sku_status)


def nan_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact prices with NaN stored as null."""
    from pyspark.sql import functions as F

    from shelfwatch.functions.compare import nan_to_null as clean

    s = _tables(spark, tables_dir).sku_status
    return s.select("status_id", clean(F.col("original_price")).alias("original_price"),
                    clean(F.col("current_price")).alias("current_price"))


def full_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sixteen-column denormalised history."""
    t = _tables(spark, tables_dir)
    return dimensions.full_status(t.sku_status, t.sku_specs, t.catalog_items, t.platforms)


# --------------------------------------------------------------------------- dimension quality

def table_scan_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored item row with its six columns."""
    apply_job_conf(spark)
    return table_scan(spark, tables_dir, "catalog_items")


def item_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One item row per key with its copy count."""
    return dimensions.item_dedupe(_tables(spark, tables_dir).catalog_items)


def specs_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical SKU id for every stored SKU id, from the mapping table that it writes."""
    mapping = quality.specs_dedupe(_tables(spark, tables_dir).sku_specs)
    return stored(mapping, fresh_workspace(spark, "sku-mapping"), "canonical_specs")


def item_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item keys stored more than once."""
    return quality.item_name_conflicts(_tables(spark, tables_dir).catalog_items)


def specs_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKU keys with several ids."""
    return quality.specs_key_conflicts(_tables(spark, tables_dir).sku_specs)


def orphan_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts of SKU ids missing from the SKU dimension."""
    t = _tables(spark, tables_dir)
    return quality.orphan_status(t.sku_status, t.sku_specs)


# --------------------------------------------------------------------------- reports

def sku_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last sighting, snapshot and change counts and current state of every described SKU."""
    t = _tables(spark, tables_dir)
    return history.sku_lifecycle(t.sku_status, _descriptions(t))


def price_drop_report(spark: SparkSession, tables_dir: str, min_share: float = 0.1) -> DataFrame:
    """Latest changes that cut the current price by at least a share (10% by default)."""
    return history.price_drop_report(detect_changes(spark, tables_dir), min_share)


def restock_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every return to stock of a described SKU, with how long it had been sold out."""
    t = _tables(spark, tables_dir)
    return history.restock_report(t.sku_status, _descriptions(t))


def sku_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every SKU's periods of unchanged price, inventory and stock, so that its state at any time can be looked up."""
    ordered = history.snapshots_in_fetch_order(_tables(spark, tables_dir).sku_status)
    return history.sku_timeline(stored(ordered, fresh_workspace(spark, "timeline"), "snapshots"))
