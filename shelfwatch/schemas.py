"""Explicit schemas of every stored table and of the main intermediate frames.

Times are naive UTC (``TIMESTAMP_NTZ``); surrogate ids are ``BIGINT``;
``item_id`` stays a string because leading zeros matter.
"""

from __future__ import annotations

from pyspark.sql import types as T

PLATFORMS = T.StructType([
    T.StructField("platform_id", T.LongType()),
    T.StructField("platform", T.StringType()),
])

WATCHLISTS = T.StructType([
    T.StructField("list_id", T.LongType()),
    T.StructField("platform", T.StringType()),
    T.StructField("run_args", T.ArrayType(T.StringType())),
    T.StructField("updated_at", T.TimestampNTZType()),
])

PRODUCT_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("platform", T.StringType()),
    T.StructField("run_arg", T.StringType()),
    T.StructField("asof", T.TimestampNTZType()),
    T.StructField("html", T.StringType()),
])

SCRAPED_VARIANTS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("platform", T.StringType()),
    T.StructField("run_arg", T.StringType()),
    T.StructField("asof", T.TimestampNTZType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("color", T.StringType()),
    T.StructField("size", T.StringType()),
    T.StructField("original_price", T.StringType()),
    T.StructField("current_price", T.StringType()),
    T.StructField("status", T.StringType()),
])

CATALOG_ITEMS = T.StructType([
    T.StructField("platform_id", T.LongType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("url", T.StringType()),
])

SKU_SPECS = T.StructType([
    T.StructField("specs_id", T.LongType()),
    T.StructField("platform_id", T.LongType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("color", T.StringType()),
    T.StructField("size", T.StringType()),
])

SKU_STATUS = T.StructType([
    T.StructField("status_id", T.LongType()),
    T.StructField("specs_id", T.LongType()),
    T.StructField("original_price", T.DoubleType()),
    T.StructField("current_price", T.DoubleType()),
    T.StructField("inventory", T.IntegerType()),
    T.StructField("in_stock", T.BooleanType()),
    T.StructField("asof", T.TimestampNTZType()),
])

TABLES = {
    "platforms": PLATFORMS,
    "watchlists": WATCHLISTS,
    "product_pages": PRODUCT_PAGES,
    "scraped_variants": SCRAPED_VARIANTS,
    "catalog_items": CATALOG_ITEMS,
    "sku_specs": SKU_SPECS,
    "sku_status": SKU_STATUS,
}

# One raw variant record as a page layout emits it: all strings.
RAW_VARIANT_FIELDS = [
    "item_id", "name", "brand", "color", "size", "original_price", "current_price", "status",
]

# The observation contract: thirteen typed fields per SKU and time.
OBSERVATION_COLUMNS = [
    "platform", "item_id", "name", "brand", "currency", "color", "size",
    "original_price", "current_price", "inventory", "in_stock", "url", "asof",
]

FACT_COLUMNS = ["specs_id", "original_price", "current_price", "inventory", "in_stock", "asof"]

# Descriptive columns of an alert, then the before/after pairs.
ALERT_DESCRIPTIVE = ["platform", "name", "brand", "currency", "url", "color", "size"]
ALERT_PAIRS = [
    "previous_price", "new_price", "previous_inventory", "new_inventory",
    "previous_in_stock", "new_in_stock", "previous_asof", "new_asof",
]
ALERT_COLUMNS = ALERT_DESCRIPTIVE + ALERT_PAIRS
