"""Dimension lookups: one description per SKU, the denormalised history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ITEM_ATTRS = ["name", "brand", "currency", "url"]


def item_dedupe(items: DataFrame) -> DataFrame:
    """One row per (platform_id, item_id): the smallest (name, brand, currency, url), with a copy count.

    A partial aggregate: each task reduces its own copies before the shuffle.
    """
    return (
        items.groupBy("platform_id", "item_id")
        .agg(F.min(F.struct(*ITEM_ATTRS)).alias("a"), F.count(F.lit(1)).alias("copies"))
        .select("platform_id", "item_id", *[F.col(f"a.{c}").alias(c) for c in ITEM_ATTRS], "copies")
    )


def sku_descriptions(specs: DataFrame, items: DataFrame, platforms: DataFrame) -> DataFrame:
    """Descriptive columns of every SKU: platform, item attributes, colour and size.

    Items are reduced to one row per key first, so duplicate catalog rows never
    multiply facts. Inner joins: a SKU with a missing link has no description.
    The dimensions are joined among themselves before they meet the fact table,
    so the large side is shuffled once, on ``specs_id``.
    """
    one_item = item_dedupe(items).drop("copies")
    return (
        specs.join(one_item, ["platform_id", "item_id"])
        .join(platforms, "platform_id")
        .select("specs_id", "platform_id", "item_id", "platform", *ITEM_ATTRS, "color", "size")
    )


FULL_STATUS_COLUMNS = [
    "platform_id", "item_id", "specs_id", "status_id", "platform", "name", "brand", "currency", "url",
    "color", "size", "original_price", "current_price", "inventory", "in_stock", "asof",
]


def full_status(status: DataFrame, specs: DataFrame, items: DataFrame, platforms: DataFrame) -> DataFrame:
    """Facts joined to SKU, item and platform: the sixteen-column history."""
    desc = sku_descriptions(specs, items, platforms)
    return status.join(desc, "specs_id").select(*FULL_STATUS_COLUMNS)


def history_for_specs(full: DataFrame, touched: DataFrame) -> DataFrame:
    """History rows of the touched SKUs; a SKU touched many times still gives each row once."""
    return full.join(touched.select("specs_id"), "specs_id", "left_semi").select(*FULL_STATUS_COLUMNS)
