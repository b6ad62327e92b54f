"""Data-quality views of the stored dimensions and facts.

All are grouped aggregates with map-side partial aggregation, so a key with
many copies is reduced in every task before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKU_KEY = ["platform_id", "item_id", "color", "size"]


def specs_dedupe(specs: DataFrame) -> DataFrame:
    """Map every SKU id to the smallest id of its natural key (its canonical SKU)."""
    canonical = specs.groupBy(*SKU_KEY).agg(F.min("specs_id").alias("canonical_id"))
    return specs.join(canonical, SKU_KEY).select("specs_id", "canonical_id")


def item_name_conflicts(items: DataFrame) -> DataFrame:
    """Item keys stored more than once, with how many distinct names and URLs they carry."""
    return (
        items.groupBy("platform_id", "item_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("name").alias("names"),
            F.count_distinct("url").alias("urls"),
        )
        .where(F.col("rows") >= 2)
    )


def specs_key_conflicts(specs: DataFrame) -> DataFrame:
    """SKU natural keys that carry more than one SKU id."""
    return (
        specs.groupBy(*SKU_KEY)
        .agg(F.count(F.lit(1)).alias("ids"), F.min("specs_id").alias("first_id"), F.max("specs_id").alias("last_id"))
        .where(F.col("ids") >= 2)
    )


def orphan_status(status: DataFrame, specs: DataFrame) -> DataFrame:
    """Facts whose SKU id is absent from the SKU dimension, per SKU id.

    Facts are aggregated per SKU first (partial aggregate), and only the
    per-SKU summary meets the dimension in an anti-join.
    """
    per_sku = status.groupBy("specs_id").agg(
        F.count(F.lit(1)).alias("facts"), F.min("asof").alias("first_asof"), F.max("asof").alias("last_asof"))
    return per_sku.join(specs.select("specs_id"), "specs_id", "left_anti")


ITEM_DEDUPE_SQL = """
SELECT platform_id, item_id, name, brand, currency, url, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY platform_id, item_id ORDER BY name, brand, currency, url) AS rn,
         count(*) OVER (PARTITION BY platform_id, item_id) AS copies
  FROM catalog_items) WHERE rn = 1
"""

SPECS_DEDUPE_SQL = """
SELECT specs_id, min(specs_id) OVER (PARTITION BY platform_id, item_id, color, size) AS canonical_id
FROM sku_specs
"""

ITEM_NAME_CONFLICTS_SQL = """
SELECT platform_id, item_id, count(*) AS rows, count(DISTINCT name) AS names, count(DISTINCT url) AS urls
FROM catalog_items GROUP BY platform_id, item_id HAVING count(*) >= 2
"""

SPECS_KEY_CONFLICTS_SQL = """
SELECT platform_id, item_id, color, size, count(*) AS ids, min(specs_id) AS first_id, max(specs_id) AS last_id
FROM sku_specs GROUP BY platform_id, item_id, color, size HAVING count(*) >= 2
"""

ORPHAN_STATUS_SQL = """
SELECT specs_id, count(*) AS facts, min("asof") AS first_asof, max("asof") AS last_asof
FROM sku_status WHERE specs_id NOT IN (SELECT specs_id FROM sku_specs)
GROUP BY specs_id
"""

TABLE_SCAN_SQL = "SELECT platform_id, item_id, name, brand, currency, url FROM catalog_items"
