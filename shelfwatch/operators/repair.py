"""Repair of a stored warehouse: repeated items, SKUs and facts are merged, and facts without a SKU are set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.dimensions import item_dedupe
from shelfwatch.schemas import SKU_STATUS


def repaired_items(items: DataFrame) -> DataFrame:
    """One row per item."""
    return item_dedupe(items).drop("copies")


def repaired_specs(specs: DataFrame, canonical: DataFrame) -> DataFrame:
    """One row per SKU, with the smallest of its ids; ``canonical`` maps every id to that one."""
    return specs.join(canonical.where("specs_id = canonical_id"), "specs_id", "left_semi")


def facts_without_sku(status: DataFrame, canonical: DataFrame) -> DataFrame:
    return status.join(canonical, "specs_id", "left_anti")


def repaired_facts(status: DataFrame, canonical: DataFrame) -> DataFrame:
    """Facts under their SKU's remaining id, each once.

    Of facts that are equal in all but ``status_id``, the one loaded first stays. Null equals
    null and NaN equals NaN. Repeats are merged in each task before the shuffle,
    and the fetch time is part of the key, so a SKU with very many facts spreads.
    """
    values = [c for c in SKU_STATUS.names if c not in ("status_id", "specs_id")]
    renamed = status.join(canonical, "specs_id").select("status_id", F.col("canonical_id").alias("specs_id"), *values)
    return renamed.groupBy("specs_id", *values).agg(F.min("status_id").alias("status_id")).select(*SKU_STATUS.names)


#: What is left of the fact table after a repair.
REPAIRED_FACTS_SQL = """
WITH canonical AS (
  SELECT specs_id, min(specs_id) OVER (PARTITION BY platform_id, item_id, color, size) AS canonical_id FROM sku_specs)
SELECT min(status_id) AS status_id, canonical_id AS specs_id, original_price, current_price, inventory, in_stock, "asof"
FROM sku_status JOIN canonical USING (specs_id)
GROUP BY canonical_id, original_price, current_price, inventory, in_stock, "asof"
"""
