"""Resolving one batch of validated observations against the stored dimensions.

The item key is (platform, item_id) and the SKU key (platform, item_id,
color, size), compared exactly after stripping. Every operator here is a join
or a grouped aggregate keyed on these keys, so the batch and the dimensions
are shuffled on the same keys and AQE may broadcast whichever side is
measured small at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.sequence import with_sequence

ITEM_KEY = ["platform", "item_id"]
SKU_KEY = ["platform", "item_id", "color", "size"]
ITEM_ATTRS = ["name", "brand", "currency", "url"]


def named_specs(specs: DataFrame, platforms: DataFrame) -> DataFrame:
    """Stored SKUs keyed by platform name, one row per key with its smallest id."""
    return (
        specs.join(platforms, "platform_id")
        .groupBy(*SKU_KEY).agg(F.min("specs_id").alias("specs_id"))
    )


def named_items(items: DataFrame, platforms: DataFrame) -> DataFrame:
    """Stored item keys by platform name."""
    return items.join(platforms, "platform_id").select(*ITEM_KEY).distinct()


def new_platforms(batch: DataFrame, platforms: DataFrame) -> DataFrame:
    """Platforms of the batch that are not stored yet."""
    return batch.select("platform").distinct().join(platforms.select("platform"), "platform", "left_anti")


def resolve_platform_id(batch: DataFrame, platforms: DataFrame) -> DataFrame:
    """Attach the stored platform id; records of platforms not stored are left out."""
    return batch.join(platforms, "platform")


def first_item_records(batch: DataFrame) -> DataFrame:
    """One row per item key: the attributes of its earliest record, ties to the smallest attributes."""
    return (
        batch.groupBy(*ITEM_KEY)
        .agg(F.min(F.struct("asof", *ITEM_ATTRS)).alias("_f"))
        .select(*ITEM_KEY, *[F.col(f"_f.{c}").alias(c) for c in ITEM_ATTRS])
    )


def distinct_dimensions(batch: DataFrame) -> DataFrame:
    """One row per item of the batch, first arrival winning, with its number of distinct SKUs."""
    variants = batch.select(*SKU_KEY).distinct().groupBy(*ITEM_KEY).agg(F.count(F.lit(1)).alias("variants"))
    return first_item_records(batch).join(variants, ITEM_KEY)


def new_items(batch: DataFrame, platforms: DataFrame, items: DataFrame) -> DataFrame:
    """Items of the batch with no stored row under the same platform id and item id."""
    return first_item_records(batch).join(named_items(items, platforms), ITEM_KEY, "left_anti")


def new_specs(batch: DataFrame, platforms: DataFrame, specs: DataFrame) -> DataFrame:
    """SKU keys of the batch not stored yet, one row per key, with their earliest fetch time."""
    keys = batch.groupBy(*SKU_KEY).agg(F.min("asof").alias("first_asof"))
    return keys.join(named_specs(specs, platforms).select(*SKU_KEY), SKU_KEY, "left_anti")


def max_id(df: DataFrame, col: str) -> int:
    """Largest stored id (0 for an empty table): a single aggregate."""
    v = df.agg(F.max(col)).first()[0]
    return int(v) if v is not None else 0


def assign_ids(batch: DataFrame, platforms: DataFrame, specs: DataFrame) -> DataFrame:
    """New SKUs of the batch with ids above every stored id, rising in arrival order.

    Arrival is the key's earliest fetch time in the batch, ties by key.
    """
    fresh = new_specs(batch, platforms, specs)
    top = max_id(specs, "specs_id")
    ranked = with_sequence(fresh, ["first_asof", *SKU_KEY], "arrival_rank", start=1)
    return ranked.select(
        *SKU_KEY, F.col("arrival_rank").cast("int").alias("arrival_rank"),
        (F.lit(top) + F.col("arrival_rank")).alias("specs_id"),
    )


def stored_specs(batch: DataFrame, platforms: DataFrame, specs: DataFrame) -> DataFrame:
    """Distinct SKU keys of the batch that are stored, with their smallest id."""
    return batch.select(*SKU_KEY).distinct().join(named_specs(specs, platforms), SKU_KEY)


def touched_specs(batch: DataFrame, platforms: DataFrame, specs: DataFrame) -> DataFrame:
    """Distinct SKU keys of the batch: stored ones with their smallest id, new ones with assigned ids."""
    stored = stored_specs(batch, platforms, specs).select(*SKU_KEY, F.lit(True).alias("stored"), "specs_id")
    fresh = assign_ids(batch, platforms, specs).select(*SKU_KEY, F.lit(False).alias("stored"), "specs_id")
    return stored.unionByName(fresh)


def resolve_specs_id(batch: DataFrame, platforms: DataFrame, specs: DataFrame) -> DataFrame:
    """Attach the smallest stored SKU id to every record whose SKU is stored (never multiplied)."""
    return batch.join(named_specs(specs, platforms), SKU_KEY)


def status_facts(observations: DataFrame, platforms: DataFrame, specs: DataFrame) -> DataFrame:
    """Observations of stored SKUs projected onto the six fact columns; NaN prices become null."""
    from shelfwatch.functions.compare import nan_to_null

    return resolve_specs_id(observations, platforms, specs).select(
        "specs_id",
        nan_to_null(F.col("original_price")).alias("original_price"),
        nan_to_null(F.col("current_price")).alias("current_price"),
        "inventory", "in_stock", "asof",
    )
