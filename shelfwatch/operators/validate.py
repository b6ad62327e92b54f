"""The observation contract: raw string records in, typed observations or rejection reasons out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwatch.functions.text import (
    ascii_digits,
    coerce_price,
    inventory_count,
    item_url,
    price_is_number,
    price_value,
    stock_flag,
    strip,
    url_normal_form,
)
from shelfwatch.schemas import OBSERVATION_COLUMNS

KNOWN_PLATFORMS = ["runway", "zozotown"]
REQUIRED_TEXT = ["item_id", "name", "brand", "currency", "color", "size", "status"]


def _any_null(cols: list[str]):
    expr = F.col(cols[0]).isNull()
    for c in cols[1:]:
        expr = expr | F.col(c).isNull()
    return expr


def strip_strings(df: DataFrame) -> DataFrame:
    """Strip Unicode white space from both ends of every string column."""
    return df.select(*[
        strip(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def coerce_types(raw: DataFrame) -> DataFrame:
    """Price texts to numbers, with flags for texts that do not convert.

    A null original price is allowed; NaN original becomes null. The current
    price must be a finite number.
    """
    o, c = F.col("original_price"), F.col("current_price")
    o_num, c_num = coerce_price(o), coerce_price(c)
    c_ok = c.isNotNull() & price_is_number(c) & ~F.isnan(c_num) & (F.abs(c_num) != F.lit(float("inf")))
    return raw.select(
        o.alias("original_text"), c.alias("current_text"),
        F.when(~F.isnan(o_num), o_num).alias("original_price"),
        (o.isNull() | price_is_number(o)).alias("original_ok"),
        F.when(c_ok, c_num).alias("current_price"),
        F.coalesce(c_ok, F.lit(False)).alias("current_ok"),
    )


def validate_records(raw: DataFrame, keep: list[str] | None = None, registry=None) -> DataFrame:
    """Enforce the thirteen-field observation contract on raw variant records.

    Every text is stripped first. The item id is the record's own for the
    second shop and the fetch target for the first. ``reasons`` lists, sorted,
    every failed check; observation columns are filled only for valid rows.
    ``keep`` names input columns carried through unchanged (such as batch ids).

    Values that several checks use are columns of their own, so that Spark
    computes them once per record.
    """
    from shelfwatch.operators.layouts import default_registry

    keep = keep or []
    registry = registry or default_registry()
    known = registry.names
    by_target = [a.name for a in registry.adapters if a.item_id_from == "target"]
    sold_out = {a.name: a.sold_out for a in registry.adapters}
    prefixes = {a.name: a.url_prefix for a in registry.adapters}
    s = strip_strings(raw)
    platform = F.col("platform")
    item_id = F.when(platform.isin(*by_target), F.col("run_arg")).otherwise(F.col("item_id"))
    s = s.withColumns({
        "_original": ascii_digits(F.col("original_price")),
        "_current": ascii_digits(F.col("current_price")),
        "_url": strip(item_url(platform, F.col("run_arg"), prefixes=prefixes)),
    }).withColumns({
        "_original_value": price_value(F.col("_original")),
        "_current_value": price_value(F.col("_current")),
        "_url": url_normal_form(F.col("_url")),
    })
    o_num, c_num, url = F.col("_original_value"), F.col("_current_value"), F.col("_url")
    o_ok = F.col("original_price").isNull() | o_num.isNotNull()
    c_ok = c_num.isNotNull() & ~F.isnan(c_num) & (F.abs(c_num) != F.lit(float("inf")))
    typed = s.select(
        *[F.col(k).alias(f"_keep_{k}") for k in keep],
        platform.alias("platform"), item_id.alias("item_id"), "name", "brand", "currency", "color", "size",
        F.when(~F.isnan(o_num), o_num).alias("original_price"),
        F.when(c_ok, c_num).alias("current_price"),
        inventory_count(F.col("status")).alias("inventory"),
        stock_flag(platform, F.col("status"), sold_out).alias("in_stock"),
        url.alias("url"), "asof",
        F.array_compact(F.array(
            F.when(~(F.coalesce(o_ok, F.lit(False)) & F.coalesce(c_ok, F.lit(False))), F.lit("bad_price")),
            F.when(url.isNull(), F.lit("bad_url")),
            F.when(item_id.isNull() | _any_null([c for c in REQUIRED_TEXT if c != "item_id"]), F.lit("null_field")),
            F.when(~F.coalesce(platform.isin(*known), F.lit(False)), F.lit("unknown_platform")),
        )).alias("reasons"),
    )
    valid = F.size("reasons") == 0
    return typed.select(
        *[F.col(f"_keep_{k}").alias(k) for k in keep],
        *[F.when(valid, F.col(x)).alias(x) for x in OBSERVATION_COLUMNS],
        valid.alias("valid"), "reasons",
    )


VALIDATED_COLUMNS = OBSERVATION_COLUMNS + ["valid", "reasons"]
