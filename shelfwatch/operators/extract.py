"""Stored product pages to raw variant records, observations and quarantined pages.

One Arrow-batched ``mapInArrow`` pass walks each page's markup with its
shop's page function and returns compact fields (no HTML). Every later step is
a column expression: price tokens are removed with ``replace``, stock lines are
split with ``split``, records are exploded with ``posexplode`` and typed by
:func:`shelfwatch.operators.validate.validate_records`.

Pages stored twice carry the same ``page_id``; copies are dropped after the
walk, on the compact fields, so the HTML itself is never shuffled. A page is
accepted or quarantined as a whole: the per-page verdict is a window over
``page_id``, which reuses the partitioning of the de-duplication shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.operators.layouts import STOCK_SEPARATOR, Registry, default_registry
from shelfwatch.operators.sequence import with_sequence
from shelfwatch.operators.validate import validate_records

PAGE_COLUMNS = ["page_id", "run_id", "platform", "run_arg", "asof", "html"]

PARSED_SCHEMA = (
    "page_id BIGINT, run_id BIGINT, platform STRING, run_arg STRING, asof TIMESTAMP_NTZ, "
    "html_state STRING, node_missing BOOLEAN, name STRING, brand STRING, "
    "regular STRING, struck STRING, sale STRING, marked_id STRING, "
    "variants ARRAY<STRUCT<color: STRING, size: STRING, status: STRING, stock_text: STRING>>, stock_lines ARRAY<STRING>"
)

RAW_COLUMNS = [
    "page_id", "variant_pos", "item_id", "name", "brand", "color", "size", "original_price", "current_price", "status",
]

OBSERVATION_OUT = [
    "page_id", "variant_pos", "platform", "item_id", "name", "brand", "currency", "color", "size",
    "original_price", "current_price", "inventory", "in_stock", "url", "asof",
]

QUARANTINE_COLUMNS = ["page_id", "platform", "run_arg", "asof", "reason"]

# Pages whose markup and records a task holds as Python objects at a time.
WALKED_AT_ONCE = 256

# Page verdicts, in order of precedence.
REASONS = ["no_html", "unknown_platform", "missing_node", "invalid_record"]


def _walk_batches(walkers: dict, schema):
    """Executor-side: walk each page of an Arrow batch with its shop's page function."""

    def run(batches):
        import pyarrow as pa

        for batch in (b.slice(at, WALKED_AT_ONCE) for b in batches for at in range(0, b.num_rows, WALKED_AT_ONCE)):
            cols = {name: batch.column(name).to_pylist() for name in PAGE_COLUMNS}
            rows = []
            for i in range(batch.num_rows):
                html, platform = cols["html"][i], cols["platform"][i]
                row = {k: cols[k][i] for k in PAGE_COLUMNS if k != "html"}
                walk = walkers.get(platform)
                if html is None or html == "":
                    row["html_state"] = "no_html"
                elif walk is None:
                    row["html_state"] = "unknown_platform"
                else:
                    row["html_state"] = None
                    row.update(walk(html))
                rows.append(row)
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return run


def walk_pages(pages: DataFrame, registry: Registry | None = None) -> DataFrame:
    """Each stored page row walked once by its shop's layout; copies still present."""
    import sys

    from shelfwatch.session import ship_by_value

    registry = registry or default_registry()
    ship_by_value(sys.modules["shelfwatch.functions.pagetree"], sys.modules["shelfwatch.operators.layouts"],
                  sys.modules[__name__])
    from pyspark.sql.pandas.types import to_arrow_schema

    spark_schema = pages.sparkSession.createDataFrame([], PARSED_SCHEMA).schema
    arrow_schema = to_arrow_schema(spark_schema)
    from shelfwatch.session import spread

    return spread(pages.select(*PAGE_COLUMNS)).mapInArrow(
        _walk_batches(registry.walkers(), arrow_schema), spark_schema)


def distinct_walked(pages: DataFrame, registry: Registry | None = None) -> DataFrame:
    """One walked row per ``page_id``: copies are dropped on the compact fields."""
    return walk_pages(pages, registry).dropDuplicates(["page_id"])


# --------------------------------------------------------------------------- column steps

def _per_shop(registry: Registry, value) -> Column:
    """A ``when`` chain over shops: ``value(adapter)`` for rows of that shop, else null."""
    expr = None
    for a in registry.adapters:
        cond = F.col("platform") == F.lit(a.name)
        expr = F.when(cond, value(a)) if expr is None else expr.when(cond, value(a))
    return expr if expr is not None else F.lit(None)


def remove_tokens(c: Column, tokens: tuple[str, ...]) -> Column:
    """Remove every occurrence of each token, in order, by exact code points."""
    for t in tokens:
        c = F.replace(c, F.lit(t), F.lit(""))
    return c


def cleaned_prices(walked: DataFrame, registry: Registry | None = None) -> DataFrame:
    """Adds ``regular``, ``struck`` and ``sale`` with the shop's tokens removed (no stripping)."""
    registry = registry or default_registry()
    return walked.withColumns({
        node: _per_shop(registry, lambda a, n=node: remove_tokens(F.col(n), a.price_tokens[n]))
        for node in ("regular", "struck", "sale")
    })


def resolve_prices(regular: Column, struck: Column, sale: Column) -> tuple[Column, Column, Column]:
    """A regular price fills both; otherwise struck is original and sale is current.

    Returns (original, current, ok); ok is false when the chosen nodes are absent.
    """
    ok = regular.isNotNull() | (struck.isNotNull() & sale.isNotNull())
    original = F.when(ok, F.coalesce(regular, struck))
    current = F.when(ok, F.coalesce(regular, sale))
    return original, current, ok


def split_stock_line(text: Column, separators: tuple[str, ...] = (STOCK_SEPARATOR,)) -> tuple[Column, Column]:
    """(size, status) of a stock line: parts 0 and 1 at the first separator that it has; status null without one."""
    parts = F.split(text, separators[-1], -1)
    for separator in reversed(separators[:-1]):
        parts = F.when(F.contains(text, F.lit(separator)), F.split(text, separator, -1)).otherwise(parts)
    return F.get(parts, 0), F.get(parts, 1)


def page_fields(walked: DataFrame, registry: Registry | None = None) -> DataFrame:
    """Walked pages with cleaned and resolved prices, page item id and stock lines split.

    Adds ``original_price``, ``current_price``, ``prices_ok``, ``item_id`` and
    ``pre_reason`` (the page-level verdict before record validation).
    """
    registry = registry or default_registry()
    marker_shops = [a.name for a in registry.adapters if a.item_id_from == "marker"]
    df = cleaned_prices(walked, registry)
    original, current, ok = resolve_prices(F.col("regular"), F.col("struck"), F.col("sale"))

    def split_variants(separators):
        def split_variant(v):
            size, status = split_stock_line(v["stock_text"], separators)
            return F.struct(v["color"].alias("color"), size.alias("size"), status.alias("status"),
                            v["stock_text"].alias("stock_text"))

        return F.transform("variants", split_variant)

    variants = F.col("variants")
    for a in registry.adapters:
        if a.stock_lines:
            variants = F.when(F.col("platform") == F.lit(a.name), split_variants(a.stock_separators)).otherwise(variants)
    df = df.withColumns({
        "original_price": original,
        "current_price": current,
        "prices_ok": ok,
        "variants": variants,
        "item_id": F.when(F.col("platform").isin(*marker_shops), F.col("marked_id")).otherwise(F.col("run_arg")),
    })
    has_variants = F.coalesce(F.size("variants"), F.lit(0)) > 0
    separator_missing = F.exists("variants", lambda v: v["status"].isNull())
    missing = (
        F.col("node_missing") | F.col("name").isNull() | F.col("brand").isNull() | ~F.col("prices_ok")
        | separator_missing
        | (F.col("platform").isin(*marker_shops) & F.col("marked_id").isNull() & has_variants)
    )
    return df.withColumn(
        "pre_reason",
        F.when(F.col("html_state").isNotNull(), F.col("html_state")).when(missing, F.lit("missing_node")),
    )


def raw_records(fields: DataFrame) -> DataFrame:
    """One raw string record per variant of every page without a page-level failure."""
    return (
        fields.where(F.col("pre_reason").isNull())
        .select("page_id", "run_id", "platform", "run_arg", "asof", "item_id", "name", "brand",
                "original_price", "current_price", F.posexplode("variants").alias("variant_pos", "v"))
        .select("page_id", F.col("variant_pos").cast("int").alias("variant_pos"), "run_id", "platform", "run_arg",
                "asof", "item_id", "name", "brand", F.col("v.color").alias("color"), F.col("v.size").alias("size"),
                "original_price", "current_price", F.col("v.status").alias("status"))
    )


def extract(pages: DataFrame, platform: str | None = None, registry: Registry | None = None) -> DataFrame:
    """Raw variant records of every distinct page of one shop (or of every known shop).

    Pages with a missing node give no records. Output adds ``platform`` and
    ``asof`` to the raw record columns.
    """
    registry = registry or default_registry()
    if platform is not None:
        pages = pages.where(F.col("platform") == F.lit(platform))
    recs = raw_records(page_fields(distinct_walked(pages, registry), registry))
    return recs.select(*RAW_COLUMNS, "platform", "asof")


def validated_variants(fields: DataFrame, registry: Registry | None = None) -> DataFrame:
    """Every variant record of pages without a page-level failure, typed and checked.

    Adds ``page_bad``: true on every record of a page that has an invalid one.
    """
    registry = registry or default_registry()
    recs = raw_records(fields).withColumn("currency", F.lit("JPY"))
    custom = [a for a in registry.adapters if a.transform is not None]
    if custom:
        plain = recs.where(~F.col("platform").isin(*[a.name for a in custom]))
        for a in custom:
            plain = plain.unionByName(a.transform(recs.where(F.col("platform") == F.lit(a.name))))
        recs = plain
    checked = validate_records(recs, keep=["page_id", "variant_pos", "run_id", "run_arg"], registry=registry)
    page = Window.partitionBy("page_id")
    return checked.withColumn("page_bad", F.max(~F.col("valid")).over(page))


def observations_from(checked: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Observations of accepted pages (plus ``extra`` carried columns such as ``run_id``)."""
    return checked.where(~F.col("page_bad")).select(*OBSERVATION_OUT, *(extra or []))


def quarantine_from(fields: DataFrame, checked: DataFrame) -> DataFrame:
    """One row per rejected page with the first reason that applies, and the page's stored target and time."""
    early = fields.where(F.col("pre_reason").isNotNull()).select(
        "page_id", "platform", "run_arg", "asof", F.col("pre_reason").alias("reason"))
    bad = checked.where(F.col("page_bad")).select("page_id").distinct()
    late = fields.join(bad, "page_id", "left_semi").select(
        "page_id", "platform", "run_arg", "asof", F.lit("invalid_record").alias("reason"))
    return early.unionByName(late)


def pages_to_observations(pages: DataFrame, registry: Registry | None = None) -> tuple[DataFrame, DataFrame]:
    """(observations, quarantine) of the distinct stored pages, lazily.

    Both outputs come from the same walked pages; a job that materialises both
    should write the walked fields once (see :func:`split_pages`).
    """
    registry = registry or default_registry()
    fields = page_fields(distinct_walked(pages, registry), registry)
    checked = validated_variants(fields, registry)
    return observations_from(checked), quarantine_from(fields, checked)


def staged_pages(pages: DataFrame, registry: Registry | None = None) -> DataFrame:
    """The compact page fields of the distinct pages, ready to be written once and reused."""
    registry = registry or default_registry()
    return page_fields(distinct_walked(pages, registry), registry).drop("regular", "struck", "sale", "marked_id", "stock_lines")


def split_staged(fields: DataFrame, registry: Registry | None = None,
                 checked_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(observations with ``run_id``, quarantine) from already written page fields.

    With ``checked_path`` the checked records are written there once and both
    outputs read them, so record checks run once.
    """
    checked = validated_variants(fields, registry)
    if checked_path is not None:
        checked.write.mode("overwrite").parquet(checked_path)
        checked = fields.sparkSession.read.parquet(checked_path)
    return observations_from(checked, ["run_id"]), quarantine_from(fields, checked)


# --------------------------------------------------------------------------- page-level views

def price_clean(pages: DataFrame, registry: Registry | None = None) -> DataFrame:
    """Cleaned regular, struck and sale texts of every distinct page of a known shop."""
    registry = registry or default_registry()
    walked = distinct_walked(pages.where(F.col("platform").isin(*registry.names)), registry)
    return cleaned_prices(walked, registry).select("page_id", "regular", "struck", "sale")


def price_resolve(pages: DataFrame, registry: Registry | None = None) -> DataFrame:
    """Original and current price texts chosen per page, with whether the needed nodes exist."""
    cleaned = price_clean(pages, registry)
    original, current, ok = resolve_prices(F.col("regular"), F.col("struck"), F.col("sale"))
    return cleaned.select("page_id", original.alias("original_price"), current.alias("current_price"),
                          ok.alias("ok"))


def item_id_from_marker(pages: DataFrame, platform: str = "zozotown", registry: Registry | None = None) -> DataFrame:
    """The marked item number of every distinct page of a marker shop (null when unmarked)."""
    walked = distinct_walked(pages.where(F.col("platform") == F.lit(platform)), registry)
    return walked.select("page_id", F.col("marked_id").alias("item_id"))


def stock_lines(pages: DataFrame, platform: str = "zozotown", registry: Registry | None = None) -> DataFrame:
    """Every stock line of the distinct pages of a stock-line shop, split into size and status.

    Lines are numbered in document order wherever they stand, also on pages rejected later.
    """
    walked = distinct_walked(pages.where(F.col("platform") == F.lit(platform)), registry)
    lines = walked.select("page_id", F.posexplode("stock_lines").alias("line_pos", "line"))
    size, status = split_stock_line(F.col("line"))
    return lines.select("page_id", F.col("line_pos").cast("int").alias("line_pos"), size.alias("size"),
                        status.alias("status"))


def stamp_observation(pages: DataFrame, registry: Registry | None = None) -> DataFrame:
    """Platform, currency, the page's own fetch time and item id of every distinct page."""
    registry = registry or default_registry()
    by_target = [a.name for a in registry.adapters if a.item_id_from == "target"]
    by_marker = [a.name for a in registry.adapters if a.item_id_from == "marker"]
    walked = distinct_walked(pages, registry)
    item_id = (F.when(F.col("platform").isin(*by_target), F.col("run_arg"))
               .when(F.col("platform").isin(*by_marker), F.col("marked_id")))
    return walked.select("page_id", "platform", F.lit("JPY").alias("currency"), "asof", item_id.alias("item_id"))


def vanished_variants(observations: DataFrame) -> DataFrame:
    """Colours and sizes that some page of an item lists, but not its newest one.

    Only the pages are numbered, in fetch order within their item and over ranges of
    time, so no pages are compared with each other. ``missed_pages`` is how many pages of
    the item came after the last one with the variant. Listing a variant twice
    changes nothing.
    """
    item = ["platform", "item_id"]
    pages = with_sequence(observations.select(*item, "asof", "page_id").distinct(), ["asof", "page_id"], "number", partition_cols=item)
    newest = pages.groupBy(*item).agg(F.max(F.struct("number", "asof")).alias("newest"))
    seen = observations.select(*item, "page_id", "color", "size").distinct().join(pages, [*item, "page_id"])
    last = seen.groupBy(*item, "color", "size").agg(F.max(F.struct("number", "asof")).alias("last"))
    return last.join(newest, item).where("last.number < newest.number").select(
        *item, "color", "size", F.col("last.asof").alias("last_seen"), F.col("newest.asof").alias("newest_asof"),
        (F.col("newest.number") - F.col("last.number")).alias("missed_pages"))
