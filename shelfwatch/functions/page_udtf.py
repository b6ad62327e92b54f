"""The shop page functions as a SQL table function.

``register_page_variants(spark)`` makes ``page_variants(platform, html)``
callable from SQL, for example::

    SELECT p.page_id, v.*
    FROM product_pages p, LATERAL page_variants(p.platform, p.html) v

It yields one row per variant the shop's page function finds, nothing for
unknown shops, empty pages or a missing colour, size or status node.
Page-level checks (name, brand, prices, item marker, stock separator) stay
with the extraction job. Batch jobs use the Arrow-batched walk in
:mod:`shelfwatch.operators.extract`; this is the SQL surface of the same page
functions.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import udtf

from shelfwatch.operators.layouts import Registry, default_registry

VARIANT_ROW = "variant_pos INT, color STRING, size STRING, status STRING, stock_text STRING"


def page_variants_function(registry: Registry | None = None):
    """A table function class over the registry's page functions."""
    import sys

    from shelfwatch.session import ship_by_value

    ship_by_value(sys.modules["shelfwatch.functions.pagetree"], sys.modules["shelfwatch.operators.layouts"])
    walkers = (registry or default_registry()).walkers()

    @udtf(returnType=VARIANT_ROW)
    class PageVariants:
        def eval(self, platform: str, html: str):
            walk = walkers.get(platform)
            if walk is None or not html:
                return
            page = walk(html)
            if page["node_missing"]:
                return
            for pos, v in enumerate(page["variants"]):
                yield pos, v["color"], v["size"], v["status"], v["stock_text"]

    return PageVariants


def register_page_variants(spark: SparkSession, registry: Registry | None = None, name: str = "page_variants"):
    """Register the page table function under ``name`` for SQL."""
    fn = page_variants_function(registry)
    spark.udtf.register(name, fn)
    return fn
