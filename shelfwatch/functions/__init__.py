"""Column functions: JVM-side expressions, no Python UDFs."""

from shelfwatch.functions.compare import inventory_changed, is_close, nan_to_null
from shelfwatch.functions.text import (
    coerce_price,
    inventory_count,
    item_url,
    price_is_number,
    stock_flag,
    strip,
    url_normalize,
)

__all__ = [
    "coerce_price", "inventory_changed", "inventory_count", "is_close", "item_url",
    "nan_to_null", "price_is_number", "stock_flag", "strip", "url_normalize",
]
