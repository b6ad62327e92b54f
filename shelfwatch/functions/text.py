"""Cleaning and parsing of scraped text, as Spark column expressions."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character for which Python's str.isspace() is true (29 code points:
# ASCII and C1 controls, NBSP, the U+2000 block, U+3000 ...). Spark's trim()
# removes only ASCII spaces, so stripping uses btrim with this set.
WHITESPACE = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())

FULLWIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"

# Sold-out status text per shop; any other status counts as in stock.
SOLD_OUT = {"runway": "SOLD OUT", "zozotown": "在庫なし"}

# Item page address of the first shop, followed by the item id.
RUNWAY_ITEM_PREFIX = "https://runway-webstore.com/ap/item/i/m/"

# A price text that converts: optional sign, digits, optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
NAN_PATTERN = r"(?i)^nan$"

# A remaining-stock status: the whole text is 残り, digits, 点.
INVENTORY_PATTERN = r"^残り([0-9]+)点$"

# HTTP(S) URL: scheme, host of letters, digits, '-' and '.', optional port, rest.
URL_PATTERN = r"(?s)^([A-Za-z]+)://([A-Za-z0-9.-]+)(?::([0-9]+))?([/?#].*)?$"
URL_MAX_LENGTH = 2083

# The start of a URL that is in normal form as it stands.
NORMAL_URL = r"^https?://[a-z0-9.-]+/"


def strip(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (Python's ``str.strip()``)."""
    return F.btrim(c, F.lit(WHITESPACE))


def ascii_digits(c: Column) -> Column:
    """Map full-width digits ０-９ to ASCII."""
    return F.translate(c, FULLWIDTH_DIGITS, ASCII_DIGITS)


def stock_flag(platform: Column, status: Column, sold_out: dict[str, str] | None = None) -> Column:
    """In stock unless the stripped status is exactly the shop's sold-out text.

    Null status or an unknown shop gives null.
    """
    s = strip(status)
    expr = None
    for shop, token in (sold_out or SOLD_OUT).items():
        branch = s != F.lit(token)
        expr = F.when(platform == F.lit(shop), branch) if expr is None else expr.when(platform == F.lit(shop), branch)
    return F.when(status.isNotNull(), expr)


def inventory_count(status: Column) -> Column:
    """N when the stripped status is exactly 残りN点 (full-width digits allowed), else null."""
    return F.regexp_extract(ascii_digits(strip(status)), INVENTORY_PATTERN, 1).try_cast("int")


def price_is_number(text: Column) -> Column:
    """True when a stripped price text is a plain number or NaN."""
    s = ascii_digits(strip(text))
    return s.rlike(NUMBER_PATTERN) | s.rlike(NAN_PATTERN)


def coerce_price(text: Column) -> Column:
    """Convert a price text to a double; NaN text gives NaN, anything else invalid gives null."""
    return price_value(ascii_digits(strip(text)))


def price_value(s: Column) -> Column:
    """:func:`coerce_price` of a text that is stripped and has ASCII digits."""
    return (
        F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))
        .when(s.rlike(NAN_PATTERN), F.lit(float("nan")))
    )


def item_url(platform: Column, run_arg: Column, prefix: str = RUNWAY_ITEM_PREFIX,
             prefixes: dict[str, str | None] | None = None) -> Column:
    """Item page URL: the first shop builds it from its prefix, the second uses its target.

    ``prefixes`` maps each shop to its URL prefix, or to None when the fetch
    target is the URL; by default the two known shops.
    """
    if prefixes is None:
        prefixes = {"runway": prefix, "zozotown": None}
    expr = None
    for shop, pre in prefixes.items():
        value = run_arg if pre is None else F.concat(F.lit(pre), run_arg)
        expr = F.when(platform == F.lit(shop), value) if expr is None else expr.when(platform == F.lit(shop), value)
    return expr


def url_normalize(url: Column) -> Column:
    """Normal form of an HTTP(S) URL, or null when it is not one.

    Scheme and host are lower-cased, a default port (80 for http, 443 for
    https) is dropped, an empty path becomes '/', and path, query and fragment
    are kept byte for byte. Longer than 2,083 characters is invalid.
    """
    return url_normal_form(strip(url))


def url_normal_form(s: Column) -> Column:
    """:func:`url_normalize` of a stripped text. Most URLs are in normal form already, which one match tells."""
    scheme = F.lower(F.regexp_extract(s, URL_PATTERN, 1))
    host = F.lower(F.regexp_extract(s, URL_PATTERN, 2))
    port_text = F.regexp_extract(s, URL_PATTERN, 3)
    rest = F.regexp_extract(s, URL_PATTERN, 4)
    port = port_text.try_cast("long")
    default_port = F.when(scheme == "http", F.lit(80)).when(scheme == "https", F.lit(443))
    port_part = F.when((port_text == "") | (port == default_port), F.lit("")).otherwise(
        F.concat(F.lit(":"), port.cast("string"))
    )
    rest_part = F.when(rest == "", F.lit("/")).when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest))
    valid = (
        s.rlike(URL_PATTERN)
        & scheme.isin("http", "https")
        & (F.length(s) <= URL_MAX_LENGTH)
        & ((port_text == "") | port.isNotNull())
    )
    return F.when(s.rlike(NORMAL_URL) & (F.length(s) <= URL_MAX_LENGTH), s).when(
        valid, F.concat(scheme, F.lit("://"), host, port_part, rest_part))
