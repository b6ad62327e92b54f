"""Reference SQL (DuckDB) for the raw variant feed jobs, over the stored tables as views.

Each constant states, independently of the DataFrame code, what one job
returns. Shared pieces (strip, price parsing, URL normal form) are spelled out
as SQL expressions built here once.
"""

from __future__ import annotations

import sys

# Python's str.isspace() characters, as a DuckDB expression.
_WS = "||".join(f"chr({c})" for c in range(sys.maxunicode + 1) if chr(c).isspace())
RUNWAY_PREFIX = "https://runway-webstore.com/ap/item/i/m/"
NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
URL = r"(?s)([A-Za-z]+)://([A-Za-z0-9.-]+)(:([0-9]+))?([/?#].*)?"


def strip(x: str) -> str:
    return f"trim({x}, {_WS})"


def digits(x: str) -> str:
    return f"translate({x}, '０１２３４５６７８９', '0123456789')"


def price_text(x: str) -> str:
    return digits(strip(x))


def is_number(x: str) -> str:
    return f"regexp_full_match({price_text(x)}, '{NUMBER}')"


def is_nan(x: str) -> str:
    return f"(lower({price_text(x)}) = 'nan')"


def as_number(x: str) -> str:
    return f"CASE WHEN {is_number(x)} THEN CAST({price_text(x)} AS DOUBLE) END"


def current_ok(x: str) -> str:
    return f"coalesce({x} IS NOT NULL AND {is_number(x)} AND isfinite({as_number(x)}), false)"


def original_ok(x: str) -> str:
    return f"coalesce({x} IS NULL OR {is_number(x)} OR {is_nan(x)}, false)"


def item_url(platform: str, run_arg: str) -> str:
    return (f"CASE WHEN {platform} = 'runway' THEN '{RUNWAY_PREFIX}' || {run_arg} "
            f"WHEN {platform} = 'zozotown' THEN {run_arg} END")


def url_normal(x: str) -> str:
    s = strip(x)
    scheme = f"lower(regexp_extract({s}, '{URL}', 1))"
    host = f"lower(regexp_extract({s}, '{URL}', 2))"
    port_text = f"regexp_extract({s}, '{URL}', 4)"
    port = f"TRY_CAST({port_text} AS BIGINT)"
    rest = f"regexp_extract({s}, '{URL}', 5)"
    default = f"CASE {scheme} WHEN 'http' THEN 80 WHEN 'https' THEN 443 END"
    port_part = f"CASE WHEN {port_text} = '' OR {port} = {default} THEN '' ELSE ':' || CAST({port} AS VARCHAR) END"
    rest_part = f"CASE WHEN {rest} = '' THEN '/' WHEN starts_with({rest}, '/') THEN {rest} ELSE '/' || {rest} END"
    valid = (f"(regexp_full_match({s}, '{URL}') AND {scheme} IN ('http', 'https') AND length({s}) <= 2083 "
             f"AND ({port_text} = '' OR {port} IS NOT NULL))")
    return f"CASE WHEN coalesce({valid}, false) THEN {scheme} || '://' || {host} || {port_part} || {rest_part} END"


def stock(platform: str, status: str) -> str:
    return (f"CASE WHEN {status} IS NULL THEN NULL WHEN {platform} = 'runway' THEN {strip(status)} <> 'SOLD OUT' "
            f"WHEN {platform} = 'zozotown' THEN {strip(status)} <> '在庫なし' END")


def inventory(status: str) -> str:
    s = digits(strip(status))
    return (f"CASE WHEN regexp_full_match({s}, '残り[0-9]+点') "
            f"THEN TRY_CAST(regexp_extract({s}, '残り([0-9]+)点', 1) AS INTEGER) END")


TEXT = ["platform", "run_arg", "item_id", "name", "brand", "currency", "color", "size", "original_price",
        "current_price", "status"]

STRIPPED = ", ".join(f"{strip(c)} AS {c}" for c in TEXT)

STRIP_STRINGS_SQL = (
    'SELECT batch_id, "asof", ' + ", ".join(f"{strip(c)} AS {c}" for c in TEXT) + " FROM scraped_variants"
)

COERCE_TYPES_SQL = f"""
SELECT original_price AS original_text, current_price AS current_text,
       CASE WHEN {is_number('original_price')} THEN {as_number('original_price')} END AS original_price,
       {original_ok('original_price')} AS original_ok,
       CASE WHEN {current_ok('current_price')} THEN {as_number('current_price')} END AS current_price,
       {current_ok('current_price')} AS current_ok
FROM scraped_variants
"""

URL_NORMALIZE_SQL = f"""
SELECT run_arg, {url_normal('run_arg')} AS url
FROM (SELECT DISTINCT run_arg FROM scraped_variants WHERE platform = 'zozotown')
"""

ITEM_URL_SQL = f"SELECT platform, run_arg, {item_url('platform', 'run_arg')} AS url FROM scraped_variants"

STOCK_FLAG_SQL = f"SELECT platform, status, {stock('platform', 'status')} AS in_stock FROM scraped_variants"

INVENTORY_COUNT_SQL = f"SELECT status, {inventory('status')} AS inventory FROM scraped_variants"

# Every feed record with its checks, stripped first (columns as the stripped texts).
_CHECKED = f"""
SELECT batch_id, "asof", platform, run_arg, name, brand, currency, color, size, status,
       CASE WHEN platform = 'runway' THEN run_arg ELSE item_id END AS item_id,
       original_price AS o_text, current_price AS c_text,
       {url_normal(item_url('platform', 'run_arg'))} AS url
FROM (SELECT batch_id, "asof", {STRIPPED} FROM scraped_variants)
"""

_TYPED = f"""
SELECT *, list_filter([
         CASE WHEN NOT ({original_ok('o_text')} AND {current_ok('c_text')}) THEN 'bad_price' END,
         CASE WHEN url IS NULL THEN 'bad_url' END,
         CASE WHEN item_id IS NULL OR name IS NULL OR brand IS NULL OR currency IS NULL OR color IS NULL
                   OR size IS NULL OR status IS NULL THEN 'null_field' END,
         CASE WHEN platform IS NULL OR platform NOT IN ('runway', 'zozotown') THEN 'unknown_platform' END
       ], lambda r: r IS NOT NULL) AS reasons
FROM ({_CHECKED})
"""

VALIDATE_RECORDS_SQL = f"""
SELECT CASE WHEN v THEN platform END AS platform, CASE WHEN v THEN item_id END AS item_id,
       CASE WHEN v THEN name END AS name, CASE WHEN v THEN brand END AS brand,
       CASE WHEN v THEN currency END AS currency, CASE WHEN v THEN color END AS color,
       CASE WHEN v THEN size END AS size,
       CASE WHEN v THEN {as_number('o_text')} END AS original_price,
       CASE WHEN v THEN {as_number('c_text')} END AS current_price,
       CASE WHEN v THEN {inventory('status')} END AS inventory,
       CASE WHEN v THEN {stock('platform', 'status')} END AS in_stock,
       CASE WHEN v THEN url END AS url, CASE WHEN v THEN "asof" END AS "asof",
       v AS valid, reasons
FROM (SELECT *, len(reasons) = 0 AS v FROM ({_TYPED}))
"""

# Valid records of the latest batch, typed.
_VALID = f"""
SELECT batch_id, platform, item_id, name, brand, currency, color, size,
       {as_number('o_text')} AS original_price, {as_number('c_text')} AS current_price,
       {inventory('status')} AS inventory, {stock('platform', 'status')} AS in_stock, url, "asof"
FROM ({_TYPED}) WHERE len(reasons) = 0
"""
_BATCH = f"SELECT * FROM ({_VALID}) WHERE batch_id = (SELECT max(batch_id) FROM scraped_variants)"

_STORED_SPECS = """
SELECT p.platform, s.item_id, s.color, s.size, min(s.specs_id) AS specs_id
FROM sku_specs s JOIN platforms p ON p.platform_id = s.platform_id
GROUP BY ALL
"""

NEW_PLATFORMS_SQL = f"""
SELECT DISTINCT platform FROM ({_BATCH}) b WHERE platform NOT IN (SELECT platform FROM platforms)
"""

_FIRST_ITEMS = f"""
SELECT platform, item_id, name, brand, currency, url FROM (
  SELECT *, row_number() OVER (PARTITION BY platform, item_id ORDER BY "asof", name, brand, currency, url) AS rn
  FROM ({_BATCH})) WHERE rn = 1
"""

NEW_ITEMS_SQL = f"""
SELECT * FROM ({_FIRST_ITEMS}) f
WHERE NOT EXISTS (SELECT 1 FROM catalog_items c JOIN platforms p ON p.platform_id = c.platform_id
                  WHERE p.platform = f.platform AND c.item_id = f.item_id)
"""

_NEW_KEYS = f"""
SELECT platform, item_id, color, size, min("asof") AS first_asof FROM ({_BATCH}) b
WHERE NOT EXISTS (SELECT 1 FROM ({_STORED_SPECS}) s WHERE s.platform = b.platform AND s.item_id = b.item_id
                  AND s.color = b.color AND s.size = b.size)
GROUP BY ALL
"""

NEW_SPECS_SQL = f"SELECT platform, item_id, color, size FROM ({_NEW_KEYS})"

RESOLVE_PLATFORM_ID_SQL = f"""
SELECT b.platform, p.platform_id, b.item_id, b.asof FROM ({_BATCH}) b JOIN platforms p ON p.platform = b.platform
"""

RESOLVE_SPECS_ID_SQL = f"""
SELECT b.platform, b.item_id, b.color, b.size, s.specs_id, b.asof
FROM ({_BATCH}) b JOIN ({_STORED_SPECS}) s USING (platform, item_id, color, size)
"""

DISTINCT_DIMENSIONS_SQL = f"""
SELECT f.*, v.variants FROM ({_FIRST_ITEMS}) f JOIN (
  SELECT platform, item_id, count(DISTINCT (color, size)) AS variants FROM ({_BATCH}) GROUP BY ALL
) v USING (platform, item_id)
"""

ASSIGN_IDS_SQL = f"""
SELECT platform, item_id, color, size, CAST(r AS INTEGER) AS arrival_rank,
       (SELECT max(specs_id) FROM sku_specs) + r AS specs_id
FROM (SELECT *, row_number() OVER (ORDER BY first_asof, platform, item_id, color, size) AS r FROM ({_NEW_KEYS}))
"""

TOUCHED_SPECS_SQL = f"""
SELECT k.platform, k.item_id, k.color, k.size, true AS stored, s.specs_id
FROM (SELECT DISTINCT platform, item_id, color, size FROM ({_BATCH})) k
JOIN ({_STORED_SPECS}) s USING (platform, item_id, color, size)
UNION ALL
SELECT platform, item_id, color, size, false AS stored, specs_id FROM ({ASSIGN_IDS_SQL})
"""

STATUS_FACTS_SQL = f"""
SELECT s.specs_id,
       CASE WHEN NOT isnan(v.original_price) THEN v.original_price END AS original_price,
       CASE WHEN NOT isnan(v.current_price) THEN v.current_price END AS current_price,
       v.inventory, v.in_stock, v.asof
FROM ({_VALID}) v JOIN ({_STORED_SPECS}) s USING (platform, item_id, color, size)
"""

HISTORY_FOR_SPECS_SQL = f"""
WITH items AS (
  SELECT platform_id, item_id, min(struct_pack(n := name, b := brand, c := currency, u := url)) AS a
  FROM catalog_items GROUP BY ALL
)
SELECT s.platform_id, s.item_id, st.specs_id, st.status_id, p.platform, i.a.n AS name, i.a.b AS brand,
       i.a.c AS currency, i.a.u AS url, s.color, s.size, st.original_price, st.current_price,
       st.inventory, st.in_stock, st.asof
FROM sku_status st JOIN sku_specs s ON s.specs_id = st.specs_id
JOIN items i ON i.platform_id = s.platform_id AND i.item_id = s.item_id
JOIN platforms p ON p.platform_id = s.platform_id
WHERE st.specs_id IN (SELECT specs_id FROM ({TOUCHED_SPECS_SQL}) WHERE stored)
"""

CATALOG_MERGE_SQL = f"""
SELECT platform_id, item_id, name, brand, currency, url FROM catalog_items
UNION ALL
SELECT p.platform_id, n.item_id, n.name, n.brand, n.currency, n.url
FROM ({NEW_ITEMS_SQL}) n JOIN platforms p ON p.platform = n.platform
"""
