"""Reference SQL (DuckDB dialect) stating what the history operators return.

Each constant is an independent, set-based statement of one operator's result
over the stored tables registered as views under their own names. Tests run
both and compare.
"""

# Shared pieces: the tolerance test and the one-row-per-item rule.
_CLOSE = "(NOT isnan({a}) AND NOT isnan({b}) AND abs({a} - {b}) <= 1e-8 + 1e-5 * abs({b}))"

_ITEMS_ONE = """
items_one AS (
  SELECT platform_id, item_id, name, brand, currency, url FROM (
    SELECT *, row_number() OVER (PARTITION BY platform_id, item_id
                                 ORDER BY name, brand, currency, url) AS rn
    FROM catalog_items) WHERE rn = 1),
described AS (
  SELECT s.specs_id, s.platform_id, s.item_id, p.platform, i.name, i.brand, i.currency, i.url, s.color, s.size
  FROM sku_specs s JOIN items_one i ON s.platform_id = i.platform_id AND s.item_id = i.item_id
  JOIN platforms p ON p.platform_id = s.platform_id)
"""

_PREV = """
prev AS (
  SELECT *, lag(status_id) OVER w AS previous_status_id, lag(current_price) OVER w AS previous_price,
         lag(inventory) OVER w AS previous_inventory, lag(in_stock) OVER w AS previous_in_stock,
         lag("asof") OVER w AS previous_asof,
         row_number() OVER (PARTITION BY specs_id ORDER BY status_id DESC) AS rank_desc
  FROM sku_status WINDOW w AS (PARTITION BY specs_id ORDER BY status_id))
"""

_CHANGED = (
    "(NOT " + _CLOSE.format(a="previous_price", b="current_price") + ")"
    " OR (CASE WHEN previous_inventory IS NULL AND inventory IS NULL THEN false"
    " WHEN previous_inventory IS NULL OR inventory IS NULL THEN true"
    " ELSE NOT " + _CLOSE.format(a="CAST(previous_inventory AS DOUBLE)", b="CAST(inventory AS DOUBLE)") + " END)"
    " OR previous_in_stock <> in_stock"
)

_ALERT_SELECT = """
  d.platform, d.name, d.brand, d.currency, d.url, d.color, d.size,
  c.previous_price, c.current_price AS new_price, c.previous_inventory, c.inventory AS new_inventory,
  c.previous_in_stock, c.in_stock AS new_in_stock, c.previous_asof, c."asof" AS new_asof
"""

DETECT_CHANGES_SQL = f"""
WITH {_PREV.strip()}, {_ITEMS_ONE.strip()}
SELECT c.specs_id, {_ALERT_SELECT}
FROM prev c JOIN described d ON c.specs_id = d.specs_id
WHERE c.rank_desc = 1 AND c.previous_status_id IS NOT NULL AND ({_CHANGED})
"""

CHANGE_HISTORY_SQL = f"""
WITH {_PREV.strip()}, {_ITEMS_ONE.strip()}
SELECT c.specs_id, {_ALERT_SELECT}, c.previous_status_id, c.status_id AS new_status_id
FROM prev c JOIN described d ON c.specs_id = d.specs_id
WHERE c.previous_status_id IS NOT NULL AND ({_CHANGED})
"""

ALERT_ROWS_SQL = f"""
WITH {_PREV.strip()}, {_ITEMS_ONE.strip()}
SELECT {_ALERT_SELECT}
FROM prev c JOIN described d ON c.specs_id = d.specs_id
WHERE c.rank_desc = 1 AND c.previous_status_id IS NOT NULL AND ({_CHANGED})
"""

_DIRECTIONS = """
  coalesce(new_price < previous_price AND NOT isnan(new_price) AND NOT isnan(previous_price)
           AND abs(previous_price - new_price) > 1e-8 + 1e-5 * abs(new_price), false) AS price_drop,
  coalesce(NOT previous_in_stock AND new_in_stock, false) AS back_in_stock,
  coalesce(new_inventory < previous_inventory, false) AS inventory_drop
"""

ALERT_DIRECTIONS_SQL = f"""
SELECT specs_id, {_DIRECTIONS} FROM ({DETECT_CHANGES_SQL})
"""

README_ALERTS_SQL = f"""
SELECT * EXCLUDE (price_drop, back_in_stock, inventory_drop) FROM (
  SELECT *, {_DIRECTIONS} FROM ({DETECT_CHANGES_SQL}))
WHERE price_drop OR back_in_stock OR inventory_drop
"""

LAST_TWO_SNAPSHOTS_SQL = """
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY specs_id ORDER BY status_id DESC) AS INTEGER) AS rank
  FROM sku_status) WHERE rank <= 2
"""

SNAPSHOT_PAIRS_SQL = f"""
WITH {_PREV.strip()}
SELECT specs_id, previous_status_id, status_id AS new_status_id, previous_price, current_price AS new_price,
       previous_inventory, inventory AS new_inventory, previous_in_stock, in_stock AS new_in_stock,
       previous_asof, "asof" AS new_asof
FROM prev WHERE rank_desc = 1 AND previous_status_id IS NOT NULL
"""

CHANGE_FILTER_SQL = f"""
WITH {_PREV.strip()}, flags AS (
  SELECT specs_id, previous_status_id, status_id AS new_status_id,
    NOT {_CLOSE.format(a="previous_price", b="current_price")} AS price_changed,
    CASE WHEN previous_inventory IS NULL AND inventory IS NULL THEN false
         WHEN previous_inventory IS NULL OR inventory IS NULL THEN true
         ELSE NOT {_CLOSE.format(a="CAST(previous_inventory AS DOUBLE)", b="CAST(inventory AS DOUBLE)")}
    END AS inventory_changed,
    previous_in_stock <> in_stock AS stock_changed
  FROM prev WHERE rank_desc = 1 AND previous_status_id IS NOT NULL)
SELECT * FROM flags WHERE price_changed OR inventory_changed OR stock_changed
"""

INVENTORY_CHANGED_SQL = f"""
WITH {_PREV.strip()}
SELECT status_id, specs_id, previous_inventory, inventory,
  CASE WHEN previous_inventory IS NULL AND inventory IS NULL THEN false
       WHEN previous_inventory IS NULL OR inventory IS NULL THEN true
       ELSE NOT {_CLOSE.format(a="CAST(previous_inventory AS DOUBLE)", b="CAST(inventory AS DOUBLE)")}
  END AS inventory_changed
FROM prev WHERE previous_status_id IS NOT NULL
"""

IS_CLOSE_SQL = f"""
WITH {_PREV.strip()}
SELECT status_id, previous_status_id, specs_id, previous_price, current_price,
       {_CLOSE.format(a="previous_price", b="current_price")} AS price_equal
FROM prev WHERE previous_status_id IS NOT NULL
"""

STATUS_ORDER_ANOMALIES_SQL = f"""
WITH {_PREV.strip()}
SELECT status_id, specs_id, previous_status_id, "asof", previous_asof
FROM prev WHERE previous_status_id IS NOT NULL AND "asof" < previous_asof
"""

SPECS_WITH_HISTORY_SQL = """
SELECT specs_id, count(*) AS snapshots FROM sku_status GROUP BY specs_id HAVING count(*) >= 2
"""

LATEST_SNAPSHOT_SQL = f"""
WITH {_PREV.strip()}, {_ITEMS_ONE.strip()}
SELECT c.specs_id, c.status_id, d.platform, d.name, d.brand, d.currency, d.url, d.color, d.size,
       c.original_price, c.current_price, c.inventory, c.in_stock, c."asof"
FROM prev c JOIN described d ON c.specs_id = d.specs_id WHERE c.rank_desc = 1
"""

FULL_STATUS_SQL = f"""
WITH {_ITEMS_ONE.strip()}
SELECT d.platform_id, d.item_id, f.specs_id, f.status_id, d.platform, d.name, d.brand, d.currency, d.url,
       d.color, d.size, f.original_price, f.current_price, f.inventory, f.in_stock, f."asof"
FROM sku_status f JOIN described d ON f.specs_id = d.specs_id
"""

NAN_TO_NULL_SQL = """
SELECT status_id,
       CASE WHEN isnan(original_price) THEN NULL ELSE original_price END AS original_price,
       CASE WHEN isnan(current_price) THEN NULL ELSE current_price END AS current_price
FROM sku_status
"""

SKU_LIFECYCLE_SQL = f"""
WITH {_PREV.strip()}, {_ITEMS_ONE.strip()},
agg AS (
  SELECT specs_id, min("asof") AS first_asof, max("asof") AS last_asof, count(*) AS snapshots,
         arg_max(struct_pack(p := current_price, i := inventory, s := in_stock), status_id) AS cur
  FROM sku_status GROUP BY specs_id),
ch AS (
  SELECT specs_id, count(*) AS changes FROM prev c
  WHERE c.previous_status_id IS NOT NULL AND ({_CHANGED}) GROUP BY specs_id)
SELECT a.specs_id, d.platform, d.name, d.color, d.size, a.first_asof, a.last_asof, a.snapshots,
       coalesce(ch.changes, 0) AS changes, a.cur.p AS current_price, a.cur.i AS inventory, a.cur.s AS in_stock
FROM agg a JOIN described d ON d.specs_id = a.specs_id LEFT JOIN ch ON ch.specs_id = a.specs_id
"""

PRICE_DROP_REPORT_SQL = f"""
SELECT specs_id, platform, name, brand, url, color, size, previous_price, new_price,
       1.0 - new_price / previous_price AS drop_share, previous_asof, new_asof
FROM ({DETECT_CHANGES_SQL})
WHERE previous_price > 0 AND NOT isnan(previous_price) AND NOT isnan(new_price)
  AND new_price <= previous_price * 0.9
"""

RESTOCK_REPORT_SQL = f"""
WITH {_PREV.strip()}, {_ITEMS_ONE.strip()},
flips AS (
  SELECT specs_id, status_id, in_stock, "asof",
         lag("asof") OVER (PARTITION BY specs_id ORDER BY status_id) AS since
  FROM prev WHERE previous_status_id IS NOT NULL AND previous_in_stock <> in_stock),
first_seen AS (SELECT specs_id, arg_min("asof", status_id) AS first_asof FROM sku_status GROUP BY specs_id)
SELECT f.specs_id, d.platform, d.name, d.color, d.size, f.status_id AS restock_status_id,
       coalesce(f.since, s.first_asof) AS sold_out_since, f."asof" AS restocked_at,
       (epoch_us(f."asof") - epoch_us(coalesce(f.since, s.first_asof))) / 3.6e9 AS sold_out_hours
FROM flips f JOIN first_seen s ON s.specs_id = f.specs_id JOIN described d ON d.specs_id = f.specs_id
WHERE f.in_stock
"""

SKU_TIMELINE_SQL = f"""
WITH last_loaded AS (
  SELECT * FROM sku_status
  QUALIFY row_number() OVER (PARTITION BY specs_id, "asof" ORDER BY status_id DESC) = 1),
compared AS (
  SELECT *, lag(status_id) OVER w AS previous_status_id, lag(current_price) OVER w AS previous_price,
         lag(inventory) OVER w AS previous_inventory, lag(in_stock) OVER w AS previous_in_stock
  FROM last_loaded WINDOW w AS (PARTITION BY specs_id ORDER BY "asof")),
periods AS (
  SELECT *, count_if(previous_status_id IS NULL OR {_CHANGED}) OVER (PARTITION BY specs_id ORDER BY "asof") AS period
  FROM compared)
SELECT specs_id, min("asof") AS valid_from,
       lead(min("asof")) OVER (PARTITION BY specs_id ORDER BY period) AS valid_to,
       arg_min(current_price, "asof") AS current_price, first(inventory ORDER BY "asof") AS inventory,
       arg_min(in_stock, "asof") AS in_stock, count(*) AS snapshots
FROM periods GROUP BY specs_id, period
"""
