"""Reference SQL (DuckDB) for the watchlist and page-landing jobs, over the stored tables as views."""

WATCHLIST_EXPAND_SQL = """
SELECT list_id, platform, CAST(i - 1 AS INTEGER) AS position, run_args[i] AS run_arg
FROM (SELECT *, generate_subscripts(run_args, 1) AS i FROM watchlists WHERE platform IN ('runway', 'zozotown'))
WHERE run_args[i] IS NOT NULL
"""

_RUN_PAGES = """
SELECT DISTINCT page_id, platform, run_arg, "asof", html FROM product_pages
WHERE run_id = (SELECT max(run_id) FROM product_pages)
"""

PAGE_SCAN_SQL = f"""
SELECT t.list_id, t.position, t.platform, t.run_arg, p.page_id, p.asof, p.html, p.page_id IS NULL AS missing
FROM ({WATCHLIST_EXPAND_SQL}) t LEFT JOIN ({_RUN_PAGES}) p ON p.platform = t.platform AND p.run_arg = t.run_arg
"""

WATCHLIST_COVERAGE_SQL = f"""
SELECT platform, run_arg, count(DISTINCT list_id) AS lists FROM ({PAGE_SCAN_SQL}) WHERE missing GROUP BY ALL
"""

PAGE_LANDING_SQL = """
SELECT page_id, run_id, platform, run_arg, "asof", CAST(length(html) AS INTEGER) AS html_chars,
       coalesce(max(run_id) OVER (ORDER BY page_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > run_id,
                false) AS late
FROM (SELECT DISTINCT page_id, run_id, platform, run_arg, "asof", html FROM product_pages)
"""
