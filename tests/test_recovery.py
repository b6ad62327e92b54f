"""Repair, retry and timelines: reference SQL, plain versions and their laws."""

import tempfile
from collections import defaultdict

import pytest

from shelfwatch import session
from shelfwatch.operators import history_sql, repair
from shelfwatch.operators.repair import REPAIRED_FACTS_SQL
from shelfwatch.operators.warehouse import Warehouse
from shelfwatch.plans import history, pages, recovery
from shelfwatch.sources.tables import read_table
from tests.compare import assert_same, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_timeline_and_repair_match_reference_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert_same(history.sku_timeline(spark, tables), tables, history_sql.SKU_TIMELINE_SQL)
    assert_same(recovery.warehouse_repair(spark, tables), tables, REPAIRED_FACTS_SQL)


def test_timeline_compares_snapshots_once(spark, sf001):
    """Periods are found and written before the search for the next one, which then reads no snapshots."""
    plan = history.sku_timeline(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") < 10


def test_repair_shuffles_large_tables_into_more_partitions(spark, odd, monkeypatch):
    """A task's rows are bounded, however few partitions the session shuffles into."""
    key = "spark.sql.shuffle.partitions"
    before, seen = spark.conf.get(key), []
    repaired_facts = repair.repaired_facts
    monkeypatch.setattr(repair, "repaired_facts", lambda *tables: (seen.append(int(spark.conf.get(key))), repaired_facts(*tables))[1])
    monkeypatch.setattr(session, "ROWS_PER_TASK", 5)
    rows = read_table(spark, odd, "sku_status").count()
    recovery.warehouse_repair(spark, odd)
    assert rows > 5 * int(before) and seen == [-(-rows // 5)]
    assert spark.conf.get(key) == before


def test_second_repair_changes_nothing(spark, sf001):
    once, twice = tempfile.mkdtemp(prefix="once-"), tempfile.mkdtemp(prefix="twice-")
    kept = recovery.warehouse_repair(spark, sf001, once)
    aside = spark.read.parquet(f"{once}/quarantined_status.parquet").count()
    stored = read_table(spark, sf001, "sku_status").count()
    assert 0 < aside and kept.count() + aside < stored
    recovery.warehouse_repair(spark, once, twice)
    for name in ("platforms", "catalog_items", "sku_specs", "sku_status"):
        assert spark_rows(read_table(spark, once, name)) == spark_rows(read_table(spark, twice, name))
    assert not spark.read.parquet(f"{twice}/quarantined_status.parquet").count()


def test_retry_loads_recovered_pages_once(spark, sf001):
    out = tempfile.mkdtemp(prefix="retry-")
    before = {r.page_id for r in pages.page_quarantine(spark, sf001).collect()}
    accepted = {r.page_id for r in pages.pages_to_observations(spark, sf001).select("page_id").distinct().collect()}
    found = recovery.quarantine_retry(spark, sf001, out).collect()
    recovered = {r.page_id for r in found}
    assert recovered and recovered <= before and not recovered & accepted
    wh = Warehouse(spark, out, seed_dir=sf001)
    assert wh.delta("sku_status").count() == len(found)
    assert {r.page_id for r in recovery.quarantined(wh)[0].collect()} == before - recovered
    html = {r.page_id: r.html for r in read_table(spark, sf001, "product_pages").collect()}
    assert all("￥" in html[p] or " / " in html[p] for p in recovered)
    assert not recovery.quarantine_retry(spark, sf001, out).count()
    assert wh.delta("sku_status").count() == len(found)


def test_vanished_variants_match_a_plain_search(spark, sf001):
    listed = defaultdict(lambda: defaultdict(set))
    for r in pages.pages_to_observations(spark, sf001).collect():
        listed[r.platform, r.item_id][r.asof, r.page_id].add((r.color, r.size))
    expected = []
    for item, by_page in listed.items():
        order = sorted(by_page)
        for variant in set().union(*by_page.values()):
            last = max(i for i, page in enumerate(order) if variant in by_page[page])
            if last + 1 < len(order):
                expected.append((*item, *variant, order[last][0], order[-1][0], len(order) - 1 - last))
    assert expected
    assert sorted(tuple(r) for r in pages.vanished_variants(spark, sf001).collect()) == sorted(expected)
