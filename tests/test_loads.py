"""Values of loads and of their numbering, against plain calculations."""

import math
import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from shelfwatch.operators.sequence import with_sequence
from shelfwatch.operators.warehouse import Warehouse
from shelfwatch.plans import feed
from shelfwatch.session import shared_dir
from shelfwatch.sources.tables import Tables, read_table
from shelfwatch.streaming import ingest

KEY = ["platform", "item_id", "color", "size"]


def _stored_ids(spark, tables_dir):
    """The smallest stored id of every SKU key."""
    t = Tables(spark, tables_dir)
    names = {r.platform_id: r.platform for r in t.platforms.collect()}
    ids = {}
    for r in t.sku_specs.collect():
        if r.platform_id in names:
            key = (names[r.platform_id], r.item_id, r.color, r.size)
            ids[key] = min(ids.get(key, r.specs_id), r.specs_id)
    return ids


def _price(value):
    return None if value is None or math.isnan(value) else value


def _values(r):
    return _price(r.original_price), _price(r.current_price), r.inventory, r.in_stock, r.asof


def test_rows_sharing_one_time_are_numbered_in_many_tasks(spark):
    written = lambda: {name for name in os.listdir(shared_dir(spark)) if name.startswith("sequence-")}
    before = written()
    rows = [(7, None if i % 1000 == 0 else f"k{i * 7919 % 20000:05}") for i in range(20000)]
    out = with_sequence(spark.createDataFrame(rows, "asof long, sku string").repartition(5), ["asof", "sku"], "n")
    found = sorted((r.n, r.sku) for r in out.collect())
    assert [n for n, _ in found] == list(range(1, 20001))
    assert [s for _, s in found] == [s for _, s in sorted(rows, key=lambda r: (r[1] is not None, r[1] or ""))]
    (folder,) = written() - before
    per_task = [r["count"] for r in spark.read.parquet(f"{shared_dir(spark)}/{folder}/rows").groupBy(
        F.shiftright("_place", 33)).count().collect()]
    assert len(per_task) == 8 and max(per_task) < 5000
    empty = with_sequence(spark.createDataFrame([], "asof long"), ["asof"], "n")
    assert empty.columns == ["asof", "n"] and empty.count() == 0


def test_append_keeps_stored_facts_and_adds_the_batch(spark, sf0001):
    ids = _stored_ids(spark, sf0001)
    stored = {r.status_id: tuple(r) for r in read_table(spark, sf0001, "sku_status").collect()}
    top = max(stored)
    batch = feed.one_batch(spark, sf0001).collect()
    after = feed.table_append(spark, sf0001).collect()
    old, new = [r for r in after if r.status_id <= top], sorted((r for r in after if r.status_id > top), key=lambda r: r.status_id)
    assert repr(sorted(tuple(r) for r in old)) == repr([stored[i] for i in sorted(stored)])
    assert [r.status_id for r in new] == list(range(top + 1, top + 1 + len(batch)))
    assert [r.asof for r in new] == sorted(r.asof for r in batch)
    known = [r for r in batch if tuple(r[c] for c in KEY) in ids]
    assert Counter((r.specs_id, *_values(r)) for r in new if r.specs_id in set(ids.values())) == Counter(
        (ids[tuple(r[c] for c in KEY)], *_values(r)) for r in known)
    assert Counter(_values(r) for r in new) == Counter(_values(r) for r in batch)


def test_feed_load_counts_every_batch(spark, sf0001):
    ids = _stored_ids(spark, sf0001)
    names = {r.platform_id: r.platform for r in read_table(spark, sf0001, "platforms").collect()}
    items = {(names.get(r.platform_id), r.item_id) for r in read_table(spark, sf0001, "catalog_items").collect()}
    want, skus = defaultdict(lambda: [0] * 5), set(ids)
    for r in sorted(feed.checked_feed(spark, sf0001).collect(), key=lambda r: r.batch_id):
        counts = want[r.batch_id]
        counts[0 if r.valid else 1] += 1
        if r.valid:
            key = tuple(r[c] for c in KEY)
            counts[2] += key[:2] not in items
            counts[3] += key not in skus
            counts[4] += 1
            items.add(key[:2])
            skus.add(key)
    assert {r.batch_id: list(r)[1:] for r in feed.variant_feed_load(spark, sf0001).collect()} == want


def test_streamed_feed_counts_every_sku(spark, sf0001):
    ids = _stored_ids(spark, sf0001)
    want = Counter(tuple(r[c] for c in KEY) for r in feed.valid_feed(spark, sf0001).collect())
    found = {tuple(r[c] for c in KEY): (r.facts, r.new_sku) for r in ingest.stream_variant_load(spark, sf0001).collect()}
    assert found == {key: (n, key not in ids) for key, n in want.items()}


def test_streamed_pages_raise_the_last_change_of_their_skus(spark, sf0001, tmp_path):
    """The table arrives as one file, so its alerts are the last changes of the SKUs it shows."""
    alerts = ingest.stream_ingest(spark, sf0001, warehouse_dir=str(tmp_path))
    wh = Warehouse(spark, str(tmp_path), seed_dir=sf0001)
    snapshots = defaultdict(list)
    for r in sorted(wh.table("sku_status").collect(), key=lambda r: r.status_id):
        snapshots[r.specs_id].append(r)
    touched = {r.specs_id for r in wh.delta("sku_status").collect()}
    same = lambda a, b: a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-5, abs_tol=1e-8))
    want = set()
    for sku in touched:
        if len(snapshots[sku]) > 1:
            old, new = snapshots[sku][-2:]
            if not same(old.current_price, new.current_price) or old.inventory != new.inventory or old.in_stock != new.in_stock:
                want.add((sku, old.asof, new.asof))
    assert want and {(r.specs_id, r.previous_asof, r.new_asof) for r in alerts.collect()} == want
    assert wh.delta("sku_status").count() == spark.read.parquet(f"{tmp_path}/loaded_facts").count()
