"""Semantic rules of cleaning, validation, loading and change detection on small rows built here."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from shelfwatch import schemas
from shelfwatch.functions import text
from shelfwatch.operators import dimensions, history
from shelfwatch.operators.validate import validate_records
from shelfwatch.operators.warehouse import Warehouse, load_batches

T = [dt.datetime(2026, 12, 1, h) for h in range(6)]


def _status(spark, rows):
    """rows: (status_id, specs_id, current_price, inventory, in_stock, asof)."""
    full = [(sid, spec, None, price, inv, stock, asof) for sid, spec, price, inv, stock, asof in rows]
    return spark.createDataFrame(full, schemas.SKU_STATUS)


def _latest(spark, rows):
    return {r.specs_id: r for r in history.change_filter(_status(spark, rows)).collect()}


def test_any_change_alerts_but_original_price_does_not(spark):
    got = _latest(spark, [
        (1, 10, 4200.0, None, True, T[0]), (2, 10, 4900.0, None, True, T[1]),    # price rise
        (3, 11, 100.0, None, True, T[0]), (4, 11, 100.0, None, False, T[1]),     # sell-out
        (5, 12, 100.0, None, True, T[0]),                                        # first sighting
        (6, 13, 100.0, 2, True, T[0]), (7, 13, 100.0, 2, True, T[1]),            # unchanged
    ])
    assert set(got) == {10, 11}
    assert got[10].price_changed and not got[10].stock_changed
    assert got[11].stock_changed and not got[11].price_changed


def test_only_the_last_two_by_load_order_count(spark):
    got = _latest(spark, [
        (1, 20, 4200.0, None, True, T[0]), (2, 20, 3500.0, None, True, T[1]), (3, 20, 3500.0, None, True, T[2]),
        (10, 21, 100.0, None, True, T[3]), (11, 21, 200.0, None, True, T[0]),  # later load, earlier fetch
    ])
    assert set(got) == {21}
    assert (got[21].previous_status_id, got[21].new_status_id) == (10, 11)
    every = history.change_pairs(_status(spark, [
        (1, 20, 4200.0, None, True, T[0]), (2, 20, 3500.0, None, True, T[1]), (3, 20, 3500.0, None, True, T[2])]))
    assert [(r.previous_status_id, r.new_status_id) for r in every.collect()] == [(1, 2)]


def test_tolerance_scales_with_the_newer_value(spark):
    got = _latest(spark, [
        (1, 30, 99999.0, None, True, T[0]), (2, 30, 100000.0, None, True, T[1]),
        (3, 31, 100000.0, None, True, T[0]), (4, 31, 99999.0, None, True, T[1]),
        (5, 32, float("nan"), None, True, T[0]), (6, 32, float("nan"), None, True, T[1]),
    ])
    assert set(got) == {31, 32}


def test_inventory_null_is_a_value(spark):
    got = _latest(spark, [
        (1, 40, 1.0, None, True, T[0]), (2, 40, 1.0, None, True, T[1]),
        (3, 41, 1.0, None, True, T[0]), (4, 41, 1.0, 2, True, T[1]),
        (5, 42, 1.0, 2, True, T[0]), (6, 42, 1.0, 1, True, T[1]),
        (7, 43, 1.0, 10, True, T[0]), (8, 43, 1.0, None, True, T[1]),
    ])
    assert set(got) == {41, 42, 43} and all(got[k].inventory_changed for k in got)


def test_detection_results_do_not_depend_on_partitioning(spark):
    rows = [(i, i % 7, float(i % 3), None if i % 4 else i % 5, i % 2 == 0, T[i % 6]) for i in range(1, 400)]
    df = _status(spark, rows)
    one = sorted(tuple(r) for r in history.change_pairs(df.repartition(1), buckets=1).collect())
    many = sorted(tuple(r) for r in history.change_pairs(df.repartition(13), buckets=9).collect())
    assert one == many and one


def test_strip_removes_python_whitespace_only(spark):
    padded = " \t\n 　\u001cx y \r"
    df = spark.createDataFrame([(padded,), ("​z﻿",), (None,), ("   ",)], "s STRING")
    got = [r[0] for r in df.select(text.strip(F.col("s"))).collect()]
    assert got == ["x y", "​z﻿", None, ""]


def test_status_texts(spark):
    df = spark.createDataFrame([
        ("runway", "SOLD OUT"), ("runway", " 残り5点 "), ("zozotown", "在庫なし"), ("zozotown", "残り0点"),
        ("runway", ""), ("runway", "残り2点です"), ("runway", "残り７点"), ("zozotown", "SOLD OUT"),
        ("runway", "sold out"), ("mercato", "残り1点"), ("runway", "残り99999999999点"),
    ], "platform STRING, status STRING")
    got = [(r[0], r[1]) for r in df.select(text.stock_flag(F.col("platform"), F.col("status")),
                                           text.inventory_count(F.col("status"))).collect()]
    assert got == [(False, None), (True, 5), (False, None), (True, 0), (True, None), (True, None), (True, 7),
                   (True, None), (True, None), (None, 1), (True, None)]


def test_url_normal_form(spark):
    df = spark.createDataFrame([
        ("http://example.com",), ("HTTPS://Zozo.EXAMPLE:443/a/B?q=1#f",), ("http://h:8080",), ("ftp://h/x",),
        ("not_a_url",), (" https://h/p ",), ("https://h" + "/a" * 1100,), ("https://h?x",),
    ], "u STRING")
    got = [r[0] for r in df.select(text.url_normalize(F.col("u"))).collect()]
    assert got == ["http://example.com/", "https://zozo.example/a/B?q=1#f", "http://h:8080/", None, None,
                   "https://h/p", None, "https://h/?x"]


def _raw(spark, rows):
    cols = ["batch_id", "platform", "run_arg", "asof", "item_id", "name", "brand", "currency", "color", "size",
            "original_price", "current_price", "status"]
    return spark.createDataFrame(rows, schemas.SCRAPED_VARIANTS).select(*cols)


def test_validation_reasons(spark):
    rows = [
        (1, "runway", "0000000001", T[0], None, "N", "B", " JPY\n", "Red", "M", "1,000", "1000", "○"),
        (1, "runway", "0000000001", T[0], None, "N", "B", "JPY", "Red", "M", "NaN", "NaN", "○"),
        (1, "zozotown", "not_a_url", T[0], "9", None, "B", "JPY", "Red", "M", "1.2e4", "１２d", "○"),
        (1, "Runway", "1", T[0], None, "N", "B", "JPY", "Red", "M", "", "5", "○"),
        (1, "zozotown", "https://z.example/g/1", T[0], "", "", "", "", "", "", None, "５００", ""),
    ]
    got = [(r.valid, r.reasons, r.currency, r.original_price, r.current_price)
           for r in validate_records(_raw(spark, rows)).collect()]
    assert got == [
        (False, ["bad_price"], None, None, None),
        (False, ["bad_price"], None, None, None),
        (False, ["bad_price", "bad_url", "null_field"], None, None, None),
        (False, ["bad_price", "bad_url", "null_field", "unknown_platform"], None, None, None),
        (True, [], "", None, 500.0),
    ]


def test_loader_keys_items_by_platform_and_id_and_dedupes_skus(spark):
    seed = tempfile.mkdtemp(prefix="seed-")
    spark.createDataFrame([(1, "runway"), (2, "zozotown")], schemas.PLATFORMS).write.parquet(f"{seed}/platforms.parquet")
    spark.createDataFrame([(1, "A", "n", "b", "JPY", "https://u/1"), (2, "B", "n", "b", "JPY", "https://u/2")],
                          schemas.CATALOG_ITEMS).write.parquet(f"{seed}/catalog_items.parquet")
    spark.createDataFrame([(100, 1, "A", "Red", "M")], schemas.SKU_SPECS).write.parquet(f"{seed}/sku_specs.parquet")
    spark.createDataFrame([(500, 100, 1.0, 1.0, None, True, T[0])], schemas.SKU_STATUS).write.parquet(
        f"{seed}/sku_status.parquet")
    obs = spark.createDataFrame([
        (7, "runway", "B", "first", "b", "JPY", "Blue", "S", 1.0, 1.0, None, True, "https://u/x", T[1], 0),
        (7, "runway", "B", "second", "b", "JPY", "Blue", "S", 1.0, 1.0, None, True, "https://u/x", T[2], 1),
        (7, "runway", "A", "renamed", "b", "JPY", "Red", "M", 2.0, 2.0, None, True, "https://u/1", T[1], 2),
    ], "batch_id BIGINT, platform STRING, item_id STRING, name STRING, brand STRING, currency STRING, "
       "color STRING, size STRING, original_price DOUBLE, current_price DOUBLE, inventory INT, in_stock BOOLEAN, "
       "url STRING, asof TIMESTAMP_NTZ, pos INT")
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), seed_dir=seed).init()
    load_batches(wh, obs, [7], ["pos"])
    items = {(r.platform_id, r.item_id): r.name for r in wh.table("catalog_items").collect()}
    assert items == {(1, "A"): "n", (2, "B"): "n", (1, "B"): "first"}
    specs = wh.delta("sku_specs").collect()
    assert [(r.item_id, r.color, r.size, r.specs_id) for r in specs] == [("B", "Blue", "S", 101)]
    facts = sorted((r.status_id, r.specs_id) for r in wh.delta("sku_status").collect())
    assert facts == [(501, 101), (502, 100), (503, 101)]
    desc = dimensions.sku_descriptions(wh.table("sku_specs"), wh.table("catalog_items"), wh.table("platforms"))
    alerts = history.detect_changes(wh.table("sku_status"), desc).collect()
    assert [(a.specs_id, a.previous_price, a.new_price, a.name) for a in alerts] == [(100, 1.0, 2.0, "n")]
