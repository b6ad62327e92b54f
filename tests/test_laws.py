"""Laws between jobs: streams equal batch results, replays change nothing, loads equal one-step loads."""

import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfwatch.plans import history as jobs
from shelfwatch.operators import history
from shelfwatch.operators.warehouse import Warehouse, load_batches, load_in_chunks
from shelfwatch.plans import feed, pages
from shelfwatch.sources.tables import read_table
from shelfwatch.streaming import changes, ingest
from tests.compare import spark_rows


def _landing(spark, tables_dir, name, parts):
    """A landing folder holding the table split into ``parts`` files by its first column's order."""
    folder = tempfile.mkdtemp(prefix=f"landing-{name}-")
    df = read_table(spark, tables_dir, name)
    first = df.columns[0]
    df.repartitionByRange(parts, first).write.mode("overwrite").parquet(f"{folder}/all")
    files = sorted(f for f in os.listdir(f"{folder}/all") if f.endswith(".parquet"))
    return folder, [f"{folder}/all/{f}" for f in files]


def _land(files, folder, start=1_700_000_000, prefix=""):
    """Hard-link files into a landing folder with rising modification times (their arrival order)."""
    for i, f in enumerate(files):
        target = f"{folder}/{prefix}{os.path.basename(f)}"
        os.link(f, target)
        os.utime(target, (start + i, start + i))


def _epochs(out):
    return sum(f.isdigit() for f in os.listdir(f"{out}/_checkpoint/commits"))


def test_change_stream_equals_replay_across_restart(spark, sf0001):
    folder, files = _landing(spark, sf0001, "sku_status", 4)
    src = tempfile.mkdtemp(prefix="facts-")
    out = tempfile.mkdtemp(prefix="changes-")
    _land(files[:2], src)
    changes.run_change_stream(spark, (src, "*.parquet"), out)
    _land(files[2:], src, start=1_700_000_100)
    _land(files[:1], src, start=1_700_000_200, prefix="again-")  # a file delivered twice
    streamed = changes.run_change_stream(spark, (src, "*.parquet"), out)
    expected = history.change_pairs(read_table(spark, sf0001, "sku_status"))
    assert spark_rows(streamed.select(*changes.CHANGE_COLUMNS)) == spark_rows(expected.select(*changes.CHANGE_COLUMNS))


def test_many_small_files_share_a_micro_batch(spark, sf0001, tmp_path):
    for name in ("sku_status", "product_pages"):
        read_table(spark, sf0001, name).repartition(6).write.parquet(f"{tmp_path}/{name}")
    streamed = changes.run_change_stream(spark, (f"{tmp_path}/sku_status", "*.parquet"), f"{tmp_path}/changes")
    expected = history.change_pairs(read_table(spark, sf0001, "sku_status"))
    assert spark_rows(streamed) == spark_rows(expected.select(*changes.CHANGE_COLUMNS))
    assert _epochs(f"{tmp_path}/changes") == 1
    ingest.run_page_stream(spark, (f"{tmp_path}/product_pages", "*.parquet"), f"{tmp_path}/pages")
    assert _epochs(f"{tmp_path}/pages") == 1


def test_ingest_runs_one_cycle_per_file_in_shared_passes(spark, sf0001, tmp_path):
    for name in ("platforms", "catalog_items", "sku_specs", "sku_status"):
        read_table(spark, sf0001, name).write.parquet(f"{tmp_path}/{name}.parquet")
    _, files = _landing(spark, sf0001, "product_pages", 3)
    os.mkdir(f"{tmp_path}/product_pages.parquet")
    _land(files, f"{tmp_path}/product_pages.parquet")
    _land(files[:1], f"{tmp_path}/product_pages.parquet", start=1_700_000_100, prefix="again-")
    alerts = {}
    for n in (1, 64):
        out = f"{tmp_path}/warehouse-{n}"
        rows = ingest.stream_ingest(spark, str(tmp_path), out, files_per_trigger=n)
        assert _epochs(out) == (4 if n == 1 else 1)
        order = {b: i for i, b in enumerate(sorted(r[0] for r in rows.select("batch_id").distinct().collect()))}
        alerts[n] = sorted(str((order[r.batch_id], *r[:-1])) for r in rows.collect())
    assert alerts[1] == alerts[64] and len(order) == 3


def test_late_facts_lose_no_change(spark, sf0001):
    """Facts dealt round-robin over the files arrive out of order, with a restart in between."""
    folder = tempfile.mkdtemp(prefix="dealt-")
    read_table(spark, sf0001, "sku_status").repartition(4).write.parquet(f"{folder}/all")
    files = [f"{folder}/all/{f}" for f in os.listdir(f"{folder}/all") if f.endswith(".parquet")]
    assert len(files) == 4
    src, out = tempfile.mkdtemp(prefix="facts-"), tempfile.mkdtemp(prefix="changes-")
    for i, part in enumerate((files[: len(files) // 2], files[len(files) // 2 :])):
        _land(part, src, start=1_700_000_000 + 1000 * i, prefix=f"{i}-")
        streamed = changes.run_change_stream(spark, (src, "*.parquet"), out, files_per_trigger=2)
    expected = history.change_pairs(read_table(spark, sf0001, "sku_status"))
    assert spark_rows(streamed) == spark_rows(expected.select(*changes.CHANGE_COLUMNS))


def test_few_late_facts_shuffle_no_changes(spark, sf0001, tmp_path):
    """The changes of a stream in order are read as they are, without a shuffle to look for late SKUs."""
    read_table(spark, sf0001, "sku_status").write.parquet(f"{tmp_path}/facts")
    emitted = spark.createDataFrame([], changes.CHANGE_SCHEMA)
    late, _ = changes.late_changes(spark, (f"{tmp_path}/facts", "*.parquet"), emitted)
    plan = read_table(spark, sf0001, "sku_status").join(late, "specs_id", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_streams_read_tables_stored_in_parts(spark, sf0001, tmp_path):
    for name in ("sku_status", "sku_specs", "catalog_items", "platforms", "product_pages"):
        read_table(spark, sf0001, name).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    assert spark_rows(changes.stream_changes(spark, str(tmp_path))) == spark_rows(changes.stream_changes(spark, sf0001))
    assert spark_rows(ingest.stream_observations(spark, str(tmp_path))) == spark_rows(pages.pages_to_observations(spark, sf0001))
    with pytest.raises(FileNotFoundError):
        ingest.stream_variant_load(spark, str(tmp_path))


def test_page_stream_equals_batch(spark, sf0001):
    folder, files = _landing(spark, sf0001, "product_pages", 3)
    src = tempfile.mkdtemp(prefix="pages-")
    _land(files, src)
    _land(files[1:2], src, start=1_700_000_100, prefix="again-")
    out = ingest.run_page_stream(spark, (src, "*.parquet"), tempfile.mkdtemp(prefix="page-stream-"))
    got = spark.read.parquet(f"{out}/observations").select(*pages.extract.OBSERVATION_OUT)
    assert spark_rows(got) == spark_rows(pages.pages_to_observations(spark, sf0001))
    quarantined = spark.read.schema(ingest.QUARANTINE_SCHEMA).parquet(f"{out}/page_quarantine").drop("epoch")
    assert spark_rows(quarantined) == spark_rows(pages.page_quarantine(spark, sf0001))


def test_replaying_a_batch_changes_nothing(spark, sf0001):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), seed_dir=sf0001).init()
    records = feed.valid_feed(spark, sf0001)
    batch = feed.latest_batch(spark, sf0001)
    load_batches(wh, records, [batch], feed.FEED_POSITION)
    first = {t: spark_rows(wh.delta(t)) for t in ("platforms", "catalog_items", "sku_specs", "sku_status")}
    load_batches(wh, records, [batch], feed.FEED_POSITION)
    again = {t: spark_rows(wh.delta(t)) for t in first}
    assert first == again
    assert len(first["sku_status"]) == records.where(F.col("batch_id") == batch).count()


def test_chunked_load_equals_one_pass(spark, sf0001):
    records = feed.valid_feed(spark, sf0001)
    one = Warehouse(spark, tempfile.mkdtemp(prefix="wh-one-"), seed_dir=sf0001).init()
    load_in_chunks(one, records, feed.FEED_POSITION, chunk=10_000)
    many = Warehouse(spark, tempfile.mkdtemp(prefix="wh-many-"), seed_dir=sf0001).init()
    load_in_chunks(many, records, feed.FEED_POSITION, chunk=16)
    for table in ("platforms", "catalog_items", "sku_specs", "sku_status", "loaded_facts"):
        assert spark_rows(one.delta(table)) == spark_rows(many.delta(table)), table


def test_restart_resumes_after_last_committed_batch(spark, sf0001):
    records = feed.valid_feed(spark, sf0001)
    root = tempfile.mkdtemp(prefix="wh-restart-")
    wh = Warehouse(spark, root, seed_dir=sf0001).init()
    batches = sorted(r[0] for r in records.select("batch_id").distinct().collect())
    load_batches(wh, records, batches[:5], feed.FEED_POSITION)
    resumed = feed.multi_batch_load(spark, sf0001, warehouse_dir=root)
    fresh = feed.multi_batch_load(spark, sf0001)
    assert spark_rows(resumed) == spark_rows(fresh)


def test_new_ids_rise_above_stored_ones(spark, sf0001):
    added = feed.multi_batch_load(spark, sf0001).collect()
    top = read_table(spark, sf0001, "sku_specs").agg(F.max("specs_id")).first()[0]
    ids = sorted((r.batch_id, r.specs_id) for r in added)
    assert all(i > top for _, i in ids)
    assert [i for _, i in ids] == sorted(i for _, i in ids)
    assert len({r.specs_id for r in added}) == len(added)


def test_latest_of_change_history_is_detect_changes(spark, sf001):
    hist = jobs.change_history(spark, sf001)
    latest = hist.join(
        read_table(spark, sf001, "sku_status").groupBy("specs_id").agg(F.max("status_id").alias("new_status_id")),
        ["specs_id", "new_status_id"]).drop("previous_status_id", "new_status_id")
    assert spark_rows(latest) == spark_rows(jobs.detect_changes(spark, sf001))


def test_detection_plan_limits_before_the_shuffle(spark, sf001):
    plan = jobs.detect_changes(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
