"""Streaming ingestion of landed page files and of the raw variant feed.

Every stream reads files with an explicit schema and processes each
micro-batch with ``foreachBatch``. A micro-batch's outputs are written into
partitions named by its epoch with dynamic partition overwrite, so a batch
replayed after a failure rewrites the same rows; pages walked in earlier epochs
are dropped with an anti-join on ``page_id``, so a file delivered twice adds
nothing. That join comes after the walk and shuffles only compact fields; neither
markup nor the earlier ids pass through the driver. The checkpoint folder records which
files each epoch took.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch import schemas
from shelfwatch.operators import extract
from shelfwatch.operators.warehouse import Warehouse, load_batches, mkdirs
from shelfwatch.session import apply_job_conf, fresh_workspace, stored
from shelfwatch.sources.tables import read_file_stream, stream_source

QUARANTINE_SCHEMA = "page_id BIGINT, platform STRING, run_arg STRING, asof TIMESTAMP_NTZ, reason STRING, epoch BIGINT"


def _write_epoch(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(path)


def read_page_stream(spark: SparkSession, source: tuple[str, str], files_per_trigger: int | None = None) -> DataFrame:
    """Page files landing in ``source`` = (folder, file pattern), with the fixed page schema."""
    return read_file_stream(spark, source, schemas.PRODUCT_PAGES, files_per_trigger)


def _new_pages(spark: SparkSession, batch: DataFrame, out: str, epoch: int) -> DataFrame:
    """Walked fields of this micro-batch's pages that no earlier epoch had (by page_id), written once."""
    seen = spark.read.schema("page_id BIGINT, epoch BIGINT").parquet(f"{out}/_walked").where(
        F.col("epoch") < F.lit(epoch))
    fresh = extract.staged_pages(batch).join(seen.select("page_id").hint("merge"), "page_id", "left_anti")
    _write_epoch(fresh.withColumn("epoch", F.lit(epoch)), f"{out}/_walked")
    return spark.read.schema(fresh.schema.add("epoch", "long")).parquet(f"{out}/_walked").where(F.col("epoch") == epoch).drop("epoch")


def run_page_stream(spark: SparkSession, source: tuple[str, str], out: str, files_per_trigger: int | None = None) -> str:
    """Observations and quarantined pages of every landed page file, exactly once per page_id."""
    apply_job_conf(spark)
    for name in ("_walked", "observations", "page_quarantine"):
        mkdirs(spark, f"{out}/{name}")

    def process(batch: DataFrame, epoch: int) -> None:
        fields = _new_pages(spark, batch, out, epoch)
        obs, quarantine = extract.split_staged(fields, checked_path=f"{out}/_checked/epoch={epoch}")
        _write_epoch(obs.withColumn("epoch", F.lit(epoch)), f"{out}/observations")
        _write_epoch(quarantine.withColumn("epoch", F.lit(epoch)), f"{out}/page_quarantine")

    query = (
        read_page_stream(spark, source, files_per_trigger).writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return out


OBS_SCHEMA = (
    "page_id BIGINT, variant_pos INT, platform STRING, item_id STRING, name STRING, brand STRING, currency STRING, "
    "color STRING, size STRING, original_price DOUBLE, current_price DOUBLE, inventory INT, in_stock BOOLEAN, "
    "url STRING, asof TIMESTAMP_NTZ, run_id BIGINT, epoch BIGINT"
)


def stream_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_page_stream(spark, stream_source(spark, tables_dir, "product_pages"), fresh_workspace(spark, "page-stream"))
    return spark.read.schema(OBS_SCHEMA).parquet(f"{out}/observations").select(*extract.OBSERVATION_OUT)


def stream_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_page_stream(spark, stream_source(spark, tables_dir, "product_pages"), fresh_workspace(spark, "page-stream"))
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{out}/page_quarantine").select(
        *extract.QUARANTINE_COLUMNS)


# Step between the first warehouse batches of two epochs; an epoch has one batch per file, and far fewer files.
CYCLES_PER_EPOCH = 1 << 20


def stream_ingest(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None,
                  address: str = "alerts@example.com", files_per_trigger: int = 64) -> DataFrame:
    """One tracking cycle per landed page file, into a warehouse seeded with the stored tables.

    A file's new pages become observations (failures quarantined), load as a warehouse
    batch of their own, and the SKUs they touch are checked for changes; alerts
    and an outbox message per file with alerts are written. The cycles of a
    micro-batch's files run in one pass, with the outcome of running them one after
    another in order of arrival. Returns the alerts of all cycles.
    """
    from shelfwatch.plans.cycle import ALERTS_SCHEMA, read_run_table, write_alerts, write_run_table

    apply_job_conf(spark)
    wh = Warehouse(spark, warehouse_dir or fresh_workspace(spark, "ingest-stream"), seed_dir=tables_dir).init()
    out = wh.root
    mkdirs(spark, f"{out}/_walked")
    mkdirs(spark, f"{out}/alerts")

    def cycle(batch: DataFrame, epoch: int) -> None:
        first_file = F.min(F.struct("arrived", "file")).alias("first")
        arrivals = stored(batch.groupBy("page_id").agg(first_file).select("page_id", "first.*"), out, f"_arrivals/epoch={epoch}")
        files = sorted(tuple(r) for r in arrivals.select("arrived", "file").distinct().collect())
        keys = [epoch * CYCLES_PER_EPOCH + i + 1 for i in range(len(files))]
        numbers = spark.createDataFrame([(file, key) for (_, file), key in zip(files, keys)], "file STRING, batch_id BIGINT")
        cycles = arrivals.join(F.broadcast(numbers), "file").select("page_id", "batch_id")
        fields = _new_pages(spark, batch, out, epoch)
        obs, quarantine = extract.split_staged(fields, checked_path=f"{out}/_checked/epoch={epoch}")
        write_run_table(quarantine.join(cycles, "page_id"), wh.path("page_quarantine"))
        load_batches(wh, obs.join(cycles, "page_id"), keys, ["page_id", "variant_pos"])
        write_alerts(wh, keys, address)

    landed = read_page_stream(spark, stream_source(spark, tables_dir, "product_pages"), files_per_trigger).select(
        "*", F.col("_metadata.file_modification_time").alias("arrived"), F.col("_metadata.file_path").alias("file"))
    query = (
        landed.writeStream.foreachBatch(cycle)
        .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return read_run_table(spark, wh.path("alerts"), ALERTS_SCHEMA)


def stream_variant_load(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Load the raw variant feed micro-batch by micro-batch; per SKU key, its facts and whether it is new.

    Each epoch loads as warehouse batch ``epoch + 1``; its load is committed in
    the warehouse log, and a replayed epoch overwrites its own partitions.
    """
    from shelfwatch.operators.validate import validate_records
    from shelfwatch.plans.feed import FEED_POSITION

    apply_job_conf(spark)
    wh = Warehouse(spark, warehouse_dir or fresh_workspace(spark, "feed-stream"), seed_dir=tables_dir).init()

    def load(batch: DataFrame, epoch: int) -> None:
        checked = validate_records(batch, keep=["run_arg"]).withColumn("batch_id", F.lit(epoch + 1))
        load_batches(wh, checked, [epoch + 1], FEED_POSITION, valid_col="valid")

    query = (
        read_file_stream(spark, stream_source(spark, tables_dir, "scraped_variants"), schemas.SCRAPED_VARIANTS, files_per_trigger)
        .writeStream.foreachBatch(load).option("checkpointLocation", f"{wh.root}/_checkpoint")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    loaded = wh.delta("loaded_facts")
    return loaded.groupBy("platform", "item_id", "color", "size").agg(
        F.count(F.lit(1)).alias("facts"), F.max("new_specs").alias("new_sku"))
