"""The warehouse: insert-only dimensions and an append-only fact table, loaded batch by batch.

Layout. A warehouse is a folder with one Parquet table per relation
(``platforms``, ``catalog_items``, ``sku_specs``, ``sku_status``, plus
``loaded_facts``, the per-record load result, and ``_loads``, the commit log),
each partitioned by ``batch_id``. An optional *seed* folder holds the tables
as they stood before the first load; it is read, never written.

Repeatable loads. The state "before batch B" is the seed plus every partition
with ``batch_id < B``. Loading B computes its deltas against that state and
overwrites only B's partitions (dynamic partition overwrite), so replaying a
batch rewrites identical rows and an empty batch writes nothing.

Ordered ids. New ids start above every stored id and rise with arrival
(batch, then fetch time, then position); they are numbered by
:func:`shelfwatch.operators.sequence.with_sequence`, which ranks within ranges
of the arrival order in parallel, never in one task.

Several batches load in one pass: each new item and SKU belongs to the first
batch that shows it, and facts are numbered in (batch, fetch time, position)
order, which is exactly what loading them one after another would give.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwatch import schemas
from shelfwatch.operators.sequence import with_sequence
from shelfwatch.sources.tables import read_table

DIMENSIONS = ["platforms", "catalog_items", "sku_specs", "sku_status"]
ITEM_ATTRS = ["name", "brand", "currency", "url"]
SKU_KEY = ["platform_id", "item_id", "color", "size"]
FACT_VALUES = ["original_price", "current_price", "inventory", "in_stock", "asof"]

LOADED_FACTS = T.StructType([
    T.StructField("platform", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("color", T.StringType()),
    T.StructField("size", T.StringType()),
    T.StructField("specs_id", T.LongType()),
    T.StructField("new_specs", T.BooleanType()),
    T.StructField("status_id", T.LongType()),
    T.StructField("original_price", T.DoubleType()),
    T.StructField("current_price", T.DoubleType()),
    T.StructField("inventory", T.IntegerType()),
    T.StructField("in_stock", T.BooleanType()),
    T.StructField("asof", T.TimestampNTZType()),
])

# Commit log: one row per loaded batch with its record count and the largest ids after it.
LOADS_LOG = T.StructType([
    T.StructField("records", T.LongType()),
    T.StructField("top_platform_id", T.LongType()),
    T.StructField("top_specs_id", T.LongType()),
    T.StructField("top_status_id", T.LongType()),
])

TABLE_SCHEMAS = {
    **{name: schemas.TABLES[name] for name in DIMENSIONS},
    "loaded_facts": LOADED_FACTS,
    "_loads": LOADS_LOG,
}

# The newest fact of every SKU after batch ``upto``. Two slots take turns, so that the state before the
# newest batch is still there when that batch runs again.
NEWEST_FACTS = T.StructType([*schemas.SKU_STATUS.fields, T.StructField("upto", T.LongType()),
                             T.StructField("slot", T.IntegerType())])

LOAD_COLUMNS = [f.name for f in LOADED_FACTS.fields]


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])


def mkdirs(spark: SparkSession, path: str) -> None:
    """Create a folder on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)


class Warehouse:
    """Tables of one warehouse folder over an optional read-only seed folder."""

    def __init__(self, spark: SparkSession, root: str, seed_dir: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed_dir = seed_dir

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def init(self) -> "Warehouse":
        """Create every table folder that does not exist yet (nothing else changes)."""
        for name in TABLE_SCHEMAS:
            mkdirs(self.spark, self.path(name))
        return self

    def delta(self, name: str, before: int | None = None, upto: int | None = None) -> DataFrame:
        """Loaded partitions of a table, optionally only batches ``< before`` or ``<= upto``."""
        df = self.spark.read.schema(_with_batch(TABLE_SCHEMAS[name])).parquet(self.path(name))
        if before is not None:
            df = df.where(F.col("batch_id") < F.lit(before))
        if upto is not None:
            df = df.where(F.col("batch_id") <= F.lit(upto))
        return df

    def table(self, name: str, before: int | None = None, upto: int | None = None) -> DataFrame:
        """Seed rows plus loaded rows (batches before ``before``), without ``batch_id``."""
        cols = [f.name for f in TABLE_SCHEMAS[name].fields]
        loaded = self.delta(name, before, upto).select(*cols)
        if self.seed_dir is None or name not in schemas.TABLES:
            return loaded
        return read_table(self.spark, self.seed_dir, name).select(*cols).unionByName(loaded)

    def write(self, name: str, df: DataFrame) -> None:
        """Overwrite exactly the ``batch_id`` partitions present in ``df``."""
        cols = [f.name for f in TABLE_SCHEMAS[name].fields] + ["batch_id"]
        (df.select(*cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.path(name)))

    def committed(self) -> DataFrame:
        """Batches whose load finished, with their record counts."""
        return self.delta("_loads")


def max_id(df: DataFrame, col: str) -> int:
    v = df.agg(F.max(col)).first()[0]
    return int(v) if v is not None else 0


def top_ids(wh: Warehouse, before: int) -> tuple[int, int, int]:
    """Largest platform, SKU and fact ids stored before batch ``before``.

    Read from the commit log when an earlier batch is committed (a tiny
    table), so a load does not scan the fact history; otherwise from the
    tables themselves.
    """
    marks = wh.delta("_loads", before=before).agg(
        F.max("top_platform_id"), F.max("top_specs_id"), F.max("top_status_id")).first()
    if marks[0] is not None:
        return int(marks[0]), int(marks[1]), int(marks[2])
    return (max_id(wh.table("platforms", before=before), "platform_id"),
            max_id(wh.table("sku_specs", before=before), "specs_id"),
            max_id(wh.table("sku_status", before=before), "status_id"))


def load_batches(wh: Warehouse, records: DataFrame, batch_ids: list[int], position: list[str],
                 valid_col: str | None = None) -> None:
    """Load valid observations of the given batches (all after every loaded batch, or a replay).

    ``records`` holds typed observations with ``batch_id``; ``position`` names
    columns that order records of one batch with equal fetch time. With
    ``valid_col``, records are checked ones and only those with the flag set
    load; the flag is applied after the batch is checkpointed, so the checks
    run once and in parallel. Writes the four table deltas, the per-record
    load result and the commit log entries.
    """
    spark = wh.spark
    batch_ids = sorted(batch_ids)
    first = batch_ids[0]
    from shelfwatch.session import shared_dir

    shared_dir(spark)
    # Validation runs once: later steps read the checkpointed records.
    recs = records.where(F.col("batch_id").isin(*batch_ids)).checkpoint(eager=True)
    if valid_col is not None:
        recs = recs.where(F.col(valid_col)).drop(valid_col, "reasons")
    if recs.isEmpty():
        return
    arrival = F.struct("batch_id", "asof", *position)

    top_p, top_s, top_f = top_ids(wh, first)

    # platforms
    stored_p = wh.table("platforms", before=first)
    fresh_p = (
        recs.groupBy("platform").agg(F.min(arrival).alias("_a"))
        .join(stored_p.select("platform"), "platform", "left_anti")
        .select("platform", F.col("_a.batch_id").alias("batch_id"), F.col("_a.asof").alias("_asof"))
    )
    fresh_p = with_sequence(fresh_p, ["batch_id", "_asof", "platform"], "_rank")
    wh.write("platforms", fresh_p.select((F.lit(top_p) + F.col("_rank")).alias("platform_id"), "platform",
                                         "batch_id"))
    all_p = wh.table("platforms", upto=batch_ids[-1]).where(
        F.col("platform_id").isNotNull()).select("platform_id", "platform")
    recs = recs.join(all_p, "platform")

    # items: first record of the first batch that shows the key
    stored_i = wh.table("catalog_items", before=first).select("platform_id", "item_id").distinct()
    fresh_i = (
        recs.groupBy("platform_id", "item_id").agg(F.min(F.struct(
            "batch_id", "asof", *ITEM_ATTRS)).alias("_a"))
        .join(stored_i, ["platform_id", "item_id"], "left_anti")
        .select("platform_id", "item_id", *[F.col(f"_a.{c}").alias(c) for c in ITEM_ATTRS],
                F.col("_a.batch_id").alias("batch_id"))
    )
    wh.write("catalog_items", fresh_i)

    # SKUs: one id per natural key, the smallest when the store has several
    stored_s = wh.table("sku_specs", before=first).groupBy(*SKU_KEY).agg(F.min("specs_id").alias("specs_id"))
    fresh_s = (
        recs.groupBy(*SKU_KEY).agg(F.min(F.struct("batch_id", "asof")).alias("_a"))
        .join(stored_s.select(*SKU_KEY), SKU_KEY, "left_anti")
        .select(*SKU_KEY, F.col("_a.batch_id").alias("batch_id"), F.col("_a.asof").alias("_asof"))
    )
    fresh_s = with_sequence(fresh_s, ["batch_id", "_asof", *SKU_KEY], "_rank")
    wh.write("sku_specs", fresh_s.select((F.lit(top_s) + F.col("_rank")).alias("specs_id"), *SKU_KEY, "batch_id"))
    new_s = wh.delta("sku_specs").where(F.col("batch_id").isin(*batch_ids)).select(
        *SKU_KEY, "specs_id", F.col("batch_id").alias("_inserted_by"))
    ids = stored_s.select(*SKU_KEY, "specs_id", F.lit(None).cast("long").alias("_inserted_by")).unionByName(new_s)

    # facts: every record, numbered after all stored facts in arrival order
    facts = recs.join(ids, SKU_KEY).withColumns({
        "new_specs": F.coalesce(F.col("_inserted_by") == F.col("batch_id"), F.lit(False)),
        "original_price": F.when(~F.isnan("original_price"), F.col("original_price")),
        "current_price": F.when(~F.isnan("current_price"), F.col("current_price")),
    })
    facts = with_sequence(facts, ["batch_id", "asof", *position, "platform", "item_id", "color", "size"], "_rank")
    wh.write("loaded_facts", facts.withColumn("status_id", F.lit(top_f) + F.col("_rank")))
    loaded = wh.delta("loaded_facts").where(F.col("batch_id").isin(*batch_ids))
    wh.write("sku_status", loaded.select("status_id", "specs_id", *FACT_VALUES, "batch_id"))
    wh.write("_loads", commit_marks(wh, loaded, batch_ids, (top_p, top_s, top_f)))


def newest_per_sku(facts: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """The highest-``status_id`` fact of every SKU (per group); combines partially before the shuffle."""
    groups = list(groups or [])
    values = [c for c in schemas.FACT_COLUMNS if c != "specs_id"]
    newest = facts.groupBy(*groups, "specs_id").agg(F.max_by(F.struct("status_id", *values), "status_id").alias("_n"))
    return newest.select(*groups, F.col("_n.status_id").alias("status_id"), "specs_id",
                         *[F.col(f"_n.{c}").alias(c) for c in values])


def _newest_slots(wh: Warehouse) -> tuple[DataFrame, dict[int, int]]:
    mkdirs(wh.spark, wh.path("newest_facts"))
    kept = wh.spark.read.schema(NEWEST_FACTS).parquet(wh.path("newest_facts"))
    return kept, {r["slot"]: r["upto"] for r in kept.groupBy("slot").agg(F.max("upto").alias("upto")).collect()}


def newest_facts(wh: Warehouse, before: int, touched: DataFrame | None = None) -> DataFrame:
    """The newest fact of every SKU (or of the ``touched`` ones) before batch ``before``.

    Reads the kept state and what was loaded since, so the cost doesn't grow with
    the number of earlier batches. Without a state that old, the history is read.
    """
    kept, slots = _newest_slots(wh)
    usable = [(upto, slot) for slot, upto in slots.items() if upto < before]
    columns = schemas.SKU_STATUS.names
    if usable:
        upto, slot = max(usable)
        since = wh.delta("sku_status", before=before).where(F.col("batch_id") > F.lit(upto))
        facts = kept.where(F.col("slot") == slot).select(*columns).unionByName(since.select(*columns))
    else:
        facts = wh.table("sku_status", before=before)
    return newest_per_sku(facts if touched is None else facts.join(touched, "specs_id", "left_semi"))


def keep_newest_facts(wh: Warehouse, batch: int) -> None:
    """Merge the facts loaded up to ``batch`` into the kept state (nothing to do if it is further on)."""
    _, slots = _newest_slots(wh)
    if any(upto > batch for upto in slots.values()):
        return
    older = [(upto, slot) for slot, upto in slots.items() if upto < batch]
    if older:
        loaded = wh.delta("sku_status").where(F.col("batch_id") == F.lit(batch)).select(*schemas.SKU_STATUS.names)
        state = newest_per_sku(newest_facts(wh, batch).select(*loaded.columns).unionByName(loaded))
    else:
        state = newest_per_sku(wh.table("sku_status", before=batch + 1))
    slot = 1 - max(older)[1] if older else 0
    (state.withColumns({"upto": F.lit(batch).cast("long"), "slot": F.lit(slot)}).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("slot").parquet(wh.path("newest_facts")))


def commit_marks(wh: Warehouse, loaded: DataFrame, batch_ids: list[int], tops: tuple[int, int, int]) -> DataFrame:
    """Per loaded batch: its record count and the running largest ids up to and including it."""
    spark = wh.spark
    new_p = wh.delta("platforms").where(F.col("batch_id").isin(*batch_ids)).groupBy("batch_id").agg(
        F.max("platform_id").alias("p"))
    new_s = wh.delta("sku_specs").where(F.col("batch_id").isin(*batch_ids)).groupBy("batch_id").agg(
        F.max("specs_id").alias("s"))
    per_batch = loaded.groupBy("batch_id").agg(F.count(F.lit(1)).alias("records"), F.max("status_id").alias("f"))
    ids = spark.createDataFrame([(b,) for b in batch_ids], "batch_id BIGINT")
    running = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    marks = ids.join(per_batch, "batch_id", "left").join(new_p, "batch_id", "left").join(new_s, "batch_id", "left")
    return marks.where(F.col("records").isNotNull()).select(
        "batch_id", "records",
        F.greatest(F.lit(tops[0]), F.coalesce(F.max("p").over(running), F.lit(tops[0]))).alias("top_platform_id"),
        F.greatest(F.lit(tops[1]), F.coalesce(F.max("s").over(running), F.lit(tops[1]))).alias("top_specs_id"),
        F.greatest(F.lit(tops[2]), F.coalesce(F.max("f").over(running), F.lit(tops[2]))).alias("top_status_id"),
    )


def pending_batches(wh: Warehouse, records: DataFrame) -> list[int]:
    """Batch ids of ``records`` after the last committed batch, ascending."""
    done = wh.committed().agg(F.max("batch_id")).first()[0]
    ids = records.select("batch_id").distinct()
    if done is not None:
        ids = ids.where(F.col("batch_id") > F.lit(done))
    return sorted(r[0] for r in ids.collect())


def load_in_chunks(wh: Warehouse, records: DataFrame, position: list[str], chunk: int = 256,
                   valid_col: str | None = None) -> list[int]:
    """Load every pending batch in ascending order, ``chunk`` batches per committed pass.

    A stop between passes resumes after the last committed batch.
    """
    pending = pending_batches(wh, records)
    for i in range(0, len(pending), chunk):
        load_batches(wh, records, pending[i:i + chunk], position, valid_col)
    return pending
