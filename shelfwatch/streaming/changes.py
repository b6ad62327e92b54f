"""Change detection as a stream over arriving fact rows.

Each SKU's last snapshot is kept as streaming state with
``applyInPandasWithState``. A state call costs about as much for one SKU as for
a thousand, so SKUs are dealt into a fixed number of buckets by a hash of their id, and a
bucket's state holds the last snapshot of each of its SKUs. A micro-batch's rows
of a bucket are sorted by SKU and ``status_id``, and every consecutive pair of one
SKU that differs is emitted once, in append mode. A row at or below its SKU's
stored id arrived late (or twice): it is passed on as a mark without a previous id,
and the changes of just the marked SKUs are computed again from the stored facts when
the stream has caught up. No state expires: evicting a SKU would turn its next
change into a first sighting. Micro-batches take files up to a number of bytes, so that
many small files cost no more than a few large ones and a call's rows stay bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from shelfwatch import schemas
from shelfwatch.functions.compare import ABS_TOL, REL_TOL
from shelfwatch.operators import digest, history
from shelfwatch.session import apply_job_conf, fresh_workspace, ship_by_value, stored
from shelfwatch.sources.tables import read_file_stream, stream_source

CHANGE_SCHEMA = (
    "specs_id BIGINT, previous_status_id BIGINT, new_status_id BIGINT, previous_price DOUBLE, new_price DOUBLE, "
    "previous_inventory INT, new_inventory INT, previous_in_stock BOOLEAN, new_in_stock BOOLEAN, "
    "previous_asof TIMESTAMP_NTZ, new_asof TIMESTAMP_NTZ"
)
STATE_SCHEMA = "snapshots BINARY"
# One SKU's last snapshot in the state of its bucket.
SNAPSHOT = [("specs_id", "i8"), ("status_id", "i8"), ("price", "f8"), ("inventory", "f8"), ("inventory_null", "?"),
            ("in_stock", "?"), ("asof", "M8[us]")]
# A stream's checkpoint is bound to the number of buckets.
BUCKETS = 1024
CHANGE_COLUMNS = [c.split()[0] for c in CHANGE_SCHEMA.split(", ")]


def _close(a, b):
    """Vectorised tolerance test, newer value ``b``; NaN equals nothing."""
    import numpy as np

    with np.errstate(invalid="ignore"):
        return np.abs(a - b) <= ABS_TOL + REL_TOL * np.abs(b)


def _snapshots(frame):
    """Fact rows as an array of snapshots."""
    import numpy as np

    rows = np.empty(len(frame), dtype=SNAPSHOT)
    rows["specs_id"] = frame["specs_id"].astype("int64")
    rows["status_id"] = frame["status_id"].astype("int64")
    rows["price"] = frame["current_price"].to_numpy(dtype="float64")
    rows["inventory"] = frame["inventory"].to_numpy(dtype="float64", na_value=np.nan)
    rows["inventory_null"] = frame["inventory"].isna()
    rows["in_stock"] = frame["in_stock"].to_numpy(dtype=bool)
    rows["asof"] = frame["asof"].to_numpy()
    return rows


def emit_changes(key, chunks, state):
    """State function: consecutive pairs of each SKU of a bucket that differ, continuing from the stored snapshots."""
    import numpy as np
    import pandas as pd

    rows = np.concatenate([_snapshots(frame) for frame in chunks])
    if state.exists:
        last = np.frombuffer(state.get[0], dtype=SNAPSHOT)
        at = np.minimum(np.searchsorted(last["specs_id"], rows["specs_id"]), len(last) - 1)
        late = (last["specs_id"][at] == rows["specs_id"]) & (rows["status_id"] <= last["status_id"][at])
        if late.any():
            first = pd.DataFrame({c: rows[c][late] for c in ("specs_id", "status_id")}).groupby("specs_id", as_index=False).min()
            mark = {c: [None] * len(first) for c in CHANGE_COLUMNS}
            yield pd.DataFrame(mark | {"specs_id": first["specs_id"], "new_status_id": first["status_id"]})
        rows = np.concatenate([last, rows[~late]])
    rows = rows[np.lexsort((rows["status_id"], rows["specs_id"]))]
    same_sku = rows["specs_id"][:-1] == rows["specs_id"][1:]
    state.update((rows[np.append(~same_sku, True)].tobytes(),))
    old, new = rows[:-1][same_sku], rows[1:][same_sku]
    one_null = old["inventory_null"] ^ new["inventory_null"]
    both_null = old["inventory_null"] & new["inventory_null"]
    changed = (~_close(old["price"], new["price"]) | one_null | (~both_null & ~_close(old["inventory"], new["inventory"]))
               | (old["in_stock"] != new["in_stock"]))
    if not changed.any():
        return
    old, new = old[changed], new[changed]

    def inventory(side):
        return pd.Series(np.where(side["inventory_null"], 0, side["inventory"]).astype("int32")).astype("Int32").mask(
            side["inventory_null"])

    yield pd.DataFrame({
        "specs_id": new["specs_id"], "previous_status_id": old["status_id"], "new_status_id": new["status_id"],
        "previous_price": old["price"], "new_price": new["price"],
        "previous_inventory": inventory(old), "new_inventory": inventory(new),
        "previous_in_stock": old["in_stock"], "new_in_stock": new["in_stock"],
        "previous_asof": old["asof"], "new_asof": new["asof"],
    })


def change_stream(facts: DataFrame) -> DataFrame:
    """The stream of changes of a stream of fact rows."""
    import sys

    ship_by_value(sys.modules[__name__])
    cols = ["status_id", "specs_id", "current_price", "inventory", "in_stock", "asof"]
    bucket = F.pmod(F.xxhash64("specs_id"), F.lit(BUCKETS))
    return facts.select(*cols, bucket.alias("bucket")).groupBy("bucket").applyInPandasWithState(
        emit_changes, CHANGE_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def read_fact_stream(spark: SparkSession, source: tuple[str, str], files_per_trigger: int | None = None) -> DataFrame:
    """Fact files landing in ``source`` = (folder, file pattern), a bounded amount per micro-batch."""
    return read_file_stream(spark, source, schemas.SKU_STATUS, files_per_trigger)


def late_changes(spark: SparkSession, source: tuple[str, str], emitted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The SKUs that ``emitted`` marks for late facts, and all their changes, computed from the stored facts.

    The SKUs are written first: as long as they are few, no join with them shuffles the facts or the changes.
    """
    out = fresh_workspace(spark, "late-facts")
    late = stored(emitted.where("previous_status_id is null").select("specs_id").distinct(), out, "skus")
    folder, pattern = source
    facts = spark.read.schema(schemas.SKU_STATUS).option("pathGlobFilter", pattern).parquet(folder)
    facts = facts.join(late, "specs_id", "left_semi").dropDuplicates(["status_id"])
    again = history.change_pairs(stored(facts, out, "facts"))
    return late, again.select(*CHANGE_COLUMNS)


def run_change_stream(spark: SparkSession, source: tuple[str, str], out_dir: str,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Process every fact file of ``source`` (until caught up) into a change table under ``out_dir``.

    Restarting with the same ``out_dir`` resumes from its checkpoint.
    """
    apply_job_conf(spark)
    query = (
        change_stream(read_fact_stream(spark, source, files_per_trigger))
        .writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .option("path", f"{out_dir}/changes")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    emitted = spark.read.schema(CHANGE_SCHEMA).parquet(f"{out_dir}/changes")
    late, again = late_changes(spark, source, emitted)
    return emitted.join(late, "specs_id", "left_anti").select(*CHANGE_COLUMNS).unionByName(again)


def stream_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of the stored fact table, computed as a stream."""
    out = fresh_workspace(spark, "change-stream")
    return run_change_stream(spark, stream_source(spark, tables_dir, "sku_status"), out)


def stream_outbox(spark: SparkSession, tables_dir: str, address: str = "alerts@example.com") -> DataFrame:
    """One digest of described changes per micro-batch, and a last one for changes that only late facts show.

    A late fact can also split a change that an earlier micro-batch found. So the
    messages are written once the stream has caught up, and hold every change of
    the stored facts exactly once.
    """
    from shelfwatch.operators.dimensions import sku_descriptions
    from shelfwatch.operators.warehouse import mkdirs
    from shelfwatch.sources.tables import Tables

    apply_job_conf(spark)
    t = Tables(spark, tables_dir)
    out = fresh_workspace(spark, "outbox-stream")
    source = stream_source(spark, tables_dir, "sku_status")

    def keep(batch: DataFrame, epoch: int) -> None:
        (batch.withColumn("epoch", F.lit(epoch)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch").parquet(f"{out}/changes"))

    query = (
        change_stream(read_fact_stream(spark, source))
        .writeStream.foreachBatch(keep).option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    mkdirs(spark, f"{out}/changes")
    emitted = spark.read.schema(f"{CHANGE_SCHEMA}, epoch BIGINT").parquet(f"{out}/changes")
    late, again = late_changes(spark, source, emitted)
    last = emitted.agg(F.max("epoch")).first()[0] or 0
    pair = ["specs_id", "previous_status_id", "new_status_id"]
    again = again.join(emitted.select(*pair, "epoch"), pair, "left").withColumn("epoch", F.coalesce("epoch", F.lit(last + 1)))
    changes = emitted.join(late, "specs_id", "left_anti").unionByName(again)
    desc = sku_descriptions(t.sku_specs, t.catalog_items, t.platforms)
    described = stored(history.describe(changes, desc, ["epoch"]), out, "described")
    messages = digest.alert_outbox(described, address, group_cols=["epoch"])
    return stored(messages.select("sender", "recipient", "subject", "alert_count", "body_html", "epoch"), out, "outbox")
