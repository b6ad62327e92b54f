"""Session construction and shared-folder helpers."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for naive timestamps, AQE for
# runtime join strategy, partition coalescing and skew splitting. Arrow batches are cut
# by size, so that a Python worker holds few pages at a time, however long they are.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName("shelfwatch")
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra)
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings a job needs on an existing session."""
    for key, value in DEFAULT_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    It is read from ``spark.checkpoint.dir``. Only a session that runs in one
    process may have none; a fresh local folder is then created and registered.
    On a cluster that folder would exist on one machine only, so it is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        import tempfile

        path = tempfile.mkdtemp(prefix="shelfwatch-ckpt-")
        spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_workspace(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one job run."""
    root = shared_dir(spark)
    path = f"{root}/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


# Rows that a task of a shuffle takes.
ROWS_PER_TASK = 500_000


@contextmanager
def shuffled_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Shuffle into enough partitions for ``rows`` rows, so that a task's memory doesn't grow with a table.

    Holds for jobs that run inside the ``with`` block. The session's own number is the least;
    Spark merges partitions that turn out small.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(max(int(before), -(-rows // ROWS_PER_TASK))))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def stored(df, folder: str, name: str):
    """Write ``df`` as the table ``name`` in ``folder`` and read it back."""
    df.write.mode("overwrite").parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def ship_by_value(*modules) -> None:
    """Send the code of these modules with each Python task instead of importing it there.

    Executors then need no installed copy of the package for the few steps
    that run Python (the page walk and the streaming state function).
    """
    from pyspark import cloudpickle

    for m in modules:
        cloudpickle.register_pickle_by_value(m)


def spread(df):
    """Round-robin ``df`` over the session's cores if it is stored as a single file.

    A file of one row group is one split and would put CPU-heavy steps (the page
    walk, record validation) into a single task. ``df`` must be a plain scan.
    """
    if len(df.inputFiles()) == 1:
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return df
