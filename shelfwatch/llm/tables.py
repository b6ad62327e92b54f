"""Small helpers that the jobs of this package share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.session import fresh_workspace

# Arrow batches are cut by size, so that a few very long texts don't fill a worker.
BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
    "spark.sql.execution.arrow.maxRecordsPerBatch": "4096",
}
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def bounded_batches(spark: SparkSession) -> None:
    for key, value in BATCH_CONF.items():
        spark.conf.set(key, value)


def row_key(id_col: str, text_col: str) -> Column:
    """Tells rows apart by id and text; null ids compare equal, and equal rows are alike anyway."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))


class Workspace:
    """Intermediate tables of one job, in a new folder under the shared checkpoint folder."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.path = fresh_workspace(spark, label)
        self.written: set[str] = set()

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and read it back: lost executors cost no recomputation, and its shuffle files can go."""
        before = self.spark.conf.get(CLEANUP, None)
        self.spark.conf.set(CLEANUP, "true")
        try:
            df.write.parquet(f"{self.path}/{name}")
            self.written.add(name)
        finally:
            if before is None:
                self.spark.conf.unset(CLEANUP)
            else:
                self.spark.conf.set(CLEANUP, before)
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def drop(self, *names: str) -> None:
        """Delete tables that ``keep`` wrote and that nothing still to run reads."""
        jvm = self.spark.sparkContext._jvm
        for name in self.written.intersection(names):
            table = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
            table.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(table, True)
            self.written.discard(name)


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Apply ``function`` to each Arrow batch of ``df``."""
    bounded_batches(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = function(batch)
            if out is not None:
                yield out

    return df.mapInArrow(run, schema)
