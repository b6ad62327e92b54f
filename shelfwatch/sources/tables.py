"""Reading the stored tables with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfwatch import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema.

    An explicit schema keeps ``asof`` a naive timestamp and makes a file with
    drifted types fail loudly instead of changing the plan.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


class Tables:
    """The stored tables of one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)


def table_scan(spark: SparkSession, tables_dir: str, name: str = "catalog_items") -> DataFrame:
    """Every row of a stored dimension table with its named columns, copies kept."""
    df = read_table(spark, tables_dir, name)
    return df.select(*[f.name for f in schemas.TABLES[name].fields])


def stream_source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """(folder, file pattern) of a table's files for a file stream source.

    A table that is a folder of part files is that folder. Otherwise its files
    lie in the tables folder (``name.parquet`` or ``name*.parquet`` for landed
    parts). A table without any file raises an error, as its stream would stay
    empty without a sign.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    table = path(table_path(tables_dir, name))
    files = table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(table) and files.getFileStatus(table).isDirectory():
        return table_path(tables_dir, name), "*.parquet"
    if not files.globStatus(path(f"{tables_dir.rstrip('/')}/{name}*.parquet")):
        raise FileNotFoundError(f"no files of table {name} in {tables_dir}")
    return tables_dir.rstrip("/"), f"{name}*.parquet"


# Stored bytes that a micro-batch takes, unless it is to take a number of files.
BYTES_PER_TRIGGER = 256 * 1024 * 1024


def read_file_stream(spark: SparkSession, source: tuple[str, str], schema: T.StructType,
                     files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing in ``source`` = (folder, file pattern) as a stream.

    A micro-batch takes files up to ``BYTES_PER_TRIGGER``, at least one, so the number of
    micro-batches follows the amount of data and not how many files hold it.
    """
    folder, pattern = source
    limit = ("maxBytesPerTrigger", BYTES_PER_TRIGGER) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    return spark.readStream.schema(schema).option(*limit).option("pathGlobFilter", pattern).parquet(folder)
