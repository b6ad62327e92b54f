"""Dense, ordered sequence numbers without a single-partition window.

Surrogate ids must rise in arrival order. ``row_number()`` over an unpartitioned
window would move every row to one task. Instead Spark range-partitions the rows
by their whole order, each task numbers its own range, and the small table of
per-range counts gives each range its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwatch.session import fresh_workspace, stored


def _numeric(df: DataFrame, col: str) -> Column:
    dtype = df.schema[col].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(col).cast("timestamp")) if isinstance(dtype, T.TimestampNTZType) else F.unix_micros(F.col(col))
    return F.col(col).cast("long")


def range_bounds(df: DataFrame, key: Column, ranges: int) -> list | None:
    """Cut points splitting ``key`` into about ``ranges`` equally filled ranges (None for no rows).

    Approximate quantiles from one aggregate; the list has fewer than
    ``ranges`` values, so it is small enough to inline as a literal.
    """
    qs = [i / ranges for i in range(1, ranges)]
    row = df.agg(F.percentile_approx(key, qs, 10000).alias("b"), F.count(key).alias("n")).first()
    if not row["n"]:
        return None
    return sorted(set(row["b"] or []))


def range_of(key: Column, bounds: list) -> Column:
    """Index of the range holding ``key``: how many cut points are at or below it.

    A binary search over the cut points, which form one constant array: twice
    as many ranges cost one more step per row. A null key is in range 0.
    """
    if not bounds:
        return F.lit(0).cast("long")
    cuts = F.array(*[F.lit(b) for b in bounds])
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(
        steps, F.lit(0),
        lambda at, step: F.when(F.get(cuts, at + step - 1) <= key, at + step).otherwise(at),
    ).cast("long")


def with_sequence(df: DataFrame, order_cols: list, out: str, start: int = 1,
                  ranges: int | None = None, partition_cols: list[str] | None = None) -> DataFrame:
    """Add ``out`` = ``start`` + 0-based rank of the row in ``order_cols`` order.

    ``order_cols`` should make the order total; ranges are cut on all of them, so
    rows that share the leading column still spread over many tasks. ``df`` is
    computed once and written to the shared checkpoint folder in that order.
    With ``partition_cols`` numbering restarts in every group.
    """
    if partition_cols:
        return _with_group_sequence(df, order_cols, out, start, ranges, list(partition_cols))
    spark = df.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = df.repartitionByRange(ranges, *order_cols).sortWithinPartitions(*order_cols).withColumn(
        "_place", F.monotonically_increasing_id())
    # An id holds the range in its upper bits and the row's place within the range in the lower 33.
    placed = stored(placed, fresh_workspace(spark, "sequence"), "rows").withColumns({
        "_range": F.shiftright("_place", 33), "_place": F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))})
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return placed.join(F.broadcast(offsets), "_range").withColumn(
        out, F.lit(start).cast("long") + F.col("_offset") + F.col("_place")).drop("_range", "_place", "_offset")


def _with_group_sequence(df: DataFrame, order_cols: list, out: str, start: int, ranges: int | None,
                         groups: list[str]) -> DataFrame:
    """Numbers within groups. Large groups are cut into ranges of the first order column, a number or timestamp."""
    if ranges is None:
        ranges = max(8, 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    staged = df.withColumn("_seq_key", _numeric(df, order_cols[0]))
    bounds = range_bounds(staged, F.col("_seq_key"), ranges)
    if bounds is None:
        return df.withColumn(out, F.lit(None).cast("long")).where(F.lit(False))
    staged = staged.withColumn("_seq_range", range_of(F.col("_seq_key"), bounds))
    counts = staged.groupBy(*groups, "_seq_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_seq_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *groups, "_seq_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    w = Window.partitionBy(*groups, "_seq_range").orderBy(*order_cols)
    return (
        staged.withColumn("_rn", F.row_number().over(w)).join(offsets, [*groups, "_seq_range"])
        .withColumn(out, (F.lit(start - 1) + F.col("_offset") + F.col("_rn")).cast("long"))
        .drop("_seq_key", "_seq_range", "_rn", "_offset")
    )


def running_max_before(df: DataFrame, order_col: str, value_col: str, out: str,
                       ranges: int | None = None) -> DataFrame:
    """Add ``out`` = max of ``value_col`` over all rows with a smaller ``order_col`` (null for none).

    ``order_col`` must be numeric and unique. Rows are cut into ``order_col``
    ranges; within a range a window takes the running maximum, and the maximum
    of all earlier ranges comes from the small table of per-range maxima.
    """
    spark = df.sparkSession
    if ranges is None:
        ranges = max(8, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    bounds = range_bounds(df, F.col(order_col), ranges)
    if bounds is None:
        return df.withColumn(out, F.lit(None).cast(df.schema[value_col].dataType))
    staged = df.withColumn("_rm_range", range_of(F.col(order_col), bounds))
    maxima = staged.groupBy("_rm_range").agg(F.max(value_col).alias("_rm_max"))
    carried = maxima.select(
        "_rm_range",
        F.max("_rm_max").over(Window.orderBy("_rm_range").rowsBetween(Window.unboundedPreceding, -1)).alias("_rm_carry"),
    )
    w = Window.partitionBy("_rm_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return (
        staged.withColumn("_rm_inner", F.max(value_col).over(w))
        .join(F.broadcast(carried), "_rm_range")
        .withColumn(out, F.greatest("_rm_inner", "_rm_carry"))
        .drop("_rm_range", "_rm_inner", "_rm_carry")
    )
