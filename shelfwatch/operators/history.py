"""Change detection over the append-only fact history.

Order is always ``status_id`` (load order), never ``asof``. Two shapes recur:

* the **last two** snapshots of every SKU (the alert of one tracking run), a
  ranked window whose ``rank <= 2`` filter Spark turns into a partial
  ``WindowGroupLimit`` before the shuffle, so even a SKU holding a third of
  all facts sends at most two rows per map task;
* **every consecutive pair** (a replay of all runs), computed by
  :func:`with_previous`, which splits each SKU's history into ``status_id``
  ranges so that a hot SKU is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.compare import inventory_changed, is_close, price_changed
from shelfwatch.operators.sequence import range_bounds, range_of, with_sequence
from shelfwatch.schemas import ALERT_COLUMNS, ALERT_DESCRIPTIVE
from shelfwatch.session import fresh_workspace, stored

STATUS_COLUMNS = ["status_id", "specs_id", "original_price", "current_price", "inventory", "in_stock", "asof"]
PAIR_VALUES = ["current_price", "inventory", "in_stock", "asof"]
PAIR_NAMES = {"current_price": "price", "inventory": "inventory", "in_stock": "in_stock", "asof": "asof"}


# --------------------------------------------------------------------------- last two

def last_two_snapshots(status: DataFrame) -> DataFrame:
    """The two highest-``status_id`` rows of every SKU, rank 1 being the newest."""
    w = Window.partitionBy("specs_id").orderBy(F.col("status_id").desc())
    return (
        status.select(*STATUS_COLUMNS)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= 2)
    )


def snapshot_pairs(status: DataFrame) -> DataFrame:
    """Previous and newest snapshot of each SKU with at least two, side by side.

    ``lead`` runs over the already limited rows and reuses their partitioning
    and sort order, so the whole operator costs one shuffle.
    """
    w = Window.partitionBy("specs_id").orderBy(F.col("status_id").desc())
    top = last_two_snapshots(status)
    prev = {c: F.lead(c).over(w) for c in ["status_id"] + PAIR_VALUES}
    return (
        top.select(
            "specs_id", "rank",
            prev["status_id"].alias("previous_status_id"),
            F.col("status_id").alias("new_status_id"),
            *[x for c in PAIR_VALUES for x in (
                prev[c].alias(f"previous_{PAIR_NAMES[c]}"), F.col(c).alias(f"new_{PAIR_NAMES[c]}"))],
        )
        .where((F.col("rank") == 1) & F.col("previous_status_id").isNotNull())
        .drop("rank")
    )


def with_change_flags(pairs: DataFrame) -> DataFrame:
    """Add price_changed, inventory_changed and stock_changed to previous/new pairs."""
    return pairs.select(
        "*",
        price_changed(F.col("previous_price"), F.col("new_price")).alias("price_changed"),
        inventory_changed(F.col("previous_inventory"), F.col("new_inventory")).alias("inventory_changed"),
        (F.col("previous_in_stock") != F.col("new_in_stock")).alias("stock_changed"),
    )


def any_change(df: DataFrame) -> DataFrame:
    return df.where(F.col("price_changed") | F.col("inventory_changed") | F.col("stock_changed"))


def change_filter(status: DataFrame) -> DataFrame:
    """SKUs whose last two snapshots differ, with which of the three values differ."""
    return any_change(with_change_flags(snapshot_pairs(status))).select(
        "specs_id", "previous_status_id", "new_status_id", "price_changed", "inventory_changed", "stock_changed",
    )


ALERT_PAIR_SELECT = [
    "previous_price", "new_price", "previous_inventory", "new_inventory",
    "previous_in_stock", "new_in_stock", "previous_asof", "new_asof",
]


def describe(changes: DataFrame, descriptions: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Attach the seven descriptive columns to change rows (detect on facts, then join)."""
    extra = extra or []
    return changes.join(descriptions.select("specs_id", *ALERT_DESCRIPTIVE), "specs_id").select(
        "specs_id", *ALERT_DESCRIPTIVE, *ALERT_PAIR_SELECT, *extra
    )


def detect_changes(status: DataFrame, descriptions: DataFrame) -> DataFrame:
    """The latest change of every SKU: its last two snapshots, when they differ.

    Any change counts: price up or down, inventory, stock flag.
    ``original_price`` is never compared. A SKU with one snapshot never alerts.
    """
    changed = any_change(with_change_flags(snapshot_pairs(status)))
    return describe(changed, descriptions)


def alert_rows(changes: DataFrame) -> DataFrame:
    """The fifteen message columns of each alert, without the SKU id."""
    return changes.select(*ALERT_COLUMNS)


def alert_directions(changes: DataFrame) -> DataFrame:
    """The three documented triggers of each alert: price drop, back in stock, inventory drop."""
    price_drop = (F.col("new_price") < F.col("previous_price")) & ~is_close(F.col("previous_price"), F.col("new_price"))
    price_drop = price_drop & ~F.isnan("new_price") & ~F.isnan("previous_price")
    back = (~F.col("previous_in_stock")) & F.col("new_in_stock")
    inv_drop = F.col("new_inventory") < F.col("previous_inventory")
    return changes.select(
        "specs_id",
        F.coalesce(price_drop, F.lit(False)).alias("price_drop"),
        F.coalesce(back, F.lit(False)).alias("back_in_stock"),
        F.coalesce(inv_drop, F.lit(False)).alias("inventory_drop"),
    )


def readme_alerts(changes: DataFrame) -> DataFrame:
    """Only the documented alerts: a price drop, a restock or an inventory drop."""
    flags = alert_directions(changes)
    cols = changes.columns
    return (
        changes.join(flags, "specs_id")
        .where(F.col("price_drop") | F.col("back_in_stock") | F.col("inventory_drop"))
        .select(*cols)
    )


def specs_with_history(status: DataFrame) -> DataFrame:
    """SKUs with two or more snapshots and their snapshot count (partial aggregate)."""
    return (
        status.groupBy("specs_id").agg(F.count(F.lit(1)).alias("snapshots"))
        .where(F.col("snapshots") >= 2)
    )


def latest_snapshot(status: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Current state of every described SKU: its highest-``status_id`` row."""
    w = Window.partitionBy("specs_id").orderBy(F.col("status_id").desc())
    newest = status.select(*STATUS_COLUMNS).withColumn("rank", F.row_number().over(w)).where("rank = 1")
    return newest.join(descriptions.select("specs_id", *ALERT_DESCRIPTIVE), "specs_id").select(
        "specs_id", "status_id", *ALERT_DESCRIPTIVE,
        "original_price", "current_price", "inventory", "in_stock", "asof",
    )


# --------------------------------------------------------------------------- every pair

def with_previous(status: DataFrame, columns: list[str], buckets: int | None = None) -> DataFrame:
    """Every fact that has an earlier fact of its SKU, with that predecessor's columns.

    The predecessor is the next lower ``status_id`` of the same ``specs_id``.
    A plain ``lag`` partitioned by ``specs_id`` would sort a hot SKU in one
    task. Instead each SKU's history is cut into ``status_id`` ranges: ``lag``
    runs per (SKU, range), and the first row of a range takes the last row of
    the SKU's nearest earlier non-empty range, found with a window over the
    small table of range ends. Results equal the plain ``lag`` exactly.

    Output: every input column plus ``previous_<c>`` for each of ``columns``
    (``previous_status_id`` always included).
    """
    spark = status.sparkSession
    if buckets is None:
        buckets = max(8, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    cols = ["status_id"] + [c for c in columns if c != "status_id"]
    bounds = range_bounds(status, F.col("status_id"), buckets) or []
    staged = status.withColumn("_bucket", range_of(F.col("status_id"), bounds))
    w = Window.partitionBy("specs_id", "_bucket").orderBy("status_id")
    framed = staged.select(
        "*",
        F.lag(F.struct(*cols)).over(w).alias("_prev"),
        F.lead("status_id").over(w).alias("_next_id"),
    )
    inner = framed.where(F.col("_prev").isNotNull())
    firsts = framed.where(F.col("_prev").isNull()).drop("_prev")
    ends = framed.where(F.col("_next_id").isNull()).select("specs_id", "_bucket", F.struct(*cols).alias("_last"))
    wb = Window.partitionBy("specs_id").orderBy("_bucket")
    carry = ends.select("specs_id", "_bucket", F.lag("_last").over(wb).alias("_prev")).where(
        F.col("_prev").isNotNull())
    crossed = firsts.join(carry, ["specs_id", "_bucket"])
    out_cols = [c for c in status.columns]
    prev_sel = [F.col(f"_prev.{c}").alias(f"previous_{c}") for c in cols]
    return (
        inner.select(*out_cols, *prev_sel)
        .unionByName(crossed.select(*out_cols, *prev_sel))
    )


def consecutive_pairs(status: DataFrame, buckets: int | None = None) -> DataFrame:
    """Every consecutive pair of facts of one SKU in ``status_id`` order, as previous/new columns."""
    prev = with_previous(status.select(*STATUS_COLUMNS), PAIR_VALUES, buckets)
    return prev.select(
        "specs_id", "previous_status_id", F.col("status_id").alias("new_status_id"),
        *[x for c in PAIR_VALUES for x in (
            F.col(f"previous_{c}").alias(f"previous_{PAIR_NAMES[c]}"), F.col(c).alias(f"new_{PAIR_NAMES[c]}"))],
    )


STREAM_CHANGE_COLUMNS = [
    "specs_id", "previous_status_id", "new_status_id", "previous_price", "new_price",
    "previous_inventory", "new_inventory", "previous_in_stock", "new_in_stock", "previous_asof", "new_asof",
]


def change_pairs(status: DataFrame, buckets: int | None = None) -> DataFrame:
    """Every consecutive pair that differs, without descriptive columns."""
    return any_change(with_change_flags(consecutive_pairs(status, buckets))).select(*STREAM_CHANGE_COLUMNS)


def change_history(status: DataFrame, descriptions: DataFrame, buckets: int | None = None) -> DataFrame:
    """Every alert that one tracking run per snapshot would have raised."""
    return describe(change_pairs(status, buckets), descriptions, ["previous_status_id", "new_status_id"])


def price_equality(status: DataFrame, buckets: int | None = None) -> DataFrame:
    """Each fact's current price against its predecessor's, within the alert tolerance."""
    prev = with_previous(status.select(*STATUS_COLUMNS), ["current_price"], buckets)
    return prev.select(
        "status_id", "previous_status_id", "specs_id",
        F.col("previous_current_price").alias("previous_price"), "current_price",
        F.coalesce(is_close(F.col("previous_current_price"), F.col("current_price")), F.lit(False)).alias(
            "price_equal"),
    )


def inventory_changes(status: DataFrame, buckets: int | None = None) -> DataFrame:
    """Each fact's inventory against its predecessor's, null treated as a value."""
    prev = with_previous(status.select(*STATUS_COLUMNS), ["inventory"], buckets)
    return prev.select(
        "status_id", "specs_id", "previous_inventory", "inventory",
        inventory_changed(F.col("previous_inventory"), F.col("inventory")).alias("inventory_changed"),
    )


def status_order_anomalies(status: DataFrame, buckets: int | None = None) -> DataFrame:
    """Facts whose fetch time is earlier than their predecessor's: loaded late."""
    prev = with_previous(status.select(*STATUS_COLUMNS), ["asof"], buckets)
    return prev.where(F.col("asof") < F.col("previous_asof")).select(
        "status_id", "specs_id", "previous_status_id", "asof", "previous_asof")


# --------------------------------------------------------------------------- reports

LIFECYCLE_COLUMNS = [
    "specs_id", "platform", "name", "color", "size", "first_asof", "last_asof", "snapshots", "changes",
    "current_price", "inventory", "in_stock",
]


def sku_lifecycle(status: DataFrame, descriptions: DataFrame, buckets: int | None = None) -> DataFrame:
    """Per described SKU: first and last fetch time, snapshots, changes, and its current state.

    Counts and the newest row (``max_by`` on ``status_id``) combine partially
    before the shuffle; changes come from the range-split pair replay, so a
    hot SKU never lands in one task.
    """
    per_sku = status.groupBy("specs_id").agg(
        F.min("asof").alias("first_asof"), F.max("asof").alias("last_asof"),
        F.count(F.lit(1)).alias("snapshots"),
        F.max_by(F.struct("current_price", "inventory", "in_stock"), "status_id").alias("_now"),
    )
    changes = change_pairs(status, buckets).groupBy("specs_id").agg(F.count(F.lit(1)).alias("changes"))
    return (
        per_sku.join(changes, "specs_id", "left")
        .join(descriptions.select("specs_id", "platform", "name", "color", "size"), "specs_id")
        .select("specs_id", "platform", "name", "color", "size", "first_asof", "last_asof", "snapshots",
                F.coalesce("changes", F.lit(0)).alias("changes"),
                F.col("_now.current_price").alias("current_price"), F.col("_now.inventory").alias("inventory"),
                F.col("_now.in_stock").alias("in_stock"))
    )


def price_drop_report(changes: DataFrame, min_share: float = 0.1) -> DataFrame:
    """Latest changes whose current price fell by at least ``min_share`` of the previous price."""
    share = F.lit(1.0) - F.col("new_price") / F.col("previous_price")
    return changes.where(
        (F.col("previous_price") > 0) & ~F.isnan("previous_price") & ~F.isnan("new_price")
        & (F.col("new_price") <= F.col("previous_price") * F.lit(1.0 - min_share))
    ).select("specs_id", "platform", "name", "brand", "url", "color", "size", "previous_price", "new_price",
             share.alias("drop_share"), "previous_asof", "new_asof")


RESTOCK_COLUMNS = [
    "specs_id", "platform", "name", "color", "size", "restock_status_id", "sold_out_since", "restocked_at",
    "sold_out_hours",
]


def restock_report(status: DataFrame, descriptions: DataFrame, buckets: int | None = None) -> DataFrame:
    """Every return to stock, with when the SKU sold out and for how many hours.

    Stock flips are the consecutive pairs whose ``in_stock`` differs; a
    restock's sell-out time is the fetch time of the flip before it, or the
    SKU's first fetch time when it was sold out from its first sighting.
    Both steps use the range-split pair replay, so hot SKUs spread.
    """
    pairs = consecutive_pairs(status.select(*STATUS_COLUMNS), buckets)
    flips = pairs.where(F.col("previous_in_stock") != F.col("new_in_stock")).select(
        "specs_id", F.col("new_status_id").alias("status_id"), "new_in_stock", F.col("new_asof").alias("asof"))
    with_prior = with_previous(flips, ["asof"], buckets)
    first_flips = flips.join(with_prior.select("status_id"), "status_id", "left_anti")
    first_seen = status.groupBy("specs_id").agg(F.min_by("asof", "status_id").alias("first_asof"))
    restocks = (
        with_prior.select("specs_id", "status_id", "new_in_stock", "asof", F.col("previous_asof").alias("since"))
        .unionByName(first_flips.select("specs_id", "status_id", "new_in_stock", "asof",
                                        F.lit(None).cast("timestamp_ntz").alias("since")))
        .where(F.col("new_in_stock"))
        .join(first_seen, "specs_id")
        .withColumn("since", F.coalesce("since", "first_asof"))
    )
    hours = (F.unix_micros(F.col("asof").cast("timestamp")) - F.unix_micros(F.col("since").cast("timestamp"))) / 3.6e9
    return restocks.join(descriptions.select("specs_id", "platform", "name", "color", "size"), "specs_id").select(
        "specs_id", "platform", "name", "color", "size", F.col("status_id").alias("restock_status_id"),
        F.col("since").alias("sold_out_since"), F.col("asof").alias("restocked_at"),
        hours.alias("sold_out_hours"),
    )


# --------------------------------------------------------------------------- state at any time

TIMELINE_COLUMNS = ["specs_id", "valid_from", "valid_to", "current_price", "inventory", "in_stock", "snapshots"]


def snapshots_in_fetch_order(status: DataFrame) -> DataFrame:
    """One fact per SKU and fetch time, the one loaded last, numbered in fetch order (``n``, from 1).

    ``status_id`` becomes the fetch time in microseconds, so that the operators
    on consecutive facts follow it instead of the load order.
    """
    values = ["current_price", "inventory", "in_stock"]
    last = status.groupBy("specs_id", "asof").agg(F.max_by(F.struct(*values), "status_id").alias("_v"))
    timed = last.select(F.unix_micros(F.col("asof").cast("timestamp")).alias("status_id"), "specs_id",
                        F.lit(None).cast("double").alias("original_price"), *[F.col(f"_v.{c}").alias(c) for c in values], "asof")
    return with_sequence(timed, ["status_id"], "n", partition_cols=["specs_id"])


def sku_timeline(snapshots: DataFrame, buckets: int | None = None) -> DataFrame:
    """Periods of unchanged price, inventory and stock of every SKU, from :func:`snapshots_in_fetch_order`.

    A period starts with a SKU's first snapshot and with each that differs from the one
    before it. Both the comparison and the search for the next period split a SKU's history into
    ranges of time. The input should be a written table, as it is read several times.
    """
    period = ["specs_id", "status_id", "n", "current_price", "inventory", "in_stock", "asof"]
    changed = change_pairs(snapshots, buckets).select("specs_id", F.col("new_status_id").alias("status_id"))
    starts = snapshots.where("n = 1").select(*period).unionByName(
        snapshots.join(changed, ["specs_id", "status_id"], "left_semi").select(*period))
    # Written once: the search for the next period reads them several times, and each time would compare all snapshots again.
    starts = stored(starts, fresh_workspace(snapshots.sparkSession, "timeline"), "starts")
    # Backwards in time, the next period is the previous one.
    backwards = starts.select("specs_id", (-F.col("status_id")).alias("status_id"), "n", "asof")
    following = with_previous(backwards, ["n", "asof"], buckets).select(
        "specs_id", (-F.col("status_id")).alias("status_id"), F.col("previous_n").alias("next_n"), F.col("previous_asof").alias("valid_to"))
    counts = snapshots.groupBy("specs_id").agg(F.count(F.lit(1)).alias("total"))
    return starts.join(following, ["specs_id", "status_id"], "left").join(counts, "specs_id").select(
        "specs_id", F.col("asof").alias("valid_from"), "valid_to", "current_price", "inventory", "in_stock",
        (F.coalesce("next_n", F.col("total") + 1) - F.col("n")).alias("snapshots"))
