"""Groups of near-duplicate texts by order-preserving MinHash.

1. Equal texts are merged first, whatever their number.
2. Each distinct text gets sketches: of its word shingles, told apart by their
   occurrence, every hash function samples the least few and keeps them in text
   order. Texts that agree in a sketch share a bucket. The sketches respond to
   moved text as well as to changed text, as edit distance does.
3. A bucket is not turned into pairs. Its most central text, the one that meets
   most others over all buckets, is aligned with the rest. Linked texts form one
   class. Buckets that still hold several classes go on with their next central
   text, until a round links few of its pairs. What then is left of mixed
   buckets is compared in blocks of texts, by an index of their shingles, apart
   from blocks that hold one and the same class.
4. The alignment finds the longest run of shingles that both texts have in the
   same order, in the band of offsets that the wanted similarity leaves.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.shingles import ordered_minima, shingles
from shelfwatch.llm.tables import Workspace, documents, map_batches, row_key

SIMILAR = 0.8
#: Rounds of central texts end when fewer than one in so many of their pairs is linked.
FEW = 100
#: Shingles in a block of texts that are compared together, about.
BLOCK = 1 << 15


def aligned_similarity(a: np.ndarray, b: np.ndarray, at_least: float = SIMILAR) -> float:
    """Shingles in common order as a share of all shingles of both; 0 if surely below ``at_least``."""
    total = len(a) + len(b)
    needed = int(np.ceil(total * at_least / (1 + at_least) - 1e-9))
    if not total or min(len(a), len(b)) < needed:
        return 0.0
    _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    order = np.argsort(in_a)
    in_a, in_b = in_a[order], in_b[order]
    # Each step off the diagonal costs a shingle that has no partner.
    band = np.abs(in_a - in_b) <= total - 2 * needed
    places = in_b[band]
    if len(places) < needed:
        return 0.0
    common = len(places)
    if (np.diff(places) <= 0).any():
        tails: list[int] = []
        for place in places.tolist():
            at = bisect_left(tails, place)
            tails[at : at + 1] = [place]
        common = len(tails)
    return common / (total - common)


def _list(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in arrays])]).astype(np.int32)
    flat = np.concatenate([np.empty(0, dtype=np.uint64), *arrays])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64)))


def _per_text(texts: DataFrame, function, out: str) -> DataFrame:
    """Replace the column ``text`` by the array of hashes that ``function`` makes of it."""
    kept = texts.drop("text")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        names = [n for n in batch.schema.names if n != "text"]
        values = _list([function(text) for text in batch.column("text").to_pylist()])
        return pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), values], [*names, out])

    return map_batches(texts, run, kept.withColumn(out, F.array().cast("array<long>")).schema)


def _verified(pairs: DataFrame, sequences: DataFrame, at_least: float) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough."""
    side = lambda name: sequences.select(F.col("node").alias(name), F.col("shingles").alias(f"shingles_{name}"))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        both = zip(batch.column("shingles_a"), batch.column("shingles_b"), strict=True)
        similar = pa.array([aligned_similarity(a.values.to_numpy(), b.values.to_numpy(), at_least) >= at_least for a, b in both], pa.bool_())
        return pa.RecordBatch.from_arrays([batch.column("a").filter(similar), batch.column("b").filter(similar)], ["a", "b"])

    return map_batches(pairs.join(side("a"), "a").join(side("b"), "b"), run, "a long, b long")


def block_links(a: tuple, b: tuple, at_least: float) -> list[tuple[int, int]]:
    """Links that join the classes of two blocks, each given as nodes, labels, shingle counts and all shingles in a row.

    An index counts the common shingles of a text with the whole other block; only texts with enough of them are aligned.
    """
    (nodes_a, labels_a, sizes_a, flat_a), (nodes_b, labels_b, sizes_b, flat_b) = a, b
    labels_a, labels_b = labels_a.copy(), labels_b.copy()
    ends_a, ends_b = np.cumsum(sizes_a), np.cumsum(sizes_b)
    order = np.argsort(flat_b, kind="stable")
    index, owners = flat_b[order], np.repeat(np.arange(len(nodes_b)), sizes_b)[order]
    links = []
    for i, end in enumerate(ends_a):
        own = flat_a[end - sizes_a[i] : end]
        low, high = np.searchsorted(index, own, "left"), np.searchsorted(index, own, "right")
        runs = high - low
        places = np.arange(runs.sum()) + np.repeat(low - np.cumsum(runs) + runs, runs)
        common = np.bincount(owners[places], minlength=len(nodes_b))
        enough = common >= np.ceil((len(own) + sizes_b) * at_least / (1 + at_least) - 1e-9)
        for j in np.flatnonzero(enough & (labels_b != labels_a[i])):
            old, new = labels_b[j], labels_a[i]
            if old != new and aligned_similarity(own, flat_b[ends_b[j] - sizes_b[j] : ends_b[j]], at_least) >= at_least:
                links.append((int(nodes_a[i]), int(nodes_b[j])))
                labels_a[labels_a == old] = new
                labels_b[labels_b == old] = new
    return links


def _rest_links(rest: DataFrame, sequences: DataFrame, at_least: float, work: Workspace) -> DataFrame:
    """Links (a, b) that join the classes left in each bucket of ``rest`` (key, node, label)."""
    sizes = rest.groupBy("key").agg(F.count(F.lit(1)).alias("size"), (F.min("label") != F.max("label")).alias("mixed")).where("mixed")
    rest = work.keep(rest.join(sizes.drop("mixed"), "key"), "rest")
    # Texts of one family gather in its largest buckets, so that few blocks hold them.
    homes = rest.groupBy("node", "label").agg(F.max(F.struct("size", "key")).alias("home")).select("node", "label", "home.key")
    texts = work.keep(homes.join(sequences, "node"), "rest-texts")
    # A class that fills a block gets blocks of its own; the texts of smaller ones share theirs.
    weights = texts.groupBy("key", "label").agg(F.sum(F.size("shingles")).alias("weight")).withColumn(
        "pool", F.when(F.col("weight") >= BLOCK, F.col("label")).otherwise(-1))
    parts = weights.groupBy("key", "pool").agg(F.ceil(F.sum("weight") / BLOCK).alias("parts"))
    placed = work.keep(texts.drop("shingles").join(weights, ["key", "label"]).join(parts, ["key", "pool"]).select(
        "node", "label", F.xxhash64("key", "pool", F.pmod(F.xxhash64("node"), "parts")).alias("block")), "rest-places")
    blocks = work.keep(texts.select("node", "shingles").join(placed, "node").groupBy("block").agg(
        F.collect_list(F.struct("node", "label", "shingles")).alias("texts")), "blocks")
    met = rest.select("key", "node").join(placed.select("node", "block"), "node").groupBy("key").agg(F.collect_set("block").alias("blocks"))
    pairs = met.select("blocks", F.explode("blocks").alias("a")).select("a", F.explode("blocks").alias("b")).where("a <= b").distinct()
    pure = placed.groupBy("block").agg(F.when(F.min("label") == F.max("label"), F.min("label")).alias("only"))
    for end in ("a", "b"):
        pairs = pairs.join(pure.select(F.col("block").alias(end), F.col("only").alias(f"only_{end}")), end)
    pairs = work.keep(pairs.where(F.coalesce(F.col("only_a") != F.col("only_b"), F.lit(True))).select("a", "b"), "block-pairs")
    side = lambda name: blocks.select(F.col("block").alias(name), F.col("texts").alias(f"texts_{name}"))

    def arrays(texts: pa.StructArray) -> tuple:
        node, label, values = texts.flatten()
        return node.to_numpy(), label.to_numpy(), values.value_lengths().to_numpy(), values.flatten().to_numpy()

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        both = zip(batch.column("texts_a"), batch.column("texts_b"), strict=True)
        links = [link for a, b in both for link in block_links(arrays(a.values), arrays(b.values), at_least)]
        return pa.RecordBatch.from_arrays([pa.array([link[end] for link in links], pa.int64()) for end in (0, 1)], ["a", "b"])

    return map_batches(pairs.join(side("a"), "a").join(side("b"), "b").select("texts_a", "texts_b"), run, "a long, b long")


def components(links: DataFrame, work: Workspace, name: str) -> DataFrame:
    """The least member (``label``) of each connected ``node`` of ``links`` (a, b).

    Every node passes the least of its neighbours on to the others, until all point at the same one.
    """
    state = None
    for step in range(100):
        both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        passed = both.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(least.select("a", F.col("least").alias("b")))
        links = work.keep(passed.where("a != b").distinct(), f"{name}-{step}")
        work.drop(f"{name}-{step - 1}")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("label"))
        state = now
    raise RuntimeError("the links did not settle")


def _joined(labels: DataFrame, links: DataFrame, work: Workspace, name: str) -> DataFrame:
    """``labels`` after joining the classes that ``links`` connect; only those are labelled anew."""
    if links.isEmpty():
        return labels
    for end in ("a", "b"):
        links = links.join(labels.select(F.col("node").alias(end), F.col("label").alias(f"class_{end}")), end)
    joined = components(links.select(F.col("class_a").alias("a"), F.col("class_b").alias("b")), work, f"components-{name}")
    labels = work.keep(labels.join(joined.select(F.col("node").alias("label"), F.col("label").alias("least")), "label", "left").select(
        "node", F.coalesce("least", "label").alias("label")), f"labels-{name}")
    work.drop(*[t for t in work.written if t.startswith(f"components-{name}-")])
    return labels


def near_copies(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", at_least: float = SIMILAR) -> DataFrame:
    """The class of near-duplicates of every text.

    Returns ``row`` (the key of a text), ``id_col``, ``class_id`` (the least id in the
    class), ``first_row`` (the key of one member, the same for the whole class) and
    ``copies`` (its number of rows). Texts are near-duplicates if their shingles of five
    words, aligned in order, are at least ``at_least`` alike, or through others
    that are. Case and punctuation don't count. Texts without words, null ones
    included, are alike only if they are equal; null counts as empty. Repeated
    rows fall into one class.
    """
    work = Workspace(docs.sparkSession, "near-copies")
    texts = docs.select(row_key(id_col, text_col).alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    hashed = texts.select("row", F.xxhash64("text").alias("h1"), F.xxhash64("text", F.lit(1)).alias("h2"), "text")
    sketched = work.keep(_per_text(hashed, lambda text: ordered_minima(shingles(text)), "keys"), "sketches")
    distinct = work.keep(
        sketched.groupBy("h1", "h2").agg(F.any_value(F.struct("row", "keys")).alias("one")).select(
            F.monotonically_increasing_id().alias("node"), "h1", "h2", "one.row", "one.keys"), "distinct")
    members = distinct.select("node", F.explode("keys").alias("key"))
    sizes = members.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    buckets = work.keep(members.join(sizes, "key"), "shared")
    centrality = buckets.groupBy("node").agg(F.sum("size").alias("met"))
    buckets = work.keep(buckets.join(centrality, "node").select("key", "node", "met"), "buckets")
    sequences = work.keep(_per_text(
        texts.join(distinct.join(centrality.select("node"), "node").select("row", "node"), "row").select("node", "text").dropDuplicates(["node"]),
        shingles, "shingles"), "sequences")

    labels = work.keep(buckets.select("node", F.col("node").alias("label")).distinct(), "labels")
    state = buckets.withColumn("used", F.lit(False))
    for step in count():
        labelled = state.join(labels, "node")
        central = F.max(F.when(~F.col("used"), F.struct("met", "node", "label")))
        heads = work.keep(labelled.groupBy("key").agg(central.alias("head"), (F.min("label") != F.max("label")).alias("mixed")).where(
            "mixed and head is not null").select("key", "head"), f"heads-{step}")
        compared = work.keep(labelled.join(heads, "key"), f"compared-{step}")
        # Earlier heads have met the whole bucket.
        pairs = work.keep(compared.where("not used and label != head.label").select(
            F.least("node", "head.node").alias("a"), F.greatest("node", "head.node").alias("b")).distinct(), f"pairs-{step}")
        found = work.keep(_verified(pairs, sequences, at_least), f"links-{step}")
        # Buckets of a single class have dropped out.
        state = compared.select("key", "node", "met", (F.col("used") | (F.col("head.node") == F.col("node"))).alias("used"))
        last = found.count() * FEW <= pairs.count()
        labels = _joined(labels, found, work, str(step))
        if last:
            rest = state.where("not used").join(labels, "node").select("key", "node", "label")
            labels = _joined(labels, work.keep(_rest_links(rest, sequences, at_least, work), "links-rest"), work, "rest")
            break
        work.drop(f"heads-{step}", f"compared-{step - 1}", f"pairs-{step}", f"links-{step}")

    label = F.coalesce("label", "node").alias("label")
    classes = distinct.select("h1", "h2", "node").join(labels, "node", "left").select("h1", "h2", label)
    rows = work.keep(sketched.select("row", "h1", "h2").join(classes, ["h1", "h2"]).select("row", "label"), "classes")
    firsts = work.keep(rows.groupBy("label").agg(
        F.min("row").alias("first_row"), F.min("row.id").alias("class_id"), F.count(F.lit(1)).alias("copies")), "firsts")
    work.drop(*work.written - {"classes", "firsts"})
    return rows.join(firsts, "label").select("row", F.col("row.id").alias(id_col), "class_id", "first_row", "copies")


def drop_near_copies(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", at_least: float = SIMILAR) -> DataFrame:
    """One row of ``docs`` for each class of near-duplicates, the one with the least id; columns stay as they are."""
    first = near_copies(docs, text_col, id_col, at_least).where("row = first_row").select(F.col("row").alias("_row")).distinct()
    return docs.withColumn("_row", row_key(id_col, text_col)).join(first, "_row").dropDuplicates(["_row"]).drop("_row")


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document, named by its least document id."""
    return near_copies(documents(spark, tables_dir)).select("doc_id", "class_id", "copies")
