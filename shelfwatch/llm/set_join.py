"""Groups of texts whose sets of word triples are almost equal, by exact set similarity join.

Sets that are similar enough share one of their first few triples in any common
order, so an index of those finds all pairs. Relations between sets save most of the work:

1. Triples that many texts share come last in the order, so that the index lists are short.
2. An index list is cut into blocks of similar set size. Sets in other blocks are
   skipped as a whole, and within a block those whose positions leave too few
   triples to share.
3. Each block's most connected set is compared with the others. Linked sets form
   one class, and pairs of one class are skipped from then on. Once such rounds link
   little, the pairs that are left are compared.
4. Sets also leave a profile: how many of their triples fall into each of some buckets.
   Where two profiles differ by more than the sets may, the sets aren't read at all.
5. What a set shares with another one is derived from what it shares with a highly
   similar third one: only the few triples that tell the two apart are looked up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.llm.near_copies import components
from shelfwatch.llm.rolling import mixed
from shelfwatch.llm.tables import Workspace, bounded_batches, documents, row_key
from shelfwatch.llm.words import Words, bytes_in, runs_of, split_words

WORDS = 3
IN_WORD = ~bytes_in(b" \t\n\x0b\x0c\r")
#: Slots that triples are counted in, for their order; the counts take 16 MB at any size of corpus.
SLOTS, PARTS = 1 << 24, 256
#: Answers that are derived from one comparison in a row.
DERIVED = 256
#: Texts whose words a task holds at a time.
AT_ONCE = 512


def triples(words: Words, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of three words of ``texts`` texts, sorted by text and value, and their number in each.

    A text of fewer words has one run of all.
    """
    counts = np.bincount(words.text, minlength=texts)
    runs = np.maximum(counts - WORDS + 1, counts > 0)
    ends = np.cumsum(runs)
    values = np.empty(ends[-1] if texts else 0, dtype=np.int64)
    for size in range(1, WORDS + 1):
        found = runs_of(words.key, size).view(np.int64)
        text = words.text[: len(found)]
        whole = (text == words.text[size - 1 :]) & (size == WORDS or counts[text] == size) if len(found) else np.empty(0, dtype=bool)
        values[np.repeat(counts == size if size < WORDS else counts >= size, runs)] = found[whole]
    for start, end in zip((ends - runs).tolist(), ends.tolist(), strict=True):
        values[start:end].sort()
    text = np.repeat(np.arange(texts), runs)
    new = np.append(True, (text[1:] != text[:-1]) | (values[1:] != values[:-1]))[: len(text)]
    return values[new], np.bincount(text[new], minlength=texts)


def profile(triples: np.ndarray) -> bytes:
    """Triples per bucket, about eight; similar sizes have as many buckets or twice as many."""
    buckets = 1 << max(0, len(triples).bit_length() - 3)
    return np.minimum(np.bincount(triples & (buckets - 1), minlength=buckets), 255).astype(np.uint8).tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """A number of triples that only one of two sets has for sure, by their profiles."""
    x, y = (np.frombuffer(p, dtype=np.uint8).astype(np.int64) for p in (a, b))
    buckets = min(len(x), len(y))
    return int(np.abs(x.reshape(-1, buckets).sum(axis=0) - y.reshape(-1, buckets).sum(axis=0)).sum())


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values))


def _slots(triples: np.ndarray) -> np.ndarray:
    return (mixed(triples.view(np.uint64)) % np.uint64(SLOTS)).astype(np.uint32)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches: the arrays of a text's words take many times its size."""
    return (batch.slice(at, AT_ONCE) for batch in batches for at in range(0, batch.num_rows, AT_ONCE))


def add_to_slots(counts: np.ndarray, triples: np.ndarray) -> None:
    """Count ``triples`` in their slots, up to 255 each, so that a slot takes one byte."""
    slots, n = np.unique(_slots(triples), return_counts=True)
    counts[slots] = np.minimum(counts[slots] + n, 255)


def _crowding(texts: DataFrame) -> np.ndarray:
    """How many triples of all texts fall into each slot, on a scale of logarithms.

    A triple is no more frequent than its slot, so those of the emptiest slots make short index lists.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One task's count of a slot goes up to 255; crowded slots stay behind the others all the same.
        counts = np.zeros(SLOTS, dtype=np.uint8)
        for batch in _parts(batches):
            add_to_slots(counts, triples(split_words(batch.column("text"), IN_WORD), len(batch))[0])
        parts = counts.reshape(PARTS, -1)
        for i in np.flatnonzero(parts.any(axis=1)).tolist():
            yield pa.RecordBatch.from_arrays([pa.array([i]), pa.array([parts[i].tobytes()], pa.binary())], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, dtype=np.uint8).astype(np.uint64)
        for part, n in sums.items():
            scaled = np.minimum(np.log2(1.0 + n) * 12, 255).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([scaled.tobytes()], pa.binary())], ["part", "counts"])

    bounded_batches(texts.sparkSession)
    columns = "part long, counts binary"
    crowding = np.zeros((PARTS, SLOTS // PARTS), dtype=np.uint8)
    for part, counts in texts.select("text").mapInArrow(count, columns).repartition("part").mapInArrow(add, columns).collect():
        crowding[part] = np.frombuffer(counts, dtype=np.uint8)
    return crowding.reshape(-1)


def _index_entries(texts: DataFrame, at_least: int) -> DataFrame:
    """Size, hashes, first triples and profile of every text's set."""
    crowding = _crowding(texts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            value, sizes = triples(split_words(batch.column("text"), IN_WORD), len(batch))
            before = np.append(0, np.cumsum(sizes))
            hashes = [np.diff(np.append(np.uint64(0), np.cumsum(mixed(value.view(np.uint64) + np.uint64(seed))))[before]) for seed in (1, 2)]
            # The triples of a text by the crowding of their slots, equal ones by value.
            text = np.repeat(np.arange(len(batch)), sizes)
            ordered = value[np.argsort(text * 256 + crowding[_slots(value)], kind="stable")]
            in_text = np.arange(len(value)) - before[text]
            wanted = np.where(sizes > 0, sizes + sizes * -at_least // 100 + 1, 0)
            yield pa.RecordBatch.from_arrays([
                batch.column("row"), *(pa.array(h.view(np.int64)) for h in hashes), pa.array(sizes), _lists(ordered[in_text < wanted[text]], wanted),
                pa.array([profile(value[a:b]) for a, b in zip(before[:-1].tolist(), before[1:].tolist(), strict=True)], pa.binary()),
            ], ["row", "h1", "h2", "size", "first", "profile"])

    bounded_batches(texts.sparkSession)
    return texts.mapInArrow(run, texts.select("row", *(F.lit(0).cast("long").alias(c) for c in ("h1", "h2", "size")), F.array().cast("array<long>").alias("first"),
                                               F.lit(b"").alias("profile")).schema)


def _sets(texts: DataFrame) -> DataFrame:
    """The sorted set of every text (``node``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), _lists(*triples(split_words(batch.column("text"), IN_WORD), len(batch)))], ["node", "triples"])

    bounded_batches(texts.sparkSession)
    return texts.select("node", "text").mapInArrow(run, "node long, triples array<long>")


def _close(pairs: DataFrame, profiles: DataFrame, at_least: int) -> DataFrame:
    """The pairs (a, b) whose profiles don't rule out that they are similar enough."""
    for end in ("a", "b"):
        pairs = pairs.join(profiles.select(F.col("node").alias(end), F.col("size").alias(f"size_{end}"), F.col("profile").alias(f"profile_{end}")), end)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()
            apart = [least_difference(a, b) for a, b in zip(batch.column("profile_a").to_pylist(), batch.column("profile_b").to_pylist(), strict=True)]
            # Sets that differ in d triples share (sizes - d) / 2, which is at_least percent of (sizes + d) / 2.
            near = pa.array((sizes - apart) * 100 >= (sizes + apart) * at_least, pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column("a").filter(near), batch.column("b").filter(near)], ["a", "b"])

    bounded_batches(pairs.sparkSession)
    return pairs.mapInArrow(run, "a long, b long")


def _shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each member of ``a``, whether the sorted set ``b`` has it."""
    if not len(b):
        return np.zeros(len(a), dtype=bool)
    return b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a


def _linked(pairs: DataFrame, sets: DataFrame, near: DataFrame | None, at_least: int, work: Workspace, name: str) -> DataFrame:
    """The pairs (a, b) that are similar enough, with what tells them apart (``lost`` only in a, ``gained`` only in b).

    ``near`` gives for some sets (``node``) a similar ``base`` and what tells the two apart. An answer for
    such a set is derived from that for its base, and says nothing of what tells it from ``a``.
    """
    none = F.array().cast("array<long>")
    if near is None:
        based = pairs.select("a", "b", F.col("b").alias("base"), none.alias("lost"), none.alias("gained"), F.lit(0).alias("part"))
    else:
        # The set that has a base comes second.
        known = near.select(F.col("node").alias("a"), F.lit(True).alias("known"))
        pairs = pairs.join(known, "a", "left").select(
            F.when(F.col("known"), F.col("b")).otherwise(F.col("a")).alias("a"), F.when(F.col("known"), F.col("a")).otherwise(F.col("b")).alias("b"))
        number = F.row_number().over(Window.partitionBy("a", "base").orderBy("b"))
        based = pairs.join(near.select(F.col("node").alias("b"), "base", "lost", "gained"), "b", "left").select(
            "a", "b", F.coalesce("base", "b").alias("base"), F.coalesce("lost", none).alias("lost"), F.coalesce("gained", none).alias("gained")
        ).withColumn("part", F.floor(number / DERIVED))
    # Written first: as long as they are small, only the sets that they need are shuffled.
    groups = work.keep(based.groupBy("a", "base", "part").agg(F.collect_list(F.struct("b", "lost", "gained")).alias("others")), name)
    bases = sets.join(groups.select(F.col("base").alias("node")).distinct(), "node", "left_semi")
    joined = groups.join(sets.select(F.col("node").alias("a"), F.col("triples").alias("of_a")), "a").join(
        bases.select(F.col("node").alias("base"), F.col("triples").alias("of_base")), "base")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for a, base, of_a, of_base, others in zip(*(batch.column(c) for c in ("a", "base", "of_a", "of_base", "others")), strict=True):
                x, y = of_a.values.to_numpy(), of_base.values.to_numpy()
                in_base = _shared(x, y)
                common = int(in_base.sum())
                for b, lost, gained in zip(*others.values.flatten(), strict=True):
                    lost, gained = lost.values.to_numpy(), gained.values.to_numpy()
                    both = common - int(_shared(lost, x).sum()) + int(_shared(gained, x).sum())
                    if 100 * both >= at_least * (len(x) + len(y) - len(lost) + len(gained) - both):
                        apart = (x[~in_base], y[~_shared(y, x)]) if b == base else ([], [])
                        links.append((a.as_py(), b.as_py(), *apart))
            columns = zip(*links, strict=True) if links else ([], [], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, (pa.int64(), pa.int64(), *[pa.list_(pa.int64())] * 2), strict=True)],
                                             ["a", "b", "lost", "gained"])

    bounded_batches(pairs.sparkSession)
    return joined.mapInArrow(run, "a long, b long, lost array<long>, gained array<long>")


def _may_link(a: str, b: str, at_least: int) -> Column:
    """Whether the sizes and positions of two index entries leave enough triples to share."""
    x, y = F.col(f"{a}.size"), F.col(f"{b}.size")
    most = F.least(x - F.col(f"{a}.place"), y - F.col(f"{b}.place"))
    return (F.least(x, y) * 100 >= F.greatest(x, y) * at_least) & (most * (100 + at_least) >= (x + y) * at_least)


def linked_texts(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", at_least: int = 90) -> DataFrame:
    """The group of almost equal texts that each text belongs to.

    Returns ``id_col``, ``n_shingles`` (distinct runs of three words) and ``component_id``, the
    least id of the group. Two texts are linked if they share ``at_least`` percent of
    all runs that either has, and grouped if links lead from one to the other. A to Z
    count in lower case. A text of one or two words has them as its only run. Texts without words, null
    ones included, are linked with nothing. Repeated rows are linked with each other.
    Other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "set-join")
    texts = docs.select(row_key(id_col, text_col).alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    entries = work.keep(_index_entries(texts, at_least), "entries")
    nodes = work.keep(entries.where("size > 0").groupBy("h1", "h2").agg(F.any_value(F.struct("row", "size", "first", "profile")).alias("one")).select(
        F.monotonically_increasing_id().alias("node"), "h1", "h2", "one.row", "one.size", "one.first", "one.profile"), "nodes")

    lists = nodes.select("node", "size", F.posexplode("first").alias("place", "triple"))
    lists = lists.join(lists.groupBy("triple").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("triple"), "triple")
    # Sets of similar size are in the same band or in neighbouring ones, and so share a block.
    band = F.floor(F.log(F.col("size").cast("double")) / (-1.001 * math.log(at_least / 100) if at_least < 100 else 1e-9))
    blocks = work.keep(lists.select("node", "size", "place", F.explode(F.array(F.xxhash64("triple", band), F.xxhash64("triple", band - 1))).alias("block")), "lists")
    sizes = work.keep(blocks.groupBy("block").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "sizes")
    blocks = work.keep(blocks.join(sizes, "block"), "blocks")
    met = work.keep(blocks.groupBy("node").agg(F.sum("n").alias("met")), "met")
    state = work.keep(blocks.join(met, "node").select("block", "node", "size", "place", "met", F.lit(False).alias("used")), "state")
    work.drop("lists", "sizes", "blocks")
    profiles = work.keep(nodes.join(met, "node").select("node", "row", "size", "profile"), "profiles")

    labels = work.keep(met.select("node", F.col("node").alias("label")), "labels")
    near, last, step = None, False, 0
    while True:
        labelled = state.join(labels, "node")
        entry = F.struct("met", "node", "size", "place", "label")
        if last:
            rest = work.keep(labelled.where("not used").select("block", entry.alias("x")), "rest")
            pairs = rest.join(rest.withColumnRenamed("x", "y"), "block").where(
                (F.col("x.node") < F.col("y.node")) & (F.col("x.label") != F.col("y.label")) & _may_link("x", "y", at_least)).select(
                F.col("x.node").alias("a"), F.col("y.node").alias("b"))
        else:
            heads = work.keep(labelled.groupBy("block").agg(
                F.max(F.when(~F.col("used"), entry)).alias("x"), (F.min("label") != F.max("label")).alias("mixed"),
            ).where("mixed and x is not null").drop("mixed"), f"heads-{step}")
            compared = work.keep(labelled.join(heads, "block").withColumn("y", entry), f"compared-{step}")
            pairs = compared.where(~F.col("used") & (F.col("x.label") != F.col("label")) & _may_link("x", "y", at_least)).select(
                F.col("x.node").alias("a"), F.col("node").alias("b"))
            state = compared.select("block", "node", "size", "place", "met", (F.col("used") | (F.col("node") == F.col("x.node"))).alias("used"))
        pairs = work.keep(pairs.distinct(), f"pairs-{step}")
        close = work.keep(_close(pairs, profiles, at_least), f"close-{step}")
        needed = close.select(F.explode(F.array("a", "b")).alias("node"))
        if near is not None:
            needed = needed.unionAll(near.join(needed, "node", "left_semi").select("base"))
        rows = work.keep(profiles.join(needed.distinct(), "node", "left_semi").select("row", "node"), f"needed-{step}")
        sets = work.keep(_sets(texts.join(rows, "row").dropDuplicates(["node"])), f"sets-{step}")
        found = work.keep(_linked(close, sets, near, at_least, work, f"groups-{step}"), f"links-{step}")
        if near is None:
            heads = found.select(F.col("a").alias("node")).distinct()
            near = work.keep(found.groupBy(F.col("b").alias("node")).agg(F.min_by(F.struct("a", "lost", "gained"), "a").alias("one")).join(
                heads, "node", "left_anti").select("node", F.col("one.a").alias("base"), "one.lost", "one.gained"), "near")
        n_links = found.count()
        if n_links:
            joined = found.select("a", "b")
            for end in ("a", "b"):
                joined = joined.join(labels.select(F.col("node").alias(end), F.col("label").alias(f"class_{end}")), end)
            least = components(joined.select(F.col("class_a").alias("a"), F.col("class_b").alias("b")), work, f"components-{step}")
            labels = work.keep(labels.join(least.select(F.col("node").alias("label"), F.col("label").alias("least")), "label", "left").select(
                "node", F.coalesce("least", "label").alias("label")), f"labels-{step}")
        if last:
            break
        work.drop(f"sets-{step}", f"groups-{step}", f"heads-{step}", f"compared-{step - 1}", *[t for t in work.written if t.startswith(f"components-{step}-")])
        last = 100 * n_links <= pairs.count()
        step += 1

    classes = nodes.select("h1", "h2", "node").join(labels, "node", "left").select("h1", "h2", F.coalesce("label", "node").alias("label"))
    rows = work.keep(entries.select("row", "h1", "h2", "size").join(classes, ["h1", "h2"], "left").select("row", "size", "label"), "rows")
    firsts = work.keep(rows.where("label is not null").groupBy("label").agg(F.min("row.id").alias("first")), "firsts")
    work.drop(*work.written - {"rows", "firsts"})
    return rows.join(firsts, "label", "left").select(
        F.col("row.id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("first", "row.id").alias("component_id"))


def document_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of almost equal documents that each document belongs to."""
    return linked_texts(documents(spark, tables_dir))
