import hashlib

from pyspark.sql import functions as F

from shelfwatch.llm.fingerprints import deleted, document_fingerprints, inserted, likeness, with_fingerprint, with_next


def test_sums_ignore_order_and_follow_edits(spark):
    rows = [("a b.\nc d.\ne", "c d.\ne\na b.", "c d.", "a b.\ne"), ("x\nx", "x\n\nx", "x", "x"), (None, "", " ", "\n")]
    df = spark.createDataFrame(rows, "text string, mixed string, part string, rest string")
    for c in df.columns:
        df = with_fingerprint(df, c, f"{c}_print")
    f = lambda c: F.col(f"{c}_print")
    out = df.select(
        (f("text") == f("mixed")).alias("order"), (deleted(f("text"), f("part")) == f("rest")).alias("delete"),
        (inserted(f("rest"), f("part")) == f("text")).alias("insert"), (f("text") == f("rest")).alias("same"),
        likeness(f("text"), f("mixed")).alias("like")).collect()
    assert all(r.order and r.delete and r.insert and r.like == 1 for r in out)
    assert [r.same for r in out] == [False, False, True]


def test_next_row_over_many_ranges(spark):
    ids = [None, None, 5, 5, 7, 100, 101, 10**15, -(10**12), 8]
    rows = [(x, f"t{i}") for i, x in enumerate(ids)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    wanted = {a[1]: b[1] for a, b in zip(order, order[1:] + order[:1])}
    for ranges in (1, 2, 5, 40):
        found = with_next(df, "doc_id", F.col("text"), F.col("text"), "after", ranges).collect()
        assert {r.text: r.after for r in found} == wanted and len(found) == len(rows)
    assert with_next(df.limit(0), "doc_id", F.col("text"), F.col("text"), "after").count() == 0
    assert with_next(df.limit(1), "doc_id", F.col("text"), F.col("text"), "after").first().after == "t0"


def test_documents_and_their_edited_copies(spark, sf001):
    docs = sorted((r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect())
    found = {r.doc_id: r for r in document_fingerprints(spark, sf001).collect()}
    assert len(found) == len(docs)
    prints = {}
    for (i, text), (_, after) in zip(docs, docs[1:] + docs[:1]):
        cut = len(text) // 4
        edited = text[: len(text) - cut] + after[:cut]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i].n_chars == len(text) and 0 <= found[i].near_edited <= 1
        assert prints.setdefault(text, found[i].fingerprint) == found[i].fingerprint
    assert len(set(prints.values())) == len(prints)
    long = [r for r in found.values() if r.n_chars > 1500]
    assert sum(r.near_edited for r in long) / len(long) > 0.6 > 0.3 > sum(r.near_next for r in long) / len(long)
