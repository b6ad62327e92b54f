import random

import numpy as np

from shelfwatch.llm.near_copies import aligned_similarity, document_classes, drop_near_copies, near_copies
from shelfwatch.llm.shingles import shingles


def test_alignment_equals_the_longest_common_order():
    def plain(a, b):
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        return best[-1][-1] / (len(a) + len(b) - best[-1][-1])

    rng = random.Random(3)
    hits = 0
    for _ in range(600):
        a = rng.sample(range(90), 40)
        b = list(a)
        for _ in range(rng.randint(0, 12)):
            change = rng.random()
            at = rng.randrange(len(b))
            if change < 0.4:
                del b[at]
            elif change < 0.8:
                b.insert(at, rng.randint(100, 10**9))
            else:
                b.insert(0, b.pop(at))
        want = plain(a, b)
        got = aligned_similarity(np.array(a), np.array(b))
        assert (got >= 0.8) == (want >= 0.8 - 1e-12) and (not got or abs(got - want) < 1e-12)
        hits += got > 0
    assert 100 < hits < 600


def classes_by_all_pairs(texts):
    """Links every pair of texts that are 0.8 alike, one by one."""
    own = [shingles(t) for t in texts]
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if texts[i] == texts[j] or aligned_similarity(own[i], own[j]) >= 0.8:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    return [min(j for j in range(len(texts)) if label[j] == x) for x in label]


def test_classes_equal_comparing_all_pairs(spark):
    """Invented texts with copies, edited copies of copies, cut copies and one large family."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(900)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 160))) for _ in range(60)]
    for _ in range(150):
        copy = (texts[0] if rng.random() < 0.4 else rng.choice(texts)).split()
        for _ in range(rng.randint(0, 1 + len(copy) // 60)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy[: rng.choice((None, None, -3, -len(copy) // 3 or None))]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = {r.doc_id: r.class_id for r in near_copies(docs).collect()}
    assert [found[i] for i in range(len(texts))] == classes_by_all_pairs(texts)


def test_edited_copies_that_no_central_text_links(spark):
    """Invented texts, each with two edits of the same original: most are too far from it, and some close to each other."""
    rng = random.Random(3)
    original = [f"w{i}" for i in range(100)]
    texts = []
    for i in range(600):
        copy = list(original)
        for k, at in enumerate(rng.sample(range(100), 2)):
            copy[at] = f"e{i}x{k}"
        texts.append(" ".join(copy))
    found = {r.doc_id: r.class_id for r in near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [found[i] for i in range(len(texts))] == classes_by_all_pairs(texts)


def test_short_texts_with_a_word_more_at_either_end(spark):
    """Invented texts of 8 and 9 words, each also with one word more: 4 of 5 and 5 of 6 shingles are the same."""
    texts = []
    for i in range(60):
        words = [f"w{i}x{k}" for k in range(8 + i % 2)]
        texts += [" ".join(words), " ".join([*words, "more"] if i % 4 < 2 else ["more", *words])]
    found = {r.doc_id: r.class_id for r in near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found == {i: i - i % 2 for i in range(len(texts))}


def test_odd_rows_and_clashing_columns(spark):
    rows = [(1, "a b c", 1), (1, "a b c", 1), (2, None, 1), (3, "", 1), (None, "A, b c!", 1), (4, "...", 1), (5, "w " * 300000, 1), (6, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, class_id int")
    found = sorted((r.doc_id or 0, r.class_id, r.copies) for r in near_copies(docs).collect())
    assert found == [(0, 1, 3), (1, 1, 3), (1, 1, 3), (2, 2, 2), (3, 2, 2), (4, 4, 1), (5, 5, 1), (6, 6, 1)]
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns and kept.count() == 5
    assert near_copies(docs.limit(0)).count() == 0 and drop_near_copies(docs.limit(0)).count() == 0


def test_documents(spark, sf0001):
    rows = document_classes(spark, sf0001).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    ids = sorted(texts)
    want = classes_by_all_pairs([texts[i] for i in ids])
    assert {r.doc_id: r.class_id for r in rows} == {i: ids[w] for i, w in zip(ids, want)}
