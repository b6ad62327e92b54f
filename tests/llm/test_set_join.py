import random
import re
from collections import defaultdict

import numpy as np

from shelfwatch.llm.set_join import SLOTS, add_to_slots, document_links, least_difference, linked_texts, profile

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_groups(rows):
    """(id, set size, least id of the group), comparing every pair of texts that share a run of words."""
    sets, holders = [], defaultdict(list)
    for i, (_, text) in enumerate(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(words[j : j + 3]) for j in range(max(1, len(words) - 2))} if words else set())
        for run in sets[-1]:
            holders[run].append(i)
    group = list(range(len(rows)))

    def top(i):
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    for i, own in enumerate(sets):
        common = defaultdict(int)
        for run in own:
            for j in holders[run]:
                common[j] += 1
        for j, n in common.items():
            if 100 * n >= 90 * (len(own) + len(sets[j]) - n):
                group[top(i)] = top(j)
    least = {}
    for i, (key, _) in enumerate(rows):
        least[top(i)] = min(least.get(top(i), key), key)
    return sorted((key, len(sets[i]), least[top(i)]) for i, (key, _) in enumerate(rows))


def groups(docs):
    return sorted(tuple(r) for r in linked_texts(docs).collect())


def test_documents_match_all_pairs(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    found = sorted(tuple(r) for r in document_links(spark, sf001).collect())
    assert found == plain_groups(rows)
    assert len({r[2] for r in found}) < len(rows)


def test_families_of_edited_texts(spark):
    """Edited copies whose similarity lies around the threshold, some linked only through others."""
    rng = random.Random(5)
    rows = []
    for family in range(8):
        words = [f"w{rng.randrange(4000)}" for _ in range(rng.choice([20, 60, 150]))]
        for _ in range(40):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = f"e{rng.randrange(50)}"
            rows.append((len(rows), " ".join(copy + ["shared closing passage of a few words"] * (family % 2))))
    assert groups(spark.createDataFrame(rows, "doc_id long, text string")) == plain_groups(rows)


def test_odd_rows(spark):
    """Nulls, repeated rows and ids, short texts, texts of one repeated word, marks only and a very long text."""
    long = " ".join(f"n{i}" for i in range(200_000))
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, "ONE"), (6, "one two"), (7, "one two"), (7, "one two"), (8, "a a a a"), (9, "a a a"),
            (10, "é È"), (11, "é è"), (12, "..."), (13, long), (14, long + " end"), (15, "w" * 3_000_000), (16, "x" + "w" * 3_000_000)]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, size int, node int")
    assert groups(docs) == plain_groups(rows)
    assert not groups(docs.limit(0))
    assert linked_texts(spark.createDataFrame([(None, "a b c d"), (3, "a b c d")], "doc_id long, text string")).where("component_id = 3").count() == 2


def test_profiles_never_overstate_a_difference():
    rng = np.random.default_rng(1)
    for size in (1, 7, 8, 15, 16, 500, 20_000):
        a = np.unique(rng.integers(-(2**63), 2**63 - 1, size))
        for changed in (0, 1, size // 20, size // 2):
            b = np.unique(np.concatenate([a[changed:], rng.integers(-(2**63), 2**63 - 1, changed + size // 9)]))
            assert least_difference(profile(a), profile(b)) <= len(np.setxor1d(a, b))
    assert least_difference(profile(a), profile(rng.integers(-(2**63), 2**63 - 1, size))) > size // 5


def test_slots_take_one_byte_and_stop_at_the_top():
    counts = np.zeros(SLOTS, dtype=np.uint8)
    for times in (100, 100, 100):
        add_to_slots(counts, np.repeat(np.array([7, 8]), (times, 1)))
    assert sorted(counts[counts > 0].tolist()) == [3, 255]
