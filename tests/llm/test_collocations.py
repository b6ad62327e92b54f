import re
from collections import Counter, defaultdict

from shelfwatch.llm.collocations import collocations, document_collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_collocations(rows, at_least, top):
    """The same list from counts of all phrases in memory."""
    counts = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, count in counts.items():
        n = sum(c for phrase, c in count.items() if len(phrase) == 1)
        frequent = {p: c for p, c in count.items() if len(p) > 1 and c >= at_least}
        covered = {long[i : i + size] for long, c in frequent.items() for size in range(2, len(long)) for i in range(len(long) - size + 1)
                   if c >= frequent[long[i : i + size]]}
        scored = []
        for p, a in frequent.items():
            if p not in covered:
                score, cut = min((1000 * a * n // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:cut]], count[p[cut:]]))
        found += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def test_documents_match_plain_counts(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text", "lang").collect()]
    found = sorted(tuple(r) for r in document_collocations(spark, sf001).collect())
    assert found and found == plain_collocations(rows, 100, 2000)


def test_odd_rows(spark):
    """Nulls, repeated rows, overlaps, ties at the last place, texts with only marks and words of other scripts."""
    rows = [("a a a a", "x"), ("A a; a a", None), (None, "x"), ("", None), ("...", "x"), ("é È é È", "x"), ("p q. p q\tr s, p q", "x"),
            ("p q. p q\tr s, p q", "x"), ("u v. u v. s t. s t", "y"), ("one " + "w" * 3_000_000 + " one " + "w" * 3_000_000, "z")]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, n int, words int")
    for top in (1, 3, 100):
        assert sorted(tuple(r) for r in collocations(docs, at_least=2, top=top).collect()) == plain_collocations(rows, 2, top)
    assert not collocations(docs.limit(0)).collect()
