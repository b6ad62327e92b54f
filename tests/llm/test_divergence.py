import re
from collections import Counter, defaultdict

from shelfwatch.llm.divergence import document_source_divergence, source_divergence

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_divergence(rows, top=200):
    """The same report, term by term and with Python's own integers."""
    counts, texts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [t.translate(LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        texts[lang or ""].update(set(terms))
    found = []
    for lang in texts:
        kept = {t for t, n in texts[lang].items() if n >= 3}
        sources = {s: c for (l, s), c in counts.items() if l == lang}

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 1) // total for t in kept}

        p = {s: shares(c) for s, c in sources.items()}
        q = shares(sum(sources.values(), Counter()))
        for s, c in sources.items():
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-((p[s][t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if c[t] and p[s][t] > q[t]]
            found += [(lang, s, "pair", o.decode(), -v, i) for i, (v, o) in enumerate(sorted(pairs), 1)]
            found += [(lang, s, "term", t.decode(), -v, i) for i, (v, t) in enumerate(sorted(terms)[:top], 1)]
    return sorted(found)


def test_documents_match_plain_sums(spark, sf0001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text", "lang", "source").collect()]
    found = sorted(tuple(r) for r in document_source_divergence(spark, sf0001).collect())
    assert found and found == plain_divergence(rows)


def test_odd_rows(spark):
    """Nulls, repeated rows, ties, a source without terms, a language without a vocabulary and a very long text."""
    rows = [("the cat. The CAT sat", "x", "a"), ("the cat", "x", "b"), ("the dog sat", "x", None), ("sat", "x", "b"), (None, "x", "empty"),
            ("1 2 3", "x", "digits"), ("Été été ÉTÉ", None, "a"), ("été", None, "b"), ("été", None, "b"), ("rare", "y", "a"), ("words", "y", "b"),
            ("dog " * 500_000, "x", "b"), ("dog " * 3 + "w" * 2_000_000, "x", "b")]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, source string, n int, term int")
    assert sorted(tuple(r) for r in source_divergence(docs).collect()) == plain_divergence(rows)
    assert sorted(tuple(r) for r in source_divergence(docs, top=1).collect()) == plain_divergence(rows, 1)
    assert not source_divergence(docs.limit(0)).collect()
