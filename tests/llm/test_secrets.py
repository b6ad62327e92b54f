import hashlib
import re
import time

from shelfwatch.llm.secrets import candidates, document_secrets, find_secrets

# Credentials in this file are made up for the tests.
KEY = "q7Zt9LmX2vBn4RkW8sYd3HcPfG6j"


def plain_base(text):
    """The three base kinds, written straight from their definition."""
    word = r"(?i:password|passwd|secret|token|api_?key)"
    found = [(m.start(), 0, m.end()) for m in re.finditer(word + r"[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", text, re.A) if len(m[1]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found)


def test_documents_match_the_plain_patterns(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = document_secrets(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        base = plain_base(texts[r.doc_id] or "")
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(k == x[1] for x in base) for k in range(3)]
        listed = ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in base)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert set(filter(None, listed.split(","))) <= set(r.spans.split(","))
    assert sum(r.n_assign for r in rows) > 0


def test_spread_over_owners_separates_examples(spark):
    rows = [(i, f"use password = example123 and {KEY[::-1]}", f"owner{i}") for i in range(4)]
    rows += [(10, f"é my {KEY} here", "one"), (11, "token=api_key:abcdefgh1 token: short", "one"), (12, None, None), (12, None, None)]
    rows += [(None, "plain words, nothing else", "one")]
    found = find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    by_id = {}
    for r in found.collect():
        by_id.setdefault(r.doc_id, []).append([(x.start, x.kind, x.end, x.owners, x.copied) for x in r.secrets])
    assert by_id[0] == by_id[3] == [[(4, 0, 25, 4, True)]]
    assert by_id[10] == [[(5, 3, 5 + len(KEY), 1, False)]]
    assert by_id[11] == [[]] and by_id[12] == [[], []] and by_id[None] == [[]]
    assert find_secrets(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_a_text_full_of_secrets_takes_seconds():
    text = f"password = example123 {KEY} " * 100_000
    started = time.monotonic()
    assert [x[1] for x in candidates(text)] == [0, 3] * 100_000
    assert time.monotonic() - started < 60
