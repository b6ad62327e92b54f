import math
from collections import Counter, defaultdict

import pytest

from shelfwatch.llm.mixing import BLOCK_TEXTS, mix, mixed_documents, plan_mix, source_weights


def test_weights_meet_their_target(spark):
    tokens = {"a": 90000, "b": 9000, "c": 900, "d": 100}
    sizes = spark.createDataFrame(list(tokens.items()), "source string, tokens long")
    rows = {r.source: r for r in source_weights(sizes, repetitions=3.0).collect()}
    assert sum(r.weight for r in rows.values()) == pytest.approx(1)
    assert rows["a"].passes == pytest.approx(1) and rows["d"].passes == pytest.approx(3)
    total = sum(tokens.values())
    power = {k: (v / total) ** rows["a"].exponent for k, v in tokens.items()}
    assert all(rows[k].weight == pytest.approx(power[k] / sum(power.values())) for k in tokens)
    flat = [r.weight for r in source_weights(sizes, entropy=0.8).collect()]
    assert -sum(w * math.log(w) for w in flat) == pytest.approx(0.8 * math.log(4), abs=1e-6)


def test_every_document_is_taken_and_budgets_are_met(spark, sf001):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = mixed_documents(spark, sf001).collect()
    times, read, size, place = Counter(r.doc_id for r in rows), Counter(), Counter(), defaultdict(list)
    for i, r in docs.items():
        size[r.source] += r.text.count(" ") + 1
    for r in rows:
        read[r.source] += r.tokens
        place[r.source, r["pass"], r.block].append(r.slot)
    assert set(times) == set(docs) and max(times.values()) <= 2
    weight = {r.source: r.weight for r in rows}
    scale = min(size[s] / weight[s] for s in size if read[s] == size[s])
    for s in size:
        longest = max(r.text.count(" ") + 1 for r in docs.values() if r.source == s)
        assert abs(read[s] - weight[s] * scale) <= longest + 1
    assert all(sorted(x) == list(range(1, len(x) + 1)) and len(x) < 2 * BLOCK_TEXTS for x in place.values())


def test_small_budgets_odd_rows_and_copies(spark):
    rows = [(1, "one two", "a", 5), (1, "one two", "a", 5), (2, None, None, 6), (None, "x", "b", None), (3, "y " * 99999, "b", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slot int")
    out = mix(docs, repetitions=1.0)
    assert out.columns == docs.columns and sorted(map(str, out.collect())) == sorted(map(str, docs.collect()))
    part = plan_mix(docs, budget=50).collect()
    assert 0 < len(part) < 60
    assert mix(docs.limit(0)).count() == 0
