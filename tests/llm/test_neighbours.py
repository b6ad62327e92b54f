import math

import numpy as np
import pytest

from shelfwatch.llm.neighbours import embedding_neighbours, nearest


def brute_force(ids, vectors, asked, count=20):
    out = {}
    for q in asked:
        scores = vectors @ vectors[list(ids).index(q)]
        out[q] = sorted(((-s, i) for s, i in zip(scores, ids) if i != q))[:count]
    return out


def test_exact_at_one_and_pruning_on_clusters(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(30, 8)) * 4
    vectors = centres[rng.integers(0, 30, 3000)] + rng.normal(size=(3000, 8)) * 0.2
    vectors[100:140] = vectors[100]
    ids = list(range(0, 6000, 2))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, vectors)], "vec_id long, embedding array<double>")
    want = brute_force(ids, vectors, ids[::50], 7)
    for relax, least in ((1.0, 1.0), (1.5, 0.9)):
        found = {}
        for r in nearest(df, df.where("vec_id % 100 = 0"), 7, relax, shard_rows=1500, block_rows=25).collect():
            found.setdefault(r.query_id, {})[r["rank"]] = r.vec_id
        hits = [found[q][i + 1] == x for q in want for i, (_, x) in enumerate(want[q])] if relax == 1 else [
            x in found[q].values() for q in want for _, x in want[q]]
        assert len(found) == len(want) and np.mean(hits) >= least


def test_embeddings_reach_the_wanted_recall(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").collect()
    ids = [r.vec_id for r in rows]
    want = brute_force(ids, np.array([r.embedding for r in rows], dtype=float), [i for i in ids if i % 20 == 0])
    found = embedding_neighbours(spark, f"{data_root}/sf0.1").collect()
    score = {(q, i): -s for q in want for s, i in want[q]}
    hits = [r for r in found if (r.query_id, r.vec_id) in score]
    assert len(found) == len(score) and len(hits) / len(score) >= 0.95
    assert all(r.score == pytest.approx(score[r.query_id, r.vec_id], abs=1e-12) for r in hits)


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.5, 0.1]), (3, None), (4, [0.0, 0.0]), (5, [math.nan, 1.0]),
            (6, [None, 1.0]), (7, [math.inf, 1.0]), (8, [1.0]), (None, [1.0, 1.0]), (20, [2.0, 0.0])]
    df = spark.createDataFrame([(*r, 5) for r in rows], "vec_id long, embedding array<float>, score int")
    found = nearest(df, df.where("vec_id % 20 = 0"), relax=1.0).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in found) == [(0, 1, 20), (0, 2, 1), (0, 3, 2), (20, 1, 0), (20, 2, 1), (20, 3, 2)]
    assert nearest(df.limit(0), df.limit(0)).count() == 0
