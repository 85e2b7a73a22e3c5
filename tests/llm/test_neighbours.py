"""The neighbour search against exact inner products."""

import numpy as np

from roster_engine.llm.neighbours import nearest


def test_recall_ties_and_invalid_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 24)) * rng.uniform(0.5, 2, size=(1500, 1))
    vectors[100:160] = 3 * vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 24), (2040, [None] + [1.0] * 23), (2060, [float("nan")] * 24), (None, [1.0] * 24)]
    table = spark.createDataFrame(rows + odd + rows[:5], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest(table, table.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert sorted(found) == list(range(0, 1500, 20))
    hits = 0
    for query, got in found.items():
        scores = (vectors * vectors[query]).sum(axis=1)
        wanted = [i for i in np.lexsort((np.arange(1500), -scores)) if i != query][:10]
        assert [r for r, *_ in got] == list(range(1, 11))
        assert all(abs(score - scores[i]) < 1e-9 for _, i, score in got)
        hits += len(set(wanted) & {i for _, i, _ in got})
    assert hits >= 0.9 * 10 * len(found)
    assert [i for _, i, _ in found[120]][:5] == [100, 101, 102, 103, 104]  # equal scores go by id


def test_fewer_vectors_than_wanted(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [1.0])], "vec_id long, embedding array<double>")
    assert [(r.query_id, r.vec_id) for r in nearest(table, table.where("vec_id = 0")).collect()] == [(0, 1)]
    assert nearest(table.limit(0), table).collect() == []
