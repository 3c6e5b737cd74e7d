"""Nearest neighbours against all inner products."""

import math
import random

from barwise.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, rank string"


def test_matches_all_inner_products(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 8)
    monkeypatch.setattr(neighbours, "CANDIDATE_BLOCK", 90)
    monkeypatch.setattr(neighbours, "_TILE", 32)
    rng = random.Random(1)
    rows = [(k, [rng.gauss(0, 1 + k % 5) for _ in range(24)], "x") for k in range(400)]
    same = [0.5] * 24
    rows += [(k, same, "x") for k in range(400, 470)]
    odd = [(500, None, "x"), (520, [0.0] * 24, "x"), (540, [None] + same[1:], "x"), (560, [math.nan] * 24, "x"),
           (580, [math.inf] * 24, "x"), (600, [1.0, 2.0], "x"), (None, same, "x")]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    vectors = {r.vec_id: r.embedding for r in table.collect() if r.vec_id is not None and r.vec_id < 470}
    out = neighbours.nearest(table.where("vec_id % 20 = 0"), table, 7).collect()
    found = {}
    for r in sorted(out, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append(r)
    assert set(found) == set(range(0, 470, 20))
    for query, near in found.items():
        score = {k: math.fsum(a * b for a, b in zip(vectors[query], v, strict=True)) for k, v in vectors.items() if k != query}
        assert [r.rank for r in near] == list(range(1, 8))
        best = sorted(score, key=lambda k: (-round(score[k], 9), k))[:7]
        assert [r.vec_id for r in near] == best
        assert all(abs(r.score - score[r.vec_id]) < 1e-9 for r in near)


def test_few_and_no_candidates(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], "x"), (1, [1.0, 1.0], "x"), (2, [3.0, 0.0], "x")], SCHEMA)
    assert [(r.rank, r.vec_id) for r in neighbours.nearest(table.where("vec_id = 0"), table).orderBy("rank").collect()] == [(1, 2), (2, 1)]
    assert neighbours.nearest(table.where("false"), table.where("false")).count() == 0
