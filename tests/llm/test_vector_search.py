"""Hashed vector search against comparing every pair."""

import math

import numpy as np

from starmill.llm.tables import Workspace
from starmill.llm.vector_search import find_nearest


def brute(vectors, queries, k):
    """{query: [(vec_id, cosine), ...]} over dicts of id to vector."""
    out = {}
    for q, a in queries.items():
        near = [(-sum(x * y for x, y in zip(a, b)) / math.hypot(*a) / math.hypot(*b), i) for i, b in vectors.items() if i != q]
        out[q] = [(i, -s) for s, i in sorted(near)[:k]]
    return out


def found(frame):
    out = {}
    for r in sorted(frame.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_recall_over_clustered_vectors_with_many_copies(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 20))
    rows = {i: (centres[i % 12] + 0.5 * rng.normal(size=20)).tolist() for i in range(1500)}
    rows |= {i: rows[0] for i in range(1500, 2200)}
    frame = spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<double>")
    queries = {i: v for i, v in rows.items() if i % 50 == 0}
    got = found(find_nearest(frame, frame.where("vec_id % 50 = 0"), Workspace(spark, "test")))
    right = brute(rows, queries, 5)
    assert got.keys() == right.keys()
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in right[q]}) for q in right)
    assert hits >= 0.9 * 5 * len(right)
    # Copies of one vector tie: the smallest other ids come first.
    assert [i for i, _ in got[2000]] == [0, 1500, 1501, 1502, 1503]
    assert all(math.isclose(s, dict(brute({i: rows[i]}, {q: rows[q]}, 1)[q])[i]) for q in (50, 100) for i, s in got[q])


def test_odd_vectors_take_no_part(spark):
    # Made up: NULL, empty, zero, broken and wrongly sized vectors beside four good ones, and clashing column names.
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [2.0, 2.0]), (3, [-1.0, 0.0]), (4, None), (5, []), (6, [0.0, 0.0])]
    rows += [(7, [float("nan"), 1.0]), (8, [None, 1.0]), (9, [float("inf"), 1.0]), (10, [1.0, 2.0, 3.0]), (None, [1.0, 0.0]), (3, [-1.0, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 AS id", "2 AS rank", "'x' AS vector")
    got = found(find_nearest(frame, frame, Workspace(spark, "test")))
    assert got.keys() == {0, 1, 2, 3}
    assert [i for i, _ in got[0]] == [1, 2, 3]
    assert [i for i, _ in got[3]] == [1, 2, 0]
    assert got[0][2][1] == -1.0


def test_empty_tables_give_no_rows(spark):
    frame = spark.createDataFrame([(1, [1.0]), (2, [2.0])], "vec_id long, embedding array<double>")
    assert find_nearest(frame.limit(0), frame.limit(0), Workspace(spark, "test")).count() == 0
    assert find_nearest(frame, frame.limit(0), Workspace(spark, "test")).count() == 0
    assert found(find_nearest(frame, frame, Workspace(spark, "test"))) == {1: [(2, 1.0)], 2: [(1, 1.0)]}
