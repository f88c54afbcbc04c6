"""Nearest neighbours against brute force, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickledger.llm import nearest_vectors as nv

SCHEMA = "vec_id long, embedding array<float>, rank string"


def usable(vector):
    return vector is not None and all(x is not None and np.isfinite(x) for x in vector) and any(vector)


def search(spark, rows, k=10):
    found = nv.nearest_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0, k).collect()
    vectors = {i: np.array(v, np.float32).astype(float) for i, v, _ in rows if i is not None and usable(v)}
    right = wanted = 0
    for query in [i for i in vectors if i % 10 == 0]:
        score = {i: float(np.sqrt(((v - vectors[query]) ** 2).sum())) for i, v in vectors.items()
                 if i != query and len(v) == len(vectors[query])}
        near = sorted(score, key=lambda i: (score[i], i))[:k]
        mine = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, len(near) + 1))
        assert [(r.score, r.vec_id) for r in mine] == sorted((r.score, r.vec_id) for r in mine)
        assert [r.score for r in mine] == pytest.approx([score[r.vec_id] for r in mine], abs=1e-12)
        right, wanted = right + len({r.vec_id for r in mine} & set(near)), wanted + len(near)
    assert len(found) == wanted
    return right / wanted if wanted else 1


def test_recall(spark, monkeypatch):
    monkeypatch.setattr(nv, "LIST_VECTORS", 40)
    monkeypatch.setattr(nv, "BLOCK_VECTORS", 150)
    monkeypatch.setattr(nv, "PACK_QUERIES", 30)
    draw = np.random.default_rng(4)
    vectors = draw.standard_normal((900, 40))
    vectors[300:600] = draw.standard_normal(40)  # a large group of equal vectors
    assert search(spark, [(i, v.tolist(), "x") for i, v in enumerate(vectors)]) >= 0.9


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [None, 1.0], [nan, 1.0], [inf, 1.0], [1.0], [1.0, 2.0, 3.0], [3e38, -3e38]]
    rows = [(i * 5, v, None) for i, v in enumerate(odd)] + [(None, [1.0, 1.0], None)]
    assert search(spark, rows) == 1
    assert search(spark, rows + [(100 + i, [float(i % 3), 1.0], None) for i in range(25)]) == 1
    assert search(spark, rows[:1]) == 1
