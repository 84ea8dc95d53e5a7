"""Whitening of vectors that are made up for these tests, against numpy's own eigenvectors."""

from __future__ import annotations

import math
import os
import random

import numpy as np
from pyspark.sql import functions as F

from triagelake.llm import jobs, whitening
from triagelake.llm.spectral import leading_eigenvectors


def whitened(spark, rows, **options):
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select(
        "vec_id", whitening.in_steps(F.col("embedding")).alias("x"))
    return whitening.whiten(vectors, whitening.fit(vectors, **options)).collect()


def test_eigenvectors_of_equal_near_and_tiny_eigenvalues():
    r = np.random.default_rng(1)
    for values in ([3, 2, 1], [1] * 6, [2, 2, 2, 1, 1, 0], [1, 1e-6, 1e-12, 0], [1 + 1e-9, 1, 1, 0.5], [0] * 4, [7], r.random(40)):
        values = np.sort(np.array(values, float))[::-1]
        q = np.linalg.qr(r.standard_normal((len(values), len(values))))[0]
        found, vectors = leading_eigenvectors((q * values) @ q.T, 4)
        matrix = (q * values) @ q.T
        assert np.allclose(found, values[:4], atol=1e-13)
        assert np.allclose(matrix @ vectors, vectors * found, atol=1e-13)
        assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-13)


def test_rows_match_a_direct_calculation(spark):
    r = random.Random(2)
    rows = [(k, [r.gauss(0, 1 + d) for d in range(6)]) for k in range(80)]
    rows += [(100 + k, rows[0][1]) for k in range(30)]  # copies must not bend the statistics
    got = whitened(spark, rows)
    x = np.array([[math.floor(256 * c) for c in v] for _, v in rows])
    different = np.unique(x, axis=0)
    n, mean = len(different), different.mean(axis=0)
    values, vectors = np.linalg.eigh((different - mean).T @ (different - mean) / n)
    white = (x - mean) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    deviation = ((n * x - different.sum(axis=0)) ** 2).sum(axis=1)
    assert len(got) == 4 * len(rows)
    place = {v: k for k, (v, _) in enumerate(rows)}
    signs = {}
    for row in got:
        want = white[place[row.vec_id], row.component - 1]
        sign = signs.setdefault(row.component, np.sign(want * row.whitened))
        assert abs(row.whitened - sign * want) < 1e-9 and row.n == n and row.deviation == deviation[place[row.vec_id]]
        assert abs(row.explained - values[::-1][row.component - 1] / values.sum()) < 1e-12 and row.identity_error < 1e-9


def test_odd_vectors(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(1, None), (2, []), (3, [1.0, None]), (4, [nan, 1.0]), (5, [1.0, -inf]), (6, [1.0, 2.0, 3.0]),
            (7, [-0.0, 1.0]), (None, [2.0, 3.0]), (8, [5.0, -1.0]), (8, [5.0, -1.0])]
    got = whitened(spark, rows)
    assert sorted((r.vec_id or 0, r.component) for r in got) == [(0, 1), (0, 2), (7, 1), (7, 2), (8, 1), (8, 1), (8, 2), (8, 2)]
    assert whitened(spark, rows[:5]) == []
    assert whitened(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])]) == []
    assert {r.component for r in whitened(spark, [(1, [0.0, 2.0]), (2, [1.0, 2.0])])} == {1}
    assert all(r.deviation is None for r in whitened(spark, [(1, [1e15]), (2, [-1e15])]))


def test_the_job_reads_columns_by_name(spark, scratch_dir):
    table = spark.range(20).selectExpr("id as x", "id as n", "id as vec_id", "array(cast(id as float), cast(id % 3 as float)) as embedding")
    table.write.parquet(os.path.join(scratch_dir, "embeddings.parquet"))
    assert jobs.whitened_embeddings(spark, scratch_dir).count() == 40
