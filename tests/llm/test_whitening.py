"""Whitened components against a plain computation with fractions and high precision."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from cadence.llm.eigen import refined_eigenvectors
from cadence.llm.whitening import whitened_components

SCHEMA = "vec_id long, embedding array<float>, n string, levels int"


def made_vectors(seed: int, rows: int, dimensions: int) -> list[tuple]:
    numbers = np.random.default_rng(seed)
    points = numbers.normal(size=(rows, dimensions)) @ numbers.normal(size=(dimensions, dimensions)) + 40
    made = [(i, p.astype(np.float32).tolist(), "clash", 0) for i, p in enumerate(points)]
    odd = [None, [None] * dimensions, [math.nan] * dimensions, [1.0] * (dimensions - 1) + [math.inf], [1.0], []]
    return made + made[:7] * 3 + [(None, made[0][1], None, None)] + [(1000 + i, v, "odd", 1) for i, v in enumerate(odd)]


def test_components_match_plain_computation(spark):
    rows = made_vectors(1, 60, 6)
    levels = [
        (i, tuple(math.floor(256 * c) for c in v) + (0,) * (6 - len(v)))
        for i, v, *_ in rows
        if v is not None and all(c is not None and math.isfinite(c) for c in v)
    ]
    fit = sorted({x for _, x in levels})
    n, sums = len(fit), [sum(x[d] for x in fit) for d in range(6)]
    centred = [[x[d] - Fraction(sums[d], n) for d in range(6)] for x in fit]
    cov = np.array([[float(sum(c[i] * c[j] for c in centred) / n) for j in range(6)] for i in range(6)])
    values, vectors = np.linalg.eigh(cov)

    found = whitened_components(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 4 * len(levels)
    by_component = {k: [r for r in found if r["component"] == k] for k in (1, 2, 3, 4)}
    deviations = sorted((str(i), sum((n * x[d] - sums[d]) ** 2 for d in range(6))) for i, x in levels)
    for k, part in by_component.items():
        assert sorted((str(r["vec_id"]), r["deviation"]) for r in part) == deviations
        expected = {i: float(sum((x[d] - sums[d] / n) * vectors[d, -k] for d in range(6)) / values[-k] ** 0.5) for i, x in levels}
        sign = math.copysign(1, part[0]["whitened"] * expected[part[0]["vec_id"]])
        assert all(abs(sign * r["whitened"] - expected[r["vec_id"]]) < 1e-9 for r in part)
        assert all(r["n"] == n and abs(r["explained"] - values[-k] / np.trace(cov)) < 1e-12 and r["identity_error"] < 1e-9 for r in part)


@pytest.mark.parametrize("spectrum", [[5.0] * 8 + [3.0] * 8, [9, 9 + 1e-8, 9 + 1e-12, *range(13)], [1.0] * 16, [0.0] * 15 + [2.0]])
def test_close_eigenvalues_are_refined(spectrum):
    turn = np.linalg.qr(np.random.default_rng(2).normal(size=(16, 16)))[0]
    matrix = (turn * np.array(spectrum)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = refined_eigenvectors(matrix)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-14 * max(spectrum)
    assert np.abs(vectors.T @ vectors - np.eye(16)).max() < 1e-15
    assert np.allclose(values, sorted(spectrum, reverse=True), rtol=0, atol=1e-14 * max(spectrum))


def test_huge_values_and_tables_without_spread(spark):
    def run(vectors):
        return whitened_components(spark.createDataFrame([(i, v, "", 0) for i, v in enumerate(vectors)], SCHEMA)).collect()

    assert run([]) == [] and run([None]) == [] and run([[]]) == [] and run([[1.0, 2.0]] * 5) == []
    assert [(r["component"], abs(r["whitened"])) for r in run([[0.0, 3.0], [1.0, 3.0]])] == [(1, 1.0), (1, 1.0)]
    assert [(r["deviation"], round(abs(r["whitened"]), 9)) for r in run([[1e12], [-1e12], [1e12]])] == [(None, 1.0)] * 3
