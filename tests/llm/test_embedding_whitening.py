"""Whitened vectors against exact sums and a double-precision solver, on made-up vectors."""

import math

import numpy as np
import pytest

from orderlens.llm.embedding_whitening import refined_eigenvectors, whitened_coordinates

SCHEMA = "vec_id long, embedding array<float>, n string"


def whitened(spark, rows):
    return whitened_coordinates(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()


def test_coordinates_equal_direct_computation(spark):
    rng = np.random.default_rng(3)
    data = (rng.normal(size=(300, 9)) @ rng.normal(size=(9, 9))).astype(np.float32)
    rows = [(i, [float(c) for c in v], "x") for i, v in enumerate(data)]
    rows += [(1000 + i, rows[5][1], None) for i in range(40)]
    odd = [(2000, None, None), (2001, [None] * 9, None), (2002, [math.nan] * 9, None), (2003, [math.inf] * 9, None)]
    odd += [(2004, [], None), (2005, [1.0], None)]
    kept = [*rows, (None, rows[6][1], None)]
    result = whitened(spark, kept + odd)

    grid = {r[0]: tuple(math.floor(256 * float(np.float32(c))) for c in r[1]) for r in kept}
    fit = sorted(set(grid.values()))
    n, sums = len(fit), [sum(x[d] for x in fit) for d in range(9)]
    centred = np.array(fit, float) - np.array(sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert len(result) == 4 * len(kept) and {r.vec_id for r in result} == set(grid)
    signs = {}
    for r in result:
        x = grid[r.vec_id]
        assert (r.n, r.deviation) == (n, sum((n * c - s) ** 2 for c, s in zip(x, sums)))
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9
        direct = (np.array(x) - np.array(sums) / n) @ vectors[:, -r.component] / math.sqrt(values[-r.component])
        sign = signs.setdefault(r.component, 1 if direct * r.whitened > 0 else -1)
        assert r.whitened == pytest.approx(sign * direct, abs=1e-9)


def test_sums_beyond_64_bits(spark):
    rows = [(i, [3e13 * (i + 1), 1.0 * i], None) for i in range(3)]
    result = whitened(spark, rows)
    assert {r.n for r in result} == {3} and {r.deviation for r in result if r.vec_id != 1} == {None}
    assert {abs(round(r.whitened, 6)) for r in result if r.component == 1} == {0, round(math.sqrt(1.5), 6)}


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(1, [0.5, 1.0], None), (2, [0.5, 1.0], None)]])
def test_no_variance_gives_no_rows(spark, rows):
    assert whitened(spark, rows) == []


@pytest.mark.parametrize("gap", [1.0, 1e-3, 1e-6, 1e-8, 1e-11, 1e-13, 0.0])
def test_close_eigenvalues_reach_double_precision(gap):
    rng = np.random.default_rng(8)
    basis = np.linalg.qr(rng.normal(size=(40, 40)))[0]
    wanted = np.concatenate([[5, 5 - gap, 5 - 2 * gap, 3, 3 - gap], np.linspace(2, 0.1, 35)])
    matrix = (basis * wanted) @ basis.T
    values, vectors = refined_eigenvectors((matrix + matrix.T) / 2)
    assert np.abs(np.sort(wanted)[::-1] - values).max() < 1e-14 * 40
    assert np.abs(vectors.T @ vectors - np.eye(40)).max() < 1e-14 * 40
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-14 * 40
