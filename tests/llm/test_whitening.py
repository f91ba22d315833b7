"""Whitened embeddings against a full eigenvalue decomposition."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerloom.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, deviation int"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v if v is None else [None if c is None else float(c) for c in v], "clash", 7) for i, v in enumerate(vectors)], SCHEMA)


def expected(vectors, components):
    x = np.floor(64 * np.asarray(vectors, np.float32).astype(float))
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    return x, values, (x - x.mean(axis=0)) @ axes / np.sqrt(values)


@pytest.mark.parametrize(("size", "components", "tasks"), [(40, 6, 8), (5, 32, 80)])
def test_coordinates_equal_those_of_a_full_decomposition(spark, size, components, tasks):
    some = np.random.default_rng(4)
    vectors = some.standard_normal((700, size)) * np.linspace(3, 1, size) @ np.linalg.qr(some.standard_normal((size, size)))[0]
    odd = [None, [None] * size, [float("nan")] + [0.0] * (size - 1), [float("inf")] * size, [1.0], []]
    table = whitening.integer_vectors(frame(spark, [*vectors.tolist(), *odd]).repartition(tasks))
    axes = whitening.main_axes(table, components)
    found = whitening.whiten(table, axes).toPandas().sort_values("vec_id")
    x, values, white = expected(vectors, components)
    assert found["vec_id"].tolist() == list(range(700)) and axes.n == 700
    assert np.allclose(axes.values, values, rtol=1e-12)
    own = np.array(found["whitened"].tolist())
    assert np.abs(own * np.sign((own * white).sum(axis=0)) - white).max() < 1e-8
    whole = x.astype(int)
    assert found["deviation"].tolist() == ((700 * whole - whole.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert whitening.identity_error(table, axes) < 1e-10


def test_axes_without_variance_are_left_out(spark):
    table = whitening.integer_vectors(frame(spark, [[i % 7, 2 * (i % 7), 5] for i in range(50)]))
    axes = whitening.main_axes(table)
    assert len(axes.values) == 1 and {len(r.whitened) for r in whitening.whiten(table, axes).collect()} == {1}
    same = whitening.integer_vectors(frame(spark, [[1, 2]] * 9))
    assert [r.whitened for r in whitening.whiten(same, whitening.main_axes(same)).collect()] == [[]] * 9


def test_an_empty_table_has_no_axes(spark):
    table = whitening.integer_vectors(frame(spark, [[1, 2], None]).where("vec_id = 1"))
    assert whitening.whiten(table, whitening.main_axes(table)).count() == 0
