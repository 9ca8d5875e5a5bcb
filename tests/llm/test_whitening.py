"""Whitening by principal components against NumPy's eigensolver."""

import numpy as np
import pytest

from seatwise.llm import whitening


def rotated(values, seed=0):
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values),) * 2))[0]
    return (turn * values) @ turn.T


@pytest.mark.parametrize("values", [
    np.random.default_rng(1).random(64), np.exp(-np.arange(40) / 2.0), np.ones(9), np.repeat([1.0, 2, 3], 7),
    np.r_[100.0, np.zeros(20)], np.zeros(5), 1 + 1e-9 * np.random.default_rng(2).random(30), np.ones(1),
    np.r_[np.zeros(3), 1.0, 2.0, 3.0] - 1])
def test_components_equal_a_plain_eigensolver(values):
    matrix = rotated(values)
    matrix = (matrix + matrix.T) / 2
    found, axes = whitening.principal_components(matrix, 8)
    scale = np.abs(values).max() or 1
    assert np.allclose(found, np.linalg.eigvalsh(matrix)[::-1][:8], rtol=0, atol=1e-12 * scale)
    assert np.allclose(matrix @ axes, axes * found, rtol=0, atol=1e-11 * scale)
    assert np.allclose(axes.T @ axes, np.eye(axes.shape[1]), atol=1e-13)


def test_polar_factor_is_orthogonal():
    matrix = np.random.default_rng(3).normal(size=(20, 20))
    u, _, v = np.linalg.svd(matrix)
    assert np.allclose(whitening.polar_factor(matrix), u @ v, atol=1e-12)


def test_whitened_vectors(spark, tmp_path):
    rng = np.random.default_rng(4)
    points = (rng.normal(size=(500, 12)) * np.arange(12, 0, -1)).astype("f4")
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1.0]]
    rows = [(i, p.tolist(), 1) for i, p in enumerate(points)] + [(1000 + i, v, 1) for i, v in enumerate(odd)]
    rows.append(rows[0])
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int").write.parquet(
        str(tmp_path / "embeddings.parquet"))
    found = whitening.whitened_job(spark, str(tmp_path)).toPandas()
    x = np.floor(np.vstack((points, points[:1])).astype("f8") * 1024).astype("i8") + 100_000
    n, apart = len(x), len(x) * x - x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(apart / n, rowvar=False, bias=True))
    white = (apart / n @ axes / np.sqrt(values))[:, ::-1]
    assert len(found) == n * 8 and set(found["n"]) == {n} and found["identity_error"].max() < 1e-9
    for component, part in found.groupby("component"):
        part = part.sort_values("vec_id")
        order = np.argsort(np.r_[np.arange(500), 0], kind="stable")
        want = white[order, component - 1]
        got = part["whitened"].to_numpy()
        assert np.allclose(got * np.sign(got[5] * want[5]), want, atol=1e-8)
        assert np.allclose(part["explained"], values[-component] / values.sum(), rtol=1e-9)
        assert part["deviation"].tolist() == [sum(int(v)**2 for v in apart[i]) for i in order]


@pytest.mark.parametrize("rows, live", [([], 0), ([(1, [3, 4])] * 3, 0), ([(1, [3, 4]), (2, [3, 5])], 1)])
def test_components_without_variance(spark, rows, live):
    found = whitening.whiten(spark.createDataFrame(rows, "id int, vector array<int>")).collect()
    assert len(found) == len(rows)
    for row in found:
        assert [v is not None for v in row.whitened] == [i < live for i in range(2)]
        assert (row.identity_error is None) == (live == 0) and sum(row.explained) == pytest.approx(float(live > 0))
