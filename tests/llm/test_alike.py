"""Near-duplicate vectors against all pairs."""

import numpy as np
import pytest

from seatwise.llm import alike


def cloud(rng, centre, n, spread):
    """Vectors around a centre; two of them have a cosine of about 1 / (1 + spread ** 2)."""
    noise = rng.normal(size=(n, len(centre))) / np.sqrt(len(centre))
    return centre / np.linalg.norm(centre) + spread * noise


def plain(ids, points, cosine):
    units = points / np.linalg.norm(points, axis=1, keepdims=True)
    linked = np.zeros((len(ids),) * 2, bool)
    for i, unit in enumerate(units):
        linked[i] = (units * unit).sum(axis=1) >= cosine
    component = ids.copy()
    while True:
        new = np.array([component[row].min() for row in linked])
        if (new == component).all():
            return linked.sum(axis=1) - 1, component
        component = new


def test_links_equal_all_pairs(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(6, 32))
    points = np.vstack([rng.normal(size=(600, 32)), cloud(rng, centres[0], 500, 0.1), cloud(rng, centres[1], 60, 0.2),
                        cloud(rng, centres[2], 40, 0.33), cloud(rng, centres[3], 200, 0.25),
                        np.repeat(centres[4:5], 90, axis=0), 3 * cloud(rng, centres[5], 2, 0.1)]).astype("f4")
    ids = rng.permutation(len(points))
    odd = [None, [], [0.0] * 32, [None] * 32, [float("nan")] * 32, [1.0] * 31, [float("inf")] + [1.0] * 31]
    rows = [(int(i), p.tolist(), 1) for i, p in zip(ids, points)] + [(5000 + i, v, 1) for i, v in enumerate(odd)]
    found = alike.linked_vectors(spark.createDataFrame(rows, "id long, vector array<float>, n_links int"))
    found = found.toPandas().set_index("id")
    assert len(found) == len(rows)
    links, component = plain(ids, points.astype("f8"), 0.9)
    got = found.loc[ids]
    assert (got["n_links"] <= links).all() and got["n_links"].sum() >= 0.99 * links.sum()
    assert (got["component_id"] == component).mean() > 0.99
    assert (found["kept"] == (found.index == found["component_id"])).all()
    alone = found[found.index >= 5000]
    assert len(alone) == len(odd) and (alone["n_links"] == 0).all() and alone["kept"].all()


@pytest.mark.parametrize("rows, want", [
    ([], []), ([(1, None)], [(1, 0, 1, True)]),
    ([(2, [1.0]), (1, [2.0]), (3, [-1.0])], [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]),
    ([(None, [1.0, 1.0]), (4, [1.0, 1.0]), (4, [1.0, 1.0])],
     [(4, 2, 4, True), (4, 2, 4, True), (None, 2, 4, False)])])
def test_few_and_repeated_vectors(spark, rows, want):
    found = alike.linked_vectors(spark.createDataFrame(rows, "id long, vector array<double>")).collect()
    assert sorted(map(tuple, found), key=repr) == want


def test_rotations_keep_lengths_and_buckets_probe_their_own_first():
    points = np.random.default_rng(8).normal(size=(50, 16))
    assert np.allclose(np.linalg.norm(alike.rotated(points, [1]), axis=1), np.linalg.norm(points, axis=1))
    probed = alike.buckets(points, 3, 2, 8)
    assert (probed[:, :1] == alike.buckets(points, 3, 2)).all()
    assert all(len(set(row)) == 8 for row in probed.tolist())
