"""Hard negatives and whitening against plain numpy on small vectors. All vectors are made up for these tests."""

import numpy as np
import pytest

from staffwise.llm.hard_negatives import LEAF_ROWS, mine_hard_negatives, tile
from staffwise.llm.whitening import leading_components, whiten

SCHEMA = "vec_id long, label int, embedding array<float>, n long, row int"


def some_vectors(count, size=12, seed=4):
    """Rows with ties, repeated vectors and a spectrum that falls slowly."""
    pick = np.random.default_rng(seed)
    values = pick.normal(size=(count, size)) * np.linspace(1.5, 1, size)
    values[count // 2:count // 2 + count // 4] = values[0]  # a third of all rows hold one vector
    return np.round(values, 2).astype(np.float32)


@pytest.fixture(scope="module")
def vectors(spark):
    """Vectors beside rows that can't take part, with columns whose names clash with those of the jobs."""
    values = some_vectors(700)
    rows = [(i, i % 3, v.tolist(), 1, 2) for i, v in enumerate(values)]
    odd = [(900, 1, None, 1, 2), (901, 1, [1.0, None] + [0.0] * 10, 1, 2), (902, 1, [float("nan")] * 12, 1, 2),
           (903, 1, [float("inf")] * 12, 1, 2), (904, 1, [], 1, 2), (905, 1, [1.0, 2.0], 1, 2)]
    return values, spark.createDataFrame(rows + odd, SCHEMA).repartition(4)


def mined(values, labels, anchors):
    """Every score of every pair."""
    whole = np.floor(256 * values.astype(np.float64)).astype(np.int64)
    ids, out = np.arange(len(values)), set()
    for a in anchors:
        scores = whole @ whole[a]
        order = [x for x in np.lexsort((ids, -scores)) if x != a]
        for p in [x for x in order if labels[x] == labels[a]][:5]:
            fit = [x for x in order if labels[x] != labels[a] and 50 * scores[p] <= 100 * scores[x] <= 95 * scores[p]]
            out |= {(int(a), int(p), k, int(x), int(scores[p]), int(scores[x])) for k, x in enumerate(fit[:3], 1)}
    return out


def test_hard_negatives_equal_brute_force(spark, vectors):
    values, rows = vectors
    extra = spark.createDataFrame([(0, 0, values[0].tolist(), 1, 2), (None, 1, values[1].tolist(), 1, 2), (950, None, values[1].tolist(), 1, 2)], SCHEMA)
    found = [tuple(row) for row in mine_hard_negatives(rows.union(extra), "vec_id % 20 = 0").collect()]
    assert len(found) == len(set(found)) > 100
    assert set(found) == mined(values, np.arange(700) % 3, range(0, 700, 20))


def test_hard_negatives_of_tables_without_any(spark, vectors):
    rows = vectors[1]
    assert mine_hard_negatives(rows.filter("false"), "vec_id = 1").count() == 0
    assert mine_hard_negatives(rows, "vec_id = -1").count() == 0
    assert mine_hard_negatives(rows.filter("vec_id = 3"), "vec_id = 3").count() == 0
    assert mine_hard_negatives(rows.filter("label = 1"), "vec_id % 20 = 1").count() == 0


def test_tiles_hold_each_row_once_and_are_full():
    values = some_vectors(5000)
    leaves = list(tile(values, np.arange(5000), 0))
    assert sorted(np.concatenate(leaves).tolist()) == list(range(5000))
    assert len(leaves) <= 2 * 5000 / LEAF_ROWS and max(map(len, leaves)) <= LEAF_ROWS


def test_whitening_equals_numpy(vectors):
    values, rows = vectors
    whole = np.floor(1024 * values.astype(np.float64)).astype(np.int64) + 100_000
    n, sums = len(whole), whole.sum(0)
    centred = whole - sums / n
    found, turn = np.linalg.eigh(centred.T @ centred / n)
    found, turn = found[::-1], turn[:, ::-1]
    wanted = centred @ turn / np.sqrt(found)
    got = sorted(whiten(rows, 8).collect())
    assert len(got) == 8 * n and {row.n for row in got} == {n}
    whitened = np.array([row.whitened for row in got]).reshape(n, 8)
    signs = np.sign((whitened * wanted[:, :8]).sum(0))
    assert np.abs(whitened * signs - wanted[:, :8]).max() < 1e-9
    assert [row.deviation for row in got[::8]] == ((n * whole - sums)**2).sum(1).tolist()
    assert np.allclose([row.explained for row in got[:8]], found[:8] / found.sum(), rtol=1e-10)
    assert {row.identity_error < 1e-10 for row in got} == {True}


def test_whitening_without_variance(spark, vectors):
    rows = vectors[1]
    assert whiten(rows.filter("false")).count() == 0
    assert whiten(rows.filter("vec_id = 3")).count() == 0
    line = spark.createDataFrame([(k, 0, [float(k), 1.0, 2.0], 0, 0) for k in (1, 1, 2, 6)], SCHEMA)
    assert sorted({(row.vec_id, row.component) for row in whiten(line).collect()}) == [(1, 1), (2, 1), (6, 1)]


@pytest.mark.parametrize("values", [
    np.linspace(1, 2, 80), np.geomspace(1e-9, 1, 80), np.r_[np.ones(60), np.full(20, 3.0)], np.ones(80), np.r_[np.zeros(79), 1]])
def test_components_of_flat_steep_and_repeated_spectra(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(80, 80)))[0]
    matrix, passes = (turn * values) @ turn.T, []

    def times(columns):
        passes.append(columns.shape[1])
        return matrix @ columns, float(np.trace(matrix))

    found, basis, total = leading_components(times, 80, 8)
    assert np.allclose(found, np.sort(values)[::-1][:8], atol=1e-11) and np.isclose(total, values.sum())
    assert np.abs(matrix @ basis - basis * found).max() < 1e-10 and np.abs(basis.T @ basis - np.eye(8)).max() < 1e-10
    assert len(passes) < 200
