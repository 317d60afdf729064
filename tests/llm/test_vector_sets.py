"""Groups of near vectors, hard negatives and whitening against plain numpy. All vectors are made up."""

import math

import numpy as np
import pytest

from paddock.llm import near_vectors
from paddock.llm.hard_negatives import first_best, hard_negatives, products
from paddock.llm.near_vectors import group_near
from paddock.llm.small_world import Graph
from paddock.llm.whitening import principal_components, whiten

BAD = [None, [], [0.0] * 6, [math.nan] * 6, [None] + [1.0] * 5, [math.inf] * 6]


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(8)
    vectors = random.normal(size=(300, 6))
    vectors[100:160] = vectors[0] + 0.02 * random.normal(size=(60, 6))  # one large group
    vectors[160:200] = vectors[40:80] + 0.1 * random.normal(size=(40, 6))  # pairs and chains
    vectors[200:210] = vectors[5]  # equal ones
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(vectors)]
    return rows + [(400 + i, v, 1) for i, v in enumerate(BAD)] + [(500, [1.0, 2.0], 0), (501, [2.0, 4.0], 1), (502, [1.0] * 6, None)]


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], "id long, v array<double>, label int, n_links string")


def test_groups_equal_those_of_all_pairs(spark, rows, monkeypatch):
    monkeypatch.setattr(near_vectors, "SHARD_ROWS", 100)
    good = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    near = {i: {j for j in good if j != i and len(good[j]) == len(good[i]) and good[i] @ good[j] >= 0.95} for i in good}
    group = {i: i for i, *_ in rows}
    while group != (group := {i: min([g, *(group[j] for j in near.get(i, ()))]) for i, g in group.items()}):
        pass
    out = group_near(frame(spark, rows), "v", "id")
    assert out.columns == ["id", "v", "label", "n_links", "_n_links", "component_id", "kept"]
    got = {r.id: (r[4], r.component_id, r.kept) for r in out.collect()}
    assert got == {i: (len(near.get(i, ())), g, g == i) for i, g in group.items()}
    assert group_near(frame(spark, rows).limit(0), "v", "id").count() == 0


def test_repeated_rows_are_linked_with_each_other(spark):
    twice = spark.createDataFrame([(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0])], "id long, v array<double>")
    assert sorted(map(tuple, group_near(twice, "v", "id").drop("v").collect())) == [(1, 1, 1, True), (1, 1, 1, True), (2, 0, 2, True)]


def test_graph_follows_large_groups_beyond_its_beam():
    random = np.random.default_rng(1)
    vectors = random.normal(size=(3000, 16))
    vectors[500:1500] = vectors[7] + 0.02 * random.normal(size=(1000, 16))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    query, row = Graph(unit).within(unit[:800], 0.95, 16)
    assert len(row) >= 0.99 * np.count_nonzero(unit[:800] @ unit.T >= 0.95)
    assert (np.einsum("ij,ij->i", unit[query], unit[row]) >= 0.949).all()


def test_packed_products_are_exact_for_small_large_and_mixed_components():
    random = np.random.default_rng(2)
    for most in (1, 200, 10**5, 10**8):
        a, b = random.integers(-most, most + 1, (7, 20)), random.integers(-most, most + 1, (9, 20))
        b[3] //= most
        assert (products(a, b) == a @ b.T).all()
    row, column = first_best(np.array([[3, 5, 5, 5, 9]]), np.array([[True, True, False, True, False]]), 2)
    assert column.tolist() == [1, 3]


def test_hard_negatives_equal_a_plain_search(spark, rows):
    good = [(i, np.floor(256 * np.array(v)).astype(int), label) for i, v, label in rows
            if v and None not in v and np.isfinite(v).all() and label is not None]
    want = set()
    for i, v, label in good:
        if i % 10:
            continue
        scored = sorted((-int(v @ w), j, other) for j, w, other in good if j != i and len(w) == len(v))
        for p, positive, _ in [s for s in scored if s[2] == label][:3]:
            fit = [(-n, j) for n, j, other in scored if other != label and 30 * -p <= 100 * -n <= 90 * -p][:4]
            want |= {(i, positive, rank + 1, j, -p, n) for rank, (n, j) in enumerate(fit)}
    df = frame(spark, rows)
    got = [tuple(r) for r in hard_negatives(df, df.where("id % 10 = 0"), "id", "v", "label", 3, 4).collect()]
    assert len(got) == len(want) and set(got) == want
    assert hard_negatives(df.limit(0), df.limit(0), "id", "v", "label").count() == 0


@pytest.mark.parametrize("values", [[3.0, 2.0, 1.0], [5.0, 5.0, 1.0, 0.0], [2.0, 2.0], [1.0, 1e-9, 1e-12], [0.0, 0.0], range(40, 0, -1)])
def test_components_of_turned_matrices(values):
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(len(values),) * 2))[0]
    matrix = turn * np.array(values) @ turn.T
    found, vectors = principal_components(matrix)
    assert np.allclose(found, values, atol=1e-13 * max(values, default=1) + 1e-300)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-13 * max(values) + 1e-300)


def test_whitened_vectors_equal_plain_projections(spark, rows):
    good = {i: np.floor(64 * np.array(v)).astype(int) + 10**6 for i, v, _ in rows if v and None not in v and np.isfinite(v).all() and len(v) == 6}
    x = np.array(list(good.values()))
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    want = np.abs(centred @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4]))
    df = frame(spark, rows)
    out = [r for r in whiten(df, "id", "v", 4).collect() if r.id in good]
    assert len(out) == 4 * len(good) and {r.n for r in out} == {len(good)}
    place, sums = {i: p for p, i in enumerate(good)}, x.sum(axis=0)
    assert all(math.isclose(abs(r.whitened), want[place[r.id], r.component - 1], abs_tol=1e-8) for r in out)
    assert all(r.deviation == ((len(x) * good[r.id] - sums) ** 2).sum() for r in out)
    assert all(math.isclose(r.explained, values[-r.component] / values.sum(), rel_tol=1e-9) and r.identity_error < 1e-9 for r in out)
    assert whiten(df.limit(0), "id", "v").count() == whiten(df.where("id = 1"), "id", "v").count() == 0
