"""Vector operators against brute force; all vectors are made up for the tests."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from roadpulse.llm import vector_codes
from roadpulse.llm.whitening import Spectrum, merged_spectrum, projected_products, whiten

VECTORS = "vec_id long, embedding array<float>, label int, error string, x string"


def vectors(spark, length, seed=5, n=90):
    """Clustered vectors with repeated rows, vectors to leave out, and columns whose names the operators use themselves."""
    draw = random.Random(seed)
    centres = [[draw.gauss(0, 1) for _ in range(length)] for _ in range(5)]
    rows = [[float(np.float32(draw.gauss(c, 0.3))) for c in centres[i % 5]] for i in range(n)]
    rows[7] = rows[3]
    labels = [None if i % 11 == 0 else i % 3 for i in range(n)]
    out = [(i, x, label, "own", "own") for i, (x, label) in enumerate(zip(rows, labels, strict=True))]
    odd = [None, [None, *rows[0][1:]], [math.nan, *rows[0][1:]], [*rows[0][1:], math.inf], [-math.inf, *rows[0][1:]]]
    out += [(-1 - i, x, 1, "own", "own") for i, x in enumerate(odd)]
    return spark.createDataFrame(out, VECTORS).repartition(4)


def coded_plainly(rows, parts, entries, rounds):
    """Codes, errors and codebooks by loops over Python's whole numbers."""
    ids = sorted(rows)
    size = len(rows[ids[0]]) // parts
    cut = {i: [rows[i][p * size : (p + 1) * size] for p in range(parts)] for i in ids}
    books = [[cut[i][p] for i in ids[:entries]] for p in range(parts)]

    def choose(i, p):
        return min((sum((a - b) ** 2 for a, b in zip(cut[i][p], e, strict=True)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        groups = defaultdict(list)
        for i in ids:
            for p in range(parts):
                groups[p, choose(i, p)[1]].append(cut[i][p])
        for (p, k), own in groups.items():
            books[p][k] = [sum(c) // len(own) for c in zip(*own, strict=True)]
    found = {i: [choose(i, p) for p in range(parts)] for i in ids}
    return {i: ([k for _, k in x], sum(d for d, _ in x)) for i, x in found.items()}, books


@pytest.mark.parametrize("length", [8, 24, 40])
def test_vector_codes_equal_brute_force(spark, length):
    table = vectors(spark, length)
    rows = {r.vec_id: [math.floor(4096 * c) for c in r.embedding] for r in table.collect() if r.vec_id >= 0}
    labels = {r.vec_id: r.label for r in table.collect()}
    want, books = coded_plainly(rows, 8, 16, 6)
    by_label = defaultdict(int)
    for i, (_, error) in want.items():
        by_label[labels[i]] += error
    codes, codebooks = vector_codes.compress_vectors(table)
    assert codebooks.tolist() == books
    assert {r.vec_id: (r.entries, r.error, r.label_error) for r in codes.collect()} == {i: (*x, by_label[labels[i]]) for i, x in want.items()}


def test_vector_codes_of_few_repeated_and_no_vectors(spark):
    same = spark.createDataFrame([(i, [0.5] * 8, None) for i in (1, 1, 2)], "vec_id long, embedding array<float>, label int")
    codes, codebooks = vector_codes.compress_vectors(same)
    assert codebooks.shape == (8, 3, 1)
    assert [(r.entries, r.error, r.label_error) for r in codes.collect()] == [([0] * 8, 0, 0)] * 3
    codes, codebooks = vector_codes.compress_vectors(same.limit(0))
    assert codes.count() == codebooks.size == 0
    with pytest.raises(ValueError, match="one length"):
        vector_codes.compress_vectors(same.union(spark.createDataFrame([(3, [0.5] * 16, 1)], same.schema)))


def test_nearest_entries_of_large_numbers_are_exact():
    draw = np.random.default_rng(3)
    values, books = draw.integers(-(2**28), 2**28, (50, 2, 5)), draw.integers(-(2**28), 2**28, (2, 7, 5))
    chosen, distances = vector_codes.assign(values, books)
    for i in range(50):
        for p in range(2):
            want = min((sum((int(a) - int(b)) ** 2 for a, b in zip(values[i, p], e, strict=True)), k) for k, e in enumerate(books[p]))
            assert (distances[i, p], chosen[i, p]) == want


def test_walsh_hadamard_keeps_distances_and_orders_by_changes_of_sign():
    rows = vector_codes.walsh_hadamard(np.eye(8, dtype=np.int64)).T
    assert [(np.diff(r) != 0).sum() for r in rows] == list(range(8))
    a, b = np.random.default_rng(1).integers(-99, 99, (2, 5))
    assert ((vector_codes.walsh_hadamard(a) - vector_codes.walsh_hadamard(b)) ** 2).sum() == 8 * ((a - b) ** 2).sum()


@pytest.mark.parametrize(("n", "scale"), [(90, 1), (20, 1), (300, 1000)])
def test_whitening_equals_a_dense_eigendecomposition(spark, n, scale):
    """Also with fewer vectors than dimensions, where the covariance has no full rank."""
    table = vectors(spark, 24, n=n).selectExpr("vec_id", f"transform(embedding, c -> cast(c * {scale} as float)) embedding", "error", "x")
    rows = {r.vec_id: [math.floor(64 * c) + 1_000_000 for c in r.embedding] for r in table.collect() if r.vec_id >= 0}
    fit = np.array(sorted(set(map(tuple, rows.values()))))
    sums, centred = fit.sum(axis=0), fit - fit.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / len(fit))
    found = whiten(table, components=8).toPandas().pivot(index="vec_id", columns="component")
    assert sorted(found.index) == sorted(rows) and found["whitened"].shape[1] == 8
    assert found["n"].to_numpy().ravel().tolist() == [len(fit)] * 8 * len(rows)
    assert found["identity_error"].max().max() < 1e-9
    for vec_id, deviation in found["deviation"].T.items():
        assert set(deviation) == {sum((len(fit) * x - int(s)) ** 2 for x, s in zip(rows[vec_id], sums, strict=True))}
    for k in range(1, 9):
        want = (np.array([rows[i] for i in found.index]) - fit.mean(axis=0)) @ axes[:, -k] / np.sqrt(variances[-k])
        got = found["whitened"][k].to_numpy()
        assert np.abs(got * np.sign(got @ want) - want).max() < 1e-7
        assert np.allclose(found["explained"][k], variances[-k] / variances.sum(), rtol=1e-9)


def test_whitening_of_equal_single_and_no_vectors(spark):
    same = spark.createDataFrame([(i, [0.5, 0.25]) for i in (1, 1, 2)], "vec_id long, embedding array<float>")
    assert whiten(same).count() == whiten(same.limit(0)).count() == whiten(same.limit(1)).count() == 0
    two = whiten(same.union(spark.createDataFrame([(3, [0.5, 1.25])], same.schema))).collect()
    assert sorted((r.vec_id, r.component, r.n, abs(round(r.whitened, 9))) for r in two) == [(1, 1, 2, 1), (1, 1, 2, 1), (2, 1, 2, 1), (3, 1, 2, 1)]


def test_updated_and_merged_spectra_equal_a_dense_one():
    draw = np.random.default_rng(2)
    rows = draw.integers(-50, 50, (200, 12)) * np.array([100, 50, 20, 9, 9, 9, 5, 3, 1, 1, 0, 0])
    parts = []
    for part in np.array_split(rows, 5):
        parts.append(Spectrum.of_nothing(12))
        for x in part:
            parts[-1].merge(1, x, [])
    for other in parts[1:]:
        parts[0].merge(other.n, other.sums, other.changes())
    centred = rows - rows.mean(axis=0)
    whole = parts[0]
    assert np.allclose(whole.vectors @ np.diag(whole.values) @ whole.vectors.T, centred.T @ centred, atol=1e-5)
    assert np.allclose(whole.vectors.T @ whole.vectors, np.eye(12), atol=1e-12)


def test_many_tasks_are_merged_in_a_tree(spark):
    draw = np.random.default_rng(4)
    rows = draw.integers(-50, 50, (300, 6))
    table = spark.createDataFrame([(x.tolist(),) for x in rows], "x array<long>").repartition(70)
    whole = merged_spectrum(table, 6)
    centred = rows - rows.mean(axis=0)
    assert (whole.n, whole.sums.tolist()) == (300, rows.sum(axis=0).tolist())
    assert np.allclose(whole.vectors @ np.diag(whole.values) @ whole.vectors.T, centred.T @ centred)
    means, products = projected_products(table, whole.n, whole.sums, np.eye(6))
    assert np.allclose(means, 0) and np.allclose(products, centred.T @ centred / 300)
