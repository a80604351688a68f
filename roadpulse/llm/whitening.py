"""Whitening of vectors by an incremental eigendecomposition of their covariance.

Each task keeps the eigenvalues and eigenvectors of the vectors it has seen and updates them with every further
one: a centred vector changes the scatter matrix by a rank of one, so its new eigenvalues are the roots of a secular
equation. Directions that the vector doesn't touch, and equal eigenvalues, are left out of it (deflation). The tasks'
spectra are merged in a tree, one eigenvector after another, by the same update. Last, the covariance is projected on the
merged eigenvectors over all vectors, and the small projected matrix gives the final ones (Rayleigh-Ritz),
which removes the rounding of the many updates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.vectors import common_length, integer_vectors
from roadpulse.session import new_work_dir

SCALE = 64
OFFSET = 1_000_000
COMPONENTS = 16
#: Components with a smaller share of the variance are taken as constant.
LEAST_SHARE = 1e-10
EPS = np.finfo(float).eps
#: What tasks merge in one step of the tree.
MERGED = 8
#: Rows taken at once from a batch, which bounds a task's memory.
SLICE = 4096
STATE = "part long, n long, sums array<long>, numbers array<double>"


def secular_gaps(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """poles[j] - root[i] for the roots of 1 + sum(weights / (poles - x)) = 0, each above one of the ascending poles.

    Roots are kept as distances to the nearer pole, so that small gaps stay exact. Each step fits a simple fraction
    to the terms on either side; where it leaves the known bracket, the bracket is halved instead.
    """
    count = np.arange(len(poles))
    width = np.append(np.diff(poles), weights.sum())
    beyond = 1 + (weights[:, None] / (poles[:, None] - poles - width / 2)).sum(axis=0) < 0
    nearer = np.where(beyond[:-1], count[1:], count[:-1]) if len(poles) > 1 else count[:0]
    base = poles[:, None] - poles[np.append(nearer, count[-1])]
    low, high = np.where(beyond, -width / 2, 0), np.where(beyond, 0, width / 2)
    low[-1], high[-1] = (width[-1] / 2, width[-1] * (1 + EPS)) if beyond[-1] else (0, width[-1] / 2)
    root, below, ones = (low + high) / 2, count[:, None] <= count, np.ones(len(poles))
    for _ in range(80):
        gaps = base - root
        terms = weights[:, None] / gaps
        value = 1 + ones @ terms
        done = np.abs(value) <= 8 * EPS * len(poles) * (1 + ones @ np.abs(terms))
        if done.all():
            break
        low, high = np.where(value < 0, root, low), np.where(value < 0, high, root)
        slopes = terms / gaps
        left, slope = ones @ (slopes * below), ones @ slopes
        near = gaps[count, count]
        far = np.append(gaps[count[1:], count[:-1]], near[-1] + width[-1])
        c = value - near * left - far * (slope - left)
        a = (near + far) * value - near * far * slope
        b = near * far * value
        spread = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        step = np.where(a <= 0, (a - spread) / (2 * c), 2 * b / (a + spread))
        step[-1] = near[-1] + near[-1] ** 2 * left[-1] / c[-1]
        moved = np.where((root + step > low) & (root + step < high), root + step, (low + high) / 2)
        root = np.where(done, root, moved)
    return base - root


def rank_one_update(values: np.ndarray, vectors: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending eigenvalues and eigenvectors (columns) of a matrix after adding the outer product of `change`."""
    weights = change @ vectors
    size = weights @ weights
    least = 8 * EPS * max(values[-1], size)
    if size <= least:
        return values, vectors
    ends = np.flatnonzero(np.append(np.diff(values) > least, True)) + 1
    for low, high in zip([0, *ends[:-1]], ends, strict=True):
        if high - low > 1:  # turn equal ones so that the last alone is touched
            own = weights[low:high].copy()
            own[-1] += np.copysign(np.linalg.norm(own), own[-1])
            if own @ own > 0:
                mirror = own * (2 / (own @ own))
                vectors[:, low:high] -= np.outer(vectors[:, low:high] @ own, mirror)
                weights[low:high] -= mirror * (weights[low:high] @ own)
    touched = np.flatnonzero(np.abs(weights) * np.sqrt(size) > least)
    poles = values[touched]
    with np.errstate(all="ignore"):
        gaps = secular_gaps(poles, weights[touched] ** 2)
        # The weights that have exactly these roots make the new eigenvectors orthogonal.
        between = poles - poles[:, None]
        np.fill_diagonal(between, 1)
        exact = np.sqrt(np.abs(np.prod(-gaps / between, axis=1)))
        turned = np.copysign(exact, weights[touched])[:, None] / gaps
    turned /= np.linalg.norm(turned, axis=0)
    values, vectors = values.copy(), vectors.copy()
    values[touched] = poles - np.diag(gaps)
    vectors[:, touched] = vectors[:, touched] @ turned
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


class Spectrum:
    """Number, exact sums and the eigendecomposition of the scatter around the mean of some whole-number vectors."""

    def __init__(self, n: int, sums: np.ndarray, values: np.ndarray, vectors: np.ndarray):
        self.n, self.sums, self.values, self.vectors = n, sums, values, vectors

    @classmethod
    def of_nothing(cls, length: int) -> Spectrum:
        return cls(0, np.zeros(length, np.int64), np.zeros(length), np.eye(length))

    def merge(self, n: int, sums: np.ndarray, changes: np.ndarray) -> None:
        """Take in n vectors with these sums, whose scatter around their mean is the sum of outer products of `changes`."""
        if self.n:
            apart = (sums // n - self.sums // self.n) + (sums % n / n - self.sums % self.n / self.n)
            changes = [*changes, apart * np.sqrt(self.n / (self.n + n) * n)]
        for change in changes:
            self.values, self.vectors = rank_one_update(self.values, self.vectors, change)
        self.n, self.sums = self.n + n, self.sums + sums

    def changes(self) -> np.ndarray:
        used = self.values > 0
        return (self.vectors[:, used] * np.sqrt(self.values[used])).T


def _state(part: int, n: int, sums: np.ndarray, *numbers: np.ndarray) -> pa.Table:
    columns = [pa.array([part]), pa.array([n]), pa.array([sums]), pa.array([np.concatenate([x.ravel() for x in numbers])])]
    return pa.table(columns, ["part", "n", "sums", "numbers"])


def _each_task(rows: DataFrame, length: int, gather: Callable[[Iterator[np.ndarray]], tuple]) -> DataFrame:
    """One row of STATE for each task: what `gather` makes of the task's vectors, given as blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = []

        def blocks() -> Iterator[np.ndarray]:
            for batch in batches:
                part[:] = [batch.column("part")[0].as_py()] if len(batch) else part
                for low in range(0, len(batch), SLICE):
                    yield batch.column("x").slice(low, SLICE).flatten().to_numpy().reshape(-1, length)

        found = gather(blocks())
        if part:
            yield from _state(part[0], *found).to_batches()

    return rows.select(F.spark_partition_id().cast("long").alias("part"), "x").mapInArrow(run, STATE)


def _merged(states: DataFrame, tasks: int, merge: Callable[[pa.Table], tuple]) -> tuple[int, np.ndarray, np.ndarray]:
    """All states as one, merged MERGED at a time; as large as one state, whatever the number of vectors."""
    while tasks > 1:
        states = states.withColumn("part", F.floor(F.col("part") / MERGED)).groupBy("part").applyInArrow(lambda key, rows: _state(key[0].as_py(), *merge(rows)), STATE)
        tasks = -(-tasks // MERGED)
    row = states.first()
    return row["n"], np.array(row["sums"], np.int64), np.array(row["numbers"])


def _arrays(rows: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for n, sums, numbers in zip(*(rows[name] for name in ("n", "sums", "numbers")), strict=True):
        yield n.as_py(), sums.values.to_numpy(), numbers.values.to_numpy()


def _added(rows: pa.Table) -> tuple:
    return tuple(sum(x) for x in zip(*_arrays(rows), strict=True))


def merged_spectrum(rows: DataFrame, length: int) -> Spectrum:
    """The spectrum of all vectors in column `x`."""

    def gather(blocks: Iterator[np.ndarray]) -> tuple:
        own = Spectrum.of_nothing(length)
        for block in blocks:
            for x in block:
                own.merge(1, x, [])
        return own.n, own.sums, own.values, own.vectors

    def merge(table: pa.Table) -> tuple:
        own = Spectrum.of_nothing(length)
        for n, sums, numbers in _arrays(table):
            own.merge(n, sums, Spectrum(n, sums, numbers[:length], numbers[length:].reshape(length, length)).changes())
        return own.n, own.sums, own.values, own.vectors

    n, sums, numbers = _merged(_each_task(rows, length, gather), rows.rdd.getNumPartitions(), merge)
    return Spectrum(n, sums, numbers[:length], numbers[length:].reshape(length, length))


def _centred(block: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """The vectors less their mean, taken apart so that only the small rest is rounded."""
    return (block - sums // n) - (sums % n) / n


def projected_products(rows: DataFrame, n: int, sums: np.ndarray, basis: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Means of the vectors in column `x`, centred and projected on `basis`, and of the outer products of these projections."""
    length, width = basis.shape

    def gather(blocks: Iterator[np.ndarray]) -> tuple:
        total, products = np.zeros(width), np.zeros((width, width))
        for block in blocks:
            projected = _centred(block, n, sums) @ basis
            total += projected.sum(axis=0)
            products += projected.T @ projected
        return 0, np.zeros(0, np.int64), total, products

    _, _, numbers = _merged(_each_task(rows, length, gather), rows.rdd.getNumPartitions(), _added)
    return numbers[:width] / n, numbers[width:].reshape(width, width) / n


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) for `vectors` (vec_id, embedding).

    A component c of a vector is taken as floor(SCALE * c) + OFFSET. Means and covariances are those of all distinct
    vectors, `n` in number. `whitened` is a centred vector's projection on a principal component in units of its standard
    deviation, `explained` the component's share of the variance, `deviation` the squared distance to the mean times n
    squared (null where this exceeds a long), and `identity_error` how far the whitened vectors' covariance is from the identity.
    Components are numbered from 1 by falling variance; constant ones are left out, so there are no rows if all vectors
    are equal. Vectors that are null or hold null or non-finite components are left out; the others must have one length.
    """
    spark, folder = vectors.sparkSession, new_work_dir(vectors.sparkSession, "whitening")
    rows = integer_vectors(vectors, SCALE, OFFSET, "vec_id")
    rows.select("x").distinct().write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    length = common_length(distinct)
    id_type = rows.schema["vec_id"].dataType.simpleString()
    result = f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not length:
        return spark.createDataFrame([], result)

    merged = merged_spectrum(distinct, length)
    n, sums, basis = merged.n, merged.sums, np.linalg.qr(merged.vectors)[0]
    _, products = projected_products(distinct, n, sums, basis)
    variances, turned = np.linalg.eigh((products + products.T) / 2)
    shares = variances / max(np.trace(products), np.finfo(float).tiny)
    used = [i for i in np.argsort(-variances, kind="stable")[:components] if shares[i] > LEAST_SHARE]
    if not used:
        return spark.createDataFrame([], result)
    axes = basis @ turned[:, used]
    axes *= np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(used))]) / np.sqrt(variances[used])
    means, products = projected_products(distinct, n, sums, axes)
    error = float(np.abs(products - np.outer(means, means) - np.eye(len(used))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), SLICE):
                own = batch.slice(low, SLICE)
                block = own.column("x").flatten().to_numpy().reshape(-1, length)
                centred = _centred(block, n, sums)
                deviation = ((block * n - sums) ** 2).sum(axis=1)  # exact wherever the result fits
                too_large = n * n * (centred**2).sum(axis=1) > 2.0**63 - 2.0**20
                each = np.repeat(np.arange(len(own)), len(used))
                columns = [
                    own.column("vec_id").take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, len(used) + 1, dtype=np.int32), len(own))),
                    pa.array(np.full(len(each), n)),
                    pa.array(deviation[each], mask=too_large[each]),
                    pa.array((centred @ axes).ravel()),
                    pa.array(np.tile(shares[used], len(own))),
                    pa.array(np.full(len(each), error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.select("vec_id", "x").mapInArrow(project, result)
