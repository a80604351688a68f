"""Compress vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

All arithmetic is on whole numbers, so codes, errors and codebooks are the same on any cluster. Nearest entries are
found on Walsh-Hadamard transforms of the parts and entries, padded with zeros to `width`, a power of two. The transform
keeps squared distances but for the factor `width`, and gathers most of a difference in its first coefficients,
those with the fewest changes of sign. Squared differences are summed in this order, and an entry
whose sum exceeds the distance of one that is known in full is left out of the rest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.vectors import common_length, integer_vectors
from roadpulse.session import new_work_dir

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Coefficients summed for all entries before the first ones are left out.
FIRST = 2
#: Rows taken at once from a batch, which bounds a task's memory.
SLICE = 4096


def walsh_hadamard(values: np.ndarray) -> np.ndarray:
    """Transform along the last axis, padded to a power of two; coefficients stand in order of their changes of sign."""
    width = 1 << max(values.shape[-1] - 1, 0).bit_length()
    padding = np.zeros((*values.shape[:-1], width - values.shape[-1]), values.dtype)
    order = np.argsort((np.diff(_butterflies(np.eye(width, dtype=np.int64))) != 0).sum(axis=-1))
    return _butterflies(np.concatenate([values, padding], axis=-1))[..., order]


def _butterflies(values: np.ndarray) -> np.ndarray:
    shape, size = values.shape, 1
    while size < shape[-1]:
        pairs = values.reshape(*shape[:-1], -1, 2, size)
        low, high = pairs[..., 0, :], pairs[..., 1, :]
        values = np.stack([low + high, low - high], axis=-2).reshape(shape)
        size *= 2
    return values


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each transformed point the number of the nearest transformed entry, the lower one of equals, and its distance."""
    sums = np.zeros((len(points), len(entries)), points.dtype)
    for at in range(min(FIRST, points.shape[1])):
        sums += (points[:, at, None] - entries[:, at]) ** 2
    limit = ((points - entries[sums.argmin(axis=1)]) ** 2).sum(axis=1)
    point, entry = np.nonzero(sums <= limit[:, None])
    sums = sums[point, entry]
    for at in range(FIRST, points.shape[1]):
        sums += (points[point, at] - entries[entry, at]) ** 2
        left = sums <= limit[point]
        point, entry, sums = point[left], entry[left], sums[left]
    best = np.minimum.reduceat(sums, np.flatnonzero(np.diff(point, prepend=-1)))
    equal = np.flatnonzero(sums == best[point])
    chosen = entry[equal[np.unique(point[equal], return_index=True)[1]]]
    return chosen, best // points.shape[1]


def assign(values: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(entry numbers, squared distances), each (vectors, parts), of vectors cut into parts: (vectors, parts, length)."""
    # The largest possible sum must fit; beyond that, numpy goes on with Python's unbounded whole numbers.
    peak = max(int(np.abs(values).max(initial=0)), int(np.abs(codebooks).max(initial=0)))
    if (2 * peak * 2 * values.shape[2]) ** 2 * 2 * values.shape[2] >= 2**63:
        values, codebooks = values.astype(object), codebooks.astype(object)
    values, codebooks = walsh_hadamard(values), walsh_hadamard(codebooks)
    found = [nearest(values[:, part], codebooks[part]) for part in range(len(codebooks))]
    return np.stack([x for x, _ in found], axis=1), np.stack([x for _, x in found], axis=1)


def _slices(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for low in range(0, len(batch), SLICE):
            own = batch.slice(low, SLICE)
            yield own, own.column("x").flatten().to_numpy().reshape(len(own), parts, -1)


def _improved(rows: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry replaced by the floored mean of the parts nearest to it; an entry without any stays."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros(codebooks.shape, np.int64), np.zeros(codebooks.shape[:2], np.int64)
        for _, values in _slices(batches, len(codebooks)):
            chosen, _ = assign(values, codebooks)
            for part in range(len(codebooks)):
                np.add.at(totals[part], chosen[:, part], values[:, part])
                counts[part] += np.bincount(chosen[:, part], minlength=counts.shape[1])
        used = np.flatnonzero(np.repeat(counts.ravel(), codebooks.shape[2]))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals.ravel()[used]), pa.array(counts.ravel()[used // codebooks.shape[2]])], ["place", "total", "n"])

    # As many rows as the codebooks have components, whatever the number of vectors.
    found = rows.select("x").mapInArrow(sums, "place long, total long, n long").groupBy("place").agg(F.sum("total"), F.sum("n")).collect()
    better = codebooks.copy()
    for place, total, n in found:
        better.flat[place] = total // n
    return better


def fit_codebooks(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) of the whole-number vectors in `rows` (vec_id, x).

    They start as the parts of the vectors with the smallest vec_id (null ones last, equal ones by their components),
    so there are fewer entries where there are fewer vectors. Each round reads all vectors once.
    """
    length = common_length(rows)
    if length % parts:
        raise ValueError(f"vectors of length {length} can't be cut into {parts} equal parts")
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "x").limit(entries).collect()
    codebooks = np.array([row["x"] for row in first], np.int64).reshape(len(first), parts, length // parts).transpose(1, 0, 2)
    for _ in range(rounds if first else 0):
        codebooks = _improved(rows, codebooks)
    return codebooks


def encode(rows: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """(vec_id, label, entries, error): the nearest entry for each part, and the squared distances to them together."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, values in _slices(batches, len(codebooks)):
            chosen, distances = assign(values, codebooks)
            numbers = pa.array(list(chosen.astype(np.int32)), pa.list_(pa.int32()))
            errors = pa.array(distances.sum(axis=1).tolist(), pa.int64())
            yield pa.RecordBatch.from_arrays([own.column("vec_id"), own.column("label"), numbers, errors], ["vec_id", "label", "entries", "error"])

    types = {name: rows.schema[name].dataType.simpleString() for name in ("vec_id", "label")}
    return rows.select("vec_id", "label", "x").mapInArrow(code, f"vec_id {types['vec_id']}, label {types['label']}, entries array<int>, error long")


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes (vec_id, label, entries, error, label_error) of `vectors` (vec_id, embedding, label), and their codebooks.

    A component is taken as floor(SCALE * component). Vectors that are null or hold null or non-finite components are
    left out; the others must have one length that can be cut into equal parts. label_error is the error of all
    vectors with the same label; those without a label count as one group. Repeated rows are each coded. Without
    vectors, the result and the codebooks are empty.
    """
    spark, folder = vectors.sparkSession, new_work_dir(vectors.sparkSession, "vector-codes")
    rows = integer_vectors(vectors, SCALE, 0, "vec_id", "label")
    codebooks = fit_codebooks(rows, parts, entries, rounds)
    encode(rows, codebooks).write.parquet(f"{folder}/codes")
    codes = spark.read.parquet(f"{folder}/codes")
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    joined = codes.join(by_label, codes["label"].eqNullSafe(by_label["of_label"]))
    return joined.select("vec_id", "label", "entries", "error", "label_error"), codebooks
