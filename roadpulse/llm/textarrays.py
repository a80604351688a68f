"""Whole Arrow text columns as numpy arrays: documents, words and hashes without a Python object per word.

A text column arrives as one byte buffer and its offsets. The functions here work on slices of
whole documents of about ``SLICE_BYTES``, so the memory of a task does not depend on the batch size.
Words are runs of bytes other than ASCII white space (space, tab to carriage return).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = (1 << 19) - 1
PART_ROWS = 500

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Everything in ASCII but letters and digits.
SIGNS = np.array([code < 128 and not chr(code).isalnum() for code in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
AS_WRITTEN = np.arange(256, dtype=np.uint8)

_RANDOM = np.random.Generator(np.random.PCG64(20240607))
BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_UNSTEP = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash step and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        n = 1 << (n - 1).bit_length()
        both = np.full((2, n), [[_STEP], [_UNSTEP]], np.uint64)
        both[:, 0] = 1
        _powers = tuple(np.cumprod(both, axis=1, dtype=np.uint64))
    return _powers


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in parts of at most `PART_ROWS`, so that what is made from them is small too."""
    for batch in batches:
        for low in range(0, len(batch), PART_ROWS):
            yield batch.slice(low, PART_ROWS)


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, bytes) of a string or binary column; a null counts as an empty text."""
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    return offsets.astype(np.int64), np.frombuffer(data or b"", np.uint8)


def document_slices(offsets: np.ndarray, most: int = SLICE_BYTES, most_rows: int = 1 << 62) -> Iterator[tuple[int, int]]:
    """Ranges of at most `most_rows` documents holding about `most` bytes together; a longer document stands alone."""
    low = 0
    while low < len(offsets) - 1:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + most, "right")) - 1)
        high = min(high, low + most_rows)
        yield low, high
        low = high


def word_spans(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Byte starts and ends of all words; `offsets` are document bounds within `data`, where words end too.

    `between` tells for each byte value whether it separates words.
    """
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(between[data], out=inside[1:-1])
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    starts[cuts] = inside[cuts + 1]
    ends[cuts - 1] = inside[cuts]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run data[start:end]; runs are ascending and do not overlap."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def document_words(offsets: np.ndarray, data: np.ndarray, between: np.ndarray = SPACE, form: np.ndarray = LOWER) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For slices of documents: the first document's number, hashes of words, and each document's bounds in them.

    `form` is what each byte value counts as; by default, A to Z count as lower case.
    """
    for low, high in document_slices(offsets):
        first, last = offsets[low], offsets[high]
        hashes, counts = [], np.zeros(high - low, np.int64)
        for at, part, bounds in _parts(data, offsets[low : high + 1], first, last, between):
            part = form[part]
            starts, ends = word_spans(part, bounds - at, between)
            hashes.append(hash_runs(part, starts, ends))
            counts += np.diff(np.searchsorted(starts, np.clip(bounds - at, 0, len(part))))
        yield low, np.concatenate(hashes or [np.zeros(0, np.uint64)]), np.concatenate([[0], np.cumsum(counts)])


def _parts(data: np.ndarray, bounds: np.ndarray, first: int, last: int, between: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a very long document after white space, so that no word is cut."""
    while first < last:
        end = min(last, first + 2 * SLICE_BYTES)
        while end < last:
            spaces = np.flatnonzero(between[data[end : min(last, end + 65536)]])
            if len(spaces):
                end += int(spaces[0])
                break
            end = min(last, end + 65536)
        yield first, data[first:end], bounds
        first = end


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the n-word shingles of one word sequence; a shorter sequence is one shingle, an empty one has none."""
    size = min(n, len(words))
    if not size:
        return words
    total = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        total = total * _STEP + words[i : i + len(total)]
    return mix(total)
