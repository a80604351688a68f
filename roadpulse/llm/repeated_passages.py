"""Remove every byte of a passage that already stands earlier in the corpus, by a depth-limited radix sort.

Only the first `LENGTH` bytes of a suffix matter, so suffixes are ordered by three digits, most significant first,
and those that a digit leaves alone retire at once:

1. the 48-byte string that hashes lowest within the suffix's first `LENGTH` bytes. Neighbouring suffixes mostly
   share it, so a run of them travels as one row;
2. the bytes of the whole run: equal runs are settled together, whatever their number;
3. the `LENGTH` bytes themselves, for runs that share the first digit but differ somewhere.

Groups that are equal after the last digit are exactly the repeated windows. Strings are compared by 64-bit hashes,
within a group of equal 64-bit first digits. Each task settles what repeats within its own batches before
anything is shuffled, so a passage that a third of all documents hold sends one row a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.textarrays import BYTE_VALUES, document_slices, mix, text_buffers
from roadpulse.session import new_work_dir

LENGTH = 100
ANCHOR = 48
#: More than the windows that one such string can be the lowest of.
LONGEST_RUN = 64
STEP = 0x9E3779B97F4A7C15
#: A run of windows: two digits to order it by, and where it stands: start * LONGEST_RUN + number of windows - 1.
#: Where `bytes` is null, an earlier equal run is already known, and `digit` only spreads the rows.
RUN = "digit long, bytes long, doc_id long, place long"


def _join(left: np.ndarray, right: np.ndarray, size: int, shift: int) -> np.ndarray:
    """Hashes of strings from those of their first `shift` bytes and of the `size` bytes after them."""
    count = min(len(left), len(right) - shift)
    return left[: max(count, 0)] * np.uint64(pow(STEP, size, 2**64)) + right[shift : shift + max(count, 0)]


def window_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """At each place, the lowest hash of an `ANCHOR`-byte string in the next LENGTH bytes, and the hash of these bytes.

    The third array tells where that string stands at the very beginning, so that the next window has another one.
    """
    hashes = {1: BYTE_VALUES[data]}
    for size in (1, 2, 4, 8, 16, 32):
        hashes[2 * size] = _join(hashes[size], hashes[size], size, size)
    whole = _join(_join(hashes[64], hashes[32], 32, 64), hashes[4], 4, 96)
    lowest = anchors = _join(hashes[32], hashes[16], 16, 32) * np.uint64(0xD6E8FEB86659FD93)
    width, wanted = 1, LENGTH - ANCHOR + 1
    while width < wanted:
        shift = min(width, wanted - width)
        lowest = np.minimum(lowest[:-shift], lowest[shift:])
        width += shift
    return lowest, whole, anchors[: len(lowest)] == lowest


def runs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one first digit at one place: that digit, the hash of the run's bytes, its document, start and count."""
    if len(data) < LENGTH:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    lowest, whole, leading = window_hashes(data)
    inside = np.zeros(len(data) + 1, np.int8)  # where a window fits into its document
    fits = np.diff(bounds) >= LENGTH
    inside[bounds[:-1][fits]] += 1
    inside[bounds[1:][fits] - LENGTH + 1] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8)[: len(lowest)] > 0
    begins = np.empty(len(lowest), bool)
    begins[0] = True
    np.logical_or(lowest[1:] != lowest[:-1], leading[:-1], out=begins[1:])
    begins[bounds[:-1][bounds[:-1] < len(lowest)]] = True
    begins[1:] |= inside[1:] != inside[:-1]
    starts = np.flatnonzero(begins)
    counts = np.diff(np.append(starts, len(lowest)))
    own = inside[starts]
    starts, counts = starts[own], counts[own]
    content = mix(whole[starts] * np.uint64(3) + mix(whole[starts + counts - 1] + counts.astype(np.uint64)))
    document = np.searchsorted(bounds, starts, "right") - 1
    return lowest[starts], content, document, starts - bounds[document], counts


def _order(rows: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Rows by both digits and then by place; whether each repeats the one before, and whether it begins a first digit."""
    digit, content, doc_id, place = (rows[n].to_numpy() for n in ("digit", "bytes", "doc_id", "place"))
    order = np.lexsort((place, doc_id, content, digit))
    digit, content = digit[order], content[order]
    new, again = np.ones(len(order), bool), np.zeros(len(order), bool)
    new[1:] = digit[1:] != digit[:-1]
    again[1:] = ~new[1:] & (content[1:] == content[:-1])
    return rows.take(pa.array(order)), again, new


def _rows(digit: np.ndarray, content: np.ndarray, doc_id: pa.Array, start: np.ndarray, count: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rows of one batch, having settled the runs that repeat within it."""
    place = start * LONGEST_RUN + count - 1
    rows, again, _ = _order(pa.table({"digit": digit.view(np.int64), "bytes": content.view(np.int64), "doc_id": doc_id, "place": place}))
    spread = mix(rows["place"].to_numpy().view(np.uint64) + rows["doc_id"].to_numpy().view(np.uint64)).view(np.int64)
    digits = pa.array(np.where(again, spread, rows["digit"].to_numpy()))
    yield from pa.table([digits, pa.array(rows["bytes"].to_numpy(), mask=again), rows["doc_id"], rows["place"]], ["digit", "bytes", "doc_id", "place"]).combine_chunks().to_batches()


def _compare(rows: DataFrame) -> DataFrame:
    """(doc_id, place, is_open): runs with an earlier equal run, and those that share only the first digit with others."""

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        """Tables that end where a first digit ends."""
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            digits = batch.column(0).to_numpy()
            last = int(np.searchsorted(digits, digits[-1], "left")) if len(digits) else 0
            if last:
                yield pa.Table.from_batches([*waiting, batch.slice(0, last)])
                waiting = []
            waiting.append(batch.slice(last))
        if waiting:
            yield pa.Table.from_batches(waiting)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches):
            known = pc.is_null(table["bytes"])
            settled = table.filter(known)
            rows, again, new = _order(table.filter(pc.invert(known)))
            group = np.cumsum(new) - 1
            is_open = ~again & (np.bincount(group[~again], minlength=1)[group] > 1)
            told = again | is_open
            for part, flags in ((settled, np.zeros(len(settled), bool)), (rows.filter(pa.array(told)), is_open[told])):
                yield from pa.table([part["doc_id"], part["place"], pa.array(flags)], ["doc_id", "place", "is_open"]).combine_chunks().to_batches()

    return rows.repartition("digit").sortWithinPartitions("digit").mapInArrow(compare, "doc_id long, place long, is_open boolean")


def _first_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets, data = text_buffers(batch.column("text"))
        found = []
        for low, high in document_slices(offsets):
            digit, content, document, start, count = runs(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])
            found.append((digit, content, document + low, start, count))
        if found:
            digit, content, document, start, count = (np.concatenate(x) for x in zip(*found, strict=True))
            yield from _rows(digit, content, batch.column("doc_id").take(pa.array(document)), start, count)


def _window_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each window of the open runs in column `places`."""
    for batch in batches:
        offsets, data = text_buffers(batch.column("text"))
        places = batch.column("places")
        document, flat = pc.list_parent_indices(places).to_numpy(), places.flatten().to_numpy()
        for low in range(0, len(flat), 8192):
            own, place = document[low : low + 8192], flat[low : low + 8192]
            start, count = place // LONGEST_RUN, place % LONGEST_RUN + 1
            sizes = count + LENGTH - 1
            ends = np.cumsum(sizes)
            byte = np.arange(ends[-1]) + np.repeat(offsets[own] + start - (ends - sizes), sizes)
            lowest, whole, _ = window_hashes(data[byte])
            nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            at = nth + np.repeat(ends - sizes, count)
            yield from _rows(whole[at], lowest[at], batch.column("doc_id").take(pa.array(np.repeat(own, count))), nth + np.repeat(start, count), np.ones(len(at), np.int64))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets, data = text_buffers(batch.column("text"))
        sizes, removed, spans, kept = np.diff(offsets), [], [], []
        for low, high, places in zip(offsets, offsets[1:], batch.column("places"), strict=False):
            text = data[low:high]
            if places.is_valid:
                place = places.values.to_numpy()
                start, change = place // LONGEST_RUN, np.zeros(len(text) + 1, np.int64)
                np.add.at(change, start, 1)
                np.add.at(change, start + place % LONGEST_RUN + LENGTH, -1)
                covered = np.cumsum(change) > 0  # the last value is always False
                removed.append(int(covered.sum()))
                spans.append(int((covered[:-1] & ~covered[1:]).sum()))
                text = text[~covered[:-1]]
            else:
                removed.append(0)
                spans.append(0)
            kept.append(text.tobytes())
        columns = [batch.column("doc_id"), pa.array(sizes), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every document, without passages that stand earlier.

    A byte goes if a string of LENGTH bytes covers it that also starts earlier in the input: in a document of
    smaller doc_id, or before it in the same one. n_spans counts the removed runs and `kept` is what is left, as
    bytes, since a cut can fall within a character. A null text counts as empty; shorter texts stay whole. doc_id
    must be unique and not null for a passage to have one order; rows that share a doc_id count as one place.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "repeated-passages")
    texts = docs.select("doc_id", "text")
    _compare(texts.mapInArrow(_first_pass, RUN)).write.parquet(f"{folder}/runs")
    found = spark.read.parquet(f"{folder}/runs")

    def by_document(places: DataFrame) -> DataFrame:
        return places.groupBy("doc_id").agg(F.collect_list("place").alias("places"))

    # Both joins are outer ones over the same texts, so Spark shuffles the texts once; a filter would part them.
    asked = texts.join(by_document(found.filter("is_open")), "doc_id", "left")
    windows = _compare(asked.mapInArrow(_window_pass, RUN)).filter("not is_open")
    repeated = found.filter("not is_open").union(windows).select("doc_id", "place")
    return texts.join(by_document(repeated), "doc_id", "left").mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
