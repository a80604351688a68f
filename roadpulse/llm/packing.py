"""Best-fit packing of token sequences into as few rows of a fixed capacity as possible.

The search needs only how many pieces there are of each length, at most one number for each length up
to the capacity, however large the corpus is. Bin completion takes the longest piece left, enumerates
the undominated fillings of the room beside it and applies each to as many rows as the pieces allow.
Best fit completes every branch, which gives the packings to beat, and branches are pruned once their
waste rules out fewer rows than the best packing has. Tasks then look up each piece's place by its length
and its rank among the pieces of that length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from roadpulse.llm.tokens import encode_batches
from roadpulse.session import new_work_dir

Packing = list[tuple[tuple[int, ...], int]]
Batches = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
PIECES = StructType().add("doc_id", "long").add("piece", "integer").add("start", "long").add("length", "long").add("ids", "binary")


def best_fit(counts: list[int], capacity: int) -> Packing:
    """Pack `counts[n]` pieces of each length n, longest first, each into the fullest row that still has room for it.

    Rows that are filled alike are handled together, so the time depends on the number of lengths, not of pieces.
    """
    packing: Packing = []
    groups: list[Packing] = [[] for _ in range(capacity + 1)]  # rows by the room they have left
    open_rooms = 0  # one bit for each room that some row has
    for length in range(capacity, 0, -1):
        left = counts[length]
        while left:
            fitting = open_rooms >> length
            room = length + (fitting & -fitting).bit_length() - 1 if fitting else capacity
            row, rows = groups[room].pop() if fitting else ((), left)
            each = room // length
            filled = min(rows, left // each)
            if not filled:
                each, filled = left, 1
            if fitting and rows > filled:
                groups[room].append((row, rows - filled))
            elif fitting and not groups[room]:
                open_rooms ^= 1 << room
            left -= each * filled
            room -= each * length
            groups[room].append((row + (length,) * each, filled))
            open_rooms |= (room > 0) << room
    for group in groups:
        packing += group
    return packing


def _up_to(sums: int, most: int) -> int:
    """The bits of `sums`, each also moved up by 1 to `most` places."""
    done = 0
    while done < most:
        step = min(done + 1, most - done)
        sums |= sums << step
        done += step
    return sums


def fillings(counts: list[int], longest: int, room: int, most: int = 3, steps: int = 2000) -> list[tuple[int, ...]]:
    """The `most` undominated fillings of `room` beside the longest piece, best fit first, then those of fewer pieces.

    A filling is dominated, and left out, if a piece that it does not use fits in place of a shorter one or of
    several that are not longer together, or fits into the room that is left. `steps` bounds the partial fillings looked at.
    """
    free = sum(1 << n for n in range(1, room + 1) if counts[n] > (n == longest))
    found: list[tuple[int, tuple[int, ...]]] = []
    used: Counter[int] = Counter([longest])

    def search(top: int, room: int, chosen: tuple[int, ...], one: int, several: int, free: int) -> None:
        # Bits of `one` are the lengths chosen, of `several` the sums of no or of two and more of them, of `free` the lengths not used up.
        nonlocal steps
        steps -= 1
        if several & free:
            return
        longer = _up_to(one << 1, room - 1) if room else 0
        if not free & (_up_to(several, room) | longer):
            found.append((room, chosen))
        options = free & ((2 << min(top, room)) - 1)
        while options and steps > 0:
            length = options.bit_length() - 1
            options ^= 1 << length
            used[length] += 1
            rest = free ^ (1 << length) if used[length] == counts[length] else free
            search(length, room - length, (*chosen, length), one | 1 << length, several | (one | several & ~1) << length, rest)
            used[length] -= 1

    search(room, room, (), 0, 1, free)
    return [chosen for _, chosen in sorted(found, key=lambda x: (x[0], len(x[1])))[:most]]


def plan_packing(lengths: dict[int, int], capacity: int, nodes: int = 3000) -> Packing:
    """Rows as (lengths in one row, number of such rows); no row exceeds the capacity and every piece is used once.

    Every branch is completed by best fit, and the completion with the fewest rows is kept; so there are never more
    rows than plain best fit needs. The search ends at the fewest rows that all tokens could fill, or after `nodes`
    branches: finding the least number of rows for certain can take exponential time.
    """
    counts = [lengths.get(n, 0) for n in range(capacity + 1)]
    total = sum(n * c for n, c in enumerate(counts))
    best = best_fit(counts, capacity)
    best_rows = sum(times for _, times in best)
    # Each open branch: what is left, the longest length left, the rows so far, their number and their waste.
    branches: list[tuple[list[int], int, Packing, int, int]] = [(counts, capacity, [], 0, 0)]
    while branches and nodes > 0:
        counts, longest, rows, n_rows, waste = branches.pop()
        while longest and not counts[longest]:
            longest -= 1
        if not longest or -(-(total + waste) // capacity) >= best_rows:
            continue
        nodes -= 1
        tried = []
        for filling in fillings(counts, longest, capacity - longest):
            used = Counter((longest, *filling))
            times = min(counts[n] // k for n, k in used.items())
            rest = counts.copy()
            for n, k in used.items():
                rest[n] -= k * times
            row = (longest, *filling)
            branch = rest, longest, [*rows, (row, times)], n_rows + times, waste + times * (capacity - sum(row))
            completion = best_fit(rest, capacity)
            completed = branch[3] + sum(times for _, times in completion)
            if completed < best_rows:
                best_rows, best = completed, branch[2] + completion
            tried.append((completed, branch))
        # The branch whose completion needs the fewest rows is followed first.
        branches += [branch for _, branch in sorted(tried, key=lambda x: x[0])[::-1]]
    return best


def _cutter(tokenizer_json: str, capacity: int, end_id: int) -> Batches:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4").tobytes()
        for batch, encoded in encode_batches(batches, tokenizer_json):
            rows: list[tuple] = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded, strict=True):
                ids += end
                size = len(ids) // 4
                cuts = [0, *range((size - 1) % capacity + 1, size + 1, capacity)]
                rows += [(doc_id, i, a, b - a, ids[4 * a : 4 * b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
            if rows:
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                columns = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, PIECES.names)

    return cut


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Each document's ids and end id in pieces of at most `capacity`; only the first piece of a longer one may be shorter.

    Returns doc_id, piece (from 0), start, length and ids (binary, little-endian 32 bits). A null text counts as empty.
    """
    return docs.select("doc_id", "text").mapInArrow(_cutter(tokenizer_json, capacity, end_id), PIECES)


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add sequence_id and offset to rows with a `length` of 1 to `capacity`; other columns stay as they are.

    The rows are written once to the session's shared folder, numbered within each task and length, so
    give only columns that are needed. Sequences are numbered from 0 and filled without gaps from offset 0.
    Columns of the input called sequence_id or offset are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    return _pack(pieces, lambda batches: batches, pieces.schema, capacity)


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """The same as `pack` of `token_pieces`, but each task cuts and numbers pieces in one Python worker, not in two."""
    return _pack(docs.select("doc_id", "text"), _cutter(tokenizer_json, capacity, end_id), PIECES, capacity)


def _pack(rows: DataFrame, pieces_of: Batches, schema: StructType, capacity: int) -> DataFrame:
    """Pack what `pieces_of` makes of the rows; `schema` is that of the pieces."""
    names = schema.names
    own = [f"own_{i}" for i in range(len(names))]  # names that no column added here can have
    at = names.index("length")
    own_length = own[at]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, task = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in pieces_of(batches):
            lengths = batch.column(at).to_numpy().astype(np.int64)
            order = np.argsort(lengths, kind="stable")
            each = np.bincount(lengths, minlength=capacity + 1)
            nth = np.empty(len(lengths), np.int64)
            nth[order] = np.arange(len(lengths)) - np.repeat(np.cumsum(each) - each, each) + np.repeat(seen, each)
            seen += each
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(nth), task)), pa.array(nth)], [*own, "task", "nth"])

    spark, folder = rows.sparkSession, new_work_dir(rows.sparkSession, "packing")
    fields = [StructField(name, field.dataType) for name, field in zip(own, schema, strict=True)]
    numbered = rows.mapInArrow(number, StructType([*fields, StructField("task", LongType()), StructField("nth", LongType())]))
    numbered.write.mode("overwrite").parquet(f"{folder}/pieces")
    numbered = spark.read.parquet(f"{folder}/pieces")
    by_task = numbered.groupBy(F.col(own_length).alias("length"), "task").agg(F.count("*").alias("n"))
    lengths = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # one row a length
    place = _placer(plan_packing(lengths, capacity), capacity)

    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            rank = columns["nth"].to_numpy() + columns["before"].to_numpy()
            sequence, offset = place(columns[own_length].to_numpy().astype(np.int64), rank)
            yield pa.RecordBatch.from_arrays([*(columns[n] for n in own), pa.array(sequence), pa.array(offset)], [*names, "sequence_id", "offset"])

    before = F.sum("n").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    before = by_task.select(F.col("length").alias(own_length), "task", F.coalesce(before, F.lit(0)).alias("before"))
    return numbered.join(before, [own_length, "task"]).mapInArrow(
        put, StructType([*schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    )


def _placer(packing: Packing, capacity: int):
    """A function from arrays of length and rank to the sequence and offset of each piece."""
    runs, taken, first = [], Counter(), 0
    for row, times in packing:
        offset = 0
        for length, k in Counter(row).items():  # the k pieces of a length stand side by side
            runs.append((length, taken[length], k, first, offset))
            taken[length] += k * times
            offset += k * length
        first += times
    runs = np.array(sorted(runs) or np.zeros((0, 5)), np.int64)
    step = np.int64(1) << 50
    keys = runs[:, 0] * step + runs[:, 1]

    def place(length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        run = runs[np.searchsorted(keys, length * step + rank, "right") - 1]
        within = rank - run[:, 1]
        return run[:, 3] + within // run[:, 2], run[:, 4] + within % run[:, 2] * length

    return place
