"""Compressed files of token ids: patched frame-of-reference blocks with an index of block starts.

Every 256 ids form a block. It stores its smallest id, the differences from it packed at the bit width
that fits nine tenths of them, and the larger differences as a list of exceptions. A file is

    magic | blocks | Arrow table (doc_id, n_tokens) | Arrow table (start of each block) | trailer

so that a reader can fetch any document's ids by decoding only its blocks. Each task writes one file, under
a temporary name until it is complete, so a repeated task replaces the file of the one that was lost.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.tokens import encode_batches

MAGIC = b"TOKPFOR1"
BLOCK = 256
FITTING = 0.9
HEADER = 8
CHUNK = 1 << 18


def encode_blocks(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, start of each block) of 32-bit ids; the last block is filled up with its first id."""
    count = -(-len(ids) // BLOCK)
    rows = np.empty(count * BLOCK, "<u4")
    rows[: len(ids)] = ids
    rows[len(ids) :] = ids[(count - 1) * BLOCK] if count else 0
    rows = rows.reshape(count, BLOCK)
    least = rows.min(axis=1)
    rows = rows - least[:, None]
    fitting = np.sort(rows, axis=1)[:, int(FITTING * BLOCK)]
    width = np.ceil(np.log2(fitting.astype(float) + 1)).astype(np.int64)
    large = (rows.astype(np.uint64) >> width[:, None].astype(np.uint64)) > 0
    exceptions = large.sum(axis=1)
    sizes = HEADER + BLOCK // 8 * width + 5 * exceptions
    starts = np.cumsum(sizes) - sizes
    out = np.zeros(int(sizes.sum()), np.uint8)
    head = np.zeros((count, HEADER), np.uint8)
    head[:, :4] = least.astype("<u4").view(np.uint8).reshape(count, 4)
    head[:, 4], head[:, 5] = width, exceptions
    out[starts[:, None] + np.arange(HEADER)] = head
    for w in np.unique(width[width > 0]):
        own = np.flatnonzero(width == w)
        bits = np.unpackbits(rows[own].view(np.uint8).reshape(len(own), BLOCK, 4), axis=2, count=int(w), bitorder="little")
        packed = np.packbits(bits.reshape(len(own), -1), axis=1, bitorder="little")
        out[starts[own][:, None] + HEADER + np.arange(packed.shape[1])] = packed
    block, place = np.nonzero(large)
    nth = np.arange(len(block)) - (np.cumsum(exceptions) - exceptions)[block]
    at = (starts + HEADER + BLOCK // 8 * width)[block]
    out[at + nth] = place
    out[(at + exceptions[block] + 4 * nth)[:, None] + np.arange(4)] = rows[block, place].view(np.uint8).reshape(-1, 4)
    return out, starts


def decode_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The ids of whole blocks; `starts` are their places in `data`."""
    head = data[starts[:, None] + np.arange(HEADER)]
    width, exceptions = head[:, 4].astype(np.int64), head[:, 5].astype(np.int64)
    rows = np.zeros((len(starts), BLOCK), "<u4")
    for w in np.unique(width[width > 0]):
        own = np.flatnonzero(width == w)
        packed = data[starts[own][:, None] + HEADER + np.arange(BLOCK // 8 * w)]
        bits = np.zeros((len(own), BLOCK, 32), np.uint8)
        bits[:, :, :w] = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(own), BLOCK, w)
        rows[own] = np.packbits(bits, axis=2, bitorder="little").view("<u4")[:, :, 0]
    block = np.repeat(np.arange(len(starts)), exceptions)
    nth = np.arange(len(block)) - (np.cumsum(exceptions) - exceptions)[block]
    at = (starts + HEADER + BLOCK // 8 * width)[block]
    values = data[(at + exceptions[block] + 4 * nth)[:, None] + np.arange(4)]
    rows[block, data[at + nth]] = np.ascontiguousarray(values).view("<u4")[:, 0]
    return (rows + np.ascontiguousarray(head[:, :4]).view("<u4")).ravel()


def _table_bytes(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def write_file(documents: Iterator[tuple[object, bytes]], files: fs.FileSystem, path: str) -> tuple[int, int]:
    """Write (doc_id, ids) in the order given; returns the number of documents and ids."""
    doc_ids, lengths, starts, waiting, n_waiting = [], [], [], [], 0
    with files.open_output_stream(path) as out:
        out.write(MAGIC)

        def flush(last: bool) -> None:
            nonlocal waiting, n_waiting
            ids = np.frombuffer(b"".join(waiting), "<u4")
            whole = len(ids) if last else len(ids) // BLOCK * BLOCK
            for low in range(0, whole, CHUNK):
                data, places = encode_blocks(ids[low : min(whole, low + CHUNK)])
                starts.append(places + out.tell())
                out.write(data)
            waiting, n_waiting = [ids[whole:].tobytes()], len(ids) - whole

        for doc_id, ids in documents:
            doc_ids.append(doc_id)
            lengths.append(len(ids) // 4)
            waiting.append(ids)
            n_waiting += lengths[-1]
            if n_waiting >= CHUNK:
                flush(last=False)
        flush(last=True)
        index = out.tell()
        out.write(_table_bytes(pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "n_tokens": pa.array(lengths, pa.int64())})))
        blocks = out.tell()
        out.write(_table_bytes(pa.table({"start": np.concatenate([np.zeros(0, np.int64), *starts])})))
        out.write(np.array([index, blocks], "<i8").tobytes() + MAGIC)
    return len(doc_ids), sum(lengths)


def read_file(files: fs.FileSystem, path: str) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Groups of documents in file order: their doc_id, bounds of their ids, and these ids."""
    with files.open_input_file(path) as source:
        size = source.size()
        trailer = source.read_at(24, size - 24)
        if trailer[16:] != MAGIC:
            raise ValueError(f"{path} is not a complete token file")
        index, blocks = (int(x) for x in np.frombuffer(trailer[:16], "<i8"))
        documents = pa.ipc.open_stream(source.read_at(blocks - index, index)).read_all().combine_chunks()
        starts = pa.ipc.open_stream(source.read_at(size - 24 - blocks, blocks)).read_all()["start"].to_numpy()
        places = np.append(starts, index)
        bounds = np.concatenate([[0], np.cumsum(documents["n_tokens"].to_numpy())])
        low = 0
        while low < len(bounds) - 1:
            high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + CHUNK, "right")) - 1)
            first, last = int(bounds[low]) // BLOCK, -(-int(bounds[high]) // BLOCK)
            data = np.frombuffer(source.read_at(int(places[last] - places[first]), int(places[first])), np.uint8)
            ids = decode_blocks(data, places[first:last] - places[first])
            yield documents["doc_id"].slice(low, high - low).combine_chunks(), bounds[low : high + 1] - first * BLOCK, ids
            low = high


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int = 0) -> DataFrame:
    """Encode whole texts and write them in ascending doc_id order, one file for each range of doc_id.

    `docs` needs doc_id and text; a null text counts as empty. `end_id` follows each document. The result
    has a row for each file: its place in the order (part), path, n_docs and n_ids. It writes when it is evaluated.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        part, end = TaskContext.get().partitionId(), np.array([end_id], "<u4").tobytes()
        documents = (
            (doc_id.as_py(), ids + end)
            for batch, encoded in encode_batches(batches, tokenizer_json)
            for doc_id, ids in zip(batch.column("doc_id"), encoded, strict=True)
        )
        name = f"{root}/tokens-{part:06d}.bin"
        n_docs, n_ids = write_file(documents, files, trial := f"{name}.{uuid.uuid4().hex}")
        files.move(trial, name)
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "path": [f"tokens-{part:06d}.bin"], "n_docs": [n_docs], "n_ids": [n_ids]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(write, "part int, path string, n_docs long, n_ids long")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Documents of the listed files: doc_id, start (ids of all documents before), n_tokens and ids (binary, little-endian)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                start = row["start"]
                for doc_ids, bounds, ids in read_file(source, f"{root}/{row['path']}"):
                    lengths, data = np.diff(bounds), ids[bounds[0] : bounds[-1]].tobytes()
                    offsets = ((bounds - bounds[0]) * 4).astype(np.int32)
                    column = pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
                    yield pa.RecordBatch.from_arrays([doc_ids, pa.array(start + np.cumsum(lengths) - lengths), pa.array(lengths), column], ["doc_id", "start", "n_tokens", "ids"])
                    start += int(lengths.sum())

    before = F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.withColumn("start", F.coalesce(before, F.lit(0)))  # one row a file
    return placed.repartition(max(1, files.count()), "part").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
