"""Find benchmark items inside documents, also changed ones.

A document holds an item if any run of its words, of whatever length, has a weighted Jaccard similarity of at least
0.75 to it over five-word shingles; so words put in, left out or replaced do not hide an item. Such a run has at
least three quarters of the item's shingles. Any choice of a quarter of them and one more therefore has one that
stands in the document: only documents with one of the item's rarest shingles are compared, and none is missed.
Words are runs of letters and digits in lower case, so punctuation and line breaks do not matter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.textarrays import SIGNS, document_words, shingles, text_buffers

SHINGLE = 5
ALIKE = 0.75
ITEMS_AT_ONCE = 2000
CELLS = 1 << 20


def best_run(item: np.ndarray, own: np.ndarray) -> tuple[float, int]:
    """The greatest similarity of an item to any run of a document, and where that run starts; both are given as shingles.

    Similarity is the sum of smaller counts over the sum of larger counts. The best run starts and ends with a
    shingle of the item. Only runs that can reach `ALIKE` are compared; without one the result is (0, 0).
    """
    known, counts = np.unique(item, return_counts=True)
    place = np.minimum(np.searchsorted(known, own), len(known) - 1)
    at = np.flatnonzero(known[place] == own)
    least, most = math.ceil(ALIKE * len(item)), int(len(item) / ALIKE)
    if len(at) < least:
        return 0.0, 0
    # A shingle that the item has c times counts in a run unless the run holds c earlier ones; `full` is the first of these.
    order = np.argsort(place[at], kind="stable")
    kinds = place[at][order]
    earlier = np.arange(len(at)) - counts[kinds]
    full = np.empty(len(at), np.int64)
    full[order] = np.where(earlier >= np.searchsorted(kinds, kinds), order[earlier], -1)
    best = 0.0, 0
    for i in np.flatnonzero(at[least - 1 :] - at[: len(at) - least + 1] < most).tolist():
        sizes = at[i : np.searchsorted(at, at[i] + most)] - at[i] + 1
        shared = np.cumsum(full[i : i + len(sizes)] < i)
        similarity = float((shared / (len(item) + sizes - shared)).max())
        if similarity > best[0]:
            best = similarity, int(at[i])
    return best


class ItemIndex:
    """Shingles of the items, and for each item the few of them of which every passage like it holds one."""

    def __init__(self, texts: list[str | None]):
        offsets, data = text_buffers(pa.array(texts, pa.string()))
        items = [words[a:b] for _, words, bounds in document_words(offsets, data, SIGNS) for a, b in zip(bounds, bounds[1:], strict=False)]
        self.sizes = [min(SHINGLE, len(words)) for words in items]
        self.shingles = [shingles(words, SHINGLE) for words in items]
        _, place, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *self.shingles]), return_inverse=True, return_counts=True)
        ends = np.cumsum([0, *map(len, self.shingles)])
        probes: dict[int, list[tuple[int, int]]] = {}
        for item, own in enumerate(self.shingles):
            if len(own):
                rare_first = np.argsort(counts[place[ends[item] : ends[item + 1]]], kind="stable")
                probes.setdefault(self.sizes[item], []).extend((x, item) for x in {*own[rare_first[: len(own) - math.ceil(ALIKE * len(own)) + 1]].tolist()})
        self.tables = {}
        for size, rows in probes.items():
            rows.sort()
            keys = np.array([x for x, _ in rows], np.uint64)
            used = np.zeros(CELLS, bool)
            used[keys % CELLS] = True
            self.tables[size] = keys, np.array([item for _, item in rows]), used

    def search(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """(document, item, first word, similarity) for each document and item: the most similar place."""
        hashes, found = {}, set()
        for size, (keys, items, used) in self.tables.items():
            if size <= len(words):
                hashes[size] = shingles(words, size)
                at = np.flatnonzero(used[hashes[size] % CELLS])
                document = np.searchsorted(bounds, at, "right") - 1
                inside = at + size <= bounds[document + 1]
                at, document = at[inside], document[inside]
                low, high = (np.searchsorted(keys, hashes[size][at], side) for side in ("left", "right"))
                for d, a, b in {*zip(document[low < high].tolist(), low[low < high].tolist(), high[low < high].tolist(), strict=True)}:
                    found.update((d, item) for item in items[a:b].tolist())
        for document, item in sorted(found):
            size = self.sizes[item]
            similarity, first = best_run(self.shingles[item], hashes[size][bounds[document] : bounds[document + 1] - size + 1])
            if similarity >= ALIKE:
                yield document, item, first, similarity


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, first_word, similarity) for each document that holds a benchmark item.

    `docs` needs doc_id and text, `benchmark` item_id and text. Items are taken in blocks of bounded size, so
    a benchmark of any size works. Null and empty texts match nothing; a repeated item or document is reported
    for each of its rows.
    """
    benchmark = benchmark.select("item_id", "text")
    blocks = max(1, -(-benchmark.count() // ITEMS_AT_ONCE))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {benchmark.schema['item_id'].dataType.simpleString()}, first_word long, similarity double"
    result = None
    for block in range(blocks):
        items = benchmark.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        found = docs.select("doc_id", "text").mapInArrow(_finder([r["item_id"] for r in items], [r["text"] for r in items]), schema)
        result = found if result is None else result.union(found)
    return result


def _finder(item_ids: list, texts: list[str | None]):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(texts)
        for batch in batches:
            rows = [
                (low + document, item, first, similarity)
                for low, words, bounds in document_words(*text_buffers(batch.column("text")), SIGNS)
                for document, item, first, similarity in index.search(words, bounds)
            ]
            if rows:
                document, item, first, similarity = zip(*rows, strict=True)
                columns = [batch.column("doc_id").take(pa.array(document)), pa.array([item_ids[i] for i in item]), pa.array(first, pa.int64()), pa.array(similarity)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "first_word", "similarity"])

    return find
