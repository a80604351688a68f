"""Score documents by the difference of two language models' cross-entropies.

A target model (texts like those wanted) and a background model (all texts) count the words and word pairs
of every document under their 64-bit hashes, so the counts grow with the corpus and no two n-grams share one.
Documents are dealt into parts of bounded size. A part counts its own n-grams and sends each once to the range
of hashes that it falls into; there the counts of all parts are added up and sent back. So a frequent n-gram
costs one entry a part, and no task or driver holds the counts of the whole corpus.
A document's score is its mean loss per word under the background model less that under the target model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from roadpulse.llm.textarrays import document_words, mix, text_buffers

PART_BYTES = 8 << 20
#: The column with a document's part; no column of the documents has this name.
PART = "_scoring_part"
START, ANY = np.uint64(0x5BD1E995), np.uint64(0x1B873593)
#: Counts of an n-gram: as a word or pair in all texts and in the target's, as the word before in both.
KINDS = 4


def part_ngrams(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ascending hashes of all n-grams, the places in them of each word, the word before and the pair, and each document's bounds.

    A document begins with a start word. The hashes also hold `ANY`, which stands for all words together.
    """
    slices = [(words, np.diff(bounds)) for chunk in texts.chunks for _, words, bounds in document_words(*text_buffers(chunk))]
    words = np.concatenate([np.zeros(0, np.uint64), *(w for w, _ in slices)])
    bounds = np.concatenate([[0], *(n for _, n in slices)]).cumsum()
    before = np.empty_like(words)
    before[1:] = words[:-1]
    before[bounds[:-1][np.diff(bounds) > 0]] = START
    hashes, places = np.unique(np.concatenate([words, before, mix(words * np.uint64(3) + before), [ANY]]), return_inverse=True)
    return hashes, places[:-1].reshape(3, -1), bounds


def own_counts(places: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How often each word's n-gram occurs in its own document."""
    keys = places + np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)) * (places.max(initial=0) + 1)
    _, place, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[place]


def pack_numbers(values: np.ndarray) -> bytes:
    """64-bit numbers, compressed after sorting their bytes by significance."""
    return pa.compress(np.ascontiguousarray(values.astype("<u8").reshape(-1, 1).view(np.uint8).T), "zstd", asbytes=True)


def unpack_numbers(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * n, "zstd"), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view("<u8")[:, 0]


def _is_target(table: pa.Table, wanted: pa.ChunkedArray) -> np.ndarray:
    return pc.is_in(table["doc_id"], wanted.combine_chunks()).to_numpy(zero_copy_only=False)


def count_ngrams(parts: DataFrame, wanted: DataFrame, ranges: int) -> DataFrame:
    """(part, range, n, counts) for each part of the documents: the whole corpus's counts of the part's n-grams.

    `parts` needs PART, doc_id and text; `wanted` has PART and doc_id of the target's texts. `ranges` is a power of
    two, by which the hashes are divided.
    """

    def count(table: pa.Table, targets: pa.Table) -> pa.Table:
        if not len(table):
            return pa.table([pa.array([], pa.int64())] * 3 + [pa.array([], pa.binary())] * 2, [PART, "range", "n", "hashes", "counts"])
        hashes, places, bounds = part_ngrams(table["text"])
        wanted = np.repeat(_is_target(table, targets["doc_id"]), np.diff(bounds))
        counts = np.zeros((KINDS, len(hashes)), np.int64)
        for model, (word, before, pair) in enumerate((places, places[:, wanted])):
            counts[model] = np.bincount(word, minlength=len(hashes)) + np.bincount(pair, minlength=len(hashes))
            counts[2 + model] = np.bincount(before, minlength=len(hashes))
            counts[model, np.searchsorted(hashes, ANY)] = len(word)
        starts = np.arange(ranges, dtype=np.uint64) * np.uint64(2**64 // ranges % 2**64)
        cuts = [*np.searchsorted(hashes, starts).tolist(), len(hashes)]
        rows = [(i, b - a, pack_numbers(np.diff(hashes[a:b], prepend=np.uint64(0))), pack_numbers(counts[:, a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if a < b]
        number, n, packed, own = zip(*rows, strict=True)
        part = pa.array([table[PART][0].as_py()] * len(rows), pa.int64())
        return pa.table([part, pa.array(number, pa.int64()), pa.array(n, pa.int64()), pa.array(packed), pa.array(own)], [PART, "range", "n", "hashes", "counts"])

    def add(table: pa.Table) -> pa.Table:
        sizes = table["n"].to_pylist()
        hashes = np.concatenate([np.cumsum(unpack_numbers(x, n), dtype=np.uint64) for x, n in zip(table["hashes"].to_pylist(), sizes, strict=True)])
        own = np.concatenate([unpack_numbers(x, KINDS * n).reshape(KINDS, n) for x, n in zip(table["counts"].to_pylist(), sizes, strict=True)], axis=1)
        _, place = np.unique(hashes, return_inverse=True)
        total = np.array([np.bincount(place, x) for x in own])
        ends = np.cumsum([0, *sizes])
        counts = pa.array([pack_numbers(total[:, place[a:b]]) for a, b in zip(ends, ends[1:], strict=False)])
        return pa.table([table[PART], table["range"], table["n"], counts], [PART, "range", "n", "counts"])

    schema = f"{PART} long, range long, n long, {{}}counts binary"
    sent = parts.groupBy(PART).cogroup(wanted.groupBy(PART)).applyInArrow(count, schema.format("hashes binary, "))
    return sent.groupBy("range").applyInArrow(add, schema.format(""))


def count_vocabulary(docs: DataFrame) -> int:
    """The number of different words in all texts."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, found, _ in document_words(*text_buffers(batch.column(0))):
                yield pa.RecordBatch.from_arrays([pa.array(np.unique(found).view(np.int64))], ["word"])

    return docs.select("text").mapInArrow(words, "word long").distinct().count()


def score_documents(docs: DataFrame, wanted: DataFrame, pair_weight: float = 0.6) -> DataFrame:
    """Add target, n_words, target_loss, background_loss and score to documents; columns of these names are replaced.

    The target's own texts are those whose doc_id is among those of `wanted`, repeated or not. Each document is
    scored by the counts of all others, so that these texts gain nothing from having been counted. Losses are nats
    per word. A higher score means that a text is more like the target. A text that is null or has no word scores 0.
    `pair_weight` is the share of the pair model against that of single words.
    """
    added = ["n_words", "target_loss", "background_loss", "score"]
    docs = docs.drop("target", *added)
    n_parts = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES
    vocabulary = count_vocabulary(docs)
    parts, wanted = dealt_parts(docs, wanted, n_parts)
    names = docs.columns

    def score(table: pa.Table, counts: pa.Table) -> pa.Table:
        if not len(table):
            return pa.table([pa.array([], pa.from_numpy_dtype(bool))] * len(schema), schema.names).cast(to_arrow_schema(schema))
        hashes, places, bounds = part_ngrams(table["text"])
        is_target, counts = _is_target(table, counts["doc_id"]), counts.filter(pc.is_valid(counts["range"]))
        ranges = sorted(zip(*(counts[x].to_pylist() for x in ("range", "n", "counts")), strict=True))
        totals = np.concatenate([unpack_numbers(x, KINDS * n).reshape(KINDS, n) for _, n, x in ranges], axis=1)
        inside = np.repeat(is_target, np.diff(bounds))
        own, losses = [own_counts(x, bounds) for x in places], []
        for model, counted in enumerate((1, inside)):
            tables = totals[model], totals[2 + model], totals[model]
            word, before, pair = (table[x].astype(np.int64) - counted * n for table, x, n in zip(tables, places, own, strict=True))
            alone = (word + 1) / (int(totals[model, np.searchsorted(hashes, ANY)]) + vocabulary)
            chance = pair_weight * pair / np.maximum(before, 1) + (1 - pair_weight) * alone
            ends = np.concatenate([[0], np.cumsum(-np.log(np.minimum(chance, 1)))])
            losses.append(np.diff(ends[bounds]) / np.maximum(np.diff(bounds), 1))
        background, target = losses
        values = [is_target, np.diff(bounds), target, background, background - target]
        return pa.table([*(table[x] for x in names), *map(pa.array, values)], schema.names)

    kinds = [BooleanType(), LongType(), DoubleType(), DoubleType(), DoubleType()]
    schema = StructType([*(parts.schema[x] for x in names), *(StructField(n, k) for n, k in zip(["target", *added], kinds, strict=True))])
    counts = count_ngrams(parts, wanted, 1 << (n_parts - 1).bit_length()).unionByName(wanted, allowMissingColumns=True)
    return parts.groupBy(PART).cogroup(counts.groupBy(PART)).applyInArrow(score, schema)


def dealt_parts(docs: DataFrame, wanted: DataFrame, n_parts: int) -> tuple[DataFrame, DataFrame]:
    """Documents, and the distinct doc_ids of `wanted`, each with the part that they belong to.

    Both steps on parts take the documents with all columns, so that Spark moves the texts once for the two.
    """

    def part(key: Column) -> Column:
        return F.pmod(key, F.lit(n_parts)).cast("long").alias(PART)

    of_document = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    ids = wanted.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType)).filter("doc_id is not null").distinct()
    return docs.select("*", part(of_document)).repartition(n_parts, PART), ids.select(part(F.xxhash64("doc_id")), "doc_id")
