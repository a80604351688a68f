"""Near-duplicate documents by bottom-k sketches, with every link confirmed on the full shingle sets.

1. One hash function orders all shingles; a document's sketch holds its k smallest. Documents with equal sets
   are one from here on.
2. Inverted lists of retained values show which documents may overlap. Two documents whose similarity reaches the
   threshold share at least `NEEDED` retained values but for a chance below one in ten million. So each enters only
   the lists of its rarest values, as many as it can miss and still share that number. Passages
   that many otherwise different documents hold never bring them together, and nothing is cut off.
3. Documents that meet in these lists form small clusters. Within a cluster the union of two sketches estimates
   their similarity, and pairs near the threshold or above it are compared on their full sets. A large cluster
   is compared in blocks, and what these do not connect is compared with the whole cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from roadpulse.llm.components import connected_components
from roadpulse.llm.textarrays import document_words, shingles, text_buffers
from roadpulse.session import new_work_dir

SHINGLE = 5
RETAINED = 64
NEEDED = 28
BLOCK = 512
FILTER_BITS = 1 << 24
IN_ALL_BLOCKS = 16
PERCENT = 75


def _sets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text."""
    for _, words, bounds in document_words(*text_buffers(batch.column("text"))):
        for low, high in zip(bounds, bounds[1:], strict=False):
            yield np.unique(shingles(words[low:high], SHINGLE))


def sketches(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, digest, retained): set size, a 128-bit digest of the set and its smallest hash values."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.uint64(0x9E3779B97F4A7C15)
        for batch in batches:
            sizes, digests, retained = [], [], []
            for values in _sets(batch):
                sizes.append(len(values))
                digests.append(np.array([values.sum(), (values * (values ^ weights)).sum()], np.uint64).tobytes())
                retained.append(values[:RETAINED].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(retained, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "retained"],
            )

    return docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, n_shingles long, digest binary, retained array<long>")


def candidate_clusters(sketched: DataFrame) -> DataFrame:
    """(doc_id, cluster) for documents of `sketched` that share rare retained values with others."""
    values = sketched.select("doc_id", F.size("retained").alias("size"), F.explode("retained").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("n")).filter("n > 1")
    lists = values.join(shared, "value").groupBy("doc_id", "size").agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("lists"))
    # Values of no other document come first in this order and count towards the prefix.
    prefix = F.expr(f"size - least({NEEDED}, ceil(size * {PERCENT} / 100)) + 1 - (size - size(lists))")
    entries = lists.select("doc_id", F.explode(F.slice("lists", F.lit(1), F.greatest(prefix, F.lit(0)).cast("int"))).alias("entry")).select("doc_id", "entry.value")
    spark, folder = sketched.sparkSession, new_work_dir(sketched.sparkSession, "rare-values")
    entries.write.parquet(folder + "/entries")
    entries = spark.read.parquet(folder + "/entries")
    first = entries.groupBy("value").agg(F.min("doc_id").alias("first"))
    links = entries.join(first, "value").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    return connected_components(links).select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> Iterator[np.ndarray]:
    """For each set on the left, how many values it shares with each on the right."""
    values = np.concatenate(right)
    order = np.argsort(values, kind="stable")
    owner = np.repeat(np.arange(len(right)), [len(x) for x in right])[order]
    values = values[order]
    for own in left:
        low, high = np.searchsorted(values, own, "left"), np.searchsorted(values, own, "right")
        counts = high - low
        places = np.arange(counts.sum()) + np.repeat(low - (np.cumsum(counts) - counts), counts)
        yield np.bincount(owner[places], minlength=len(right))


def similar_pairs(left: list[np.ndarray], right: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Numbers of the pairs of sorted sets whose Jaccard similarity reaches the threshold."""
    kept = [x[:RETAINED] for x in right]
    padded = np.full((len(right), RETAINED), np.iinfo(np.uint64).max, np.uint64)
    for row, own in zip(padded, kept, strict=True):
        row[: len(own)] = own
    whole = np.array([len(x) for x in right])
    last = np.where(whole > RETAINED, padded[:, -1], np.iinfo(np.uint64).max)
    sketch = [x[:RETAINED] for x in left]
    close: list[np.ndarray] = []
    for own, full, both in zip(sketch, left, shared_counts(sketch, kept), strict=True):
        # Below `limit` both sketches are complete, so they hold the smallest values of the union.
        limit = np.minimum(last, own[-1] if len(full) > RETAINED else last)
        union = np.searchsorted(own, limit, "right") + np.minimum((padded <= limit[:, None]).sum(axis=1), np.minimum(whole, RETAINED)) - both
        close.append(both / np.maximum(union, 1) >= PERCENT / 100 - 5.5 * np.sqrt(0.1875 / np.maximum(union, 1)))
    asked = [i for i, x in enumerate(close) if x.any()]
    for i, both in zip(asked, shared_counts([left[i] for i in asked], right), strict=True):
        found = close[i] & (100 * both >= PERCENT * (len(left[i]) + whole - both))
        yield from ((i, int(j)) for j in np.flatnonzero(found))


def maybe_among(rows: DataFrame, listed: DataFrame) -> DataFrame:
    """Rows whose doc_id is in `listed`, and a few others: an exact join can follow without moving all rows.

    The filter is broadcast as at most `FILTER_BITS` / 64 numbers of 64 bits, whatever the number of rows; the more
    of them are listed, the more others pass.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    word, bit = F.shiftright(place, 6), F.pmod(place, F.lit(64)).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    bits = listed.groupBy(word.alias("word")).agg(F.bit_or(mask).alias("bits"))
    found = rows.withColumn("word", word).join(F.broadcast(bits), "word")
    return found.filter(F.getbit("bits", bit) == 1).select(rows.columns)


def compare_groups(docs: DataFrame, seats: DataFrame) -> DataFrame:
    """(a, b) for enough similar pairs of each group to connect all that similar pairs of the group connect.

    `seats` (doc_id, cluster, part, seats) lists for each document the groups of its cluster that it enters, and whether
    it stands there on the left, on the right or on both sides; left is compared with right. Documents of
    one part are known to be connected.
    """

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([x.tobytes() for x in _sets(batch)], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in ("doc_id", "cluster", "part", "seats")), sets], ["doc_id", "cluster", "part", "seats", "shingles"])

    def link(group: pa.Table) -> pa.Table:
        ids, left, right = (group[n].to_numpy() for n in ("doc_id", "is_left", "is_right"))
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in group["shingles"]]
        left, right = np.flatnonzero(left), np.flatnonzero(right)
        _, first, part = np.unique(group["part"].to_numpy(), return_index=True, return_inverse=True)
        root = first[part].tolist()

        def find(x: int) -> int:
            while root[x] != x:
                root[x] = x = root[root[x]]
            return x

        found = []
        for i, j in similar_pairs([sets[i] for i in left], [sets[j] for j in right]) if len(left) and len(right) else ():
            a, b = find(int(left[i])), find(int(right[j]))
            if a != b:  # links within a connected part add nothing
                root[b] = a
                found.append((ids[left[i]], ids[right[j]]))
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    sets = maybe_among(docs.select("doc_id", "text"), seats).join(seats, "doc_id").mapInArrow(full_sets, StructType([*seats.schema, StructField("shingles", BinaryType())]))
    return sets.select("doc_id", "cluster", "part", "shingles", F.inline("seats")).groupBy("cluster", "group").applyInArrow(link, "a long, b long")


def _seat(group: Column, is_left: bool, is_right: bool) -> Column:
    return F.struct(group.cast("long").alias("group"), F.lit(is_left).alias("is_left"), F.lit(is_right).alias("is_right"))


def _among(count: Column) -> Column:
    """A number below `count` for each doc_id."""
    return F.pmod(F.xxhash64("doc_id"), count)


def confirmed_links(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """(a, b) for enough similar pairs of each cluster to connect all documents that similar pairs connect.

    A cluster is first compared in blocks, with a few of its documents in every block, which ties large groups of
    near copies together at a cost that grows with their size. Only documents outside a cluster's largest connected part
    are then compared with the whole cluster.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "cluster-links")
    sized = clusters.join(clusters.groupBy("cluster").agg(F.count("*").alias("n")), "cluster").withColumn("blocks", F.ceil(F.col("n") / BLOCK))
    in_all = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.ceil(F.col("n") / IN_ALL_BLOCKS)) == 0
    blocks = F.when(in_all, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array(_among(F.col("blocks"))))
    seats = sized.select("doc_id", "cluster", F.col("doc_id").alias("part"), F.transform(blocks, lambda k: _seat(k, True, True)).alias("seats"))
    seats.write.parquet(f"{folder}/seats")
    compare_groups(docs, spark.read.parquet(f"{folder}/seats")).write.parquet(f"{folder}/within")
    within = spark.read.parquet(f"{folder}/within")

    large = sized.filter("blocks > 1").select("doc_id", "cluster", "n", "blocks")
    parts = large.join(connected_components(within).select(F.col("node").alias("doc_id"), "component"), "doc_id", "left")
    parts = parts.withColumn("part", F.coalesce("component", "doc_id")).drop("component")
    largest = parts.groupBy("cluster", "part").agg(F.count("*").alias("size")).groupBy("cluster").agg(F.max(F.struct("size", "part")).alias("largest"))
    parts = parts.join(largest, "cluster").withColumn("outside", F.ceil((F.col("n") - F.col("largest.size")) / BLOCK)).filter("outside > 0")
    asking = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda k: _seat(_among(F.col("outside")) * F.col("blocks") + k, True, False))
    asked = F.transform(F.sequence(F.lit(0).cast("long"), F.col("outside") - 1), lambda k: _seat(k * F.col("blocks") + _among(F.col("blocks")), False, True))
    seats = F.when(F.col("part") != F.col("largest.part"), F.concat(asking, asked)).otherwise(asked)
    parts.select("doc_id", "cluster", "part", seats.alias("seats")).write.parquet(f"{folder}/outside")
    return within.union(compare_groups(docs, spark.read.parquet(f"{folder}/outside")))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document; one document of each component is kept.

    Words are runs of anything but ASCII white space, with A to Z in lower case. Documents are linked where their
    sets of five-word shingles have a Jaccard similarity of at least 0.75; a text of fewer words is one shingle.
    A component has the smallest doc_id that links reach. Null, empty and blank texts have no shingles and are
    linked with nothing. Rows that repeat a doc_id are reported each, with the same component.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "near-duplicates")
    sketches(docs).write.parquet(f"{folder}/sketches")
    sketched = spark.read.parquet(f"{folder}/sketches")
    filled = sketched.filter("n_shingles > 0")
    equal = filled.groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    copies = filled.select("doc_id", "digest", "n_shingles").join(equal.filter("n > 1"), ["digest", "n_shingles"])
    copies.filter("doc_id > first").select(F.col("doc_id").alias("a"), F.col("first").alias("b")).write.parquet(f"{folder}/copies")
    copies = spark.read.parquet(f"{folder}/copies")
    distinct = filled.join(copies.select(F.col("a").alias("doc_id")), "doc_id", "left_anti").select("doc_id", "retained").dropDuplicates(["doc_id"])
    links = confirmed_links(docs, candidate_clusters(distinct)).union(copies)
    components = connected_components(links)
    found = sketched.select("doc_id", "n_shingles").join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
