"""Connected components of a graph given as a table of links, in two shuffles a round."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.session import new_work_dir

#: Links that a task contracts at a time; they take some 50 MB.
CHUNK = 1 << 19


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b), which are whole numbers; the component is the smallest node that can be reached.

    In each round, tasks first tie the nodes that their own links connect to the smallest of them. So a node has few
    links left, one from each task at most for every `CHUNK` links. Then all smaller neighbours of a node are tied to its smallest one,
    and every link moves on to what its end is tied to, until nothing moves. Rounds are written to the session's
    shared folder, which cuts the lineage. Loops, repeated links and links in both directions are allowed.
    """
    spark, folder = links.sparkSession, new_work_dir(links.sparkSession, "components")
    ends = [F.greatest("a", "b").cast("long").alias("node"), F.least("a", "b").cast("long").alias("to")]
    links.select(*ends).filter("node is not null").write.parquet(f"{folder}/0")
    round_, moved = 0, True
    while moved:
        links = spark.read.parquet(f"{folder}/{round_}").select("node", "to").mapInArrow(_contract, "node long, to long")
        tied = links.withColumn("least", F.min("to").over(Window.partitionBy("node")))
        onward = tied.select(F.col("node").alias("least"), F.col("least").alias("next")).distinct()
        own, other = (F.struct(F.col(name).alias("node"), "least", F.lit(name == "to").alias("new")) for name in ("node", "to"))
        both = tied.select(F.inline(F.when(F.col("to") == F.col("least"), F.array(own)).otherwise(F.array(own, other))))
        to = F.coalesce("next", "least")
        round_ += 1
        both.join(onward, "least", "left").select("node", to.alias("to"), (F.col("new") | (to < F.col("least"))).alias("moved")).write.parquet(f"{folder}/{round_}")
        links = spark.read.parquet(f"{folder}/{round_}")
        moved = links.agg(F.max("moved")).first()[0]
    ends = F.array(F.struct("node", "to"), F.struct(F.col("to").alias("node"), "to"))
    return links.select(F.inline(ends)).groupBy("node").agg(F.min("to").alias("component"))


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from each node to the smallest one that the links of a chunk connect it with."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= CHUNK:
            yield _stars(held)
            held, size = [], 0
    if size:
        yield _stars(held)


def _stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    ends = np.array([np.concatenate([batch.column(k).to_numpy() for batch in batches]) for k in (0, 1)])
    nodes, ends = np.unique(ends, return_inverse=True)
    a, b = ends.reshape(2, -1)
    root = np.arange(len(nodes))
    while len(a):
        least = np.minimum(root[a], root[b])
        for end in (root[a], root[b]):
            np.minimum.at(root, end, least)
        while (root[root] != root).any():
            root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    child = np.flatnonzero(root != np.arange(len(nodes)))
    alone = np.setdiff1d(np.arange(len(nodes)), np.concatenate([child, root[child]]))  # nodes with nothing but a loop
    child = np.concatenate([child, alone])
    return pa.RecordBatch.from_arrays([pa.array(nodes[child]), pa.array(nodes[root[child]])], ["node", "to"])
