"""Allow and block rules for page addresses, looked up in a sorted array of digests.

A rule names a host and a path prefix and fits the host and all its subdomains. The rules are stored as one
sorted array of 64-bit xxhash keys beside their full texts. Tasks map both files into memory, so a large
list costs an executor its pages once, and probe all candidates of a batch with one binary search. A found
key counts only if the stored text equals the candidate, so colliding digests cannot change a verdict.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
import xxhash
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.session import new_work_dir

A_TO_Z = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next slash, ? or #, in lower case; empty where there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), A_TO_Z, A_TO_Z.lower())


def url_path(url: Column) -> Column:
    """What follows the host up to ? or #; empty where there is none."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def publish_rules(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> str:
    """Write (verdict, host, path prefix) rules as a digest array and send it to the executors; returns its name."""
    texts = {host + path: (verdict, len(host)) for verdict, host, path in rules}
    ordered = sorted((xxhash.xxh64_intdigest(text.encode()), text) for text in texts)
    body = [json.dumps([text, *texts[text]]).encode() for _, text in ordered]
    ends = np.cumsum([0, *map(len, body)])
    lengths = sorted({len(text) - texts[text][1] for text in texts})
    name, folder = f"rules-{uuid.uuid4().hex}", new_work_dir(spark, "url-rules")
    files, root = fs.FileSystem.from_uri(folder)
    parts = {"keys": np.array([key for key, _ in ordered], "<u8"), "ends": ends.astype("<i8"), "body": np.frombuffer(b"".join(body), np.uint8), "lengths": np.array(lengths, "<i8")}
    for part, values in parts.items():
        with files.open_output_stream(f"{root}/{name}.{part}") as out:
            out.write(values.tobytes())
        spark.sparkContext.addFile(f"{folder}/{name}.{part}")
    return name


class RuleIndex:
    """The published rules, mapped into this process's memory."""

    def __init__(self, name: str):
        def part(kind: str, dtype: str) -> np.ndarray:
            path = SparkFiles.get(f"{name}.{kind}")
            with open(path, "rb") as f:
                return np.memmap(path, dtype, "r") if f.read(1) else np.zeros(0, dtype)

        self.keys, self.ends, self.body = part("keys", "<u8"), part("ends", "<i8"), part("body", "u1")
        self.lengths = part("lengths", "<i8").tolist()

    def judge(self, hosts: Sequence[str], paths: Sequence[str]) -> list[tuple[str | None, str | None]]:
        """The longest fitting rule and its verdict for each address, or two nulls."""
        owners, candidates = [], []
        for i, (host, path) in enumerate(zip(hosts, paths, strict=True)):
            while host:
                for n in self.lengths:
                    if n <= len(path):
                        owners.append(i)
                        candidates.append(host + path[:n])
                host = host.partition(".")[2]
        found: list[tuple] = [(None, None)] * len(hosts)
        best = [(-1, -1)] * len(found)
        digests = np.array([xxhash.xxh64_intdigest(c.encode()) for c in candidates], np.uint64)
        low, high = np.searchsorted(self.keys, digests, "left"), np.searchsorted(self.keys, digests, "right")
        for k in np.flatnonzero(high > low):
            for at in range(low[k], high[k]):
                text, verdict, host_length = json.loads(self.body[self.ends[at] : self.ends[at + 1]].tobytes())
                if text == candidates[k] and (len(text), host_length) > best[owners[k]]:
                    best[owners[k]], found[owners[k]] = (len(text), host_length), (text, verdict)
        return found


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]], default: str = "allow", url: str = "url") -> DataFrame:
    """Add host, path, rule and verdict to pages; columns of these names are replaced.

    The longest rule that fits decides, `default` decides without one. An address that is null or has no ://
    has an empty host and path and gets the default. Repeated rows are judged alike.
    """
    name = publish_rules(pages.sparkSession, rules)
    index: list[RuleIndex] = []

    @F.pandas_udf("rule string, verdict string")
    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        if not index:
            index.append(RuleIndex(name))
        return pd.DataFrame(index[0].judge(hosts, paths), columns=["rule", "verdict"], dtype=object)

    judged = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))}).withColumn("_judged", judge("host", "path"))
    return judged.withColumns({"rule": F.col("_judged.rule"), "verdict": F.coalesce("_judged.verdict", F.lit(default))}).drop("_judged")
