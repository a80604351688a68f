"""Document fingerprints by consistent weighted sampling, with DataFrame functions only.

A document's terms are its pairs of neighbouring words, each weighted by how often it occurs. Hashes of a term
stand in for the random draws of the sampling scheme (two gamma variables and a uniform one), so all documents
draw alike: two documents get the same sample with a chance that equals the generalised Jaccard similarity of
their weights. The terms are dealt over `SAMPLES` bins by another part of the hash and each bin gives one
sample, which costs one draw for each term, not one for each term and sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.session import new_work_dir

SAMPLES = 64


def fingerprint(texts: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, samples) for rows of the given key columns and a text without nulls; samples is a sorted array<int>.

    Equal texts have equal samples. Rows with equal keys are taken together; a repeated text changes nothing.
    Terms are counted within their row by sorting its array of hashes, so no table of all terms is built.
    """
    words = texts.select(*keys, F.split("text", " ").alias("words"))
    pairs = F.transform("words", lambda word, i: F.xxhash64(word, F.get("words", i + 1)))
    terms = words.select(*keys, F.sort_array(pairs).alias("terms"))
    last_of_run = F.filter(F.sequence(F.lit(0), F.size("terms") - 1), lambda i: ~F.get("terms", i + 1).eqNullSafe(F.get("terms", i)))
    runs = terms.select(*keys, "terms", last_of_run.alias("ends"))
    weight = F.transform("ends", lambda end, i: F.struct(F.get("terms", end).alias("term"), (end - F.coalesce(F.get("ends", i - 1), F.lit(-1))).alias("weight")))
    # Every text has a term. The outer form keeps Spark from computing the arrays once more to look for empty ones.
    counted = runs.select(*keys, F.inline_outer(weight))

    def draw(salt: int, part: int) -> Column:
        """A number between 0 and 1 from 30 bits of a hash of the term."""
        bits = F.shiftrightunsigned(F.xxhash64("term", F.lit(salt)), 31 * part).bitwiseAND(F.lit((1 << 30) - 1))
        return (bits + 0.5) / float(1 << 30)

    r = -F.log(draw(1, 0) * draw(1, 1))
    c = -F.log(draw(2, 0) * draw(2, 1))
    sampled = counted.select(*keys, "term", F.log("weight").alias("log_weight"), r.alias("r"), F.log(c).alias("log_c"), draw(3, 0).alias("beta"))
    step = F.floor(F.col("log_weight") / F.col("r") + F.col("beta"))
    order = F.col("log_c") - F.col("r") * (step - F.col("beta")) - F.col("r")
    # One long holds the order (to be smallest) above 16 bits that name the sample.
    name = F.xxhash64("term", step).bitwiseAND(F.lit(0xFFFF))
    ranked = ((F.greatest(order, F.lit(-500.0)) + 500) * float(1 << 36)).cast("long") * (1 << 16) + name
    bins = sampled.select(*keys, F.pmod("term", F.lit(SAMPLES)).alias("bin"), ranked.alias("ranked"))
    least = bins.groupBy(*keys, "bin").agg(F.min("ranked").alias("ranked"))
    sample = (F.col("bin") * (1 << 16) + F.col("ranked").bitwiseAND(F.lit(0xFFFF))).cast("int")
    return least.groupBy(*keys).agg(F.sort_array(F.collect_list(sample)).alias("samples"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples among the bins that either fingerprint has, from 0 to 1."""
    equal = F.size(F.array_intersect(a, b))
    bins = F.size(F.array_union(F.transform(a, lambda x: F.shiftright(x, 16)), F.transform(b, lambda x: F.shiftright(x, 16))))
    return equal / bins


def as_text(samples: Column) -> Column:
    """A fingerprint as lower-case hexadecimal text, six digits a sample."""
    return F.array_join(F.transform(samples, lambda x: F.lower(F.lpad(F.hex(x), 6, "0"))), "")


def following_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, next_id): the document after each in descending doc_id; the first one follows the last.

    Ids are ordered by range, each range in its own task, and only one row a range meets in a single task.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "document-order")
    ranges = docs.select("doc_id").distinct().repartitionByRange("doc_id").withColumn("range", F.spark_partition_id())
    ranges.write.parquet(f"{folder}/ranges")
    ranges = spark.read.parquet(f"{folder}/ranges")
    ends = ranges.groupBy("range").agg(F.max("doc_id").alias("last"))
    by_range = Window.orderBy("range")
    below = ends.select("range", F.coalesce(F.lag("last").over(by_range), F.max("last").over(by_range.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("below"))
    within = F.lag("doc_id").over(Window.partitionBy("range").orderBy("doc_id"))
    return ranges.withColumn("within", within).join(below, "range").select("doc_id", F.coalesce("within", "below").alias("next_id"))


def edited_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, next_id, text, edited): each text, and with its second half replaced by the next document's beginning.

    The last floor(n / 2) characters give way to as many of the next document in descending doc_id, or all it
    has. A null text counts as empty. A repeated doc_id gives a row for each pairing of its rows and the next one's.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    after = following_documents(docs)
    halves = texts.select("doc_id", F.floor(F.length("text") / 2).cast("int").alias("half"))
    wanted = after.join(halves, "doc_id").select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("owner"), "half")
    begins = texts.join(wanted, "doc_id").select(F.col("owner").alias("doc_id"), F.col("doc_id").alias("next_id"), "half", F.expr("left(text, half)").alias("begin"))
    kept = F.expr("left(text, length(text) - half)")
    # Tells rows of one doc_id apart. Stated as a range, it is no join key, so all steps share one partitioning by doc_id.
    own_half = (F.length("text") - 2 * F.col("half")).between(0, 1)
    return texts.join(begins, "doc_id").filter(own_half).select("doc_id", "next_id", "text", F.concat(kept, "begin").alias("edited"))
