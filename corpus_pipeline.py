"""Prepare a text corpus for training: five stages, each over everything that the one before has kept.

``run(spark, folder)`` applies ``STAGES`` to the folder's documents. The result of each stage is written to the
session's shared folder and read again as the next one's documents, so a lost executor costs one stage's
tasks at most. All stages but the last return the columns of documents. Each stage sets how many rows the session
hands to Python at a time, since texts are long.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.decontaminate import find_benchmark_items
from roadpulse.llm.language import UNKNOWN, fit_languages, identify_languages
from roadpulse.llm.near_duplicates import near_duplicates
from roadpulse.llm.packing import pack_documents
from roadpulse.llm.queries import default_tokenizer, documents
from roadpulse.llm.secret_scan import fit_secret_model, mask_secrets
from roadpulse.session import new_work_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
ROWS_AT_A_TIME = 1000


def in_small_batches(stage: Stage) -> Stage:
    """Let executors and their Python workers hold `ROWS_AT_A_TIME` texts at a time instead of 10,000.

    The setting outlasts the call, because Spark runs the stage's result later.
    """

    @wraps(stage)
    def staged(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_AT_A_TIME))
        return stage(spark, docs, sf_dir)

    return staged


@in_small_batches
def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be recognised, and set lang to the predicted one for the others."""
    own = [name if name == "text" else f"own_{name}" for name in docs.columns]  # a column called score is not replaced then
    found = identify_languages(docs.toDF(*own), fit_languages(docs)).filter(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("own_lang", F.col("lang_pred")).select(own).toDF(*docs.columns)


@in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, and one row of it if the same row is given twice."""
    dropped = near_duplicates(docs).filter(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


@in_small_batches
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = find_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


@in_small_batches
def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret by a mark and keep the documents."""
    masked = mask_secrets(docs, fit_secret_model(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


@in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 1024; a row a piece, with its ids and its place."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language identification", keep_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", hide_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed sequences."""
    folder, docs = new_work_dir(spark, "corpus-pipeline"), documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
