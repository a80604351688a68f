"""Corpus queries over the text tables of a folder; each takes (spark, folder) and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.decontaminate import find_benchmark_items
from roadpulse.llm.fingerprints import as_text, edited_texts, fingerprint, likeness
from roadpulse.llm.language import fit_languages, identify_languages
from roadpulse.llm.lm_score import score_documents
from roadpulse.llm.near_duplicates import near_duplicates
from roadpulse.llm.packing import pack, token_pieces
from roadpulse.llm.repeated_passages import remove_repeated_passages
from roadpulse.llm.secret_scan import find_secrets, fit_secret_model
from roadpulse.llm.token_files import read_token_files, write_token_files
from roadpulse.llm.tokens import read_tokenizer
from roadpulse.llm.url_rules import judge_urls
from roadpulse.llm.vector_codes import codebooks_digest, compress_vectors
from roadpulse.llm.whitening import whiten
from roadpulse.llm.word_passages import remove_known_passages
from roadpulse.session import new_work_dir


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def default_tokenizer() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as pieces of at most 1024 tokens, packed into as few sequences of 1024 as possible."""
    pieces = token_pieces(documents(spark, base_dir), default_tokenizer(), capacity=1024, end_id=2)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity=1024)


def token_file_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as compressed token files, read them back and report what each document holds."""
    folder = new_work_dir(spark, "token-files")
    files = write_token_files(documents(spark, base_dir), folder, default_tokenizer(), end_id=0)
    files.write.parquet(f"{folder}/files")
    read = read_token_files(spark.read.parquet(f"{folder}/files"), folder)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


#: Verdict, host and path prefix of the address rules.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge the address of every page by the address rules; pages without a fitting rule are allowed."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, URL_RULES, default="allow").drop("url")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict the language of every document, having learnt from the four fifths of documents that are not held out."""
    docs = documents(spark, base_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_languages(docs.filter(~held_out))
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document by how much more it resembles documents labelled good and harmless than all documents."""
    docs = documents(spark, base_dir).select("doc_id", "text")
    good = spark.read.parquet(f"{base_dir}/labels.parquet").filter("quality = 1 and coalesce(toxic, 0) = 0")
    return score_documents(docs, good).drop("text")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """List the documents that hold a benchmark item, exactly or slightly changed, with the item and its place."""
    return find_benchmark_items(documents(spark, base_dir), spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find secrets in every document; counts and a digest of the fixed patterns' spans, and all spans as text."""
    docs = documents(spark, base_dir).select("doc_id", "text")
    found = find_secrets(docs, fit_secret_model(docs)).drop("text")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("spans", lambda s: s["kind"] != "model")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined(fixed), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def near_duplicate_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group all documents that near-duplicate links connect and keep the first of each group."""
    return near_duplicates(documents(spark, base_dir))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint every document and an edited form of it, and compare it with that form and the next document."""
    facts = ["doc_id", "next_id", "n_chars", "edited_sha256"]
    texts = edited_texts(documents(spark, base_dir)).withColumns({"n_chars": F.length("text").cast("long"), "edited_sha256": F.sha2("edited", 256)})
    both = F.inline(F.array(*[F.struct(F.lit(form == "edited").alias("is_edited"), F.col(form).alias("text")) for form in ("text", "edited")]))
    samples = fingerprint(texts.select(*facts, both), [*facts, "is_edited"])
    forms = [F.max(F.when(F.col("is_edited") == edited, F.col("samples"))).alias(name) for name, edited in (("own", False), ("edited", True))]
    folder = new_work_dir(spark, "fingerprints")
    samples.groupBy(*facts).agg(*forms).write.parquet(folder + "/samples")
    prints = spark.read.parquet(folder + "/samples")
    following = prints.select(F.col("doc_id").alias("next_id"), F.col("own").alias("following")).dropDuplicates(["next_id"])
    return prints.join(following, "next_id").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"),
    )


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove from every document what stands earlier in the corpus in a passage of 100 bytes or more."""
    cleaned = remove_repeated_passages(documents(spark, base_dir))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def vector_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compress every embedding to eight entry numbers, with its error, its label's error and a digest of the codebooks."""
    codes, codebooks = compress_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
    code = F.array_join(F.transform("entries", lambda number: F.lpad(F.lower(F.hex(number)), 2, "0")), "")
    return codes.select("vec_id", code.alias("code"), "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Project every embedding on the 16 leading principal components, each scaled to a variance of one."""
    return whiten(spark.read.parquet(f"{base_dir}/embeddings.parquet"), components=16)


def known_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove from every document what earlier documents hold in 13 consecutive words or more."""
    cleaned = remove_known_passages(documents(spark, base_dir), length=13)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
