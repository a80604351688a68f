"""Language identification in two steps: the language family first, then the language within it.

Each step is decided by linear support vector machines, one for each pair of classes, over the frequencies
of hashed letter pairs and triples of the whole text. Closely related languages are thus told apart by
machines that have seen only each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.linalg import SparseVector, Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from roadpulse.llm.textarrays import LOWER, document_slices, small_batches, text_buffers

#: Families of common languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
}
UNKNOWN = "und"
DIMENSIONS = 4096
#: Documents in one matrix of frequencies, which takes 32 kB for each.
SLICE_ROWS = 64

#: Letters in lower case and all bytes of letters beyond ASCII stay; everything else is a space.
LETTERS = np.where((LOWER >= 97) & (LOWER <= 122) | (LOWER >= 128), LOWER, 32).astype(np.uint32)


def letter_frequencies(offsets: np.ndarray, data: np.ndarray) -> Iterator[np.ndarray]:
    """For slices of documents, a matrix of root frequencies of hashed letter pairs and triples, each row of length 1."""
    for low, high in document_slices(offsets, 1 << 18, SLICE_ROWS):
        count, first = high - low, offsets[low]
        total = np.zeros(count * DIMENSIONS, np.int64)
        # A very long document is counted in parts that overlap by two bytes.
        for at in range(first, offsets[high], 1 << 22):
            end = min(offsets[high], at + (1 << 22) + 2)
            part = LETTERS[data[at:end]]
            owner = np.repeat(np.arange(count), np.diff(np.clip(offsets[low : high + 1], at, end)))
            pairs = part[:-1] << np.uint32(8) | part[1:]
            for n, grams in ((1, pairs), (2, pairs[:-1] << np.uint32(8) | part[2:])):
                cells = (grams * np.uint32(2654435761) >> np.uint32(20)).astype(np.int64) + owner[: len(grams)] * DIMENSIONS
                total += np.bincount(cells[owner[n:] == owner[:-n]], minlength=len(total))
        rows = np.sqrt(total.reshape(count, DIMENSIONS))
        yield rows / np.maximum(np.sqrt((rows**2).sum(axis=1, keepdims=True)), 1e-9)


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


@dataclass
class PairwiseClassifier:
    """Linear machines for all pairs of classes; the class that wins most pairs is predicted."""

    classes: list[str]
    pairs: list[tuple[int, int]] = field(default_factory=list)
    weights: np.ndarray | None = None
    intercepts: np.ndarray | None = None

    @staticmethod
    def fit(rows: DataFrame, label: str, classes: list[str]) -> PairwiseClassifier:
        model, weights, intercepts = PairwiseClassifier(classes), [], []
        for a, b in combinations(range(len(classes)), 2):
            own = rows.filter(F.col(label).isin(classes[a], classes[b])).select("features", (F.col(label) == classes[a]).cast("double").alias("label"))
            machine = LinearSVC(regParam=1e-4, maxIter=25, standardization=False).fit(own)
            model.pairs.append((a, b))
            weights.append(machine.coefficients.toArray())
            intercepts.append(machine.intercept)
        if weights:
            model.weights, model.intercepts = np.array(weights).T, np.array(intercepts)
        return model

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the predicted class and a confidence from 0 to 1 for each row."""
        if self.weights is None:
            return np.zeros(len(features), int), np.ones(len(features))
        won = 1 / (1 + np.exp(-2 * np.clip(features @ self.weights + self.intercepts, -30, 30)))
        votes, belief = np.zeros((2, len(features), len(self.classes)))
        for k, (a, b) in enumerate(self.pairs):
            for own, p in ((a, won[:, k]), (b, 1 - won[:, k])):
                votes[:, own] += p > 0.5
                belief[:, own] += p / (len(self.classes) - 1)
        best = np.argmax(votes + belief / 2, axis=1)
        return best, belief[np.arange(len(best)), best]


@dataclass
class LanguageModel:
    families: PairwiseClassifier
    languages: list[PairwiseClassifier]

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        family, score = self.families.predict(features)
        names = np.empty(len(features), object)
        for k, model in enumerate(self.languages):
            own = np.flatnonzero(family == k)
            language, confidence = model.predict(features[own])
            names[own] = np.array(model.classes, object)[language]
            score[own] *= confidence
        return names, score


def fit_languages(labelled: DataFrame, per_language: int = 600) -> LanguageModel | None:
    """Fit on rows of text and lang; about `per_language` rows of each language are drawn at random with a fixed seed.

    Rows whose text or lang is null are left out. Without any labelled row there is no model.
    """
    labelled = labelled.filter("text is not null and lang is not null").select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}  # one row a language
    if not sizes:
        return None

    @F.udf(VectorUDT(), useArrow=False)
    def features(text: str) -> SparseVector:
        data = text.encode()
        row = next(letter_frequencies(np.array([0, len(data)]), np.frombuffer(data, np.uint8)))[0]
        held = np.flatnonzero(row)  # a few hundred of all dimensions in most texts
        return Vectors.sparse(DIMENSIONS, held, row[held])

    family_of = {language: name for name, members in FAMILIES.items() for language in members}
    family_of = {language: family_of.get(language, language) for language in sizes}
    share = F.create_map(*[F.lit(x) for language, n in sizes.items() for x in (language, min(1.0, per_language / n))])
    family = F.create_map(*[F.lit(x) for pair in family_of.items() for x in pair])
    drawn = labelled.filter(F.rand(7) < share[F.col("lang")])
    rows = drawn.select("lang", family[F.col("lang")].alias("family"), features("text").alias("features")).persist()
    try:
        families = sorted(set(family_of.values()))
        languages = [PairwiseClassifier.fit(rows, "lang", sorted(x for x in sizes if family_of[x] == name)) for name in families]
        return LanguageModel(PairwiseClassifier.fit(rows, "family", families), languages)
    finally:
        rows.unpersist()


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add lang_pred and score (0 to 1) to documents; columns of these names are replaced.

    A text that is null or has no letter, and every text without a model, is `und` with score 0.
    """
    docs = docs.drop("lang_pred", "score")
    names = docs.columns
    sent = docs.sparkSession.sparkContext.broadcast(model)  # a few vectors of fixed length for each pair of languages

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            column = batch.column(names.index("text"))
            languages, scores = np.full(len(column), UNKNOWN, object), np.zeros(len(column))
            if sent.value and len(column):
                found = [sent.value.predict(rows) for rows in letter_frequencies(*text_buffers(column))]
                known = np.array([has_letter(text.as_py()) for text in column])
                languages = np.where(known, np.concatenate([x for x, _ in found]), UNKNOWN)
                scores = np.where(known, np.concatenate([x for _, x in found]), 0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(languages, pa.string()), pa.array(scores)], [*names, "lang_pred", "score"])

    return docs.mapInArrow(predict, StructType([*docs.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())]))
