"""Find secrets in texts: fixed patterns, and a linear-chain conditional random field for what they miss.

The field tags tokens as begin of a secret, inside or outside. It sees each token's shape and length, the word
and the sign before it, the word after it, and whether the words just before it or the file speak of secrets. It learns from what the
patterns find in a bounded sample, and from made-up sentences with secrets that they miss. Viterbi decoding runs only where a tag other than outside can win: a token
whose outside score leads by more than all transitions could make up is outside on every best path.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from roadpulse.llm.textarrays import small_batches

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
#: A maximal run that is too short cannot hold a longer match, so these two need no check afterwards.
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "model")

#: What the model may tag anywhere: long and with a digit in it. Near words that speak of secrets, any token of eight characters.
TOKEN = re.compile(r"(?=[A-Za-z+/_.=-]*[0-9])[A-Za-z0-9+/_.=-]{12,}")
SHORT_TOKEN = re.compile(r"[A-Za-z0-9+/_.=-]{8,}")
SIGN = re.compile(r"[A-Za-z0-9+/_.=-]")
#: A plain word, also at the end of a sentence.
PLAIN = re.compile(r"[A-Za-z]?[a-z]+\.*|[A-Z]+\.*")
NEAR = 40
WORD_BEFORE = re.compile(r"([A-Za-z_]+)[^A-Za-z_]*$")
WORD_AFTER = re.compile(r"[^A-Za-z_]*([A-Za-z_]+)")
TOPIC = re.compile(r"password|passwd|secret|token|api_?key|credential|private|AKIA|passphrase|passcode|\bpwd\b", re.ASCII | re.IGNORECASE)
OUTSIDE, BEGIN, INSIDE = range(3)
CELLS = 1 << 14

Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns in characters, by start and then kind."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _cell(*parts: object) -> int:
    value = 0
    for c in repr(parts).encode():  # Python's own hash differs between processes
        value = (value * 1000003 ^ c) & 0xFFFFFFFF
    return value % CELLS


def features(text: str, start: int, end: int, topic: bool) -> list[int]:
    """Cells of a token's features."""
    token, before, after = text[start:end], text[max(0, start - 40) : start], text[end : end + 40]
    shape = re.sub(r"[a-z]+", "a", re.sub(r"[A-Z]+", "A", re.sub(r"[0-9]+", "0", token)))
    kinds = "".join(k for k, p in (("a", r"[a-z]"), ("A", r"[A-Z]"), ("0", r"[0-9]"), ("-", r"[^A-Za-z0-9]")) if re.search(p, token))
    word = (m[1].lower() if (m := WORD_BEFORE.search(before)) else "")[-16:]
    follows = (m[1].lower() if (m := WORD_AFTER.match(after)) else "")[:16]
    size, near = min(len(token) // 4, 16), bool(TOPIC.search(before))
    return [_cell(*x) for x in (("size", size), ("kinds", kinds, min(len(shape), 12) // 3), ("before", word), ("sign", before[-2:]), ("after", follows), ("topic", topic), ("near", near), ("kinds", kinds, near), ("shape", shape[:8], near), ("bias",))]


def candidate_tokens(text: str) -> list[tuple[int, int]]:
    """Spans of all tokens that may be secrets; a plain word that itself speaks of secrets is none."""
    found, done = {m.span() for m in TOKEN.finditer(text)}, 0
    for topic in TOPIC.finditer(text):
        start = max(done, topic.start() - NEAR)
        while start > done and SIGN.match(text, start - 1):  # do not cut a token
            start -= 1
        for m in SHORT_TOKEN.finditer(text, start):
            if m.start() > topic.end() + NEAR:
                break
            done = m.end()
            if re.search("[0-9]", m[0]) or not TOPIC.search(m[0]):
                found.add(m.span())
    return sorted(found)


def token_chains(text: str) -> Iterator[tuple[list[tuple[int, int]], list[list[int]]]]:
    """Runs of neighbouring candidate tokens (at most three characters apart) with their features."""
    topic, spans = None, []
    for span in candidate_tokens(text):
        topic = bool(TOPIC.search(text)) if topic is None else topic
        if spans and span[0] - spans[-1][1] > 3:
            yield spans, [features(text, *s, topic) for s in spans]
            spans = []
        spans.append(span)
    if spans:
        yield spans, [features(text, *s, topic) for s in spans]


@dataclass
class SecretModel:
    """Weights of a linear-chain conditional random field: features[cell, tag] and transitions[tag, tag]."""

    weights: np.ndarray
    moves: np.ndarray

    @staticmethod
    def fit(chains: list[tuple[list[list[int]], list[int]]], rounds: int = 25, rate: float = 0.3, decay: float = 1e-4) -> SecretModel:
        """Maximise the likelihood of the tagged chains by stochastic gradient ascent."""
        model = SecretModel(np.zeros((CELLS, 3)), np.zeros((3, 3)))
        model.moves[OUTSIDE, INSIDE] = -20.0  # a secret starts with its begin
        order = np.random.default_rng(0)
        for step in range(rounds):
            speed = rate / (1 + step / 5)
            for k in order.permutation(len(chains)):
                cells, tags = chains[k]
                emit = model.weights[cells].sum(axis=1)
                forward, backward = [emit[0]], [np.zeros(3)]
                for e in emit[1:]:
                    forward.append(e + np.logaddexp.reduce(forward[-1][:, None] + model.moves, axis=0))
                for e in emit[:0:-1]:
                    backward.append(np.logaddexp.reduce(model.moves + e + backward[-1], axis=1))
                backward.reverse()
                total = np.logaddexp.reduce(forward[-1])
                for t, own in enumerate(cells):
                    error = -np.exp(forward[t] + backward[t] - total)
                    error[tags[t]] += 1
                    model.weights[own] += speed * (error - decay * model.weights[own])
                    if t:
                        both = np.exp(forward[t - 1][:, None] + model.moves + emit[t] + backward[t] - total)
                        both[tags[t - 1], tags[t]] -= 1
                        model.moves -= speed * both
        return model

    def decode(self, cells: list[list[int]], margin: float = 2.0) -> list[int]:
        """The best tags by Viterbi; a secret must beat outside by `margin` for each of its tokens."""
        emit = self.weights[cells].sum(axis=1)
        emit[:, OUTSIDE] += margin
        if (emit[:, OUTSIDE] - emit[:, 1:].max(axis=1) > 2 * np.ptp(self.moves)).all():
            return [OUTSIDE] * len(cells)
        score, back = emit[0] + np.array([0, 0, -20.0]), []
        for e in emit[1:]:
            paths = score[:, None] + self.moves
            back.append(paths.argmax(axis=0))
            score = paths.max(axis=0) + e
        tags = [int(score.argmax())]
        for step in reversed(back):
            tags.append(int(step[tags[-1]]))
        return tags[::-1]


def tagged_chains(text: str) -> list[tuple[list[list[int]], list[int]]]:
    """Training chains of one text: tokens that a pattern covers are secrets.

    A token that no pattern covers though the words before it speak of secrets may be one, unless it is a plain word;
    its chain teaches nothing.
    """
    known, found = pattern_spans(text), []
    for spans, cells in token_chains(text):
        tags, last = [], None
        for start, end in spans:
            own = next((s for s in known if s[1] < end and start < s[2]), None)
            tags.append(OUTSIDE if own is None else INSIDE if own == last else BEGIN)
            last = own
        if not any(tag == OUTSIDE and not PLAIN.fullmatch(text, start, end) and TOPIC.search(text, max(0, start - NEAR), start) for tag, (start, end) in zip(tags, spans, strict=True)):
            found.append((cells, tags))
    return found


def lesson_chains(times: int = 60) -> list[tuple[list[list[int]], list[int]]]:
    """Training chains of made-up sentences, for what the patterns cannot teach: short secrets, secrets of words, and plain words nearby."""
    draw = random.Random(1)

    def word(low: int, high: int) -> str:
        return "".join(draw.choice("bcdfghlmnprst" if i % 2 else "aeiou") for i in range(draw.randint(low, high)))

    found = []
    for _ in range(times):
        topic = draw.choice(["password", "passwd", "pwd", "passphrase", "passcode", "secret", "token", "api key", "credential"])
        mixed = "".join(draw.choice("abcdefghkmnpqrstuvwxyzABCDEFGHKMNPQRSTUVWXYZ23456789") for _ in range(draw.randint(8, 24)))
        secrets = [f"{word(5, 8)}{draw.randint(100, 9999)}", f"{word(5, 7)}{draw.randint(2, 9)}{word(1, 2)}{draw.randint(2, 9)}", mixed, "-".join(word(4, 8) for _ in range(draw.randint(3, 5)))]
        others = [word(8, 14), word(8, 14) + ".", f"{word(4, 8)}-{word(4, 9)}", f"20{draw.randint(10, 40)}-0{draw.randint(1, 9)}-{draw.randint(10, 28)}", f"{draw.randint(10, 99)}.{draw.randint(10, 99)}.{draw.randint(100, 999)}"]
        for tag, values, forms in ((BEGIN, secrets, ["the {} is {}", "{}: {}", "{} {} {}", "my {} = {}"]), (OUTSIDE, others, ["the {} is {}", "{} {}", "a {} for {} {}", "the {} has {} {}"])):
            for value in values:
                text = draw.choice(forms).format(topic, value, word(2, 7))
                start = text.index(value)
                found += [(cells, [tag if a < start + len(value) and start < b else OUTSIDE for a, b in spans]) for spans, cells in token_chains(text)]
    return found


def fit_secret_model(docs: DataFrame, sample: int = 2000) -> SecretModel:
    """Fit on made-up sentences and about `sample` documents of `docs` that hold a long token, drawn at random with a fixed seed."""
    texts = docs.select("text").filter(F.col("text").rlike(r"[A-Za-z0-9+/_.=-]{12}"))
    share = min(1.0, 2 * sample / max(1, docs.count()))
    chains = [c for row in texts.sample(share, seed=5).limit(sample).toLocalIterator() for c in tagged_chains(row["text"])]
    return SecretModel.fit(chains[: 4 * sample] + lesson_chains())


def scan_text(text: str, model: SecretModel | None) -> list[Span]:
    """All spans by start and kind; the model's own spans do not touch those of the patterns."""
    known = pattern_spans(text)
    found = list(known)
    for spans, cells in token_chains(text) if model else ():
        tags = model.decode(cells)
        for i, tag in enumerate(tags):
            if tag == BEGIN:
                last = i
                while last + 1 < len(tags) and tags[last + 1] == INSIDE:
                    last += 1
                start, end = spans[i][0], spans[last][1]
                if not any(s[1] < end and start < s[2] for s in known):
                    found.append(("model", start, end))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(docs: DataFrame, model: SecretModel | None) -> DataFrame:
    """Add `spans` (kind, start and end in characters) to documents; a column of this name is replaced.

    Null and empty texts have none. Repeated rows get the same spans.
    """
    docs = docs.drop("spans")
    names, span = docs.columns, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    sent = docs.sparkSession.sparkContext.broadcast(model)  # its size is fixed by CELLS

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in scan_text(text.as_py() or "", sent.value)] for text in batch.column(names.index("text"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, span)], [*names, "spans"])

    return docs.mapInArrow(scan, StructType([*docs.schema]).add("spans", ArrayType(StructType().add("kind", "string").add("start", "integer").add("end", "integer"))))


def mask_secrets(docs: DataFrame, model: SecretModel | None, mask: str = "[secret]") -> DataFrame:
    """Documents with every found secret replaced by `mask`; overlapping spans become one mask. Other columns stay as they are."""
    at = docs.columns.index("text")
    sent = docs.sparkSession.sparkContext.broadcast(model)  # its size is fixed by CELLS

    def masked(text: str | None) -> str | None:
        for start, end in reversed(_merged([(start, end) for _, start, end in scan_text(text or "", sent.value)])):
            text = text[:start] + mask + text[end:]
        return text

    def hide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield batch.set_column(at, "text", pa.array([masked(text.as_py()) for text in batch.column(at)], pa.string()))

    return docs.mapInArrow(hide, docs.schema)


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start < merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged
