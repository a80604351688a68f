"""Token ids of whole texts with the tokenizers library, encoding each distinct word once.

Byte-level BPE splits a text into words before it merges bytes. A split always falls between a
character that is not white space and one that is, and between a letter and a sign other than an
apostrophe. So the ids of a text are those of such parts, joined, and natural text repeats most parts.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from roadpulse.llm.textarrays import document_slices, small_batches, text_buffers

PARTS = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ɏ]+(?![\w'])|\n(?=[A-Za-zÀ-ÖØ-öø-ɏ])|\s*\S+|\s+")
#: White space to Python but not to the tokenizer.
SEPARATORS = re.compile("[\x1c-\x1f]")
#: Signs that often end a word, all but the apostrophe; they never share a token with it.
MARKS = punctuation.replace("'", "")
#: Bytes of text whose words are looked up together, each distinct one once.
TEXT_BYTES = 1 << 22


class _Memo(dict):
    """Remembers what `make` returns for each key."""

    def __init__(self, make: Callable):
        super().__init__()
        self.make = make

    def __missing__(self, key):
        value = self[key] = self.make(key)
        return value


@lru_cache(maxsize=1)
def _tokenizer(tokenizer_json: str) -> Tokenizer:
    """Kept for the next tasks of a worker; it takes as long to read as some megabytes of text to encode."""
    return Tokenizer.from_str(tokenizer_json)


class TextEncoder:
    """Encodes texts to little-endian 32-bit ids, the same ones as the tokenizer gives for whole texts."""

    def __init__(self, tokenizer_json: str, most_words: int = 400_000):
        self.tokenizer = _tokenizer(tokenizer_json)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.merge, self.most_words = self.tokenizer.model.tokenize, most_words
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.signs = _Memo(lambda code: byte_level.pre_tokenize_str(chr(code))[0][0])
        self.space = self.signs[32]
        self.words = _Memo(self._word)
        self.spaced = _Memo(lambda word: self._letters(word, self.space))

    def _word(self, word: str) -> bytes:
        if word[0] == " " and word[1:].isalpha():
            return self.spaced[word[1:]]
        return self._letters(word) if word.isalpha() else self._whole(word)

    def _letters(self, word: str, before: str = "") -> bytes:
        signs = word if word.isascii() else word.translate(self.signs)
        return array("I", [t.id for t in self.merge(before + signs)]).tobytes()

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _parts(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, PARTS.findall(text)))

    def _spaced(self, part: str) -> bytes | None:
        """Ids of a space and this part; none where the next space would belong to a longer run of white space."""
        word = part.rstrip(MARKS)
        if word.isalpha():
            return self.spaced[word] + self.words[part[len(word) :]]
        return None if not part or part[-1].isspace() or SEPARATORS.search(part) else self._parts(" " + part)

    def forget(self) -> None:
        """Free the remembered words. They and the encoder refer to each other, so they would outlive it for long."""
        self.words.clear()
        self.spaced.clear()

    def encode(self, text: str | None) -> bytes:
        """The ids of one text; a null has none, as an empty text."""
        return self.encode_all(pa.array([text], pa.string()))[0]

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text.  Every distinct word of the texts is looked up once, however often they use it."""
        split = pc.split_pattern(texts, " ")
        bounds = np.cumsum([0, *pc.fill_null(pc.list_value_length(split), 0).to_pylist()])
        parts = split.flatten().dictionary_encode()
        distinct, places = parts.dictionary.to_numpy(zero_copy_only=False).tolist(), parts.indices  # faster than to_pylist
        # Only plain words are remembered; most others are rare.
        ids = pa.array([self.spaced[x] if x.isalpha() else self._spaced(x) for x in distinct], pa.large_binary()).take(places)
        _, ends, data = ids.buffers()
        ends, data = np.frombuffer(ends, np.int64), memoryview(data or b"")
        odd = np.flatnonzero(ids.is_null().to_numpy(zero_copy_only=False))  # parts without ids of their own
        odd_before = np.searchsorted(odd, bounds)
        out = []
        for i, text in enumerate(texts.to_pylist()):
            low, high = bounds[i : i + 2]
            if not text:
                out.append(b"")
            elif any(token in text for token in self.added):
                out.append(self._whole(text))
            elif odd_before[i] < odd_before[i + 1]:
                out.append(self._whole(text) if SEPARATORS.search(text) else self._parts(text))
            else:
                first = self._parts(distinct[places[int(low)].as_py()])
                out.append(b"".join([first, data[ends[low + 1] : ends[high]]]))
        if len(self.words) + len(self.spaced) > self.most_words:
            self.forget()
        return out


def encode_batches(batches: Iterator[pa.RecordBatch], tokenizer_json: str) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Small batches of the same rows, each with the ids of its texts."""
    encoder = TextEncoder(tokenizer_json)
    try:
        for batch in small_batches(batches):
            texts = batch.column("text")
            slices = document_slices(text_buffers(texts)[0], TEXT_BYTES)
            yield batch, [ids for low, high in slices for ids in encoder.encode_all(texts.slice(low, high - low))]
    finally:
        encoder.forget()


def read_tokenizer(path: str) -> str:
    """The tokenizer's JSON text, which tasks get with their code, so that only the caller needs the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()
