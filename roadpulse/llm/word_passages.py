"""Remove passages of some words that an earlier document holds already, by matching against suffix automata.

The reference for a document is the text of all earlier ones, cut into small shards by content, so that neither an
automaton nor the number of shards that a document meets grows with the corpus:

1. The anchor of a window of words is the shingle of `ANCHOR` words within it that hashes lowest. Equal windows have equal
   anchors, so all windows with one anchor form a shard. Neighbouring windows mostly share it and travel as one run.
2. Runs with equal words are settled by comparing hashes: all but the first document's are repeated. Shards with
   nothing else in them are done.
3. The words of the other runs meet in their shards. In the order of doc_id, each run is streamed through the suffix
   automaton of the earlier documents' runs, which tells for each word how long a match ends there. Matches
   as long as a window are repeated passages. A crowded shard, as around a passage that many documents
   hold in different surroundings, is cut into shards of single windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.textarrays import AS_WRITTEN, document_words, mix, text_buffers, word_spans
from roadpulse.session import new_work_dir

LENGTH = 13
ANCHOR = 4
#: Different runs in a shard beyond which it is cut.
CROWDED = 64
STEP = np.uint64(0x9E3779B97F4A7C15)
REPEATED, OPEN, CUT = 0, 1, 2
#: Where a run stands is one number: its first word * window length + number of windows - 1.
RUN = "shard long, content long, doc_id long, place long"
WORDS = "shard long, doc_id long, place long, words array<long>"


class SuffixAutomaton:
    """All substrings of the word sequences added to it."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]

    def add(self, words: list[int]) -> None:
        last = 0
        for word in words:
            last = self._extended(last, word)

    def _extended(self, last: int, word: int) -> int:
        """The state of the longest sequence so far with one more word."""
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state({}, self.longest[last] + 1, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def _split(self, state: int, word: int) -> int:
        """The state for what `state` holds at most and the word after it, taken out of a larger state if need be."""
        whole = self.next[state][word]
        if self.longest[whole] == self.longest[state] + 1:
            return whole
        part = self._state(dict(self.next[whole]), self.longest[state] + 1, self.link[whole])
        self.link[whole] = part
        while state >= 0 and self.next[state].get(word) == whole:
            self.next[state][word] = part
            state = self.link[state]
        return part

    def _state(self, following: dict[int, int], longest: int, link: int) -> int:
        self.next.append(following)
        self.longest.append(longest)
        self.link.append(link)
        return len(self.link) - 1

    def match_lengths(self, words: list[int]) -> list[int]:
        """For each word, how many words up to it at most are a substring."""
        state = length = 0
        lengths = []
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.longest[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            lengths.append(length)
        return lengths


def _rolled(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of `size` words."""
    total = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for i in range(size):
        total = total * STEP + words[i : i + len(total)]
    return mix(total)


def anchored_runs(words: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor at one place: shard, hash of their words, document, first word in it and number of windows.

    The last array has the hash of each window of `words`.
    """
    whole = _rolled(words, length)
    if not len(whole):
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64, np.uint64))
    size = min(ANCHOR, length)
    anchors = _rolled(words, size)
    lowest, width, wanted = anchors, 1, length - size + 1
    while width < wanted:
        shift = min(width, wanted - width)
        lowest, width = np.minimum(lowest[:-shift], lowest[shift:]), width + shift
    begins = np.ones(len(whole), bool)
    # A window that starts with its anchor is the last one with the anchor at this place.
    begins[1:] = (lowest[1:] != lowest[:-1]) | (anchors[: len(lowest)] == lowest)[:-1]
    document = np.searchsorted(bounds, np.arange(len(whole)), "right") - 1
    inside = np.arange(len(whole)) + length <= bounds[document + 1]
    begins[1:] |= (document[1:] != document[:-1]) | (inside[1:] != inside[:-1])
    starts = np.flatnonzero(begins)
    counts = np.diff(np.append(starts, len(whole)))
    starts, counts = starts[inside[starts]], counts[inside[starts]]
    content = mix(whole[starts] * np.uint64(3) + mix(whole[starts + counts - 1] + counts.astype(np.uint64)))
    return lowest[starts], content, document[starts], starts - bounds[document[starts]], counts, whole


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before."""
    changes = np.ones(len(columns[0]), bool)
    changes[1:] = np.any([x[1:] != x[:-1] for x in columns], axis=0)
    return changes


def _known_here(shard: np.ndarray, content: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
    """Whether a document with a smaller doc_id has an equal run in this batch."""
    order = np.lexsort((doc_id, content, shard))
    first = np.flatnonzero(_changes(shard[order], content[order]))
    known = np.empty(len(order), bool)
    known[order] = doc_id[order] > np.repeat(doc_id[order][first], np.diff(np.append(first, len(order))))
    return known


def _spread(doc_id: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Random shards for rows that are settled and only pass through."""
    return mix(doc_id.view(np.uint64) * STEP + place.view(np.uint64))


def _signed(values: np.ndarray, mask: np.ndarray | None = None) -> pa.Array:
    return pa.array(values.view(np.int64), mask=mask)


def _first_pass(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for low, words, bounds in document_words(*text_buffers(batch.column("text")), form=AS_WRITTEN):
                shard, content, document, start, count, _ = anchored_runs(words, bounds, length)
                doc_id, place = ids[document + low], start * length + count - 1
                known = _known_here(shard, content, doc_id)
                shard = np.where(known, _spread(doc_id, place), shard)
                yield pa.RecordBatch.from_arrays([_signed(shard), _signed(content, known), pa.array(doc_id), pa.array(place)], ["shard", "content", "doc_id", "place"])

    return run


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, place, state) of runs ordered by shard, content and doc_id: repeated ones, and those that need their words compared.

    Between batches, only the last shard's first runs of each content are kept, `CROWDED` contents at most.
    """

    def rows(doc_id: np.ndarray, place: np.ndarray, state: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(doc_id), pa.array(place), pa.array(state, pa.int32())], ["doc_id", "place", "state"])

    held, cut = np.zeros((5, 0), np.int64), None
    for batch in chain(batches, [None]):
        if batch is not None:
            known = pc.is_null(batch.column("content"))
            settled, batch = batch.filter(known), batch.filter(pc.invert(known))
            yield rows(settled.column("doc_id").to_numpy(), settled.column("place").to_numpy(), np.zeros(len(settled), np.int64))
            held = np.concatenate([held, [*(x.to_numpy() for x in batch.columns), np.zeros(len(batch), np.int64)]], axis=1)
        if not held.shape[1]:
            continue
        shard, content, doc_id, place, _ = held
        first = np.flatnonzero(_changes(shard, content))
        again = doc_id > np.repeat(doc_id[first], np.diff(np.append(first, len(shard))))
        yield rows(doc_id[again], place[again], np.zeros(again.sum(), np.int64))
        held = held[:, ~again]
        shard, content, doc_id, place, told = held
        start = np.flatnonzero(_changes(shard))
        sizes = np.diff(np.append(start, len(shard)))
        contents = np.add.reduceat(_changes(shard, content).astype(np.int64), start)
        differ = np.maximum.reduceat(doc_id, start) > np.minimum.reduceat(doc_id, start)
        state = np.where((contents > CROWDED) | (shard[start] == cut if cut is not None else False), CUT, np.where(differ, OPEN, REPEATED))
        last = np.arange(len(shard)) >= (start[-1] if batch is not None else len(shard))
        ready = (told == 0) & np.repeat(state > REPEATED, sizes) & (~last | (state[-1] == CUT))
        yield rows(doc_id[ready], place[ready], np.repeat(state, sizes)[ready])
        if state[-1] == CUT:  # of these, only the last content can go on
            cut, told[last] = shard[-1], 1
            last &= content == content[-1]
        held = held[:, last]


def _second_pass(length: int):
    """The words of the runs in column `runs`, or for runs of cut shards of each of their windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.is_valid(batch.column("runs")))
            ids, runs = batch.column("doc_id").to_numpy(), batch.column("runs")
            wanted, owner = runs.flatten(), pc.list_parent_indices(runs).to_numpy()
            places, cut = wanted.field("place").to_numpy(), wanted.field("state").to_numpy() == CUT
            for low, words, bounds in document_words(*text_buffers(batch.column("text")), form=AS_WRITTEN):
                shards, _, document, start, count, whole = anchored_runs(words, bounds, length)
                own = slice(*np.searchsorted(owner, [low, low + len(bounds) - 1]))
                # Runs are found again by their first word; they stand in this order in both.
                first = places[own] // length + bounds[owner[own] - low]
                order = np.argsort(first, kind="stable")
                first, single = first[order], cut[own][order]
                at = np.searchsorted(start + bounds[document], first)
                shard, first, count, doc_id = shards[at], first, count[at], ids[document[at] + low]
                opened, sizes = np.repeat(first[single], count[single]), count[single]
                opened += np.arange(len(opened)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                shard = np.concatenate([shard[~single], whole[opened]])
                first, count = np.concatenate([first[~single], opened]), np.concatenate([count[~single], np.ones(len(opened), np.int64)])
                doc_id = np.concatenate([doc_id[~single], np.repeat(ids[document[at[single]] + low], sizes)])
                place = (first - bounds[np.searchsorted(bounds, first, "right") - 1]) * length + count - 1
                known = np.zeros(len(first), bool)
                alone = slice((~single).sum(), None)
                known[alone] = _known_here(shard[alone], shard[alone], doc_id[alone])
                yield from _with_words(shard, doc_id, place, first, count + length - 1, known, words)

    return run


def _with_words(shard: np.ndarray, doc_id: np.ndarray, place: np.ndarray, first: np.ndarray, sizes: np.ndarray, known: np.ndarray, words: np.ndarray) -> Iterator[pa.RecordBatch]:
    shard = np.where(known, _spread(doc_id, place), shard)
    for low in range(0, len(shard), 65536):
        part = slice(low, low + 65536)
        size = np.where(known[part], 0, sizes[part])
        ends = np.cumsum(size)
        at = np.arange(ends[-1]) + np.repeat(first[part] - (ends - size), size)
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), _signed(words[at]))
        yield pa.RecordBatch.from_arrays([_signed(shard[part]), pa.array(doc_id[part]), pa.array(place[part]), lists], ["shard", "doc_id", "place", "words"])


def _match(length: int):
    """(doc_id, place) of the windows that earlier documents hold; rows are ordered by shard and doc_id."""

    def matched(rows: Iterator[tuple[int, int, int, list[int]]]) -> Iterator[tuple[int, int]]:
        automaton, waiting, current = SuffixAutomaton(), set(), None
        for _, doc_id, place, words in rows:
            if not words:  # settled before
                yield doc_id, place
                continue
            if doc_id != current:  # only now can the document before count as an earlier one
                for own in waiting:
                    automaton.add(own)
                waiting, current = set(), doc_id
            repeated = [n >= length for n in automaton.match_lengths(words)[length - 1 :]] if automaton.next[0] else [False]
            start = place // length
            for is_repeated, run in groupby(repeated):
                size = len(list(run))
                if is_repeated:
                    yield doc_id, start * length + size - 1
                start += size
            if not all(repeated):
                waiting.add(tuple(words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(x.to_pylist() for x in batch.columns), strict=True))
        found = (place for _, shard in groupby(rows, lambda row: row[0]) for place in matched(shard))
        while some := list(islice(found, 65536)):
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*some, strict=True)], ["doc_id", "place"])

    return run


def _remove(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = text_buffers(batch.column("text"))
            counts, removed, kept = [], [], []
            for low, high, places in zip(offsets, offsets[1:], batch.column("places"), strict=False):
                text = data[low:high]
                starts, ends = word_spans(text, np.array([0, len(text)]))
                left = np.ones(len(starts), bool)
                if places.is_valid:
                    place = places.values.to_numpy()
                    change = np.zeros(len(starts) + 1, np.int64)
                    np.add.at(change, place // length, 1)
                    np.add.at(change, place // length + place % length + length, -1)
                    left = np.cumsum(change)[:-1] == 0
                counts.append(len(starts))
                removed.append(len(starts) - int(left.sum()))
                starts, ends = starts[left], ends[left]
                # The byte after each kept word but the last becomes the space between them.
                inside = np.zeros(len(text) + 2, np.int8)
                inside[starts] += 1
                inside[ends + 1] -= 1
                spaced = np.append(text, np.uint8(32))
                spaced[ends] = 32
                kept.append(spaced[np.cumsum(inside[:-1], dtype=np.int8) > 0][:-1].tobytes())
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept"])

    return run


def remove_known_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for every document, without passages that earlier documents hold.

    Words are runs of anything but ASCII white space. A word goes if it stands in `length` consecutive words that
    also stand in a document of smaller doc_id, whatever is removed there; what repeats within one document stays. `kept` is the
    rest, joined by single spaces. A null text has no words. Rows without a doc_id have no place in the order: they
    stay whole and count as a reference for none. Rows that repeat a doc_id must repeat its text too.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "known-passages")
    texts = docs.select("doc_id", "text")
    named = texts.filter("doc_id is not null")
    runs = named.mapInArrow(_first_pass(length), RUN).repartition("shard").sortWithinPartitions("shard", "content", "doc_id")
    runs.mapInArrow(_settle, "doc_id long, place long, state int").write.parquet(f"{folder}/runs")
    found = spark.read.parquet(f"{folder}/runs")

    # Both joins are outer ones over the same texts, so Spark shuffles the texts once; a filter would part them.
    wanted = found.filter(F.col("state") != REPEATED).groupBy("doc_id").agg(F.collect_list(F.struct("place", "state")).alias("runs"))
    words = texts.join(wanted, "doc_id", "left").mapInArrow(_second_pass(length), WORDS)
    matched = words.repartition("shard").sortWithinPartitions("shard", "doc_id").mapInArrow(_match(length), "doc_id long, place long")
    places = found.filter(F.col("state") == REPEATED).select("doc_id", "place").union(matched).groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    return texts.join(places, "doc_id", "left").mapInArrow(_remove(length), "doc_id long, n_words long, n_removed long, kept string")
