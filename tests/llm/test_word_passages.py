"""Removal of known word passages against brute force; all texts are made up for the tests."""

import random
import re

import pytest

from roadpulse.llm.word_passages import CROWDED, SuffixAutomaton, remove_known_passages

DOCS = "doc_id long, text string, place string"


def words(draw, n, size=2000):
    return [f"w{draw.randrange(size)}" for _ in range(n)]


def cleaned_plainly(texts, length):
    """Every window in a dictionary; texts by ascending doc_id."""
    seen, found = {}, {}
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in sorted(texts.items())}
    for i, own in split.items():
        for k in range(len(own) - length + 1):
            seen.setdefault(tuple(own[k : k + length]), i)
    for i, own in split.items():
        gone = {k + j for k in range(len(own) - length + 1) if seen[tuple(own[k : k + length])] < i for j in range(length)}
        found[i] = (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    return found


@pytest.fixture(scope="module")
def texts():
    """Null, empty, blank, short, very long and periodic texts, exact and near copies, a passage in many surroundings."""
    draw = random.Random(11)
    base, shared, long = words(draw, 200), words(draw, 17), words(draw, 40_000, 10**6)
    changed = [*base[:90], "changed", *base[91:140], "more", *base[140:]]
    out = [None, "", " \n\t ", "One word", " ".join(base), "\n".join(base), " ".join(changed), " ".join(base).upper()]
    out += [" ".join(long), " ".join(long[500:900] + base[:12] + base[30:43]), "ab " * 500, "ab " * 40 + "cd", "é " * 30, " ".join(words(draw, 300, 3))]
    out += [" ".join(words(draw, 300, 3)) for _ in range(5)]
    out += [" ".join(words(draw, 20) + shared + words(draw, 20)) + " " for _ in range(3 * CROWDED)]
    out += [" ".join(words(draw, 3) + shared[:13] + words(draw, 3)) for _ in range(5)]
    order = list(range(len(out)))
    draw.shuffle(order)
    return {i: out[k] for i, k in enumerate(order)}


@pytest.mark.parametrize("length", [13, 5, 3])
def test_known_passages_equal_brute_force(spark, texts, length):
    docs = spark.createDataFrame([(i, t, "own") for i, t in texts.items()], DOCS).repartition(5)
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_known_passages(docs, length).collect()}
    want = cleaned_plainly(texts, length)
    assert {i for i in want if want[i] != found.get(i)} == set() and len(found) == len(want)


def test_rows_without_id_repeated_rows_and_no_rows(spark):
    text = " ".join(words(random.Random(1), 30))
    docs = spark.createDataFrame([(None, text, ""), (1, text, ""), (2, text, ""), (2, text, "")], DOCS)
    found = sorted((r.doc_id or 0, r.n_removed) for r in remove_known_passages(docs).collect())
    assert found == [(0, 0), (1, 0), (2, 30), (2, 30)]
    assert remove_known_passages(docs.limit(0)).count() == 0


def test_match_lengths_equal_brute_force():
    draw = random.Random(3)
    for _ in range(200):
        automaton, known = SuffixAutomaton(), [[draw.randrange(3) for _ in range(draw.randrange(1, 12))] for _ in range(4)]
        for own in known:
            automaton.add(own)
        parts = {tuple(own[i:j]) for own in known for i in range(len(own)) for j in range(i + 1, len(own) + 1)}
        asked = [draw.randrange(4) for _ in range(15)]
        want = [max([0, *(n for n in range(1, k + 2) if tuple(asked[k + 1 - n : k + 1]) in parts)]) for k in range(15)]
        assert automaton.match_lengths(asked) == want
