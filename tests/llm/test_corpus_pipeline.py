"""All stages of the corpus pipeline over a small folder whose documents have extra columns with clashing names."""

import random

import pytest

import corpus_pipeline

EXTRA = ["score", "spans", "lang_pred", "sequence_id"]


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghijklmnop") for _ in range(5)) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path, item, base = str(tmp_path_factory.mktemp("pipeline")), prose(1, 40), prose(2, 200)
    # The credential is invented for the test.
    texts = [None, "", "12 345 !", base, base, base + " more", prose(3, 50) + " " + item, prose(4, 60) + " password=abcd1234efgh", prose(5, 3000)]
    rows = [(i, text, "en", "own", len(text or ""), *["kept"] * len(EXTRA)) for i, text in enumerate(texts)]
    columns = "doc_id long, text string, lang string, source string, n_chars int, " + ", ".join(f"{name} string" for name in EXTRA)
    spark.createDataFrame(rows, columns).repartition(2).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(7, item), (8, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_drops_and_changes_only_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, [{3, 4, 5, 6, 7, 8}, {3, 6, 7, 8}, {3, 7, 8}, {3, 7, 8}]
    before = {r.doc_id: r.text for r in docs.collect()}
    for (name, stage), expected in zip(corpus_pipeline.STAGES, kept, strict=False):
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), docs.schema)
        rows = {r.doc_id: r for r in docs.collect()}
        assert docs.columns == columns and rows.keys() == expected, name
        assert all(r[extra] == "kept" for r in rows.values() for extra in EXTRA), name
    assert rows[7].text == before[7].replace("password=abcd1234efgh", "[secret]") and rows[7].n_chars == len(rows[7].text)
    assert rows[3].text == before[3] and rows[8].text == before[8]
    packed = corpus_pipeline.pack_sequences(spark, docs, folder).collect()
    assert {r.doc_id for r in packed} == {3, 7, 8}
