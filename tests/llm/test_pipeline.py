"""Corpus stages on rows without an id and on repeated rows."""

import pytest

import corpus_pipeline

# Invented words; the texts made of them are not real language.
PASSAGE = " ".join(f"w{i}" for i in range(60))
ROWS = [(1, PASSAGE, "a"), (2, "two " + PASSAGE, "b"), (None, "three " + PASSAGE, "c"), (None, "other text of five words", "d"), (None, None, "e")]
ROWS += [(7, "seven seven seven", "f")] * 30 + [(8, None, "g")] * 3


@pytest.fixture
def docs(spark):
    rows = [(i, text, source, len(text or "")) for i, text, source in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long").repartition(3)


def test_cut_repeats_keeps_every_row_once(spark, docs):
    rows = corpus_pipeline.cut_repeats(spark, docs, "").collect()
    assert sorted(r.source for r in rows) == sorted(r[2] for r in ROWS)
    assert {r.source: (r.doc_id, (r.text or "").strip()) for r in rows} == {
        "a": (1, PASSAGE), "b": (2, "two"), "c": (None, "three"), "d": (None, ROWS[3][1]), "e": (None, ""), "f": (7, ROWS[5][1]), "g": (8, "")}


def test_one_row_of_each_id_stays(spark, docs):
    rows = corpus_pipeline.keep_one_of_each(spark, docs, "").collect()
    assert sorted(r.source for r in rows) == ["a", "d", "e", "f", "g"]


def test_leaks_without_an_id_go(spark, docs, tmp_path):
    spark.createDataFrame([(1, "other text of five words")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert sorted({r.source for r in corpus_pipeline.drop_leaks(spark, docs, str(tmp_path)).collect()}) == ["a", "b", "c", "e", "f", "g"]
