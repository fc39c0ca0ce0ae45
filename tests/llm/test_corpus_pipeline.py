"""The corpus pipeline's stages on small made-up documents, ids that repeat or are missing included."""

from __future__ import annotations

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = "which metal melts at the lowest temperature of all the metals that are known"
TEXTS = {"rain": "the rain fell on the roof of the old station all night long", "train": "every train left on time that morning but one of them"}


@pytest.fixture()
def folder(spark, scratch):
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def frame(spark, rows):
    return spark.createDataFrame([(i, text, "en", None, 1) for i, text in rows], SCHEMA)


def kept(df):
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)


def test_one_of_each_group_stays_whatever_the_ids(spark, folder):
    rain, train = TEXTS.values()
    rows = [(1, rain), (1, rain), (2, rain), (None, train), (None, train), (3, None), (3, ""), (1, train + " indeed it was late by an hour")]
    found = kept(corpus_pipeline.drop_near_duplicates(spark, frame(spark, rows), folder))
    assert [text for _, text in found].count(rain) == 1
    assert [text for _, text in found].count(train) == 1
    assert len(found) == 5


def test_the_first_document_of_a_group_stays_however_rows_are_stored(spark, folder):
    rain, train = TEXTS.values()
    rows = [(9, rain), (4, train), (7, rain), (2, rain), (8, train)]
    found = corpus_pipeline.drop_near_duplicates(spark, frame(spark, rows).repartition(3), folder)
    assert kept(found) == [(2, rain), (4, train)]


def test_documents_with_benchmark_items_go_whatever_the_ids(spark, folder):
    rows = [(None, f"question {ITEM} answer"), (1, f"{ITEM}?"), (1, TEXTS["rain"]), (None, TEXTS["train"]), (2, None)]
    found = corpus_pipeline.drop_benchmark_items(spark, frame(spark, rows), folder)
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert kept(found) == sorted(((i, t) for i, t in rows[2:]), key=str)


def test_stages_run_in_order_on_real_tables(spark, smallest):
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "quality", "near duplicates", "benchmark decontamination", "packing"]
    docs, sizes = spark.read.parquet(f"{smallest}/documents.parquet"), []
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        sizes.append(docs.count())
        docs = stage(spark, docs, smallest)
        assert docs.columns == columns
    sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0
    none = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, smallest).count() == 0
