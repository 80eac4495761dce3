"""The corpus pipeline, stage by stage, on rows that the tests make up."""

import os
import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    draw = random.Random(8)

    def text(n):
        return " ".join(f"wort{draw.randrange(4000)}" for _ in range(n))

    item = text(40)
    rows = [(k, text(80), "de" if k % 4 else "en", "s", 0) for k in range(60)]
    rows += [(100, rows[3][1], "de", "s", 0), (101, f"{text(30)} {item} {text(30)}", "de", "s", 0), (102, None, None, None, None), (103, "", "en", "s", 0)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_take_effect_and_keep_clean_documents(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    assert stages["quality"](spark, docs, corpus).count() == docs.count()
    unique = stages["near copies"](spark, docs, corpus)
    assert {r["doc_id"] for r in docs.subtract(unique).collect()} == {100}
    clean = stages["benchmark leaks"](spark, docs, corpus)
    assert {r["doc_id"] for r in docs.subtract(clean).collect()} == {101}
    mixed = stages["mixing"](spark, docs, corpus)
    assert mixed.columns == docs.columns and mixed.select("doc_id").distinct().count() == docs.count()


def test_stages_keep_columns_with_any_name(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").selectExpr("*", "'a' kept_text", "'b' quality_score", "'c' copies", "'d' copy", "'e' document", "7 key")
    docs = docs.union(docs.where("doc_id = 5"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, corpus)
        assert kept.columns == docs.columns and kept.selectExpr("concat(kept_text, quality_score, copies, copy, document)").distinct().first()[0] == "abcde", name
        assert stage(spark, docs.limit(0), corpus).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder of tokenizer files")
def test_whole_run_packs_what_is_left(spark, corpus):
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, corpus).collect()}
    assert packed == {*range(60), 102, 103}
