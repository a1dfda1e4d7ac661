"""Filtering stages on rows that share an id. All texts are made up here."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from voltstar.llm.decontamination import without_benchmark_items
from voltstar.llm.set_join import keep_one_of_each_class
from voltstar.llm.toxicity import without_toxic_documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, finish string, size int"


def _prose(seed: int, n: int = 60) -> str:
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice("abcdefgh") for _ in range(6)) for _ in range(n))


def _tables(spark, folder, rows):
    docs = spark.createDataFrame([(i, t, "en", "s", 1, "mine", 7) for i, t in rows], SCHEMA)
    labels = [(i, 1, int(i % 2)) for i in range(100, 160)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, _prose(5, 20))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return docs


def test_only_the_text_that_was_found_goes(spark, tmp_dir):
    labelled = [(i, _prose(i) + (" you grumbalot" if i % 2 else "")) for i in range(100, 160)]
    copied, leaked = _prose(1), _prose(2) + " " + _prose(5, 20)
    rows = [(1, copied), (1, copied), (1, _prose(3)), (2, copied + " end"), (None, copied), (None, None), (None, None), (3, ""),
            (4, leaked), (4, _prose(6)), (5, _prose(7)), (5, _prose(8) + " you grumbalot")]
    docs = _tables(spark, tmp_dir, rows + labelled)
    left = lambda df: sorted((r.doc_id or 0, r.text or "") for r in df.collect() if (r.doc_id or 0) < 100)
    of = lambda some: sorted((i or 0, t or "") for i, t in some)

    assert left(without_toxic_documents(spark, docs, tmp_dir)) == of(rows[:-1])
    assert left(keep_one_of_each_class(spark, docs, tmp_dir)) == of([rows[0], rows[2], *rows[5:]])
    assert left(without_benchmark_items(spark, docs, tmp_dir)) == of([r for r in rows if r[1] != leaked])

    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    mix = corpus_pipeline.run(spark, tmp_dir)
    assert {"finish", "size", "pass", "words"} <= set(mix.columns) and len(set(mix.columns)) == len(mix.columns)
    assert {r.doc_id for r in mix.collect()} >= {1, 4, 5} and {r["size"] for r in mix.collect()} == {7}


def test_a_stopped_run_goes_on_after_its_last_stage(spark, tmp_dir, monkeypatch):
    calls = []

    def stage(number):
        def apply(spark, docs, source_dir):
            calls.append(number)
            if calls == [0, 1, 2]:
                raise RuntimeError("lost driver")
            return docs.withColumn("seen", F.concat("seen", F.lit(str(number))))
        return f"stage {number}", apply

    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage(n) for n in range(4)])
    spark.createDataFrame([(1, "")], "doc_id long, seen string").write.parquet(f"{tmp_dir}/documents.parquet")
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, tmp_dir, f"{tmp_dir}/work")
    assert [r.seen for r in corpus_pipeline.run(spark, tmp_dir, f"{tmp_dir}/work").collect()] == ["0123"]
    assert calls == [0, 1, 2, 2, 3]
    assert sorted(os.listdir(f"{tmp_dir}/work")) == ["stage-1-0", "stage-3-0"]


def test_pipeline_without_documents(spark, tmp_dir):
    for name, columns in (("documents", "doc_id long, text string, lang string, source string, n_chars long"),
                          ("labels", "doc_id long, quality int, toxic int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], columns).write.parquet(f"{tmp_dir}/{name}.parquet")
    assert corpus_pipeline.run(spark, tmp_dir).collect() == []
