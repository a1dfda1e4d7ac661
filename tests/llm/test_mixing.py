"""The source mix against plain arithmetic, on texts made up here."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from voltstar.llm.mixing import first_words, mixed_documents, queue_documents, word_count


def plain_targets(sizes, weights=(1, 2, 3), repeats=3):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, capped = sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in capped]
        rate = (total - sum(capped.values())) / max(1, sum(weight[s] for s in free))
        over = [s for s in free if rate * weight[s] > repeats * sizes[s]]
        if not over:
            return {**capped, **{s: rate * weight[s] for s in free}}
        capped.update({s: repeats * sizes[s] for s in over})


def made_up(spark):
    rows = [(i, "ab cd\n" * (i % 7), ["a", "b", "Z", None, "é"][min(4, i % 23)]) for i in range(400)]
    rows += [(900, None, "a"), (901, "", "only empty"), (902, "one", "tiny"), (3, "again and again", "b"), (None, "no id", "b"),
             (903, "w " * 3000, "a")]
    return spark.createDataFrame([(*r, 5, 6) for r in rows], "doc_id long, text string, source string, target int, start int")


def test_sources_reach_their_targets(spark):
    got = queue_documents(made_up(spark).withColumn("size", word_count("text"))).select(
        "doc.*", F.col("target").alias("goal"), "taken").collect()
    sizes, taken, goal = defaultdict(int), defaultdict(int), {}
    for r in got:
        assert 0 <= r.taken <= 3 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        goal[r.source] = r.goal
    want = plain_targets(sizes)
    assert len(got) == 406
    for source in want:
        assert goal[source] == pytest.approx(want[source]) and abs(taken[source] - want[source]) <= 0.5


def test_mixed_rows_hold_the_words_taken_and_agree_again(spark):
    docs = made_up(spark).withColumn("n_chars", F.length("text").cast("long"))
    got = mixed_documents(spark, docs, "").collect()
    assert all(len(r.text.split()) == r.words and len(r.text) == r.n_chars for r in got)
    assert [r.finish for r in got] == sorted(r.finish for r in got) and got[-1].finish == pytest.approx(1, abs=0.01)
    assert sorted(map(str, mixed_documents(spark, docs.repartition(7), "").collect())) == sorted(map(str, got))
    assert mixed_documents(spark, docs.where("false"), "").collect() == []


def test_first_words_keep_spacing(spark):
    df = spark.createDataFrame([(" a  b\nc d ",)], "t string")
    assert df.select(first_words(F.col("t"), F.lit(3))).first()[0] == " a  b\nc"
