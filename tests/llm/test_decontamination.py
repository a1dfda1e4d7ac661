"""Benchmark matches against plain alignment, on texts made up here."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from voltstar.llm import decontamination
from voltstar.llm.decontamination import Items, align, benchmark_matches, find_items


def plain_alignment(a, b):
    h = np.zeros((len(a) + 1, len(b) + 1))
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            h[i, j] = max(0, h[i - 1, j - 1] + (2 if x == y else -1), h[i - 1, j] - 1, h[i, j - 1] - 1)
    return h.max()


def test_alignment_equals_the_plain_table():
    rnd = np.random.default_rng(5)
    a, b = rnd.integers(0, 4, (40, 30), dtype=np.uint64), rnd.integers(0, 4, (40, 12), dtype=np.uint64)
    score, _ = align(a, b)
    assert score.tolist() == [plain_alignment(x, y) for x, y in zip(a, b)]


@pytest.mark.parametrize("at_once", [2, 1000])
def test_exact_and_edited_copies_are_found(spark, monkeypatch, at_once):
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", at_once)
    rnd = random.Random(4)
    word = lambda: "".join(rnd.choice("abcdefgh") for _ in range(5))
    items = [[word() for _ in range(n)] for n in (15, 30, 50)]
    other = lambda n: [word() for _ in range(n)]
    edited = list(items[1])
    edited[7], edited[16:17], edited[24] = "changed", ["one", "more"], "changed"
    docs = [(1, " ".join(other(40) + items[0] + other(9))), (2, " ".join(other(300) + edited)), (3, " ".join(other(500))),
            (4, None), (5, ""), (6, " ".join(items[2]).upper()), (7, " ".join(items[2][:12] + other(80))), (6, "again"),
            (None, "\n".join(items[0]))]
    rows = [(i, " ".join(x)) for i, x in enumerate(items)] + [(8, None), (9, ""), (10, "one two")]
    got = benchmark_matches(spark.createDataFrame([(*d, "s", 1) for d in docs], "doc_id long, text string, item string, id int"),
                            spark.createDataFrame([(*r, 1) for r in rows], "item_id long, text string, doc_id int")).collect()
    scores = {(r.doc_id, r.item_id): r.score for r in got}
    assert set(scores) == {(1, 0), (2, 1), (6, 2), (None, 0)} and len(got) == 4
    assert scores[1, 0] == scores[6, 2] == 1 and 0.7 < scores[2, 1] < 1
    assert {r.doc_id: r.end_word for r in got}[1] == 55


@pytest.mark.parametrize("at_once", [50, 1_000_000])
def test_every_copy_that_scores_a_half_is_found(monkeypatch, at_once):
    monkeypatch.setattr(decontamination, "HITS_AT_ONCE", at_once)
    rnd = random.Random(8)
    common = ["the", "of", "and"]
    word = lambda: rnd.choice(common) if rnd.random() < 0.3 else "".join(rnd.choice("abcdefgh") for _ in range(5))
    items = [[word() for _ in range(n)] for n in [*range(3, 12), 20, 40, 60]]
    docs = []
    for item in items:
        for share in (0.1, 0.2, 0.3, 0.4):
            for _ in range(6):
                copy = [w for x in item for w in rnd.choice([[word()], [], [x, word()], [word()]] if rnd.random() < share else [[x]])]
                docs.append([word() for _ in range(30)] + copy + [word() for _ in range(30)])
        docs.append([w for x in item for w in (x, "added")])
        docs.append(["changed" if i % 3 == 1 else x for i, x in enumerate(item)])
    row, item, score, _ = find_items(pa.array([" ".join(d) for d in docs]), Items([*range(len(items))], [" ".join(i) for i in items], 0.5), 0.5)
    best = {}
    for r, t, s in zip(row.tolist(), item.tolist(), score.tolist()):
        best[r, t] = max(s, best.get((r, t), 0))
    plain = {(r, t): plain_alignment(d, i) / (2 * len(i)) for r, d in enumerate(docs) for t, i in enumerate(items)}
    assert best == {k: s for k, s in plain.items() if s >= 0.5}


@pytest.mark.parametrize("changed", [0.15, 0.2, 0.25])
def test_edited_copies_are_found_beside_exact_ones(spark, changed):
    rnd = random.Random(3)
    word = lambda: "".join(rnd.choice("abcdefgh") for _ in range(5))
    items = [[word() for _ in range(n)] for n in (20, 40) for _ in range(20)]
    docs = [(i, " ".join(x)) for i, x in enumerate(items)]
    for i, x in enumerate(items):
        places = set(rnd.sample(range(len(x)), round(changed * len(x))))
        docs.append((100 + i, " ".join([word() for _ in range(50)] + [word() if k in places else w for k, w in enumerate(x)])))
    got = benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"),
                            spark.createDataFrame(docs[:len(items)], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(k + i, i) for k in (0, 100) for i in range(len(items))]


def test_no_documents_or_no_items(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e")], "item_id long, text string")
    assert benchmark_matches(none, items).collect() == []
    assert benchmark_matches(items.withColumnRenamed("item_id", "doc_id"), items.where("item_id = 0")).collect() == []
