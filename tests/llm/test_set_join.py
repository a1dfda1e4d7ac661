"""The set join against a comparison of every pair, on texts made up here."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from voltstar.llm import set_join
from voltstar.llm.set_join import join_similar_sets, match_keys, sketch_of, sketches_allow
from voltstar.llm.words import words_of


def brute_force(rows, words, percent):
    """Links and components by comparing all pairs."""
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = [tuple(w[i:i + words]) for i in range(len(w) - words + 1)] or ([tuple(w)] if w else [])
        sets.append(set(grams))
    n = len(rows)
    links = {i: [j for j in range(n) if j != i and sets[i] and sets[j]
                 and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])] for i in range(n)}
    out = []
    for i in range(n):
        seen, todo = {i}, [i]
        while todo:
            new = set(links[todo.pop()]) - seen
            seen |= new
            todo += new
        out.append((rows[i][0], len(sets[i]), len(links[i]), min(rows[j][0] for j in seen)))
    return sorted(out)


def made_up_texts(seed):
    """Copies with growing numbers of edits, short texts and odd rows."""
    rnd = random.Random(seed)
    words = [a + b for a in "bcdfgklmnprst" for b in "aeiou"]
    texts = [None, "", " \n\t", "a", "A", "a b", "b a", "a b c", "Ärger ärger", "x" * 5000, "a b"]
    for size in (11, 13, 18, 25, 60, 150, 400):
        base = [rnd.choice(words) + rnd.choice(words) for _ in range(size)]
        for edits in (0, 0, 1, 1, 1, 2, 2, 3, 4, 6):
            copy = list(base)
            for _ in range(edits * max(1, size // 150)):
                at = rnd.randrange(len(copy))
                copy[at:at + 1] = rnd.choice([[], [rnd.choice(words)], [copy[at], rnd.choice(words)]])
            texts.append(rnd.choice([" ", "\n", "  "]).join(copy))
    rnd.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("words,percent,seed", [(3, 90, 1), (5, 80, 2)])
def test_classes_equal_all_pairs(spark, words, percent, seed):
    rows = made_up_texts(seed)
    docs = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows],
                                 "doc_id long, text string, node string, size int, keys int")
    got = sorted(tuple(r) for r in join_similar_sets(docs, words=words, percent=percent).collect())
    assert got == brute_force(rows, words, percent)


def test_no_rows(spark):
    assert join_similar_sets(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_always_share_a_key(percent):
    rnd = np.random.default_rng(3)
    for size in [*range(1, 60), 90, 300, 1000]:
        for _ in range(15):
            a = rnd.integers(0, 1 << 64, size, dtype=np.uint64)
            gone = int(rnd.integers(0, (100 - percent) * size // 100 + 1))
            new = max(0, int(((size - gone) * 100 // percent) - size))
            b = np.unique(np.concatenate([a[gone:], rnd.integers(0, 1 << 64, new, dtype=np.uint64)]))
            assert set(match_keys(np.unique(a), percent)) & set(match_keys(b, percent)), (size, gone, new)


def test_words_do_not_depend_on_blocks_or_neighbours(monkeypatch):
    from voltstar.llm import words as module

    texts = ["ab cd", None, "", "ab", "cd  ab\x0bEF", "é" * 50 + " ab", "ef"]
    whole = words_of(pa.array(texts))
    monkeypatch.setattr(module, "BLOCK_BYTES", 7)
    cut = words_of(pa.array(["zz", *texts]).slice(1))
    assert (whole.hashes == cut.hashes).all() and (whole.first == cut.first).all()
    assert list(np.diff(whole.first)) == [2, 0, 0, 1, 3, 2, 1]
    assert len(set(whole.hashes.tolist())) == 4


def test_sketches_keep_similar_sets():
    rnd = np.random.default_rng(4)
    for size in (5, 20, 60, 200, 2000):
        for _ in range(200):
            a = np.unique(rnd.integers(0, 1 << 64, size, dtype=np.uint64))
            b, far = a[size // 5:], np.unique(rnd.integers(0, 1 << 64, size, dtype=np.uint64))
            sketches = np.frombuffer(b"".join(map(sketch_of, (a, b, far))), np.uint8).reshape(3, -1)
            allowed = sketches_allow(sketches, 80)
            assert allowed[0, 1] and (size < 60 or not allowed[0, 2])


def test_sketches_give_up_no_likely_pair():
    for percent in (80, 90):
        share = percent / 100
        for compared in (1, 10, 40, 64):
            fewest = int(set_join.fewest_equal(percent)[compared])
            lost = sum(math.comb(compared, k) * share ** k * (1 - share) ** (compared - k) for k in range(fewest))
            assert lost <= 1e-12
    sketches = np.ones((2, 64), dtype=np.uint8)
    sketches[1, :19] = 2  # once in some hundred thousand pairs of which 90 in 100 shingles are equal
    assert set_join.sketches_allow(sketches, 90).all()
    sketches[1, :50] = 2
    assert not set_join.sketches_allow(sketches, 90)[0, 1]
