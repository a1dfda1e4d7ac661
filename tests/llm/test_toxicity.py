"""Term matching against plain edit distance, and held-out accuracy. The
insults and odd rows are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa

from voltstar.llm.toxicity import EXACT, MISSPELLED, TermAutomaton, document_toxicity, is_quoted, score_toxicity, term_features
from voltstar.sources.tables import read_table


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_automaton_equals_edit_distance():
    rnd = random.Random(2)
    terms = [b"idiot", b"idiots", b"moron", b"scum", b"caf\xc3\xa9s", b"stupid", b"aabab"]
    words = [*terms, b"zz"]
    for _ in range(3000):
        word = list(rnd.choice(terms))
        for _ in range(rnd.randrange(4)):
            at = rnd.randrange(len(word) + 1)
            word[at:at + rnd.randrange(2)] = rnd.choice([[], [rnd.choice(b"abdiostuz")]])
        words.append(bytes(word) or b"a")
    ends = np.cumsum([len(w) for w in words])
    got = TermAutomaton(terms).match(np.frombuffer(b"".join(words), np.uint8), ends - [len(w) for w in words], ends)
    want = [EXACT if w in terms else MISSPELLED if any(len(t) >= 5 and distance(w, t) <= 1 for t in terms) else 0 for w in words]
    assert got.tolist() == want


def test_quotation_is_told_from_abuse():
    assert is_quoted('He shouted "you ', '" and left') and is_quoted("she was called an ", " by him")
    assert not is_quoted("you ", ", go away") and not is_quoted('"Fine." You ', ' "really"\n')
    features = term_features(pa.array(["You idiot!", 'the "idiot" test', None, "IDIOTT", "x"]), TermAutomaton([b"idiot"]))
    assert (features > 0).tolist() == [[True, False, False, True], [False, False, True, False], [False] * 4,
                                       [False, True, False, False], [False] * 4]


def test_held_out_documents(spark, data_root):
    source = os.path.join(data_root, "sf0.1")
    rows = document_toxicity(spark, source).where("held_out").join(read_table(spark, source, "labels"), "doc_id").collect()
    toxic = [r for r in rows if r.toxic]
    assert sum(r.predicted for r in toxic) >= 0.8 * len(toxic)
    assert sum(r.predicted for r in rows if not r.toxic) <= 0.01 * len(rows)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1.0), (None, "", 2.0), (2, "x " * 9000, 3.0), (2, "x", 4.0)], "doc_id long, text string, toxic_score double")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.toxic_score for r in score_toxicity(docs, none).collect()] == [0] * 4
    assert score_toxicity(docs.where("false"), none).collect() == []
