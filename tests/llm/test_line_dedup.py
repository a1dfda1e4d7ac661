"""Shared lines against a plain count, on texts made up here."""

from __future__ import annotations

from collections import Counter

import pytest

from voltstar.llm.line_dedup import FILTER_BITS, SeenFilter, drop_common_lines, keep_first_copy_of_lines


def plain(rows, least, keep_first):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").encode().lower()
    count, first = Counter(), {}
    for i, text in rows:
        for k in {key(x) for x in (text or "").split("\n")} - {b""}:
            count[k] += 1
            first[k] = min(first.get(k, i), i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if count[key(x)] < least or keep_first and first[key(x)] == i]
        out.append((i, None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("bits", [64, 1 << 16])
def test_lines_equal_a_plain_count(spark, keep_first, bits):
    texts = [None, "", "\n", "Common line\nown a", " common LINE\t\nown b\nown b", "common line", "É\nown c", "é\nÉ", "É",
             "x \nx", "long " * 5000 + "\ncommon line\n\nend", "twice\ntwice", "twice", "tw ice"]
    rows = [*enumerate(texts), (4, texts[4])]
    docs = spark.createDataFrame([(f"r{i}", i, t, 1, None) for i, t in rows],
                                 "rest string, doc_id long, text string, line int, row_key string").repartition(5)
    got = drop_common_lines(docs, min_documents=3, keep_first=keep_first, filter_bits=bits)
    assert got.columns == ["rest", "doc_id", "text", "line", "row_key", "n_lines", "n_dropped"]
    found = sorted(((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got.collect()), key=str)
    assert found == plain(rows, 3, keep_first)


def test_no_rows(spark):
    assert drop_common_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_filters_take_a_bit_a_place():
    seen = SeenFilter(FILTER_BITS)
    assert seen.once.nbytes + seen.twice.nbytes == FILTER_BITS // 4


def test_other_columns_pass_through_the_stage(spark):
    rows = [(i, f"shared line\nown {i}", 99, f"lines {i}", i / 2, "x") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, n_lines string, `a.b` double, row string")
    got = sorted(keep_first_copy_of_lines(spark, docs, "").collect())
    assert [r.text for r in got] == ["shared line\nown 0"] + [f"own {i}" for i in range(1, 12)]
    assert [(r.n_chars, r.n_lines, r["a.b"], r.row) for r in got] == [(len(r.text), f"lines {r.doc_id}", r.doc_id / 2, "x") for r in got]
