"""Grouping linked records, checked against a plain union-find."""

from __future__ import annotations

import os
import random
import unicodedata
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from voltstar.functions.text import MISSING_TOKENS
from voltstar.operators.groups import connected_groups
from voltstar.plans.maintenance import facility_duplicate_groups


def union_find_labels(ids, links):
    """Smallest id of each id's connected component, by union-find."""
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for a, b in links:
        ra, rb = root(a), root(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {i: root(i) for i in ids}


def links_by_key(ids, keys):
    """Pairs of ids sharing a non-NULL key value (a chain per value)."""
    first = {}
    out = []
    for i, k in zip(ids, keys):
        if k is None:
            continue
        if k in first:
            out.append((first[k], i))
        else:
            first[k] = i
    return out


def test_long_chain_isolated_and_null_keys(spark):
    # A chain that alternates keys a..z, so labels must travel 25 links,
    # plus a node with no keys and a node whose keys are NULL.
    rows = []
    for i in range(26):
        rows.append((i, f"a{i // 2}", f"b{(i + 1) // 2}"))
    rows += [(100, None, None), (101, "lonely", None), (102, None, "b0")]
    df = spark.createDataFrame(rows, "id int, k1 string, k2 string")
    got = {r.id: r.group_label for r in connected_groups(
        df, ["id"], F.col("id"), {"one": F.col("k1"), "two": F.col("k2")}).collect()}
    ids = [r[0] for r in rows]
    links = links_by_key(ids, [r[1] for r in rows]) + links_by_key(ids, [r[2] for r in rows])
    assert got == union_find_labels(ids, links)
    assert got[25] == 0 and got[102] == 0 and got[100] == 100


def test_hot_key_joins_everything(spark):
    df = spark.range(0, 3000).select(F.col("id").cast("int").alias("id"),
                                     F.when(F.col("id") % 3 == 0, F.lit("hot")).alias("k"))
    labels = connected_groups(df, ["id"], F.col("id"), {"k": F.col("k")})
    counts = {r.group_label: r["count"] for r in labels.groupBy("group_label").count().collect()}
    assert counts[0] == 1000 and len(counts) == 2001


def test_long_shuffled_chain_takes_logarithmic_rounds(spark, monkeypatch):
    from voltstar.operators import components

    stored = []
    real = components.Scratch.store
    monkeypatch.setattr(components.Scratch, "store", lambda self, df: stored.append(1) or real(self, df))
    links = spark.range(0, 1000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    got = components.link_components(links).collect()
    assert len(got) == 1001 and {r.component for r in got} == {0}
    assert len(stored) <= 2 * 16 + 3


def test_components_ignore_loops_and_nulls(spark):
    from voltstar.operators.components import link_components

    links = spark.createDataFrame([(5, 5), (None, 3), (9, 7), (7, 9), (9, 8), (2, 1)], "a long, b long")
    assert {r.node: r.component for r in link_components(links).collect()} == {7: 7, 8: 7, 9: 7, 1: 1, 2: 1}
    assert link_components(links.where("a = 5")).count() == 0


def _text(v):
    if v is None or v in MISSING_TOKENS:
        return None
    return v


def _normal(v):
    v = _text(v)
    return None if v is None else " ".join(unicodedata.normalize("NFC", v).split()).casefold()


def _coord(v, precision, scale):
    v = _text(v)
    if v is None:
        return None
    try:
        d = Decimal(v.strip())
    except InvalidOperation:
        return None
    if not d.is_finite():
        return None
    d = d.quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    if d.adjusted() >= precision - scale:
        return None
    return d.quantize(Decimal("0.001"), rounding=ROUND_HALF_UP)


def brute_force_groups(path):
    table = pq.read_table(path).to_pylist()
    lines = {}
    for r in table:
        lines.setdefault((r["src_file"], r["src_line"], r["landed_at"]), r)
    ids = sorted(lines)
    name_keys, place_keys = [], []
    for i in ids:
        r = lines[i]
        name, company = _normal(r["name"]), _normal(r["company"])
        lat, lon = _coord(r["latitude"], 10, 8), _coord(r["longitude"], 11, 8)
        name_keys.append((name, company) if name is not None and company is not None else None)
        place_keys.append((company, lat, lon) if None not in (company, lat, lon) else None)
    labels = {i: (i[0], i[1]) for i in ids}
    by_label = {}
    for i in ids:
        by_label.setdefault(labels[i], []).append(i)
    smallest = union_find_labels([labels[i] for i in ids],
                                 [(labels[a], labels[b]) for a, b in
                                  links_by_key(ids, name_keys) + links_by_key(ids, place_keys)])
    return {i: smallest[labels[i]] for i in ids}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_facility_groups_match_union_find(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    got = {(r.src_file, r.src_line, r.landed_at): (r.group_file, r.group_line)
           for r in facility_duplicate_groups(spark, source).collect()}
    assert got == brute_force_groups(os.path.join(source, "facility_rows.parquet"))


def test_top_n_with_a_hot_group_equals_brute_force(spark):
    from voltstar.operators.series import top_n_per_group

    # Group 0 holds a third of all rows; values repeat, so ties are broken by id.
    df = spark.range(0, 30000).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 50).cast("int").alias("g"),
        F.col("id"), (F.col("id") * 7919 % 97).cast("int").alias("v"))
    got = {(r.g, r.rank): r.id for r in top_n_per_group(
        df, ["g"], [F.desc("v"), F.asc("id")], 10, spread="id", buckets=16).collect()}
    rows = sorted(((r.g, -r.v, r.id) for r in df.collect()))
    want, seen = {}, {}
    for g, _, i in rows:
        seen[g] = seen.get(g, 0) + 1
        if seen[g] <= 10:
            want[(g, seen[g])] = i
    assert got == want


@pytest.mark.parametrize("links_per_task", [0, 40, 10**6])
def test_components_do_not_depend_on_where_they_are_finished(spark, links_per_task):
    from voltstar.operators.components import link_components

    draw = random.Random(links_per_task)
    links = [(i, i + 1) for i in range(60)] + [(draw.randrange(100, 400), draw.randrange(100, 400)) for _ in range(150)]
    draw.shuffle(links)
    nodes = sorted({n for link in links if link[0] != link[1] for n in link})
    found = link_components(spark.createDataFrame(links, "a long, b long"), links_per_task)
    assert {r.node: r.component for r in found.collect()} == union_find_labels(nodes, [x for x in links if x[0] != x[1]])
