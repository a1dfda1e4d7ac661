"""Links of near vectors against every pair, on vectors made up here."""

from __future__ import annotations

import numpy as np

from voltstar.llm import vector_index
from voltstar.llm.vector_index import link_near_vectors


def test_recall_and_no_false_link(spark, monkeypatch):
    monkeypatch.setattr(vector_index, "BLOCK", 60)
    rnd = np.random.default_rng(8)
    base = rnd.normal(size=(500, 16))
    near = np.concatenate([base[:60] + rnd.normal(size=(60, 16)) * s for s in (0.15, 0.25, 0.3)])
    crowd = base[99] + rnd.normal(size=(200, 16)) * 0.1
    x = np.concatenate([base, near, crowd, base[:9], 3 * base[9:12]]).astype(np.float32)
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 16, [nan] * 16, [inf] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    rows = [(i, v, 1) for i, v in enumerate([*x.tolist(), *odd])] + [(None, x[0].tolist(), 2)]
    got = link_near_vectors(spark.createDataFrame(rows, "vec_id int, embedding array<float>, node int")).collect()
    assert len(got) == len(rows)
    by_id = {r.vec_id: r for r in got}
    for i in range(len(x), len(x) + len(odd)):
        assert tuple(by_id[i]) == (i, 0, i, True)
    unit = np.concatenate([x, x[:1]]).astype(float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    want = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    found = np.array([by_id[i].n_links for i in [*range(len(x)), None]])
    assert (found <= want).all() and found.sum() >= 0.95 * want.sum()
    assert by_id[len(base) + 200].component_id <= len(base) + 200 and all(by_id[i].n_links >= 1 for i in range(12))
    assert {by_id[680 + i].component_id for i in range(200)} == {99}


def test_every_length_is_indexed(spark):
    rnd = np.random.default_rng(3)
    rows = []
    for width, count in ((16, 40), (8, 20), (5, 1)):
        x = rnd.normal(size=(count, width))
        rows += [v for pair in zip(x, x, x + 0.001) for v in pair]
    rows += [np.array([2.0]), np.array([3.0]), np.array([-1.0])]
    got = link_near_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id int, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {
        **{i: (2, i // 3 * 3) for i in range(183)}, 183: (1, 183), 184: (1, 183), 185: (0, 185)}


def test_no_rows(spark):
    assert link_near_vectors(spark.createDataFrame([], "vec_id int, embedding array<float>")).collect() == []
