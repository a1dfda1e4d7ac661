"""The tree of conversation beginnings on small rows made up here."""

from __future__ import annotations

import random
from hashlib import sha256

from voltstar.llm.conversation_trie import TotalsQueue, conversation_trie

TURNS = "conv_id long, place long, role string, text string"


def plain(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = {}
    for c in sorted(talks):
        for d in range(len(talks[c]) + 1):
            members.setdefault(tuple(talks[c][:d]), []).append(c)
    out = set()
    for path, ids in members.items():
        below = [p for p in members if p[:len(path)] == path]
        ends = [str(c) for c in ids if len(talks[c]) == len(path)]
        out.add((ids[0], len(path), members[path[:-1]][0] if path else None, len(ids), sum(len(p) == len(path) + 1 for p in below),
                 sum(not any(q[:-1] == p for q in members if q) for p in below),
                 sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p), sha256(",".join(ends).encode()).hexdigest()))
    return out


def test_tree_of_nested_and_branching_conversations(spark):
    draw = random.Random(3)
    talks = {c: [("user", draw.choice("aéb"))] * 2 + [("x", draw.choice(["", "long " * 2000])) for _ in range(draw.randrange(5))] for c in range(60)}
    long = [("user", f"{i}") for i in range(300)]
    talks |= {100: long, 101: long, 102: long[:200], 103: [], 104: long[:200] + [("user", "other")], 105: []}
    rows = [(c, i or None, role, text or None) for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 0, "user", "lost")], TURNS).repartition(7)
    got = conversation_trie(turns, spark.createDataFrame([(c,) for c in talks], "conv_id long")).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain(talks)


def test_queue_hands_out_all_totals_in_order_after_spilling():
    queue, draw, sent = TotalsQueue(most=5), random.Random(1), {}
    for i in range(200):
        place = (draw.randrange(20), 0)
        queue.send(place, (i, 1))
        sent.setdefault(place, []).append((i, 1))
    for place in sorted(sent):
        assert sorted(queue.receive(place)) == sent[place]


def test_no_conversations_and_a_single_one(spark):
    assert conversation_trie(spark.createDataFrame([], TURNS)).collect() == []
    got = conversation_trie(spark.createDataFrame([(7, None, None, None)], TURNS)).collect()
    assert {tuple(r) for r in got} == plain({7: [("", "")]})
