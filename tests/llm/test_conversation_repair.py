"""Repairs of conversations against a search over all edits."""

from __future__ import annotations

import random
import re
from heapq import heappop, heappush

from voltstar.llm.conversation_repair import SuffixAutomaton, repair_conversations

SOUND = re.compile("(s?(ua)+)?")


def faults_of(turns):
    seen, out = set(), []
    for role, text in turns:
        body = text.strip(" \t\n\x0b\x0c\r")
        out.append("blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(turns):
    """Cost, edits and result of the best repair, by trying edits in the order
    of cost and letters."""
    faults, tried = faults_of(turns), set()
    waiting = [(0, "", 0, ())]
    while True:
        cost, audit, at, made = heappop(waiting)
        roles = "".join(r[:1] or "?" for r, _ in made)
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, audit, list(made)
        state = (at, roles[-1:] if roles != "s" else "S")
        if state in tried or not SOUND.fullmatch(roles + "a") and not SOUND.fullmatch(roles + "ua"):
            continue
        tried.add(state)
        for role in ("user", "assistant"):
            heappush(waiting, (cost + 2, audit + "I", at, (*made, (role, ""))))
        if at < len(turns):
            (role, text), fault = turns[at], faults[at]
            heappush(waiting, (cost + 3, audit + "D", at + 1, made))
            if fault in ("", "truncated"):
                more = cost + (fault == "truncated")
                heappush(waiting, (more, audit + "K", at + 1, (*made, (role, text))))
                for new in ("user", "assistant"):
                    heappush(waiting, (more + 2, audit + "R", at + 1, (*made, (new, text))))


def test_repairs_equal_a_search_over_all_edits(spark):
    # These chat turns are made up for the test, broken ones included.
    draw = random.Random(5)
    talks = {c: [(draw.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), draw.choice(["Yes.", "No!", "Why? ", "cut", " \n", "", "Ok.\n", "x" * 9000 + "."]))
                 for _ in range(draw.randrange(7))] for c in range(120)}
    rows = [(c, 2 * t, r or None, x or None, "extra") for c, turns in talks.items() for t, (r, x) in enumerate(turns)]
    report, repaired = repair_conversations(
        spark.createDataFrame([*rows, (None, 1, "user", "Lost.", "")], "conv_id long, turn long, role string, text string, place string"),
        spark.createDataFrame([(c,) for c in talks], "conv_id long"))
    found = {r.conv_id: r for r in report.collect()}
    after = {c: [] for c in talks}
    for r in sorted(repaired.collect(), key=lambda r: (r.conv_id, r.position)):
        after[r.conv_id].append((r.role, r.text))
    assert set(found) == set(talks)
    for c, turns in talks.items():
        cost, audit, made = cheapest(turns)
        faults, pairs = faults_of(turns), [a[:1] + b[:1] for (a, _), (b, _) in zip(turns, turns[1:])]
        assert (found[c].cost, found[c].audit, after[c]) == (cost, audit, made), turns
        assert (found[c].blank, found[c].duplicate, found[c].truncated) == tuple(map(faults.count, ["blank", "duplicate", "truncated"]))
        assert found[c].illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        assert found[c].gaps == max(0, len(turns) - 1)


def test_signatures_with_one_ending_share_its_nodes():
    automaton = SuffixAutomaton()
    pushed = []
    push = automaton._push
    automaton._push = lambda letter: (pushed.append(letter), push(letter))
    for signature in sorted(["EI" * 500, "A" + "EI" * 500, "EI" * 501], key=lambda s: s[::-1]):
        assert automaton.read(signature) == (0, 0, "K" * len(signature))
    assert len(pushed) == 1003


def test_no_conversations(spark):
    report, repaired = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.collect() == repaired.collect() == []


def test_turns_without_numbers(spark):
    # These chat turns are made up for the test.
    rows = [(1, None, "user", "Hello there."), (1, None, "user", "Hello there."), (2, 4, "assistant", "Well."), (2, None, "user", "So?")]
    report, _ = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r.conv_id: (r.gaps, r.duplicate, r.audit) for r in report.collect()} == {1: (0, 1, "KDI"), 2: (0, 0, "KK")}
