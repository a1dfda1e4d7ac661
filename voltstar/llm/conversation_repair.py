"""Repairing the order of roles in conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of
user and assistant. Each conversation is written down as its signature, one
letter a turn for role and fault. Signatures that end alike share the nodes of
one automaton, minimised from the end: sorted by their reversed text, a node
follows the last one that shares it. What it costs to reach a sound end, and
the best next edit, is worked out once per node and state of the grammar, and
each signature is looked up once, however many conversations have it.
"""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltstar.llm.runs import pieces_in_order
from voltstar.operators.keys import ordered_freeze
from voltstar.sources.scratch import Scratch

_BLANKS = " \t\n\x0b\x0c\r"
_ROLES, _FAULTS = "sua?", ("sound", "blank", "duplicate", "truncated")
_LETTERS = "ABCDEFGHIJKLMNOP"  # role times four plus fault

KEEP_COST, REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 0, 2, 3, 2, 1

# States of the grammar: nothing yet, after system, after user, after assistant.
_AFTER = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_NEXT_ROLE = ("user", "user", "assistant", "user")
_MADE = (2, 2, 3, 2)  # the state after a turn of the role that comes next


class Move(NamedTuple):
    """Best edits before one signature letter, per state of the grammar."""

    costs: tuple[int, ...]
    edits: str


def _with_inserts(options: list[dict[str, int]]) -> Move:
    """The cheapest edit of each state, the first by letter among equals, given
    the cost of each without an insertion."""
    costs = [min(x.values(), default=1 << 60) for x in options]
    for _ in costs:
        costs = [min(cost, INSERT_COST + costs[made]) for cost, made in zip(costs, _MADE)]
    edits = [min(e for e, c in {**x, "I": INSERT_COST + costs[made]}.items() if c == cost)
             for x, cost, made in zip(options, costs, _MADE)]
    return Move(tuple(costs), "".join(edits))


#: At the end a conversation may stop ("."), if it is sound.
_END = _with_inserts([{".": 0}, {}, {}, {".": 0}])


def best_move(letter: str, later: tuple[int, ...]) -> Move:
    """The move before ``letter``, if what follows costs ``later`` per state."""
    role, fault = _ROLES[_LETTERS.index(letter) // 4], _FAULTS[_LETTERS.index(letter) % 4]
    options = []
    for state, following in enumerate(_AFTER):
        edits = {"D": DELETE_COST + later[state]}
        if fault in ("sound", "truncated"):
            extra = TRUNCATED_COST if fault == "truncated" else 0
            edits["R"] = REROLE_COST + extra + later[_MADE[state]]
            if role in following:
                edits["K"] = KEEP_COST + extra + later[following[role]]
        options.append(edits)
    return _with_inserts(options)


class SuffixAutomaton:
    """The nodes on the way from the end to the latest signature.

    Costs are kept relative to the lowest of a node, so there are few different
    moves, and a node takes three references.
    """

    def __init__(self):
        self._known: dict[tuple, tuple[Move, int]] = {}
        self._letters, self._moves, self._costs, self._illegal = [], [_END], [0], [0]

    def read(self, signature: str) -> tuple[int, int, str]:
        """Illegal neighbours, lowest cost, and the edits that reach it."""
        shared, most = 0, min(len(signature), len(self._letters))
        while shared < most and self._letters[shared] == signature[-1 - shared]:
            shared += 1
        del self._letters[shared:], self._moves[shared + 1:], self._costs[shared + 1:], self._illegal[shared + 1:]
        for letter in reversed(signature[:len(signature) - shared]):
            self._push(letter)
        return self._illegal[-1], self._costs[-1] + self._moves[-1].costs[0], self._audit(signature)

    def _push(self, letter: str) -> None:
        later = self._moves[-1].costs
        if (letter, later) not in self._known:
            move = best_move(letter, later)
            lowest = min(move.costs)
            self._known[letter, later] = Move(tuple(c - lowest for c in move.costs), move.edits), lowest
        move, lowest = self._known[letter, later]
        pair = _ROLES[_LETTERS.index(letter) // 4] + (_ROLES[_LETTERS.index(self._letters[-1]) // 4] if self._letters else "")
        self._illegal.append(self._illegal[-1] + (len(pair) == 2 and pair not in ("su", "ua", "au")))
        self._moves.append(move)
        self._costs.append(self._costs[-1] + lowest)
        self._letters.append(letter)

    def _audit(self, signature: str) -> str:
        edits, state, at = [], 0, 0
        while True:
            edit = self._moves[len(signature) - at].edits[state]
            if edit == ".":
                return "".join(edits)
            edits.append(edit)
            if edit == "K":
                state = _AFTER[state][_ROLES[_LETTERS.index(signature[at]) // 4]]
            elif edit != "D":
                state = _MADE[state]
            at += edit != "I"


def _signature_letter(role: Column, text: Column, repeated: Column) -> Column:
    """The letter of a turn; its first fault counts."""
    body = F.rtrim(text, F.lit(_BLANKS))
    fault = F.when(body == "", 1).when(repeated, 2).when(~F.right(body, F.lit(1)).isin(".", "!", "?"), 3).otherwise(0)
    kind = F.when(role.startswith("s"), 0).when(role.startswith("u"), 1).when(role.startswith("a"), 2).otherwise(3)
    return F.element_at(F.array(*map(F.lit, _LETTERS)), kind * 4 + fault + 1)


def _audited(signatures: DataFrame) -> DataFrame:
    """``signature`` with its illegal neighbours, cost and edits."""
    def read(batches):
        automaton = SuffixAutomaton()
        for batch in batches:
            texts = batch.column("signature")
            illegal, cost, audit = zip(*map(automaton.read, texts.to_pylist())) if len(texts) else ((), (), ())
            yield pa.RecordBatch.from_arrays([texts, pa.array(illegal, pa.int64()), pa.array(cost, pa.int64()), pa.array(audit, pa.string())],
                                             names=["signature", "illegal", "cost", "audit"])

    ending = F.reverse(F.right("signature", F.lit(64)))
    return (signatures.repartitionByRange(ending).sortWithinPartitions(F.reverse("signature"))
            .mapInArrow(read, "signature string, illegal long, cost long, audit string"))


def _repaired(rows: DataFrame) -> DataFrame:
    """Apply each conversation's edits, which come before its turns."""
    def edit(batches):
        audit, at, state, position = "", 0, 0, 0
        for batch in batches:
            out = []

            def add(conversation, role, text, kind):
                nonlocal position
                out.append({"conv_id": conversation, "position": position, "role": role, "text": text, "edit": kind})
                position += 1

            def insert(conversation):
                nonlocal at, state
                while audit[at:at + 1] == "I":
                    add(conversation, _NEXT_ROLE[state], "", "insert")
                    at, state = at + 1, _MADE[state]

            for row in batch.to_pylist():
                if row["audit"] is not None:
                    audit, at, state, position = row["audit"], 0, 0, 0
                else:
                    kind, at = audit[at], at + 1
                    if kind == "K":
                        state = _AFTER[state][row["role"][0]]
                        add(row["conv_id"], row["role"], row["text"], "keep")
                    elif kind == "R":
                        add(row["conv_id"], _NEXT_ROLE[state], row["text"], "rerole")
                        state = _MADE[state]
                insert(row["conv_id"])
            yield pa.RecordBatch.from_pylist(out, schema=pa.schema([
                batch.schema.field("conv_id"), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())]))

    kind = rows.schema["conv_id"].dataType.simpleString()
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("place").asc_nulls_first())
            .mapInArrow(edit, f"conv_id {kind}, position long, role string, text string, edit string"))


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """A report with one row per conversation, and the turns as repaired.

    ``turns`` has ``conv_id``, ``turn`` (a number; null comes first), ``role``
    and ``text``, null counting as empty. ``conversations`` may name further
    ``conv_id``s, which have no turns. Rows without ``conv_id`` are left out,
    turns with one number are ordered by role and text, and other columns are
    ignored. Roles are told apart by their first letter: s, u, a, or another.

    A turn is blank, or else a duplicate if the conversation had its role and
    text before, or else truncated if it ends in none of ``.!?``. Blank and
    duplicate turns are deleted (cost 3). Others can be kept (0), deleted, or
    given the role that comes next (2), plus 1 if truncated. Empty turns can be
    inserted (2). Of the cheapest repairs the first by edit letters counts.

    The report has ``conv_id``, ``gaps`` (missing turn numbers), ``blank``,
    ``duplicate``, ``truncated``, ``illegal`` (neighbours that break the order
    of roles), ``cost`` and ``audit`` (D, I, K and R in order). The repaired
    turns have ``conv_id``, ``position``, ``role``, ``text`` and ``edit``.

    One task reads a conversation's turns in their order, a batch at a time.
    """
    scratch = Scratch(turns.sparkSession, "conversation-repair")
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    named = turns.where("conv_id is not null").select("conv_id", "turn", role, text)
    digest = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))
    ordered = ordered_freeze(named.withColumn("digest", digest), ["conv_id", "turn", "role", F.substring("text", 1, 64), "digest"]).withColumn(
        "place", F.monotonically_increasing_id())
    copies = ordered.groupBy("conv_id", "digest").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    letters = scratch.store(ordered.join(copies, ["conv_id", "digest"], "left").select(
        F.col("conv_id").alias("key"), "place",
        _signature_letter(F.col("role"), F.col("text"), F.coalesce(F.col("place") > F.col("first"), F.lit(False))).alias("item")))
    signed = scratch.store(pieces_in_order(letters).groupBy("key").agg(F.array_sort(F.collect_list(F.struct("place", "item"))).alias("pieces")).select(
        F.col("key").alias("conv_id"), F.array_join("pieces.item", "").alias("signature")))
    audits = scratch.store(_audited(signed.select("signature").distinct()))
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = ordered.groupBy("conv_id").agg(F.coalesce(span, F.lit(0)).cast("long").alias("gaps"))
    known = named.select("conv_id") if conversations is None else named.select("conv_id").union(conversations.select("conv_id"))
    counts = [F.length(F.translate("signature", "".join(x for i, x in enumerate(_LETTERS) if i % 4 != n), "")).cast("long").alias(fault)
              for n, fault in enumerate(_FAULTS) if n]
    audited = signed.join(audits, "signature").select("conv_id", *counts, "illegal", "cost", "audit")
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    report = scratch.store(known.where("conv_id is not null").distinct().join(gaps, "conv_id", "left").join(audited, "conv_id", "left").select(
        "conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in numbers], F.coalesce("audit", F.lit("")).alias("audit")))
    nothing = F.lit(None).cast("string")
    steps = report.select("conv_id", F.lit(None).cast("long").alias("place"), "audit", nothing.alias("role"), nothing.alias("text"))
    return report, _repaired(steps.union(ordered.select("conv_id", "place", nothing.alias("audit"), "role", "text")))
