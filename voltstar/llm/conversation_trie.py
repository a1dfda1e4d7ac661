"""The tree of conversation beginnings, with totals over every subtree.

Conversations that begin with the same turns share a path from the root, so a
model that keeps what it computed for a beginning reads it only once. Totals
go from the deepest nodes to the root by time-forward processing: nodes are
sorted by reverse level, and a priority queue that spills to disk hands each
node what its children sent. Subtrees with few conversations are shards of
their own and run in parallel. The few nodes above them follow in one task,
which starts from one row per shard.

Turns that only one conversation has form most of the tree and need no queue;
a path of shared nodes without a branch counts as a single node there.
"""

from __future__ import annotations

import heapq
import pickle
from itertools import chain
from math import isqrt
from tempfile import TemporaryFile

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltstar.llm.runs import digests_in_order, pieces_in_order
from voltstar.operators.keys import ordered_freeze
from voltstar.operators.relations import bounded_broadcast
from voltstar.sources.scratch import Scratch

#: Totals that a queue holds in memory before it writes them to disk.
MOST_WAITING = 200_000

# Prefixes are told apart by a polynomial over the digests of their turns,
# modulo a prime near 2**127.
_PRIME = (1 << 127) - 1
_BASE = 0x5851F42D4C957F2D14057B7EF767814F


class TotalsQueue:
    """Totals on their way to nodes that come later in the order."""

    def __init__(self, most: int = MOST_WAITING):
        self._most, self._waiting, self._stored = most, [], []

    def send(self, place: tuple, totals: tuple) -> None:
        heapq.heappush(self._waiting, (place, totals))
        if len(self._waiting) > self._most:
            self._spill()

    def _spill(self) -> None:
        run = TemporaryFile()
        for entry in sorted(self._waiting):
            pickle.dump(entry, run)
        pickle.dump(None, run)
        run.seek(0)
        self._waiting = []
        heapq.heappush(self._stored, (*pickle.load(run), len(self._stored), run))

    def receive(self, place: tuple):
        """All totals sent to ``place``, the next one in the order."""
        while self._waiting and self._waiting[0][0] == place:
            yield heapq.heappop(self._waiting)[1]
        while self._stored and self._stored[0][0] == place:
            _, totals, number, run = heapq.heappop(self._stored)
            following = pickle.load(run)
            if following:
                heapq.heappush(self._stored, (*following, number, run))
            yield totals


def _prefixes(turns: DataFrame) -> DataFrame:
    """For every turn of ordered, frozen ``turns``: the ids of the prefix that
    it ends and of the one before, its depth, and the bytes up to it.

    A conversation may span partitions. A first pass sums up the part of each
    partition's last conversation, one row a partition, and the second goes on
    from there.
    """
    def ends(batches):
        first = last = None
        state = rows = size = 0
        for batch in batches:
            for conversation, digest, n in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "digest", "bytes"))):
                if conversation != last:
                    last, state, rows, size = conversation, 0, 0, 0
                    first = conversation if first is None else first
                state, rows, size = (state * _BASE + int.from_bytes(digest)) % _PRIME, rows + 1, size + n
        if first is not None:
            yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "first": first, "last": last,
                                               "state": state.to_bytes(16), "rows": rows, "bytes": size}])

    kind = turns.schema["conv_id"].dataType.simpleString()
    parts = sorted(turns.mapInArrow(ends, f"part long, first {kind}, last {kind}, state binary, rows long, bytes long").collect())
    carried, goes_on = {}, set()
    for before, part in zip(parts, parts[1:]):
        if before["last"] == part["first"]:
            goes_on.add(before["part"])
            state, rows, size = int.from_bytes(before["state"]), before["rows"], before["bytes"]
            if before["part"] in carried and before["first"] == before["last"]:
                _, earlier, n, length = carried[before["part"]]
                state, rows, size = (earlier * pow(_BASE, rows, _PRIME) + state) % _PRIME, rows + n, size + length
            carried[part["part"]] = part["first"], state, rows, size

    def number(batches):
        here = TaskContext.get().partitionId()
        current, state, depth, size = carried.get(here, (None, 0, 0, 0))
        batches = (b for b in batches if b.num_rows)
        batch = next(batches, None)
        while batch is not None:
            following = next(batches, None)
            ids = batch.column("conv_id").to_pylist()
            after = following.column("conv_id")[0].as_py() if following is not None else ids[-1] if here in goes_on else None
            out = []
            for conversation, later, digest, n in zip(ids, chain(ids[1:], [after]), batch.column("digest").to_pylist(),
                                                      batch.column("bytes").to_pylist()):
                if conversation != current:
                    current, state, depth, size = conversation, 0, 0, 0
                above, state = state, (state * _BASE + int.from_bytes(digest)) % _PRIME
                depth, size = depth + 1, size + n
                out.append((state.to_bytes(16), above.to_bytes(16), depth - 1, n, size, conversation != later))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns],
                                             names=["conv_id", "node", "parent", "depth", "bytes", "path_bytes", "last"])
            batch = following

    return turns.mapInArrow(number, f"conv_id {kind}, node binary, parent binary, depth long, bytes long, path_bytes long, last boolean")


def _pass_up(paths: DataFrame) -> DataFrame:
    """Totals of ``paths``, which come sorted by shard and reverse level.

    ``leaves``, ``saved`` and ``children`` hold what is known from outside the
    shard, and then also what came from the paths below in it.
    """
    def add(batches):
        queue, shard = TotalsQueue(), None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["shard"] != shard:
                    queue, shard = TotalsQueue(), row["shard"]
                for leaves, saved in queue.receive((-row["bottom"], row["conv_id"])):
                    row["leaves"] += leaves
                    row["saved"] += saved
                    row["children"] += 1
                row["leaves"] = row["leaves"] or 1
                if not row["shard_root"]:
                    queue.send((1 - row["top"], row["parent_conv_id"]), (row["leaves"], row["saved"] + row["own"]))
                out.append(row)
            yield pa.RecordBatch.from_pylist(out, schema=batch.schema)

    return paths.mapInArrow(add, paths.schema)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation, the empty one included.

    ``turns`` has ``conv_id``, ``place`` (any type that sorts; null first),
    ``role`` and ``text``, null counting as empty. ``conversations`` may name
    further ``conv_id``s, which have no turns. Rows without ``conv_id`` are left
    out; rows with one place are ordered by their content, and repeated rows are
    turns of their own. Other columns are ignored. No conversation, no rows.

    Columns: ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs`` (members), ``n_children``, ``n_leaves``, ``saved_tokens`` (bytes
    of text that members after the first need not read again, over the subtree)
    and ``ends_sha256`` (of the sorted ids of the members that end here).
    """
    scratch = Scratch(turns.sparkSession, "conversation-trie")
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        "conv_id", F.lit(1).alias("kind"), "place", F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("digest"),
        F.octet_length(text).cast("long").alias("bytes"))
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    roots = ids.where("conv_id is not null").distinct().select(
        "conv_id", F.lit(0).alias("kind"), F.lit(None).cast(turns.schema["place"].dataType).alias("place"), F.lit(b"").alias("digest"),
        F.lit(0).cast("long").alias("bytes"))
    ordered = ordered_freeze(rows.union(roots), ["conv_id", "kind", "place", "digest"])
    steps = scratch.store(_prefixes(ordered))
    nodes = scratch.store(steps.groupBy("node", "parent", "depth", "bytes", "path_bytes").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.count_if("last").alias("n_ends"),
        F.max(F.when(F.col("last"), F.col("conv_id"))).alias("an_end")))
    members = nodes.agg(F.max("n_convs")).first()[0] or 0
    crowded = max(2, isqrt(members))

    # Nodes with many members are few, so their children find them by
    # broadcast; any other node has few children.
    above = nodes.select(F.col("node").alias("parent"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"),
                         F.col("n_convs").alias("parent_n"))
    top = scratch.store(above.where(F.col("parent_n") >= crowded))
    top = bounded_broadcast(top, top.count())
    top_nodes = top.select(F.col("parent").alias("node"), (F.col("depth") - 1).alias("depth"))
    placed = scratch.store(nodes.join(top, ["parent", "depth"]).unionByName(
        nodes.join(top, ["parent", "depth"], "left_anti").join(above.where(F.col("parent_n") < crowded), ["parent", "depth"], "left")))

    def sent(children: DataFrame, leaves, saved) -> DataFrame:
        return children.groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("top") - 1).alias("bottom")).agg(
            F.sum(leaves).alias("leaves"), F.sum(saved).alias("saved"), F.count(F.lit(1)).alias("children"))

    single = sent(placed.where("n_convs = 1 and parent_n > 1").withColumn("top", F.col("depth")), F.lit(1), F.lit(0))
    begins = ~((F.col("conv_id") == F.col("parent_conv_id")) & (F.col("n_convs") == F.col("parent_n")))
    starts = F.coalesce(begins, F.lit(True))
    paths = scratch.store(placed.where("n_convs > 1").groupBy("conv_id", "n_convs").agg(
        F.min("depth").alias("top"), F.max("depth").alias("bottom"), F.max("path_bytes").alias("end_bytes"),
        ((F.col("n_convs") - 1) * (F.max("path_bytes") - F.min(F.col("path_bytes") - F.col("bytes")))).alias("own"),
        F.max(F.when(starts, F.col("parent_conv_id"))).alias("parent_conv_id"),
        F.coalesce(F.max(F.when(starts, F.col("parent_n") >= crowded)), F.lit(True)).alias("shard_root")))
    known = ["leaves", "saved", "children"]

    def with_sent(some: DataFrame, *messages: DataFrame) -> DataFrame:
        for message in messages:
            some = some.join(message.select("conv_id", "bottom", *[F.col(c).alias(f"{c}_sent") for c in known]), ["conv_id", "bottom"], "left")
            some = some.select(*paths.columns, "shard", *[(F.col(c) + F.coalesce(f"{c}_sent", F.lit(0))).alias(c) for c in known])
        return some

    def blank(some: DataFrame) -> DataFrame:
        return some.select(*paths.columns, "shard", *[F.lit(0).cast("long").alias(c) for c in known])

    # A shard is named by its highest node: the first on a member's way down
    # that is not crowded.
    shards = steps.join(top_nodes, ["node", "depth"], "left_anti").groupBy("conv_id").agg(F.min(F.struct("depth", "node")).alias("highest")).select("conv_id", F.col("highest.node").alias("shard"))
    low = with_sent(blank(paths.where(F.col("n_convs") < crowded).join(shards, "conv_id")), single)
    order = ["shard", F.desc("bottom"), "conv_id"]
    low = scratch.store(_pass_up(low.repartition("shard").sortWithinPartitions(*order)))
    high = with_sent(blank(paths.where(F.col("n_convs") >= crowded).withColumn("shard", F.lit(b""))), single,
                     sent(low.where("shard_root"), F.col("leaves"), F.col("saved") + F.col("own")))
    high = _pass_up(high.withColumn("shard_root", F.col("top") == 0).repartition(1).sortWithinPartitions(*order))
    totals = low.union(high.select(low.columns)).select("conv_id", "n_convs", "bottom", "end_bytes", *known)

    several = nodes.where("n_ends > 1").select("node", "depth")
    ends = scratch.store(steps.where("last").join(several, ["node", "depth"]).select(
        F.col("node").alias("key"), F.col("conv_id").alias("place"), F.col("conv_id").cast("string").alias("item")))
    digests = digests_in_order(pieces_in_order(ends, ","), ",").withColumnRenamed("key", "node")
    few = F.sha2(F.coalesce(F.col("an_end").cast("string"), F.lit("")), 256)
    shared = placed.where("n_convs > 1").join(totals, ["conv_id", "n_convs"]).join(digests, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.when(F.col("depth") < F.col("bottom"), 1).otherwise(F.col("children")).alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        ((F.col("n_convs") - 1) * (F.col("end_bytes") - F.col("path_bytes") + F.col("bytes")) + F.col("saved")).alias("saved_tokens"),
        F.coalesce("sha256", few).alias("ends_sha256"))
    alone = placed.where("n_convs = 1").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", (1 - F.col("n_ends")).alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_tokens"), few.alias("ends_sha256"))
    return shared.union(alone)
