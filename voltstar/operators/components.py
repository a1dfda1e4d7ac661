"""Connected components of a graph of links between numbered nodes.

Each round orders the nodes anew by XOR with a random mask, merges every node
into its first neighbour in that order, and keeps only the links between the
merged nodes. A fixed share of the nodes disappears in each round, so a chain
of n links takes about log n rounds. Rounds are stored: an executor lost late
costs one round, and both sides of every join are plain stored rows,
which lets adaptive execution split a node that has very many links. As soon as
the links that are left fit one task, that task finishes them.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltstar.sources.scratch import Scratch

#: Links that one task can finish: 16 MB, and some ten times that while it works.
LINKS_PER_TASK = 1_000_000


def merged_nodes(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different nodes of the links between ``a`` and ``b``, and the
    smallest node that each can reach."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right, label = ends[:len(a)], ends[len(a):], np.arange(len(nodes))
    while True:
        lower = np.minimum(label[left], label[right])
        if (lower == np.maximum(label[left], label[right])).all():
            return nodes, nodes[label]
        np.minimum.at(label, label[left], lower)
        np.minimum.at(label, label[right], lower)
        while (label != label[label]).any():
            label = label[label]


def _finish(batches):
    parts = [(batch.column("a").to_numpy(), batch.column("b").to_numpy()) for batch in batches if batch.num_rows]
    if parts:
        nodes, into = merged_nodes(*(np.concatenate(side) for side in zip(*parts)))
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(into)], names=["node", "into"])


def link_components(links: DataFrame, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that
    occurs in ``links`` (two long columns ``a`` and ``b``, in any order, with
    repeats). Links with a NULL end or from a node to itself are ignored."""
    scratch = Scratch(links.sparkSession, "components")
    masks = random.Random(7)
    between = scratch.store(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                            .distinct())
    steps: list[DataFrame] = []
    while left := between.count():
        if left <= links_per_task:
            steps.append(scratch.store(between.coalesce(1).mapInArrow(_finish, "node long, into long")))
            break
        mask = F.lit(masks.getrandbits(63)).cast("long")
        ends = between.select("a", "b").union(between.select("b", "a"))
        first = ends.groupBy("a").agg(F.min(F.col("b").bitwiseXOR(mask)).alias("rank"))
        step = scratch.store(first.select(
            F.col("a").alias("node"), F.least("rank", F.col("a").bitwiseXOR(mask)).bitwiseXOR(mask).alias("into")))
        steps.append(step)
        merged = (between.join(step.select(F.col("node").alias("a"), F.col("into").alias("a2")), "a")
                  .join(step.select(F.col("node").alias("b"), F.col("into").alias("b2")), "b"))
        before, between = between, scratch.store(
            merged.where("a2 <> b2").select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b")).distinct())
        scratch.drop(before)
    if not steps:
        return between.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = steps[0]
    for step in steps[1:]:
        labels = (labels.join(step.select(F.col("node").alias("into"), F.col("into").alias("next")), "into", "left")
                  .select("node", F.coalesce("next", "into").alias("into")))
    labels = scratch.store(labels)
    scratch.drop(*steps)
    smallest = scratch.store(labels.groupBy("into").agg(F.min("node").alias("component")))
    return labels.join(smallest, "into").select("node", F.least("node", "component").alias("component"))
