"""Comparing all members of a group with each other, in blocks.

A group may be as large as it likes: it is cut into blocks, and every pair of
blocks is one task's work. A task returns one row per member, not one per
linked pair: how many it is linked to, and the first member of its part of
the links, which is enough to find the connected components.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltstar.sources.scratch import Scratch


def first_linked(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix, the first row reachable by links."""
    n = len(linked)
    label = np.arange(n)
    while n:
        nearest = np.minimum(label, np.where(linked, label[None, :], n).min(axis=1))
        nearest = nearest[nearest]
        if np.array_equal(nearest, label):
            break
        label = nearest
    return label


def links_within_groups(members: DataFrame, compare: Callable[[pa.Table], np.ndarray], scratch: Scratch,
                        block: int) -> DataFrame:
    """``node``, ``root`` and ``n_links`` of the members that have links.

    ``members`` has ``family``, ``node``, ``copies`` and what ``compare``
    reads; ``compare`` returns the matrix of linked rows. ``n_links`` counts
    copies and may come in several rows per node, which add up.
    """
    sizes = scratch.store(members.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks")))
    return links_between_blocks(members, compare, sizes)


def links_between_blocks(members: DataFrame, compare: Callable[[pa.Table], np.ndarray], sizes: DataFrame) -> DataFrame:
    """The same for families cut into as many ``blocks`` as ``sizes`` says."""
    placed = (members.join(sizes, "family")
              .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
              .drop("blocks", "other"))

    def links(table: pa.Table) -> pa.Table:
        node = table["node"].to_numpy()
        own = table["own"].to_numpy()
        linked = compare(table)
        if own.min() != own.max():
            linked &= own[:, None] != own[None, :]
        elif table["low"][0].as_py() != table["high"][0].as_py():
            linked[:] = False
        linked &= node[:, None] != node[None, :]
        count = linked @ table["copies"].to_numpy().astype(np.float64)
        found = np.flatnonzero(count)
        return pa.table({"node": node[found], "root": node[first_linked(linked)[found]],
                         "n_links": count[found].astype(np.int64)})

    return placed.groupBy("family", "low", "high").applyInArrow(links, "node long, root long, n_links long")
