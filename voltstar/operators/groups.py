"""Grouping records that describe the same entity.

Records link when they share a value of any of several link keys; groups
are the connected components of those links. Every record is linked to the
first record of each of its key values, so a key value shared by a large
share of all records gives one link per record, and the components are found
in about as many rounds as the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltstar.operators.components import link_components
from voltstar.session import freeze
from voltstar.sources.scratch import Scratch


def connected_groups(nodes: DataFrame, node_id: list[str], label: Column, link_keys: dict[str, Column]) -> DataFrame:
    """Add column ``group_label``: the smallest ``label`` in each record's
    connected component. ``link_keys`` maps names to key expressions; a NULL
    key links nothing. ``label`` must be unique per node and orderable."""
    keyed = freeze(nodes.select(*node_id, label.alias("_label"), F.monotonically_increasing_id().alias("_node"),
                                *[k.alias(f"_k_{n}") for n, k in link_keys.items()]))
    scratch = Scratch(nodes.sparkSession, "groups")
    links = None
    for name in link_keys:
        of_key = keyed.where(F.col(f"_k_{name}").isNotNull()).select(F.col(f"_k_{name}").alias("_key"), "_node")
        first = scratch.store(of_key.groupBy("_key").agg(F.min("_node").alias("a")))
        found = of_key.join(first, "_key").select("a", F.col("_node").alias("b"))
        links = found if links is None else links.union(found)
    grouped = keyed.join(link_components(links).withColumnRenamed("node", "_node"), "_node", "left")
    grouped = scratch.store(grouped.withColumn("component", F.coalesce("component", "_node")))
    smallest = scratch.store(grouped.groupBy("component").agg(F.min("_label").alias("group_label")))
    return grouped.join(smallest, "component").drop("component", "_node", *[f"_k_{n}" for n in link_keys])
