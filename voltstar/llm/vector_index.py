"""Near-duplicate embeddings through an inverted multi-index.

Each half of a vector has its own codebook, and the pairs of codes form a grid
of cells. A vector lies in one cell and visits the cells nearest to it, in the
order of their distance, until it has met the wanted share of all vectors that
can be close enough. How many cells that takes is measured when the codebooks
are fitted. Every visit is verified in double precision. The codebooks come
from a bounded sample; all vectors are indexed and all of them visit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltstar.llm.links import first_linked
from voltstar.operators.components import link_components
from voltstar.sources.scratch import Scratch
from voltstar.sources.tables import read_table

#: Vectors that the codebooks are fitted on, at most.
SAMPLE = 20_000
#: Vectors of one cell compared with each other in one task.
BLOCK = 1024


def distances(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return (x ** 2).sum(axis=1)[:, None] - 2 * x @ centers.T + (centers ** 2).sum(axis=1)


def fit_codebook(x: np.ndarray, size: int, rnd: np.random.Generator) -> np.ndarray:
    """Centers by k-means; a center without vectors starts anew."""
    centers = x[rnd.choice(len(x), size, replace=len(x) < size)]
    for _ in range(12):
        own = distances(x, centers).argmin(axis=1)
        count = np.bincount(own, minlength=size)
        sums = np.zeros_like(centers)
        np.add.at(sums, own, x)
        centers = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], x[rnd.choice(len(x), size)])
    return centers


class MultiIndex:
    """Two codebooks and the number of cells that a vector visits."""

    def __init__(self, sample: np.ndarray, size: int, least: float, recall: float):
        rnd = np.random.default_rng(5)
        self.half = sample.shape[1] // 2
        self.size = size
        self.books = [fit_codebook(part, size, rnd) for part in self._halves(sample)]
        # A partner at the smallest similarity that counts, in any direction.
        tested = sample[:2000]
        aside = rnd.normal(size=tested.shape)
        aside -= (aside * tested).sum(axis=1)[:, None] * tested
        aside /= np.maximum(np.linalg.norm(aside, axis=1), 1e-12)[:, None]
        partner = least * tested + np.sqrt(1 - least ** 2) * aside
        self.visits = size * size
        near, home = [distances(p, b) for p, b in zip(self._halves(tested), self.books)], self.cells(partner, 1)[:, 0]
        one, two = near
        row = np.arange(len(tested))
        reached = one[row, home // size] + two[row, home % size]
        before = np.array([(a[:, None] + b[None, :] < r).sum() for a, b, r in zip(one, two, reached)])
        self.visits = int(np.quantile(before, recall)) + 1

    def _halves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return x[:, :self.half], x[:, self.half:]

    def cells(self, x: np.ndarray, visits: int | None = None) -> np.ndarray:
        """The nearest cells of each vector, nearest first. A cell of ranks
        (i, j) comes after the i * j cells that are nearer in both halves,
        so only ranks with a small enough product are looked at."""
        visits = min(visits or self.visits, self.size ** 2)
        ranked = [distances(p, b) for p, b in zip(self._halves(x), self.books)]
        order = [np.argsort(d, axis=1) for d in ranked]
        one, two = (np.take_along_axis(d, o, axis=1) for d, o in zip(ranked, order))
        i, j = np.array([(i, j) for i in range(self.size) for j in range(self.size) if (i + 1) * (j + 1) <= visits]).T
        nearest = np.argsort(one[:, i] + two[:, j], axis=1, kind="stable")[:, :visits]
        return np.take_along_axis(order[0], i[nearest], axis=1) * self.size + np.take_along_axis(order[1], j[nearest], axis=1)


def unit_vectors(column: pa.Array, width: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    largest = np.abs(values).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    values = values / largest
    return values / np.linalg.norm(values, axis=1)[:, None]


def _compare(least: float, width: int):
    """Links between the vectors that live in a cell and those that visit it."""
    def compare(table: pa.Table) -> pa.Table:
        node, copies = table["node"].to_numpy(), table["copies"].to_numpy().astype(float)
        lives = table["lives"].to_numpy(zero_copy_only=False)
        x = unit_vectors(table["vector"].combine_chunks(), width)
        home, cells = table["home"].to_numpy(), table["cells"].combine_chunks()
        at, by = np.flatnonzero(lives), np.flatnonzero(~lives)
        close = (x[at] @ x[by].T >= least) & (node[at][:, None] != node[by][None, :])
        # Two vectors that visit each other meet twice; the first visit counts.
        if close.any():
            visited = cells.take(pa.array(at)).flatten().to_numpy().reshape(len(at), -1)
            mutual = np.zeros_like(close)
            for k in range(visited.shape[1]):
                mutual |= visited[:, k][:, None] == home[by][None, :]
            close &= ~mutual | (node[at][:, None] < node[by][None, :])
        nodes, place = np.unique(node, return_inverse=True)
        linked = np.zeros((len(nodes), len(nodes)), dtype=bool)
        linked[np.ix_(place[at], place[by])] = close
        linked |= linked.T
        weight = np.zeros(len(nodes))
        weight[place] = copies
        count = linked @ weight
        found = np.flatnonzero(count)
        return pa.table({"node": nodes[found], "root": nodes[first_linked(linked)[found]], "n_links": count[found].astype(np.int64)})
    return compare


def _links(different: DataFrame, width: int, count: int, least: float, recall: float, scratch: Scratch) -> DataFrame:
    """Links between ``count`` different vectors of one length."""
    sample = different.orderBy(F.xxhash64("node"), "node").limit(SAMPLE).select("vector").toArrow()
    units = unit_vectors(sample["vector"].combine_chunks(), width)
    size = int(np.clip(np.sqrt(count / 50), 1, 128))
    index = different.sparkSession.sparkContext.broadcast(MultiIndex(units, size, least, recall))

    def visit(batches):
        for whole in batches:
            for low in range(0, whole.num_rows, 1000):
                batch = whole.slice(low, 1000)
                cells = index.value.cells(unit_vectors(batch.column("vector"), width)).astype(np.int32)
                bounds = pa.array(np.arange(len(cells) + 1, dtype=np.int32) * cells.shape[1])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells[:, 0]), pa.ListArray.from_arrays(bounds, pa.array(cells.ravel()))],
                                                 names=["node", "copies", "vector", "home", "cells"])

    placed = scratch.store(different.mapInArrow(visit, "node long, copies long, vector array<double>, home int, cells array<int>"))
    # A crowded cell is cut into blocks of those who live there and of
    # those who visit, and every pair of blocks is compared on its own.
    living = placed.groupBy(F.col("home").alias("cell")).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts"))
    visits = placed.select("node", F.explode("cells").alias("cell"))
    sizes = scratch.store(living.join(visits.groupBy("cell").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("visiting")), "cell"))
    part = lambda count: F.pmod(F.xxhash64("node"), F.col(count)).cast("int")
    each = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    homes = (placed.withColumn("cell", F.col("home")).join(F.broadcast(sizes), "cell")
             .withColumn("own", part("parts")).withColumn("other", each("visiting")).withColumn("lives", F.lit(True)))
    guests = (placed.withColumn("cell", F.explode("cells")).withColumn("cells", F.array().cast("array<int>"))
              .join(F.broadcast(sizes), "cell")
              .withColumn("other", part("visiting")).withColumn("own", each("parts")).withColumn("lives", F.lit(False)))
    return scratch.store(homes.unionByName(guests).drop("parts", "visiting").groupBy("cell", "own", "other").applyInArrow(
        _compare(least, width), "node long, root long, n_links long"))


def link_near_vectors(vectors: DataFrame, least: float = 0.95, recall: float = 0.97, id_column: str = "vec_id",
                      vector_column: str = "embedding") -> DataFrame:
    """Per row: the id, ``n_links`` (other rows found with a cosine of
    ``least`` or more), ``component_id`` (the smallest id reachable by links,
    itself included) and ``kept`` (whether that is its own id).

    Null, empty and zero vectors and vectors with a null or non-finite component
    link with nothing. Vectors of each length have an index of their own and
    link with each other only. Equal vectors are compared once and link with
    each other. Other columns are ignored. An empty table gives an empty result.
    """
    scratch = Scratch(vectors.sparkSession, "vector-index")
    value = F.col(vector_column).cast("array<double>")
    good = F.forall(value, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(value, lambda v: v != 0)
    rows = scratch.store(vectors.select(
        F.col(id_column).alias("id"), F.when(good, value).alias("vector")).withColumn("length", F.size("vector"))
        .withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector"))).withColumn("row", F.monotonically_increasing_id()))
    nodes = scratch.store(rows.where("node is not null").groupBy("node").agg(
        F.count(F.lit(1)).alias("copies"), F.min("row").alias("row"), F.min("id").alias("first_id"), F.first("length").alias("length")))
    different = nodes.select("row", "node", "copies").join(rows.select("row", "vector", "length"), "row")
    found = nodes.select("node", F.col("node").alias("root"), F.lit(0).cast("long").alias("n_links")).where("false")
    for width, count in nodes.groupBy("length").count().where("count > 1").orderBy("length").collect():
        same_length = different.where(F.col("length") == width).select("node", "copies", "vector")
        found = found.union(_links(same_length, width, count, least, recall, scratch))
    joined = link_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    classes = scratch.store(
        nodes.join(joined, "node", "left").join(found.groupBy("node").agg(F.sum("n_links").alias("others")), "node", "left")
        .select("node", "first_id", F.coalesce("component", "node").alias("component"),
                (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links")))
    smallest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_node = scratch.store(classes.join(smallest, "component").select("node", "n_links", "component_id"))
    component = F.coalesce("component_id", "id")
    return rows.select("id", "node").join(of_node, "node", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding with its near duplicates' class."""
    return link_near_vectors(read_table(spark, source_dir, "embeddings"))
