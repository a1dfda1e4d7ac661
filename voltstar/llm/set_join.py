"""Documents whose sets of word shingles are nearly equal.

The join splits sets by size and finds every candidate. Two similar small sets differ in
so few shingles that both hold one large common subset, so every small set
lists its subsets of that size. A large set would have too many; it enters a
fixed number of inverted lists instead, each named by the shingles of the set
that come first under a few random orders. Similar sets share a list but for
one pair in a million million. Sets that only have a passage in common seldom
do, so a passage that many documents share doesn't bring them all together.
The size at which lists take over is where they become fewer than the subsets.
Sets that share a subset or a list form families of possible matches, which
sketches of 64 bytes split again into those that can match. Inside a family,
blocks of sets are compared through inverted lists of their shingles, and only
links to the first match are kept, so a large group of near copies yields one
row per document and not one per pair. Equal sets count as one throughout.
"""

from __future__ import annotations

import math
from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltstar.llm.decisions import document_key, documents_except
from voltstar.llm.links import links_between_blocks, links_within_groups
from voltstar.llm.words import grams_of, mix, pieces, words_of
from voltstar.operators.components import link_components
from voltstar.operators.relations import bounded_broadcast
from voltstar.sources.scratch import Scratch
from voltstar.sources.tables import read_table

#: Random orders of shingles that a large set is read in, at most.
ORDERS = 400
#: Bytes of a sketch, and how likely a similar pair may be given up for it, or
#: for sharing no list.
SKETCH = 64
GIVEN_UP = 1e-12
#: Sets and shingles of a block; a task compares two blocks.
BLOCK_SETS, BLOCK_SHINGLES = 512, 1 << 20


@lru_cache
def lists(percent: int) -> tuple[int, int]:
    """How many lists a large set enters, and how many orders name each.

    More orders keep sets apart that share little, but take more lists until
    two similar sets fail to share one no more often than ``GIVEN_UP``.
    """
    share, chosen = percent / 100, (1, 1)
    for orders in range(1, ORDERS):
        count = math.ceil(math.log(GIVEN_UP) / math.log1p(-share ** orders)) if share < 1 else 1
        if orders > 1 and count * orders > ORDERS:
            break
        chosen = count, orders
    return chosen


@lru_cache
def light_size(percent: int) -> int:
    """The largest set size with no more subsets to list than there are lists."""
    size = 1
    while size < ORDERS and subsets(size + 1, percent) <= lists(percent)[0]:
        size += 1
    return size


def subsets(size: int, percent: int) -> int:
    return sum(comb(size, k) for k in range((100 - percent) * size // 100 + 1))


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, ascending, one row after another,
    with n + 1 offsets. A text of fewer words has its whole sequence as one."""
    words = words_of(texts)
    grams, at = grams_of(words, size)
    first = np.searchsorted(at, words.first)
    sets = []
    for row, count in enumerate(np.diff(words.first)):
        if count >= size:
            sets.append(np.unique(grams[first[row]:first[row + 1]]))
        elif count:
            short = words.hashes[words.first[row]:words.first[row + 1]]
            whole = np.array([count], dtype=np.uint64)
            for word in short:
                whole = mix(whole + word)
            sets.append(whole)
        else:
            sets.append(np.zeros(0, np.uint64))
    offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), offsets


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return total[bounds[1:]] - total[bounds[:-1]]


@lru_cache
def _orders(count: int) -> np.ndarray:
    """Odd factors; each puts 32-bit numbers into another order."""
    return (mix(np.arange(1, count + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def list_names(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Names of the lists that a large set enters."""
    count, orders = lists(percent)
    factors = _orders(count * orders)[:, None]
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    first = np.full(count * orders, np.iinfo(np.uint32).max, dtype=np.uint32)
    for low in range(0, len(short), 512):
        np.minimum(first, (factors * short[low:low + 512]).min(axis=1), out=first)
    names = mix(np.arange(1, count + 1, dtype=np.uint64))
    for column in first.reshape(count, orders).T:
        names = mix(names + column)
    return names


@lru_cache(maxsize=4096)
def _left_out(size: int, count: int) -> np.ndarray:
    return np.array(list(combinations(range(size), count)), dtype=np.int64).reshape(comb(size, count), count)


def match_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of one set: any two sets that are similar enough share one."""
    size, keys = len(shingles), []
    if size <= light_size(percent):
        spread = mix(shingles)
        whole = spread.sum(dtype=np.uint64)
        for out in range((100 - percent) * size // 100 + 1):
            keys.append(mix(whole - spread[_left_out(size, out)].sum(axis=1, dtype=np.uint64)))
    if size > light_size(percent) * percent // 100:  # its partners may be large
        keys.append(list_names(shingles, percent))
    return np.concatenate(keys)


def sketch_of(shingles: np.ndarray) -> bytes:
    """One byte of the smallest shingle in each of equal ranges; 0 if none."""
    cuts = np.searchsorted(shingles >> np.uint64(58), np.arange(SKETCH + 1))
    filled = cuts[1:] > cuts[:-1]
    out = np.zeros(SKETCH, dtype=np.uint8)
    out[filled] = mix(shingles[cuts[:-1][filled]]) % np.uint64(255) + np.uint64(1)
    return out.tobytes()


@lru_cache
def fewest_equal(percent: int) -> np.ndarray:
    """For each number of compared bytes, how many must be equal: fewer are
    less likely than ``GIVEN_UP`` if ``percent`` of the shingles are shared."""
    share, fewest = percent / 100, []
    for compared in range(SKETCH + 1):
        equal, below = 0, 0.0
        while equal < compared:
            below += comb(compared, equal) * share ** equal * (1 - share) ** (compared - equal)
            if below > GIVEN_UP:
                break
            equal += 1
        fewest.append(equal)
    return np.array(fewest)


def sketches_allow(sketches: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of sketches (rows) can belong to similar sets."""
    equal = np.zeros((len(sketches), len(sketches)), dtype=np.uint8)
    for column in sketches.T:
        equal += column[:, None] == column[None, :]
    empty = (sketches == 0).astype(np.float32)
    neither = empty @ empty.T
    return equal - neither >= fewest_equal(percent)[SKETCH - neither.astype(np.int64)]


def _keyed(column: str, size: int, percent: int):
    def keyed(batches):
        for batch in pieces(batches, column):
            shingles, bounds = shingle_sets(batch.column(column), size)
            sets = [shingles[a:b] for a, b in zip(bounds, bounds[1:])]
            keys = [match_keys(s, percent).view(np.int64) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(_nodes(shingles, bounds), mask=np.diff(bounds) == 0),
                 pa.array(np.diff(bounds)), pa.array(keys, pa.list_(pa.int64())), pa.array([sketch_of(s) for s in sets], pa.binary())],
                names=["id", "node", "size", "keys", "sketch"])
    return keyed


def _nodes(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One number for each different set."""
    return mix(_sums(mix(shingles + np.uint64(1)), bounds)).view(np.int64)


def _sets(column: str, size: int):
    def sets(batches):
        for batch in pieces(batches, column):
            shingles, bounds = shingle_sets(batch.column(column), size)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(_nodes(shingles, bounds)),
                 pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(shingles.view(np.int64)))],
                names=["id", "node", "shingles"])
    return sets


def similar_matrix(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets have 100 * intersection >= percent * union. Shingles of one
    set alone are left out; the others are counted a slice at a time."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    tokens, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(n), sizes)
    shared = count > 1
    place = np.cumsum(shared) - 1
    kept = shared[column]
    row, column = row[kept], place[column[kept]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((n, n))
    step = 4096
    for low in range(0, int(shared.sum()), step):
        a, b = np.searchsorted(column, [low, low + step])
        has = np.zeros((n, step), dtype=np.float32)
        has[row[a:b], column[a:b] - low] = 1
        common += has @ has.T
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def join_similar_sets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5,
                      percent: int = 80) -> DataFrame:
    """Per row of ``docs``: the id, ``n_shingles``, ``n_links`` (other rows
    whose set is similar, copies included) and ``component_id``, the smallest
    id reachable by links, itself included.

    Two rows link when 100 * intersection >= percent * union of their sets of
    ``words``-word shingles. A null or empty text has an empty set, no links
    and itself as component. Repeated rows link with each other like any
    copies. A null id never is a component's smallest. Other columns of
    ``docs`` are ignored. An empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "set-join")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = f"id {texts.schema['id'].dataType.simpleString()}, node long"
    keyed = scratch.store(texts.mapInArrow(
        _keyed("text", words, percent), f"{kind}, size long, keys array<long>, sketch binary")
        .withColumn("row", F.monotonically_increasing_id()))
    nodes = scratch.store(keyed.where("node is not null").groupBy("node").agg(
        F.count(F.lit(1)).alias("copies"), F.min("row").alias("row"), F.min("id").alias("first_id"),
        F.max("size").alias("size")))

    # One row of each different set stands for all its copies. The sets of a
    # key form a chain, which is all it takes to put them into one family.
    keys = keyed.join(nodes.select("row"), "row").select("node", F.explode("keys").alias("key"))
    before = F.lag("node").over(Window.partitionBy("key").orderBy("node"))
    chain = keys.select("node", before.alias("before")).where("before <> node")
    near = link_components(chain.select(F.col("node").alias("a"), F.col("before").alias("b")))

    # Similar sets have similar sizes, so each range of sizes is compared with
    # itself and the next one only.
    sketched = near.join(keyed.join(nodes.select("row"), "row").select("node", "size", "sketch"), "node")
    band = F.floor(F.log("size") / math.log(100 / percent))
    ranged = sketched.select("node", F.lit(1).alias("copies"), "sketch", F.explode(F.array(
        F.xxhash64("component", band), F.xxhash64("component", band + 1))).alias("family"))
    allowed = links_within_groups(ranged, lambda table: sketches_allow(
        np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, SKETCH), percent), scratch, BLOCK_SETS)
    families = link_components(allowed.select(F.col("node").alias("a"), F.col("root").alias("b")))
    members = scratch.store(families.withColumnRenamed("component", "family").join(nodes, "node"))

    wanted = members.select(F.col("first_id").alias("wanted")).distinct()
    found = texts.join(bounded_broadcast(wanted, members.count()), F.col("id").eqNullSafe(F.col("wanted")), "left_semi")
    sets = found.mapInArrow(_sets("text", words), f"{kind}, shingles array<long>")
    whole = members.select("family", "node", "copies").join(
        sets.select("node", "shingles").dropDuplicates(["node"]), "node")

    def compare(table: pa.Table) -> np.ndarray:
        column = table["shingles"].combine_chunks()
        values, bounds = column.flatten().to_numpy(), column.offsets.to_numpy()
        return similar_matrix([values[a - bounds[0]:b - bounds[0]] for a, b in zip(bounds, bounds[1:])], percent)

    blocks = members.groupBy("family").agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / BLOCK_SETS, F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    links = scratch.store(links_between_blocks(whole, compare, blocks))
    joined = link_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    classes = scratch.store(
        nodes.join(joined, "node", "left").join(links.groupBy("node").agg(F.sum("n_links").alias("others")), "node", "left")
        .select("node", "first_id", F.coalesce("component", "node").alias("component"),
                (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links")))
    smallest = scratch.store(classes.groupBy("component").agg(F.min("first_id").alias("component_id")))
    of_node = scratch.store(classes.join(smallest, "component").select("node", "n_links", "component_id"))
    return keyed.select("id", "size", "node").join(of_node, "node", "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the class of near copies it belongs to: three-word
    shingles, 90 of 100 shared."""
    return join_similar_sets(read_table(spark, source_dir, "documents"), words=3, percent=90)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without near copies: of each class of documents that share
    80 of 100 five-word shingles, the one with the smallest id stays. Of a row
    that is stored several times one stays. Texts without words all stay."""
    classes = join_similar_sets(docs.select(document_key().alias("doc"), "text"), id_column="doc")
    found = Scratch(spark, "near-duplicates").store(
        classes.where("n_links > 0").groupBy("doc").agg(F.min("component_id").alias("first"), F.count(F.lit(1)).alias("times"))
        .where("doc <> first or times > 1"))
    once = documents_except(docs, found)
    repeated = found.where("doc = first")
    if repeated.isEmpty():
        return once
    return once.union(documents_except(docs, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))
