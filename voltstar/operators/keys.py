"""Dense surrogate keys 1..n that follow an explicit order, at scale.

A global ``row_number()`` runs in one task. Instead the rows are range
partitioned on the order, sorted within partitions and checkpointed, so
every later action sees the same partitions. Each partition's row count is
collected (one small row per partition) and turned into running offsets;
a row's key is its partition's offset plus its position in the partition.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltstar.operators.relations import bounded_broadcast
from voltstar.session import freeze

_POSITION_BITS = 33
_TAG = "_row_tag"


def _cols(order_by) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def ordered_freeze(df: DataFrame, order_by, partitions: int | None = None) -> DataFrame:
    """Range-partition and sort ``df`` by ``order_by``, then checkpoint it.

    Without ``partitions`` the shuffle takes the session's partition count
    and adaptive execution may merge neighbouring ranges, which keeps the
    order, so partition sizes follow the data rather than a fixed number.
    The input is persisted for the duration: range partitioning samples its
    input in a separate job, which would otherwise compute it twice.
    """
    cols = _cols(order_by)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ranged = kept.repartitionByRange(partitions, *cols) if partitions else kept.repartitionByRange(*cols)
        return freeze(ranged.sortWithinPartitions(*cols))
    finally:
        kept.unpersist()


def number_frozen(frozen: DataFrame, name: str, start: int = 1) -> DataFrame:
    """Add key column ``name`` numbering the rows of an :func:`ordered_freeze`
    result (optionally filtered) densely from ``start`` in their order.

    Only deterministic filters and projections may sit between the frozen
    scan and this call, so the counting pass and the numbering pass see the
    same rows in each partition. The offsets form a table of one row per
    partition, a size known exactly, broadcast to the numbering pass.
    """
    spark = frozen.sparkSession
    tagged = frozen.withColumn(_TAG, F.monotonically_increasing_id())
    part = F.shiftright(F.col(_TAG), _POSITION_BITS).cast("int")
    counts = sorted((r["p"], r["n"]) for r in tagged.groupBy(part.alias("p")).agg(F.count("*").alias("n")).collect())
    rows, running = [], 0
    for p, n in counts:
        rows.append((p, running))
        running += n
    offsets = spark.createDataFrame(rows, "_part int, _offset long")
    position = F.col(_TAG).bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    key = (F.lit(int(start)).cast("long") + F.col("_offset") + position).alias(name)
    joined = tagged.join(bounded_broadcast(offsets, len(rows)), part == F.col("_part"))
    return joined.select(key, *[F.col(c) for c in frozen.columns])


def dense_keys(df: DataFrame, name: str, order_by, start: int = 1) -> DataFrame:
    """Number the rows of ``df`` from ``start`` in ``order_by`` order."""
    return number_frozen(ordered_freeze(df, order_by), name, start)


def next_key(df: DataFrame, key: str) -> int:
    """One more than the largest stored key; 1 for an empty table."""
    top = df.agg(F.max(key).alias("m")).first()["m"]
    return int(top or 0) + 1
