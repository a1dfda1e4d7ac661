"""Reading the rows of each group in order, however large one group is.

Rows are range partitioned by group and place, so the sorting of a large group
is shared by many tasks. What is one value by nature (a joined text, a digest)
is then put together from long pieces instead of single rows.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def run_starts(values: pa.Array) -> np.ndarray:
    """Where each run of equal values begins, and the length of the array."""
    codes = values.dictionary_encode().indices.to_numpy(zero_copy_only=False)
    return np.concatenate(([0], np.flatnonzero(np.diff(codes)) + 1, [len(codes)]))


def pieces_in_order(items: DataFrame, separator: str = "") -> DataFrame:
    """``key``, ``place`` and ``item`` (text) of each group joined into pieces,
    each under the place of its first item. No value may be null.

    ``items`` is read twice, so it should be a stored table.
    """
    def join(batches):
        for batch in batches:
            if batch.num_rows:
                at = run_starts(batch.column("key"))
                texts = batch.column("item").to_pylist()
                joined = [separator.join(texts[lo:hi]) for lo, hi in zip(at, at[1:])]
                first = pa.array(at[:-1])
                yield pa.RecordBatch.from_arrays([batch.column("key").take(first), batch.column("place").take(first),
                                                  pa.array(joined, pa.string())], names=["key", "place", "item"])

    rows = items.select("key", "place", "item")
    return rows.repartitionByRange("key", "place").sortWithinPartitions("key", "place").mapInArrow(join, rows.schema)


def digests_in_order(pieces: DataFrame, separator: str = "") -> DataFrame:
    """``key`` and ``sha256`` of each group's pieces, joined in order.

    A digest reads its input from front to back, so one task does it for a
    group; it holds one batch of pieces at a time.
    """
    def read(batches):
        current, digest = None, None
        for batch in batches:
            keys, found = [], []
            for key, text in zip(batch.column("key").to_pylist(), batch.column("item").to_pylist()):
                if digest is not None and key == current:
                    digest.update(separator.encode())
                else:
                    if digest is not None:
                        keys.append(current)
                        found.append(digest.hexdigest())
                    current, digest = key, sha256()
                digest.update(text.encode())
            yield pa.RecordBatch.from_arrays([pa.array(keys, batch.schema.field("key").type), pa.array(found, pa.string())],
                                             names=["key", "sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], batch.schema.field("key").type), pa.array([digest.hexdigest()])],
                                             names=["key", "sha256"])

    kind = pieces.schema["key"].dataType.simpleString()
    return (pieces.select("key", "place", "item").repartition("key").sortWithinPartitions("key", "place")
            .mapInArrow(read, f"key {kind}, sha256 string"))
