"""Physical layout helpers: spreading narrow scans, clustered files."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from voltstar.sources.storage import clustered_write
from voltstar.sources.tables import spread


def test_spread_only_narrow_inputs(spark):
    slots = spark.sparkContext.defaultParallelism
    narrow = spark.range(0, 1000, numPartitions=1)
    assert spread(narrow, "id").rdd.getNumPartitions() == slots
    wide = spark.range(0, 1000, numPartitions=slots * 2)
    assert spread(wide).rdd.getNumPartitions() == slots * 2
    assert sorted(r.id for r in spread(narrow, "id").collect()) == list(range(1000))


def test_clustered_files_cover_disjoint_ranges(spark, tmp_dir):
    df = spark.range(0, 20000).select((F.col("id") * 7919 % 20000).cast("int").alias("date_id"),
                                      (F.col("id") % 7).cast("string").alias("region"))
    path = os.path.join(tmp_dir, "clustered")
    clustered_write(df, path, ["date_id", "region"], files=4)
    ranges = []
    for f in sorted(glob.glob(os.path.join(path, "*.parquet"))):
        values = pq.read_table(f).column("date_id").to_pylist()
        if values:
            assert values == sorted(values)
            ranges.append((values[0], values[-1]))
    ranges.sort()
    assert len(ranges) == 4
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    assert spark.read.parquet(path).count() == 20000
