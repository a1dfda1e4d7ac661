"""Intermediate tables of one run, in the shared checkpoint folder.

Loops and multi-step jobs store what they read more than once. A stored table
is compressed, shows its true size to the planner, and survives the loss of
an executor. Each run writes below a folder of its own and removes only
tables that it wrote itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltstar.session import scratch_path


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job wrote in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


class Scratch:
    """Stores tables of one job run; ``drop`` removes those no longer read."""

    def __init__(self, spark: SparkSession, name: str = "run"):
        self._spark = spark
        self._root = scratch_path(spark, name)
        self._stored: list[tuple[DataFrame, str]] = []

    def store(self, df: DataFrame) -> DataFrame:
        path = f"{self._root}/{len(self._stored)}"
        df.write.parquet(path)
        stored = self._spark.read.schema(df.schema).parquet(path)
        self._stored.append((stored, path))
        return stored

    def drop(self, *tables: DataFrame) -> None:
        for stored, name in self._stored:
            if any(stored is table for table in tables):
                remove_own(self._spark, name)
