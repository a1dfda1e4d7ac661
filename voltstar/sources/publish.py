"""Appending to several tables in one step that a stopped load can repeat.

A load first writes its rows to a hidden folder beside its main table, and then
a list of the files to move from there into the tables. The list decides: a
load that stopped before it has changed no table, and one that stopped after it
is completed by the next load. If that is the same load again, it recognises
its rows and adds nothing, so no row is lost or doubled.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltstar.sources.storage import path_exists


def fingerprint(rows: DataFrame, *columns: str) -> str:
    """Tells two batches of rows apart, whatever their order."""
    mixed = F.xxhash64(*columns).cast("decimal(20,0)")
    found = rows.agg(F.count(F.lit(1)), F.sum(mixed), F.sum(mixed % 1_000_003 * (mixed % 998_244_353))).first()
    return ":".join(map(str, found))


def _folder(table: str) -> str:
    return f"{table.rstrip('/')}_loads"


def _move(spark: SparkSession, source: str, target: str) -> None:
    """Move one file, unless an earlier attempt has done so."""
    if path_exists(spark, source):
        old, new = (spark._jvm.org.apache.hadoop.fs.Path(x) for x in (source, target))
        files = old.getFileSystem(spark._jsc.hadoopConfiguration())
        files.mkdirs(new.getParent())
        if not files.rename(old, new):
            raise OSError(f"cannot move {source} to {target}")


def _complete(spark: SparkSession, load: str) -> None:
    for row in spark.read.parquet(f"{load}/moves").collect():
        _move(spark, row["source"], row["target"])
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{load}/done")
    done.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(done)


def complete_loads(spark: SparkSession, table: str) -> dict[str, int]:
    """Complete loads of ``table`` that stopped while their files were moved;
    returns the first key of each, by the fingerprint of its rows."""
    if not path_exists(spark, _folder(table)):
        return {}
    root = spark._jvm.org.apache.hadoop.fs.Path(_folder(table))
    loads = [str(status.getPath()) for status in root.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(root)]
    completed = {}
    for load in loads:
        if path_exists(spark, f"{load}/moves/_SUCCESS") and not path_exists(spark, f"{load}/done"):
            first = spark.read.parquet(f"{load}/moves").first()
            _complete(spark, load)
            completed[first["batch"]] = first["first_key"]
    return completed


def publish(spark: SparkSession, table: str, parts: list[tuple[str, DataFrame]], batch: str, first_key: int) -> None:
    """Append each of ``parts`` (a table's path and rows) or none of them.

    ``table`` is the main one; ``batch`` is the fingerprint of the load's rows.
    """
    load = f"{_folder(table)}/{uuid.uuid4().hex}"
    moves = []
    for number, (target, rows) in enumerate(parts):
        rows.write.parquet(f"{load}/{number}")
        folder = spark._jvm.org.apache.hadoop.fs.Path(f"{load}/{number}")
        for status in folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder):
            name = status.getPath().getName()
            if not name.startswith(("_", ".")):
                moves.append((f"{load}/{number}/{name}", f"{target.rstrip('/')}/{name}", batch, first_key))
    spark.createDataFrame(moves, "source string, target string, batch string, first_key long").coalesce(1).write.parquet(f"{load}/moves")
    _complete(spark, load)
    own = spark._jvm.org.apache.hadoop.fs.Path(load)
    own.getFileSystem(spark._jsc.hadoopConfiguration()).delete(own, True)
