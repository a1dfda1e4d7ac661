"""Tables in parts, of which a merge rewrites only those that it touches.

Each merge writes the new versions of its parts as one job into a folder of its
own. Readers take each part from the latest finished merge that wrote it, so a
merge that stops halfway leaves the table as it was and can be repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltstar.sources.storage import path_exists

PART = "part"


class PartedTable:
    """The table at ``location``; ``part`` gives a row's part, a whole number.

    There should be far fewer parts than files, such as one for each month.
    """

    def __init__(self, spark: SparkSession, location: str, part: Column):
        self._spark, self._location, self._part = spark, location.rstrip("/"), part

    def _folders(self, path: str, prefix: str) -> dict[int, str]:
        folder = self._spark._jvm.org.apache.hadoop.fs.Path(path)
        found = folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).listStatus(folder) if path_exists(self._spark, path) else []
        names = [status.getPath().getName() for status in found]
        return {int(name.removeprefix(prefix)): f"{path}/{name}" for name in names if name.startswith(prefix)}

    def _merges(self) -> tuple[dict[int, str], int]:
        """Finished merges, and a number that no merge has used."""
        merges = self._folders(self._location, "merge=")
        return {n: path for n, path in merges.items() if path_exists(self._spark, f"{path}/_SUCCESS")}, max(merges, default=0) + 1

    def read(self, parts: set[int] | None = None) -> DataFrame | None:
        """The current rows, or those of ``parts``; None if there are none."""
        current: dict[int, str] = {}
        for _, merge in sorted(self._merges()[0].items()):
            current |= self._folders(merge, f"{PART}=")
        paths = [path for part, path in sorted(current.items()) if parts is None or part in parts]
        return self._spark.read.parquet(*paths) if paths else None

    def merge(self, batch: DataFrame, merged: Callable[[DataFrame | None, DataFrame], DataFrame]) -> None:
        """Replace the parts that ``batch`` touches by what ``merged`` makes of
        their current rows and the batch. It must keep every row in its part."""
        finished, number = self._merges()
        current = self.read({row[0] for row in batch.select(self._part).distinct().collect()}) if finished else None
        rows = merged(current, batch).withColumn(PART, self._part)
        rows.hint("rebalance", PART).write.partitionBy(PART).parquet(f"{self._location}/merge={number}")


def month_number(date_id: Column) -> Column:
    """Year and month of a calendar key as one number, such as 202405."""
    day = F.date_add(F.lit("2019-12-31").cast("date"), date_id)
    return F.year(day) * 100 + F.month(day)
