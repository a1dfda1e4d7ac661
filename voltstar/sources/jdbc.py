"""Reading from and appending to an external relational database.

Both go through Spark's JDBC source, so the work is split across tasks:
a read with a numeric ``partition_column`` issues one range query per
partition, and a write opens one connection per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltstar.operators.contracts import Table
from voltstar.sources.storage import align_to


def jdbc_scan(spark: SparkSession, url: str, table: str, columns: list[str] | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int = 8, properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``columns`` of ``table``, split into ``partitions`` ranges of
    ``partition_column`` between ``lower`` and ``upper`` when given.

    Only the chosen columns are fetched, and filters applied later are
    pushed into each range query by the JDBC source. Without bounds the
    range is measured first with one ``min``/``max`` query.
    """
    props = dict(properties or {})
    if partition_column is None:
        df = spark.read.jdbc(url, table, properties=props)
    else:
        if lower is None or upper is None:
            bounds = spark.read.jdbc(
                url, f"(SELECT min({partition_column}) AS lo, max({partition_column}) AS hi FROM {table}) b",
                properties=props).first()
            lower, upper = int(bounds["lo"] or 0), int(bounds["hi"] or 0)
        df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                             upperBound=upper + 1, numPartitions=partitions, properties=props)
    return df.select(*columns) if columns else df


def jdbc_append(df: DataFrame, url: str, table: str, contract: Table | None = None,
                properties: dict[str, str] | None = None, batch_size: int = 10_000) -> None:
    """Append ``df`` to ``table`` by column name; with ``contract`` the rows
    are first aligned to its columns and types. Nothing is deduplicated."""
    out = align_to(df, contract) if contract is not None else df
    (out.write.mode("append").option("batchsize", batch_size)
     .jdbc(url, table, properties=dict(properties or {})))
