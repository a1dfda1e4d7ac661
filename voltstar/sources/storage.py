"""Table storage: appends by name, clustered layout and path checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from voltstar.operators.contracts import NO_DEFAULT, Table


ROWS_PER_FILE = 4_000_000
LEAST_FILES = 16


def path_exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def align_to(df: DataFrame, table: Table) -> DataFrame:
    """Columns of ``table`` by name and type; omitted columns take their
    default (an explicit NULL stays NULL); extra columns are an error."""
    extra = [c for c in df.columns if c not in table.names]
    if extra:
        raise ValueError(f"columns not in {table.name}: {extra}")
    cols = []
    for col in table.columns:
        if col.name in df.columns:
            cols.append(F.col(col.name).cast(col.spark_type).alias(col.name))
        else:
            value = None if col.default is NO_DEFAULT else col.default
            cols.append(F.lit(value).cast(col.spark_type).alias(col.name))
    return df.select(*cols)


def append_by_name(df: DataFrame, table: Table, path: str) -> int:
    """Append rows to the Parquet table at ``path`` by column name; returns
    the number of rows written, counted during the write. Nothing is
    deduplicated."""
    observation = Observation("append_rows")
    aligned = align_to(df, table).observe(observation, F.count(F.lit(1)).alias("rows"))
    aligned.write.mode("append").parquet(path)
    return int(observation.get["rows"])


def grid_write(df: DataFrame, path: str, first: str, second: str, files: int | None = None) -> None:
    """Write ``df`` so that filters on either column skip most files.

    ``first``, a number, is cut into about as many ranges as the square root of
    the number of files, and each range is cut by ``second``. So a file covers
    a narrow range of both, and its Parquet statistics say so. Without
    ``files``, a file holds up to ``ROWS_PER_FILE`` rows and there are at least
    ``LEAST_FILES``.
    """
    files = files or max(LEAST_FILES, -(-df.count() // ROWS_PER_FILE))
    slices = max(1, round(files ** 0.5))
    edges = sorted(set(df.approxQuantile(first, [i / slices for i in range(1, slices)], 0.001)))
    of_row = sum((F.when(F.col(first) > edge, 1).otherwise(0) for edge in edges), F.lit(0))
    df.repartitionByRange(files, of_row, second, first).sortWithinPartitions(first, second).write.mode("overwrite").parquet(path)


def clustered_write(df: DataFrame, path: str, sort_by: list[str], partition_by: tuple[str, ...] = (),
                    files: int | None = None, mode: str = "overwrite") -> None:
    """Write ``df`` so that each file covers a narrow range of ``sort_by``.

    Rows are range partitioned on the sort columns (into ``files`` ranges,
    or as many as the session's shuffle settings give) and sorted within each
    file, so Parquet min/max statistics let filters on the leading column
    skip most files, and the sort groups the second column inside each file.
    """
    ranged = df.repartitionByRange(files, *sort_by) if files else df.repartitionByRange(*sort_by)
    laid_out = ranged.sortWithinPartitions(*sort_by)
    writer = laid_out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
