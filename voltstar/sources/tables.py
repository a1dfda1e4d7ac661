"""Reading landed tables and CSV files."""

from __future__ import annotations

import csv
import io
import re
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from voltstar.functions.casts import try_cast
from voltstar.functions.text import MISSING_TOKENS

HEADER_BYTES = 1 << 16
HEADER_READERS = 32


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``folder/name.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_exists(spark: SparkSession, folder: str, name: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(path))


def csv_headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The different headers of the CSV files at ``path``, each with its files.

    Only the beginning of a file is read, with the file system that Spark uses
    for the path. Files without a header are left out.
    """
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)

    def header_of(uri: str) -> tuple[str, tuple[str, ...]]:
        file = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
        stream = file.getFileSystem(conf).open(file)
        try:
            codec = codecs.getCodec(file)
            start = bytes((codec.createInputStream(stream) if codec else stream).readNBytes(HEADER_BYTES))
        finally:
            stream.close()
        names = next(csv.reader(io.StringIO(start.decode("utf-8-sig", "ignore"), newline="")), [])
        return re.sub(r"([\\\[\]{}*?])", r"\\\1", file.toString()), tuple(names)

    found: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(HEADER_READERS) as readers:
        for file, names in readers.map(header_of, spark.read.schema("line string").csv(path).inputFiles()):
            if names:
                found.setdefault(names, []).append(file)
    return found


def csv_scan(spark: SparkSession, path: str, types: dict[str, str] | None = None, multiline: bool = True,
             origin: dict[str, Column] | None = None) -> DataFrame:
    """Read header CSV files as text bound by column name.

    Every file is read by its own header, so files may order their columns
    differently, and a column that a file lacks is NULL there. Doubled quotes
    are unescaped, missing-value tokens become NULL and the named columns are
    cast (``try_cast``, so bad text is NULL). ``origin`` adds columns, which
    may use Spark's ``_metadata``, to files that lack them. Without
    ``multiline`` Spark can split large files, but no field may hold a line
    break.
    """
    def read(names: tuple[str, ...], files: list[str]) -> DataFrame:
        schema = StructType([StructField(name, StringType()) for name in names])
        raw = (spark.read.schema(schema).option("header", True).option("escape", '"')
               .option("multiLine", multiline).csv(files))
        cols = []
        for name in names:
            text = F.col(f"`{name}`")
            c = F.when(~text.isin(*MISSING_TOKENS), text)
            cols.append((try_cast(c, types[name]) if types and name in types else c).alias(name))
        return raw.select(*cols, *[c.alias(name) for name, c in (origin or {}).items() if name not in names])

    parts = [read(names, sorted(files)) for names, files in sorted(csv_headers(spark, path).items())]
    if not parts:
        raise ValueError(f"no CSV file with a header at {path}")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read landed lines from ``folder/name.parquet`` or, where there is none,
    from ``folder/name.csv``, a header CSV file or a folder of them.

    The columns that say where a line came from (``src_file``, ``src_line``,
    ``landed_at``) are taken from the CSV files where these have them. Otherwise
    they are the file's name, a number for the line, and the file's time.
    """
    if table_exists(spark, folder, name):
        return read_table(spark, folder, name)
    return csv_scan(spark, f"{folder.rstrip('/')}/{name}.csv", {"src_line": "long", "landed_at": "timestamp_ntz"}, origin={
        "src_file": F.col("_metadata.file_name"), "src_line": F.monotonically_increasing_id(),
        "landed_at": F.col("_metadata.file_modification_time").cast("timestamp_ntz")})


def spread(df: DataFrame, *by: str) -> DataFrame:
    """Spread a scan that yields fewer partitions than the session has task
    slots (one large file, one row group) across all slots before per-row
    work, hash partitioned on ``by`` when given.

    A scan that already has enough partitions, as any large input does, is
    returned unchanged, so no shuffle is added where it would not pay.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots, *by) if by else df.repartition(slots)
