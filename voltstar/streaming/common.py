"""File streams over landing folders and batch-keyed, idempotent writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltstar.sources.storage import is_folder, path_exists

BATCH_COLUMN = "batch_id"


def landed_stream(spark: SparkSession, folder: str, pattern: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder`` whose names match ``pattern``,
    oldest first, with the schema of the files already there. If ``pattern``
    names a table stored as a folder of files, those files are streamed."""
    if is_folder(spark, f"{folder}/{pattern}"):
        folder, pattern = f"{folder}/{pattern}", "*.parquet"
    schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def write_batch(df: DataFrame, base: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``base/batch_id=N``, replacing
    what an earlier attempt of the same batch wrote."""
    df.write.mode("overwrite").parquet(f"{base}/{BATCH_COLUMN}={batch_id}")


def read_batches(spark: SparkSession, base: str, schema=None) -> DataFrame | None:
    """All batches written under ``base`` (with the batch_id column), or
    None when nothing was written yet."""
    if not path_exists(spark, base):
        return None
    return spark.read.parquet(base)


def committed(spark: SparkSession, base: str, batch_id: int) -> bool:
    return path_exists(spark, f"{base}/{BATCH_COLUMN}={batch_id}/_SUCCESS")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def without_batch(df: DataFrame) -> DataFrame:
    return df.drop(BATCH_COLUMN)


def earlier(df: DataFrame, batch_id: int) -> DataFrame:
    return df.where(F.col(BATCH_COLUMN) < batch_id)
