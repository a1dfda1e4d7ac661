"""Meter readings deduplicated as they arrive.

The stream keeps every reading_id it has seen in its state store, so a
resent copy is dropped however late it arrives; the checkpoint holds both
the read progress and the seen ids. State grows with the number of
distinct readings, so sessions built by ``voltstar.session.build_session``
keep it in the RocksDB state store rather than in executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from voltstar.session import scratch_path
from voltstar.streaming.common import landed_stream, run_to_end


def start_reading_dedup(spark: SparkSession, folder: str, pattern: str, sink: str, checkpoint: str,
                        max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream that appends each distinct reading once to ``sink``."""
    stream = landed_stream(spark, folder, pattern, max_files).dropDuplicates(["reading_id"])
    writer = (stream.writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_reading_dedup(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Run the dedup stream over the folder's readings; return the table."""
    location = location or scratch_path(spark, "reading_dedup")
    run_to_end(start_reading_dedup(spark, source_dir, "energy_readings.parquet", f"{location}/readings",
                                   f"{location}/checkpoint"))
    return spark.read.parquet(f"{location}/readings")


# ------------------------------------------------- reference SQL (DuckDB)

STREAM_READING_DEDUP_SQL = """
SELECT reading_id, datacenter_id, reading_ts, energy_consumed_mwh, renewable_energy_mwh, pue_ratio, source, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY reading_id) AS rn FROM energy_readings) WHERE rn = 1
"""
