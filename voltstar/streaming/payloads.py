"""Retail-sales records appended as API responses land.

Each micro-batch writes its records and its unreadable bodies under its own
batch id, so a batch replayed after a failure replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from voltstar.plans.payloads import parse_failures, sales_records
from voltstar.session import scratch_path
from voltstar.streaming.common import landed_stream, read_batches, run_to_end, without_batch, write_batch


def start_payload_records(spark: SparkSession, folder: str, pattern: str, location: str,
                          max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(sales_records(batch), f"{location}/records", batch_id)
        write_batch(parse_failures(batch), f"{location}/invalid_bodies", batch_id)

    writer = (landed_stream(spark, folder, pattern, max_files).writeStream.foreachBatch(each_batch)
              .option("checkpointLocation", f"{location}/checkpoint"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_payload_records(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Run the payload stream over the folder's responses; return the records."""
    location = location or scratch_path(spark, "payload_stream")
    run_to_end(start_payload_records(spark, source_dir, "api_payloads.parquet", location))
    return without_batch(read_batches(spark, f"{location}/records"))


def _records_sql() -> str:
    from voltstar.plans.payloads import LOAD_PAYLOAD_RECORDS_SQL
    return LOAD_PAYLOAD_RECORDS_SQL


# The stream's final table equals the batch load of the same responses.
STREAM_PAYLOAD_RECORDS_SQL = _records_sql()
