"""The price load as a stream over landed price files.

Each micro-batch is classified with the batch load's rules and calendar.
Its accepted rows take keys after every row of earlier committed batches,
and its fact rows, quarantine rows and audit row are written under its
batch id; the audit row is written last and marks the batch as done, so a
replayed batch rewrites identical output and a finished batch is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltstar.operators.keys import number_frozen, ordered_freeze
from voltstar.plans.calendar import build_calendar, calendar_rows
from voltstar.plans.prices import FACT_COLUMNS, LINE_KEY, classify_price_lines, price_audit, price_rejections
from voltstar.session import scratch_path
from voltstar.sources.tables import spread
from voltstar.streaming.common import (committed, earlier, landed_stream, read_batches, run_to_end,
                                       without_batch, write_batch)


def start_price_stream(spark: SparkSession, folder: str, pattern: str, location: str,
                       max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    calendar = build_calendar(spark)
    bound = calendar_rows()

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        audit_base = f"{location}/audit"
        if committed(spark, audit_base, batch_id):
            return
        done = read_batches(spark, audit_base)
        start = 1
        if done is not None:
            before = earlier(done, batch_id).agg(F.sum("loaded").alias("n")).first()["n"]
            start = int(before or 0) + 1
        frozen = ordered_freeze(classify_price_lines(spread(batch, *LINE_KEY), calendar, bound), LINE_KEY)
        fact = number_frozen(frozen.where(F.col("status") == "loaded"), "price_id", start).select(*FACT_COLUMNS)
        write_batch(fact, f"{location}/fact_electricity_prices", batch_id)
        write_batch(price_rejections(frozen), f"{location}/quarantine", batch_id)
        write_batch(price_audit(frozen), audit_base, batch_id)

    writer = (landed_stream(spark, folder, pattern, max_files).writeStream.foreachBatch(each_batch)
              .option("checkpointLocation", f"{location}/checkpoint"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_price_load(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Run the price stream over the folder's landed lines; return the fact."""
    location = location or scratch_path(spark, "price_stream")
    run_to_end(start_price_stream(spark, source_dir, "price_rows.parquet", location))
    return without_batch(read_batches(spark, f"{location}/fact_electricity_prices"))


def _fact_sql() -> str:
    from voltstar.plans.prices import LOAD_PRICES_SQL
    return LOAD_PRICES_SQL


# One landed file is one micro-batch, so keys follow the batch load's order.
STREAM_PRICE_LOAD_SQL = _fact_sql()
