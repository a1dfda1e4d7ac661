"""Monthly sales per region that close 90 days after the month ends.

A loaded line counts for its data month when it lands before the first day
of the next month plus the limit; later lines go to a side table and never
change a result. Each micro-batch writes, under its batch id, its late
lines, its on-time partial sums per (region, month) and its latest landing
time. The stream clock is the latest landing time seen; a month whose
deadline the clock has passed can receive no more on-time lines, so its
total is final and is emitted once, in the first batch that passes it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltstar.functions.dates import timestamp_literal
from voltstar.operators.relations import bounded_broadcast
from voltstar.plans.calendar import build_calendar, calendar_rows
from voltstar.plans.prices import LINE_KEY, classify_price_lines
from voltstar.session import scratch_path
from voltstar.sources.tables import spread
from voltstar.streaming.common import earlier, landed_stream, read_batches, run_to_end, write_batch

KEY = ["region", "month"]


def _deadline(month, limit_days: int):
    return F.to_timestamp_ntz(F.date_add(F.add_months(month, 1), limit_days))


def month_totals(partials: DataFrame) -> DataFrame:
    return partials.groupBy(*KEY).agg(
        F.sum("lines").alias("lines"),
        F.when(F.sum("priced") > 0, F.sum("sales_mwh")).cast("decimal(25,2)").alias("sales_mwh"))


def start_monthly_sales(spark: SparkSession, folder: str, pattern: str, location: str, limit_days: int = 90,
                        max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    calendar = build_calendar(spark)
    bound = calendar_rows()
    cal_days = calendar.select("date_id", "full_date")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        # The classified batch feeds three writes, so it is kept for the
        # batch's duration instead of being classified three times.
        loaded = classify_price_lines(spread(batch, *LINE_KEY), calendar, bound).where(F.col("status") == "loaded")
        dated = (loaded.join(bounded_broadcast(cal_days, bound), "date_id").withColumn("month", F.trunc("full_date", "month"))
                 .persist(StorageLevel.MEMORY_AND_DISK))
        late = F.col("landed_at") >= _deadline(F.col("month"), limit_days)
        try:
            write_batch(dated.where(late).select("src_file", "src_line", "landed_at", "region", "month",
                                                 "sales_mwh"), f"{location}/late_lines", batch_id)
            write_batch(dated.where(~late).groupBy(*KEY).agg(
                F.count(F.lit(1)).alias("lines"), F.sum("sales_mwh").alias("sales_mwh"),
                F.count("sales_mwh").alias("priced")), f"{location}/partials", batch_id)
        finally:
            dated.unpersist()
        write_batch(batch.agg(F.max("landed_at").alias("clock")), f"{location}/clock", batch_id)
        clock = spark.read.parquet(f"{location}/clock").where(F.col("batch_id") <= batch_id) \
            .agg(F.max("clock").alias("c")).first()["c"]
        if clock is None:
            return
        partials = spark.read.parquet(f"{location}/partials").where(F.col("batch_id") <= batch_id)
        closing = month_totals(partials).where(_deadline(F.col("month"), limit_days) <= timestamp_literal(clock))
        emitted = read_batches(spark, f"{location}/closed")
        if emitted is not None:
            closing = closing.join(earlier(emitted, batch_id).select(*KEY), KEY, "left_anti")
        write_batch(closing, f"{location}/closed", batch_id)

    writer = (landed_stream(spark, folder, pattern, max_files).writeStream.foreachBatch(each_batch)
              .option("checkpointLocation", f"{location}/checkpoint"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_monthly_sales_on_time(spark: SparkSession, source_dir: str, location: str | None = None,
                                 limit_days: int = 90) -> DataFrame:
    """Run the stream over the folder's price lines and return every
    (region, month) total of on-time lines, closed or still open."""
    location = location or scratch_path(spark, "monthly_sales")
    run_to_end(start_monthly_sales(spark, source_dir, "price_rows.parquet", location, limit_days))
    return month_totals(spark.read.parquet(f"{location}/partials")).select("region", "month", "lines", "sales_mwh")


def _monthly_sql() -> str:
    from voltstar.plans.prices import PRICE_LINES_CTE
    return PRICE_LINES_CTE + """
SELECT region, CAST(date_trunc('month', full_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS lines,
  CAST(sum(sales_mwh) AS DECIMAL(25,2)) AS sales_mwh
FROM price_view
WHERE landed_at < CAST(date_trunc('month', full_date) + INTERVAL 1 MONTH + INTERVAL 90 DAY AS TIMESTAMP)
GROUP BY region, CAST(date_trunc('month', full_date) AS DATE)
"""


STREAM_MONTHLY_SALES_ON_TIME_SQL = _monthly_sql()
