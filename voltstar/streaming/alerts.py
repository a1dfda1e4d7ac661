"""Alerts on facilities that used more energy than their capacity can deliver.

Each micro-batch of arriving readings is classified like a consumption load and
joined to the stored facilities. Its alerts are written under its batch id and
leave out readings that an earlier batch reported. So neither a resent reading
nor a batch replayed after a stop raises an alert twice. Only alerts are kept,
which are few, not the ids of all readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltstar.plans.calendar import build_calendar, calendar_rows
from voltstar.plans.consumption import CONSUMPTION_LINES_CTE, classify_readings
from voltstar.session import scratch_path
from voltstar.sources.tables import read_table
from voltstar.streaming.common import earlier, landed_stream, read_batches, run_to_end, without_batch, write_batch

HOURS_A_DAY = 24


def over_capacity(readings: DataFrame, sites: DataFrame, calendar: DataFrame, calendar_bound: int | None = None) -> DataFrame:
    """Accepted readings above what the facility can use in a day. A missing
    energy or capacity, or a negative capacity, is none."""
    accepted = classify_readings(readings, sites, calendar, calendar_bound, keep=("reading_ts", "received_at")).where("status = 'loaded'")
    rated = sites.where("capacity_mw >= 0").select("datacenter_id", "capacity_mw")
    return accepted.join(rated, "datacenter_id").where(F.col("energy_consumed_mwh") > HOURS_A_DAY * F.col("capacity_mw")).select(
        "reading_id", "datacenter_id", F.to_date("reading_ts").alias("day"), "energy_consumed_mwh", "capacity_mw", "received_at")


def start_capacity_alerts(spark: SparkSession, folder: str, pattern: str, sites: DataFrame, location: str,
                          max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    calendar, base = build_calendar(spark), f"{location}/capacity_alerts"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        alerts = over_capacity(batch, sites, calendar, calendar_rows())
        reported = read_batches(spark, base) if batch_id else None
        if reported is not None:
            alerts = alerts.join(earlier(reported, batch_id).select("reading_id"), "reading_id", "left_anti")
        write_batch(alerts, base, batch_id)

    writer = (landed_stream(spark, folder, pattern, max_files).writeStream.foreachBatch(each_batch)
              .option("checkpointLocation", f"{location}/checkpoint"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_capacity_alerts(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Run the alert stream over the folder's readings; return all alerts."""
    location = location or scratch_path(spark, "capacity_alerts")
    run_to_end(start_capacity_alerts(spark, source_dir, "energy_readings.parquet", read_table(spark, source_dir, "datacenter_sites"), location))
    return without_batch(read_batches(spark, f"{location}/capacity_alerts"))


# ------------------------------------------------- reference SQL (DuckDB)

STREAM_CAPACITY_ALERTS_SQL = CONSUMPTION_LINES_CTE + """
SELECT l.reading_id, l.datacenter_id, CAST(l.reading_ts AS DATE) AS day, l.ev AS energy_consumed_mwh, s.capacity_mw, r.received_at
FROM cons_lines l JOIN datacenter_sites s USING (datacenter_id)
JOIN (SELECT reading_id, any_value(received_at) AS received_at FROM energy_readings GROUP BY reading_id) r USING (reading_id)
WHERE l.status = 'loaded' AND s.capacity_mw >= 0 AND l.ev > 24 * s.capacity_mw
"""
