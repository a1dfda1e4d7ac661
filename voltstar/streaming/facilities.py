"""Facility landings appended in landed_at order, resumable after a stop.

Each landing's accepted lines get keys after the stored maximum plus every
row of the landings written before it, which is the numbering one landing
at a time would give. All pending landings are conformed in one pass; each
landing's rows and rejected lines are written into its own partition
(replacing only that partition), and the landing log is written last to
mark them done. A restart skips logged landings and rewrites any landing
that was interrupted before its log rows, so nothing is lost or repeated,
and a rerun adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltstar.functions.dates import timestamp_literal
from voltstar.operators.keys import next_key, number_frozen, ordered_freeze
from voltstar.plans.facilities import DIM_COLUMNS, LINE_KEY, classify_facility_lines, facility_rejections
from voltstar.session import scratch_path
from voltstar.sources.storage import path_exists
from voltstar.sources.tables import read_table

LANDING_FORMAT = "yyyyMMdd'T'HHmmssSSSSSS"


def load_landings(spark: SparkSession, raw: DataFrame, stored: DataFrame, location: str,
                  max_landings: int | None = None) -> int:
    """Append the landings of ``raw`` not yet in the log under ``location``
    (at most ``max_landings`` of them, oldest first); returns how many."""
    log_path = f"{location}/landing_log"
    done = spark.read.parquet(log_path) if path_exists(spark, log_path) else None
    pending = raw if done is None else raw.join(done.select("landed_at"), "landed_at", "left_anti")
    if max_landings is not None:
        cut = (pending.select("landed_at").distinct().orderBy("landed_at").limit(max_landings)
               .agg(F.max("landed_at").alias("t")).first()["t"])
        if cut is None:
            return 0
        pending = pending.where(F.col("landed_at") <= timestamp_literal(cut))
    loaded_before = 0 if done is None else int(done.agg(F.sum("loaded")).first()[0] or 0)
    start = next_key(stored, "datacenter_id") + loaded_before
    frozen = ordered_freeze(classify_facility_lines(pending), LINE_KEY)
    rows = number_frozen(frozen.where(F.col("status") == "loaded"), "datacenter_id", start)
    rows = rows.withColumn("last_updated", F.col("landed_at").cast("timestamp_ntz"))
    (rows.select(*DIM_COLUMNS, F.date_format("landed_at", LANDING_FORMAT).alias("landing")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("landing").parquet(f"{location}/dim_datacenters"))
    (frozen.where(F.col("status") == "rejected").select(*facility_rejections(frozen).columns, F.date_format("landed_at", LANDING_FORMAT).alias("landing"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("landing")
     .parquet(f"{location}/quarantine"))
    log = frozen.groupBy("landed_at").agg(F.count_if(F.col("status") == "loaded").alias("loaded"))
    written = log.count()
    log.write.mode("append").parquet(log_path)
    return written


def landed_rows(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(f"{location}/dim_datacenters").drop("landing")


def incremental_facility_load(spark: SparkSession, source_dir: str, location: str | None = None) -> DataFrame:
    """Append every landing of the folder's facility lines; return them."""
    location = location or scratch_path(spark, "facility_landings")
    load_landings(spark, read_table(spark, source_dir, "facility_rows"),
                  read_table(spark, source_dir, "datacenter_sites"), location)
    return landed_rows(spark, location)


def _landings_sql() -> str:
    from voltstar.plans.facilities import FACILITY_LINES_CTE
    return FACILITY_LINES_CTE + """
SELECT datacenter_id, name, company, location_city, location_state, latitude, longitude, capacity_mw,
  is_ai_focused, opening_date, renewable_energy_pct, l.landed_at AS last_updated
FROM fac_loaded JOIN (
  SELECT CAST((SELECT coalesce(max(datacenter_id), 0) FROM datacenter_sites)
    + row_number() OVER (ORDER BY landed_at, src_file, src_line) AS BIGINT) AS id, landed_at
  FROM fac_lines WHERE len(reasons) = 0
) l ON l.id = fac_loaded.datacenter_id
"""


# Keys as in the batch load; each landing is stamped with its landing time.
INCREMENTAL_FACILITY_LOAD_SQL = _landings_sql()
