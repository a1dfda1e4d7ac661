"""Every value that a price figure has had, and when it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltstar.plans.maintenance import REVISION_COLUMNS, REVISION_KEY, REVISION_VALUES, revision_rows
from voltstar.plans.prices import PRICE_LINES_CTE, price_lines
from voltstar.session import scratch_path
from voltstar.sources.versions import PartedTable, month_number


def merge_landings(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """One row per figure and landing time: that of the larger file, then line.
    Neither the order of batches nor repeated ones matter."""
    rows = batch.select(REVISION_COLUMNS)
    rows = rows if stored is None else stored.select(REVISION_COLUMNS).unionByName(rows)
    last = rows.groupBy(*REVISION_KEY, "landed_at").agg(F.max(F.struct("src_file", "src_line", *REVISION_VALUES)).alias("last"))
    return last.select(*REVISION_KEY, "landed_at", "last.*").select(REVISION_COLUMNS)


def value_versions(landings: DataFrame) -> DataFrame:
    """A version for each landing that changed a figure's values; it is valid
    until the next one, and the last is open (``valid_to`` is NULL)."""
    in_time = Window.partitionBy(*REVISION_KEY).orderBy("landed_at")
    values = F.struct(*REVISION_VALUES)
    changed = landings.withColumn("before", F.lag(values).over(in_time)).where(~F.col("before").eqNullSafe(values))
    return changed.select(*REVISION_KEY, F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(in_time).alias("valid_to"),
                          *REVISION_VALUES)


def values_as_of(versions: DataFrame, moment) -> DataFrame:
    """The figures as they were known at ``moment``."""
    return versions.where((F.col("valid_from") <= moment) & F.coalesce(F.col("valid_to") > moment, F.lit(True)))


def price_value_history(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Add the folder's price lines to the landings kept in ``warehouse`` and
    return all versions. Lines may land late and in any order; only the months
    that they touch are rewritten."""
    landings = PartedTable(spark, f"{warehouse or scratch_path(spark, 'warehouse')}/price_landings", month_number(F.col("date_id")))
    batch = revision_rows(price_lines(spark, source_dir))
    landings.merge(batch, merge_landings)
    stored = landings.read()
    return value_versions(merge_landings(None, batch) if stored is None else stored)


# ------------------------------------------------- reference SQL (DuckDB)

PRICE_VALUE_HISTORY_SQL = PRICE_LINES_CTE + """,
landings AS (
  SELECT st AS region, utility_id, date_id, sn AS sector, landed_at, v1, v2, v3 FROM price_lines WHERE status = 'loaded'
  QUALIFY row_number() OVER (PARTITION BY st, utility_id, date_id, sn, landed_at ORDER BY src_file DESC, src_line DESC) = 1
),
changed AS (
  SELECT * FROM landings
  WINDOW figure AS (PARTITION BY region, utility_id, date_id, sector ORDER BY landed_at)
  QUALIFY row_number() OVER figure = 1 OR v1 IS DISTINCT FROM lag(v1) OVER figure OR v2 IS DISTINCT FROM lag(v2) OVER figure
    OR v3 IS DISTINCT FROM lag(v3) OVER figure
)
SELECT region, utility_id, date_id, sector, landed_at AS valid_from,
  lead(landed_at) OVER (PARTITION BY region, utility_id, date_id, sector ORDER BY landed_at) AS valid_to,
  v1 AS price_per_kwh, v2 AS price_cents_per_kwh, v3 AS sales_mwh
FROM changed
"""
