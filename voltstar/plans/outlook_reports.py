"""Checks and derived series over the subsidy and outlook seed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltstar.operators.summaries import disclosed_total, group_counts, span_by_state
from voltstar.sources.tables import read_table


def disclosed_subsidy_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """States with a disclosed annual subsidy and the exact total."""
    return disclosed_total(read_table(spark, source_dir, "subsidy_states"))


def timeline_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last subsidy year and row count per exact state value."""
    return span_by_state(read_table(spark, source_dir, "subsidy_years"))


def projection_type_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per exact data_type in the two outlook tables."""
    parts = [group_counts(read_table(spark, source_dir, t), "data_type").select(
        F.lit(t).alias("table_name"), "data_type", "records") for t in ("outlook_consumption", "outlook_prices")]
    return parts[0].unionByName(parts[1])


def ratio_check(subsidies: DataFrame) -> DataFrame:
    s20, s24 = F.col("subsidy_2020_millions"), F.col("subsidy_2024_millions")
    rows = subsidies.where(s20.isNotNull() & s24.isNotNull() & (s20 != 0))
    derived = F.round((s24 - s20) * 100 / s20, 0).cast("decimal(10,0)")
    return rows.select("state", F.col("pct_change_2020_2024").alias("stored_pct"), derived.alias("derived_pct")) \
        .withColumn("matches", F.coalesce(F.col("stored_pct") == F.col("derived_pct"), F.lit(False)))


def subsidy_ratio_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored 2020-2024 subsidy percent change against a recomputed one."""
    return ratio_check(read_table(spark, source_dir, "subsidy_states"))


def projection_check(outlook: DataFrame) -> DataFrame:
    """Projected increase over the latest actual price, against the stored one.

    The base price is a scalar subquery over the actual rows."""
    base = (outlook.where(F.col("data_type") == "actual")
            .agg(F.max_by("national_avg_price_cents", "year")).scalar())
    price = F.col("national_avg_price_cents")
    derived = F.when(base != 0, F.round((price - base) * 100 / base, 1)).cast("decimal(10,1)")
    rows = outlook.where(F.col("data_type") == "projection").select(
        "year", F.col("national_projected_increase_pct").alias("stored_pct"), derived.alias("derived_pct"))
    return rows.withColumn("matches", F.coalesce(F.col("stored_pct") == F.col("derived_pct"), F.lit(False)))


def price_projection_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recomputed projected national price increases against stored ones."""
    return projection_check(read_table(spark, source_dir, "outlook_prices"))


def interpolate_timeline(timeline: DataFrame) -> DataFrame:
    """Every year from a state's first to last anchor, missing years on the
    straight line between the nearest anchors, rounded to cents."""
    anchors = (timeline.groupBy("state", "year").agg(F.avg("subsidy_millions").alias("amount"))
               .where(F.col("amount").isNotNull()))
    w = Window.partitionBy("state").orderBy("year")
    spans = anchors.withColumn("_ny", F.lead("year").over(w)).withColumn("_na", F.lead("amount").over(w))
    years = F.sequence(F.col("year"), F.coalesce(F.col("_ny") - 1, F.col("year")))
    exploded = spans.select("state", F.col("year").alias("_y0"), "amount", "_ny", "_na", F.explode(years).alias("year"))
    step = (F.col("year") - F.col("_y0")).cast("decimal(10,0)")
    width = (F.col("_ny") - F.col("_y0")).cast("decimal(10,0)")
    value = F.when(F.col("year") == F.col("_y0"), F.col("amount")).otherwise(
        F.col("amount") + (F.col("_na") - F.col("amount")) * step / width)
    return exploded.select("state", F.col("year").cast("int").alias("year"),
                           F.round(value, 2).cast("decimal(12,2)").alias("subsidy_millions"),
                           (F.col("year") != F.col("_y0")).alias("interpolated"))


def subsidy_interpolation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each state's subsidy timeline completed by linear interpolation."""
    return interpolate_timeline(read_table(spark, source_dir, "subsidy_years"))


def outlook_growth(outlook: DataFrame) -> DataFrame:
    prev = outlook.select((F.col("year") + 1).alias("_year"), F.col("us_dc_consumption_twh").alias("_us"),
                          F.col("global_dc_consumption_twh").alias("_gl"))
    joined = outlook.join(prev, F.col("year") == F.col("_year"), "left")

    def growth(cur, before):
        return F.when(F.col(before) != 0, (F.col(cur) - F.col(before)).cast("double") / F.col(before).cast("double") * 100)
    return joined.select("year", "data_type", growth("us_dc_consumption_twh", "_us").alias("us_growth_pct"),
                         growth("global_dc_consumption_twh", "_gl").alias("global_growth_pct"))


def consumption_outlook_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-over-year growth of the US and global consumption outlook."""
    return outlook_growth(read_table(spark, source_dir, "outlook_consumption"))


# ------------------------------------------------- reference SQL (DuckDB)

DISCLOSED_SUBSIDY_TOTAL_SQL = """
SELECT CAST(count(*) AS BIGINT) AS states, CAST(sum(annual_subsidy_millions) AS DECIMAL(20,2)) AS total_disclosed
FROM subsidy_states WHERE annual_subsidy_millions IS NOT NULL
"""

TIMELINE_SPAN_SQL = """
SELECT state, min(year) AS start_year, max(year) AS end_year, CAST(count(*) AS BIGINT) AS records
FROM subsidy_years GROUP BY state
"""

PROJECTION_TYPE_COUNTS_SQL = """
SELECT 'outlook_consumption' AS table_name, data_type, CAST(count(*) AS BIGINT) AS records FROM outlook_consumption GROUP BY data_type
UNION ALL SELECT 'outlook_prices', data_type, CAST(count(*) AS BIGINT) FROM outlook_prices GROUP BY data_type
"""

SUBSIDY_RATIO_CHECK_SQL = """
SELECT state, pct_change_2020_2024 AS stored_pct,
  CAST(round(CAST((subsidy_2024_millions - subsidy_2020_millions) * 100 AS DECIMAL(38,6)) / subsidy_2020_millions, 0) AS DECIMAL(10,0)) AS derived_pct,
  coalesce(pct_change_2020_2024 = CAST(round(CAST((subsidy_2024_millions - subsidy_2020_millions) * 100 AS DECIMAL(38,6)) / subsidy_2020_millions, 0) AS DECIMAL(10,0)), FALSE) AS matches
FROM subsidy_states
WHERE subsidy_2020_millions IS NOT NULL AND subsidy_2024_millions IS NOT NULL AND subsidy_2020_millions <> 0
"""

PRICE_PROJECTION_CHECK_SQL = """
WITH b AS (SELECT arg_max(national_avg_price_cents, year) AS base FROM outlook_prices WHERE data_type = 'actual'),
p AS (
  SELECT year, national_projected_increase_pct AS stored_pct,
    CASE WHEN b.base <> 0 THEN CAST(round((national_avg_price_cents - b.base) * 100 / b.base, 1) AS DECIMAL(10,1)) END AS derived_pct
  FROM outlook_prices, b WHERE data_type = 'projection'
)
SELECT year, stored_pct, derived_pct, coalesce(stored_pct = derived_pct, FALSE) AS matches FROM p
"""

CONSUMPTION_OUTLOOK_GROWTH_SQL = """
SELECT a.year, a.data_type,
  CASE WHEN b.us_dc_consumption_twh <> 0 THEN CAST(a.us_dc_consumption_twh - b.us_dc_consumption_twh AS DOUBLE) / CAST(b.us_dc_consumption_twh AS DOUBLE) * 100 END AS us_growth_pct,
  CASE WHEN b.global_dc_consumption_twh <> 0 THEN CAST(a.global_dc_consumption_twh - b.global_dc_consumption_twh AS DOUBLE) / CAST(b.global_dc_consumption_twh AS DOUBLE) * 100 END AS global_growth_pct
FROM outlook_consumption a LEFT JOIN outlook_consumption b ON b.year = a.year - 1
"""

# Exact integer arithmetic in cents: value = N / D cents, rounded half
# away from zero.
SUBSIDY_INTERPOLATION_SQL = """
WITH a AS (
  SELECT state, year, CAST(sum(subsidy_millions * 100) AS HUGEINT) AS sa, CAST(count(subsidy_millions) AS HUGEINT) AS ca
  FROM subsidy_years GROUP BY state, year HAVING count(subsidy_millions) > 0
), s AS (
  SELECT state, year AS y0, sa, ca, lead(year) OVER (PARTITION BY state ORDER BY year) AS ny,
    lead(sa) OVER (PARTITION BY state ORDER BY year) AS sb, lead(ca) OVER (PARTITION BY state ORDER BY year) AS cb FROM a
), e AS (
  SELECT state, y0, sa, ca, ny, sb, cb, unnest(generate_series(y0, coalesce(ny - 1, y0))) AS year FROM s
), f AS (
  SELECT state, year, y0,
    CASE WHEN year = y0 THEN sa ELSE sa * cb * (ny - year) + sb * ca * (year - y0) END AS n,
    CASE WHEN year = y0 THEN ca ELSE ca * cb * (ny - y0) END AS d
  FROM e
)
SELECT state, CAST(year AS INTEGER) AS year,
  CAST(sign(n) * ((abs(n) * 2 + d) // (2 * d)) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS subsidy_millions,
  year <> y0 AS interpolated
FROM f
"""
