"""Warehouse verification: aggregates as a metric table, summary lines,
and the loader's entry point that loads and then verifies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltstar.functions.numbers import format_amount
from voltstar.operators.summaries import (disclosed_total, facility_summary_of, fact_summary,
                                          group_counts, span_by_state, summary_line)
from voltstar.plans.calendar import build_calendar, calendar_coverage
from voltstar.sources.tables import read_table


def _metrics(table: str, agg: DataFrame, names: list[str]) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("string").alias("value")) for n in names])
    return agg.select(F.lit(table).alias("table"), F.inline(cells))


def _per_group(table: str, grouped: DataFrame, key: str, names: list[str]) -> DataFrame:
    label = F.coalesce(F.col(key).cast("string"), F.lit("NULL"))
    cells = F.array(*[F.struct(F.concat(F.lit(f"{n}:"), label).alias("metric"),
                               F.col(n).cast("string").alias("value")) for n in names])
    return grouped.select(F.lit(table).alias("table"), F.inline(cells))


def verification_table(calendar: DataFrame, sites: DataFrame, prices: DataFrame, subsidies: DataFrame,
                       timeline: DataFrame, projections: DataFrame) -> DataFrame:
    """(table, metric, value) rows of the warehouse checks, values as text."""
    parts = [
        _metrics("dim_date", calendar_coverage(calendar), ["total_days", "earliest_date", "latest_date"]),
        _metrics("dim_datacenters", facility_summary_of(sites), ["facilities", "companies", "states"]),
        _metrics("fact_electricity_prices", fact_summary(prices), ["records", "states", "min_price", "max_price"]),
        _metrics("state_subsidies", disclosed_total(subsidies), ["states", "total_disclosed"]),
        _per_group("subsidy_timeline", span_by_state(timeline), "state", ["start_year", "end_year", "records"]),
        _per_group("dc_consumption_projections", group_counts(projections, "data_type"), "data_type", ["records"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _line(n: int, text: Column) -> Column:
    return F.struct(F.lit(n).alias("line_no"), text.alias("text"))


def summary_lines(calendar: DataFrame, sites: DataFrame, prices: DataFrame, subsidies: DataFrame,
                  timeline: DataFrame, projections: DataFrame) -> DataFrame:
    """The seven printed summary lines, numbered 1 to 7."""
    cov = calendar_coverage(calendar).select(_line(1, F.concat(
        F.lit("dim_date: "), F.col("total_days").cast("string"), F.lit(" days ("),
        F.col("earliest_date").cast("string"), F.lit(" to "), F.col("latest_date").cast("string"),
        F.lit(")"))).alias("l"))
    fac = facility_summary_of(sites).select(_line(2, F.concat(
        F.lit("dim_datacenters: "), F.col("facilities").cast("string"), F.lit(" facilities, "),
        F.col("companies").cast("string"), F.lit(" companies, "), F.col("states").cast("string"),
        F.lit(" states"))).alias("l"))
    # Lines 3 and 4 come from one aggregate of the fact, so one pass.
    fct = fact_summary(prices).select(F.inline(F.array(
        _line(3, F.concat(F.lit("fact_electricity_prices: "), F.col("records").cast("string"), F.lit(" records, "),
                          F.col("states").cast("string"), F.lit(" states"))),
        _line(4, F.concat(F.lit("Price range: "), format_amount(F.col("min_price"), 2), F.lit("¢ to "),
                          format_amount(F.col("max_price"), 2), F.lit("¢ per kWh"))))).alias("line_no", "text")
    ).select(F.struct("line_no", "text").alias("l"))
    sub = disclosed_total(subsidies).select(_line(5, F.concat(
        F.lit("state_subsidies: "), F.col("states").cast("string"),
        F.lit(" states with disclosed subsidies ($"), format_amount(F.col("total_disclosed"), 0, grouped=True),
        F.lit("M total)"))).alias("l"))
    tl = summary_line(group_counts(timeline, "state"), "state", "records", "subsidy_timeline: ") \
        .select(_line(6, F.col("text")).alias("l"))
    pj = summary_line(group_counts(projections, "data_type"), "data_type", "records", "dc_consumption_projections: ") \
        .select(_line(7, F.col("text")).alias("l"))
    out = cov
    for p in (fac, fct, sub, tl, pj):
        out = out.unionByName(p)
    return out.select("l.line_no", "l.text")


def _warehouse_inputs(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    from voltstar.plans.prices import accepted_prices, price_lines
    return dict(calendar=build_calendar(spark), sites=read_table(spark, source_dir, "datacenter_sites"),
                prices=accepted_prices(price_lines(spark, source_dir)),
                subsidies=read_table(spark, source_dir, "subsidy_states"),
                timeline=read_table(spark, source_dir, "subsidy_years"),
                projections=read_table(spark, source_dir, "outlook_consumption"))


def verify_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verification metrics over the calendar, stored sites, loaded prices
    and the seed tables as given."""
    return verification_table(**_warehouse_inputs(spark, source_dir))


def verification_summary_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The verification results rendered as the loader's seven lines."""
    return summary_lines(**_warehouse_inputs(spark, source_dir))


def run_load(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load facilities, then prices, into ``warehouse`` and verify it.

    The facility dimension starts as the stored sites and the price fact
    starts empty; both loads quarantine rejected lines. A landed input that
    is absent or empty is skipped (the job logs it) and verification still
    runs over the written tables.
    """
    import logging

    from voltstar.plans.facilities import classify_facility_lines, latest_landing, load_facility_lines, DIM_COLUMNS
    from voltstar.plans.prices import FACT_COLUMNS, LINE_KEY, classify_price_lines, load_price_lines
    from voltstar.plans.calendar import calendar_rows
    from voltstar.session import scratch_path
    from voltstar.sources.storage import path_exists
    from voltstar.sources.tables import spread, table_exists
    from voltstar.operators.warehouse import FACT_ELECTRICITY_PRICES

    log = logging.getLogger("voltstar.run_load")
    warehouse = warehouse or scratch_path(spark, "warehouse")
    dim_path, fact_path = f"{warehouse}/dim_datacenters", f"{warehouse}/fact_electricity_prices"
    if not path_exists(spark, dim_path):
        read_table(spark, source_dir, "datacenter_sites").select(*DIM_COLUMNS).write.mode("append").parquet(dim_path)
    if not path_exists(spark, fact_path):
        spark.createDataFrame([], FACT_ELECTRICITY_PRICES.schema).write.mode("append").parquet(fact_path)
    calendar = build_calendar(spark)

    if table_exists(spark, source_dir, "facility_rows") and not read_table(spark, source_dir, "facility_rows").isEmpty():
        raw = read_table(spark, source_dir, "facility_rows")
        load_facility_lines(classify_facility_lines(raw), spark.read.parquet(dim_path), dim_path,
                            f"{warehouse}/facility_quarantine", latest_landing(raw))
    else:
        log.warning("facility input absent or empty in %s: skipped", source_dir)
    if table_exists(spark, source_dir, "price_rows") and not read_table(spark, source_dir, "price_rows").isEmpty():
        lines = classify_price_lines(spread(read_table(spark, source_dir, "price_rows"), *LINE_KEY), calendar,
                                     calendar_rows())
        load_price_lines(lines, fact_path, f"{warehouse}/price_quarantine")
    else:
        log.warning("price input absent or empty in %s: skipped", source_dir)
    return verification_table(calendar, spark.read.parquet(dim_path),
                              spark.read.parquet(fact_path).select(*FACT_COLUMNS),
                              read_table(spark, source_dir, "subsidy_states"),
                              read_table(spark, source_dir, "subsidy_years"),
                              read_table(spark, source_dir, "outlook_consumption"))


# ------------------------------------------------- reference SQL (DuckDB)

def _verify_sql(sites: str, extra_cte: str = "") -> str:
    from voltstar.plans.prices import PRICE_LINES_CTE
    return PRICE_LINES_CTE + extra_cte + f""",
dims AS ({sites}),
m AS (
  SELECT 'dim_date' AS "table", 'total_days' AS metric, CAST(count(*) AS VARCHAR) AS value FROM calendar
  UNION ALL SELECT 'dim_date', 'earliest_date', CAST(min(full_date) AS VARCHAR) FROM calendar
  UNION ALL SELECT 'dim_date', 'latest_date', CAST(max(full_date) AS VARCHAR) FROM calendar
  UNION ALL SELECT 'dim_datacenters', 'facilities', CAST(count(*) AS VARCHAR) FROM dims
  UNION ALL SELECT 'dim_datacenters', 'companies', CAST(count(DISTINCT company) AS VARCHAR) FROM dims
  UNION ALL SELECT 'dim_datacenters', 'states', CAST(count(DISTINCT location_state) AS VARCHAR) FROM dims
  UNION ALL SELECT 'fact_electricity_prices', 'records', CAST(count(*) AS VARCHAR) FROM price_fact
  UNION ALL SELECT 'fact_electricity_prices', 'states', CAST(count(DISTINCT region) AS VARCHAR) FROM price_fact
  UNION ALL SELECT 'fact_electricity_prices', 'min_price', CAST(min(price_cents_per_kwh) AS VARCHAR) FROM price_fact
  UNION ALL SELECT 'fact_electricity_prices', 'max_price', CAST(max(price_cents_per_kwh) AS VARCHAR) FROM price_fact
  UNION ALL SELECT 'state_subsidies', 'states', CAST(count(*) AS VARCHAR) FROM subsidy_states WHERE annual_subsidy_millions IS NOT NULL
  UNION ALL SELECT 'state_subsidies', 'total_disclosed', CAST(sum(annual_subsidy_millions) AS VARCHAR) FROM subsidy_states WHERE annual_subsidy_millions IS NOT NULL
  UNION ALL SELECT 'subsidy_timeline', 'start_year:' || coalesce(state, 'NULL'), CAST(min(year) AS VARCHAR) FROM subsidy_years GROUP BY state
  UNION ALL SELECT 'subsidy_timeline', 'end_year:' || coalesce(state, 'NULL'), CAST(max(year) AS VARCHAR) FROM subsidy_years GROUP BY state
  UNION ALL SELECT 'subsidy_timeline', 'records:' || coalesce(state, 'NULL'), CAST(count(*) AS VARCHAR) FROM subsidy_years GROUP BY state
  UNION ALL SELECT 'dc_consumption_projections', 'records:' || coalesce(data_type, 'NULL'), CAST(count(*) AS VARCHAR) FROM outlook_consumption GROUP BY data_type
)
SELECT * FROM m
"""


VERIFY_WAREHOUSE_SQL = _verify_sql("SELECT company, location_state FROM datacenter_sites")


def _run_load_sql() -> str:
    from voltstar.plans.facilities import FACILITY_LINES_CTE
    facility_ctes = "," + FACILITY_LINES_CTE.strip()[len("WITH"):]
    return _verify_sql("SELECT company, location_state FROM datacenter_sites "
                       "UNION ALL SELECT company, location_state FROM fac_loaded", facility_ctes)


RUN_LOAD_SQL = _run_load_sql()


def _summary_sql() -> str:
    from voltstar.plans.prices import PRICE_LINES_CTE
    return PRICE_LINES_CTE + """,
lines AS (
  SELECT 1 AS line_no, 'dim_date: ' || count(*) || ' days (' || min(full_date) || ' to ' || max(full_date) || ')' AS text FROM calendar
  UNION ALL SELECT 2, 'dim_datacenters: ' || count(*) || ' facilities, ' || count(DISTINCT company) || ' companies, '
    || count(DISTINCT location_state) || ' states' FROM datacenter_sites
  UNION ALL SELECT 3, 'fact_electricity_prices: ' || count(*) || ' records, ' || count(DISTINCT region) || ' states' FROM price_fact
  UNION ALL SELECT 4, 'Price range: ' || CAST(round_even(min(price_cents_per_kwh), 2) AS DECIMAL(18,2)) || '¢ to '
    || CAST(round_even(max(price_cents_per_kwh), 2) AS DECIMAL(18,2)) || '¢ per kWh' FROM price_fact
  UNION ALL SELECT 5, 'state_subsidies: ' || count(*) || ' states with disclosed subsidies ($'
    || format('{:,}', CAST(round_even(sum(annual_subsidy_millions), 0) AS BIGINT)) || 'M total)'
    FROM subsidy_states WHERE annual_subsidy_millions IS NOT NULL
  UNION ALL SELECT 6, 'subsidy_timeline: ' || coalesce((SELECT string_agg(state || ': ' || n, ', ' ORDER BY state)
    FROM (SELECT state, count(*) AS n FROM subsidy_years GROUP BY state)), '')
  UNION ALL SELECT 7, 'dc_consumption_projections: ' || coalesce((SELECT string_agg(data_type || ': ' || n, ', ' ORDER BY data_type)
    FROM (SELECT data_type, count(*) AS n FROM outlook_consumption GROUP BY data_type)), '')
)
SELECT CAST(line_no AS INTEGER) AS line_no, text FROM lines
"""


VERIFICATION_SUMMARY_TEXT_SQL = _summary_sql()
